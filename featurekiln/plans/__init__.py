"""Jobs: each reads the tables of a data folder and returns a DataFrame.

Every job takes ``(spark, tables_dir)`` plus keyword parameters with
defaults, so it can run as a scheduled batch job or be called from code.
"""
