"""Approximate sizing: distinct counts with bounded error, to size encoders at scale.

HyperLogLog sketches merge map-side, so even an agency holding a large share
of the rows costs one small sketch per task, never one task holding all of
its listings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekiln.functions.parsing import parse_code_list
from featurekiln.schema import CATEGORY_COLUMNS
from featurekiln.sources.tables import read_table

LIST_COLUMNS = ("bien_list_lois", "list_security", "list_proximities", "list_views", "list_equipment", "list_rooms")
# Relative standard deviation of the sketches: well inside a 5% error budget.
RSD = 0.01


def approx_category_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category and list column: exact and estimated number of distinct labels or codes.

    Category values are taken from every row; list codes from the distinct
    list texts, each parsed once (a text's codes are the same on every row
    that carries it).
    """
    from featurekiln.plans.lists import list_text_counts

    df = read_table(spark, tables_dir, "listings")
    pairs = [df.select(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in CATEGORY_COLUMNS]
    texts = list_text_counts(df, LIST_COLUMNS)
    codes = texts.select("column_name", F.explode(parse_code_list("text")).alias("code")).select(
        "column_name", F.col("code").cast("string").alias("value")
    )
    values = pairs[0]
    for p in pairs[1:] + [codes]:
        values = values.unionByName(p)
    return values.filter(F.col("value").isNotNull()).groupBy("column_name").agg(
        F.countDistinct("value").alias("true_distinct"),
        F.approx_count_distinct("value", RSD).alias("approx_distinct"),
    )


def approx_listings_per_agency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per agency: exact row count and estimated distinct listings."""
    df = read_table(spark, tables_dir, "listings")
    return df.groupBy("agency_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.approx_count_distinct("listing_key", RSD).alias("approx_listings")
    )


# Reference SQL (DuckDB, tables as views): the exact counts, with the exact
# count standing in for the estimate (it passes any error bound).
def _list_values_sql(c: str) -> str:
    from featurekiln.plans.lists import parsed_list_sql

    return f"SELECT '{c}' AS column_name, CAST(unnest({parsed_list_sql(c)}) AS VARCHAR) AS value FROM listings"


EXACT_CARDINALITY_SQL = (
    "WITH v AS ("
    + " UNION ALL ".join(
        [f"SELECT '{c}' AS column_name, {c} AS value FROM listings" for c in CATEGORY_COLUMNS]
        + [_list_values_sql(c) for c in LIST_COLUMNS]
    )
    + ")\nSELECT column_name, count(DISTINCT value) AS true_distinct, count(DISTINCT value) AS approx_distinct "
    + "FROM v WHERE value IS NOT NULL GROUP BY column_name"
)

EXACT_LISTINGS_PER_AGENCY_SQL = """
SELECT agency_id, count(*) AS n_rows, count(DISTINCT listing_key) AS approx_listings FROM listings GROUP BY agency_id
"""
