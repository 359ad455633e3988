"""Listing files delivered as CSV.

Agencies deliver listings as CSV files with a header line.  Reading them
with the declared listing schema (instead of inferring types per file)
keeps every batch on one schema, in whatever order a file has its columns;
lines that do not fit are set aside with their file, instead of silently
becoming NULLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from featurekiln.schema import LISTING_DDL
from featurekiln.sources.delivery_lines import file_records, read_delivery_lines
from featurekiln.sources.tables import materialize, new_run_dir

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Reader and writer options shared by both directions, so files round-trip.
CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "timestampFormat": TIMESTAMP_FORMAT,
    "nanValue": "NaN",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def write_listing_csv(df: DataFrame, path: str) -> None:
    """Write listing rows as CSV files with a header line (the delivery format)."""
    df.write.mode("overwrite").options(**CSV_OPTIONS, timeZone="UTC").csv(path)


def read_listing_csv(
    spark: SparkSession, path: str, ddl: str = LISTING_DDL, staging: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read delivered CSV files with the declared schema, by the names in each file's header.

    Returns ``(rows, rejected)``: the lines that fit the schema, typed, and the lines that do
    not, with file, line number and reason (see ``delivery_lines``).  Columns that a file
    lacks are NULL; columns unknown to the schema are left out.  The files are parsed once
    and the parse is written as Parquet under ``staging`` (default: a fresh folder in the
    work root); both outputs are read from there.
    """
    staging = staging or new_run_dir(spark, "listing_csv")
    records = file_records(spark, path, staging)
    parsed = materialize(read_delivery_lines(records, ddl, file="source_file", given=()), f"{staging}/parsed")
    return (
        parsed.where("reason is null").select(*T.StructType.fromDDL(ddl).names),
        parsed.where("reason is not null").select("source_file", "line_no", "reason", "line"),
    )


def read_listing_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read delivered CSV files with types inferred from the data.

    Types may then differ between deliveries (an all-empty column infers as
    text); ``read_listing_csv`` with the declared schema avoids that.
    """
    return spark.read.options(**{k: v for k, v in CSV_OPTIONS.items() if k != "mode"}).option("inferSchema", "true").csv(path)
