"""Cleaning jobs on the raw listing lines: repeats, ids, infinities, gaps and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekiln.functions.fill import fill_by_type, replace_neg_infinity
from featurekiln.functions.parsing import encode_label
from featurekiln.operators.cleaning import apply_infinity_caps, drop_repeats, fit_infinity_caps, with_row_id
from featurekiln.schema import (
    ACCEPTED_LABELS,
    CAP_FALLBACK,
    CAPPED_BOUNDS,
    LABEL_COLUMN,
    LISTING_DDL,
    LOWER_BOUND,
    RESPONSE_COLUMN,
)
from featurekiln.sources.tables import read_table


def listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listings")


def listing_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct listing lines, all columns kept, so repeats weigh nothing in later fits."""
    return drop_repeats(listings(spark, tables_dir))


def row_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct listing lines with a unique 64-bit ``id``."""
    return with_row_id(drop_repeats(listings(spark, tables_dir)))


def neg_infinity_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """-Infinity of the lower price bound becomes -1; every other value stays."""
    df = listings(spark, tables_dir)
    return df.select(
        "listing_key",
        "batch_id",
        F.col(LOWER_BOUND).alias(f"{LOWER_BOUND}_raw"),
        replace_neg_infinity(LOWER_BOUND).alias(LOWER_BOUND),
    )


def infinity_caps(spark: SparkSession, tables_dir: str, fallback: float = CAP_FALLBACK) -> DataFrame:
    """Per capped bound: finite maximum, cap 3 x m + 1, +Infinity and NaN counts."""
    return fit_infinity_caps(listings(spark, tables_dir), list(CAPPED_BOUNDS), fallback)


def caps_dict(caps: DataFrame) -> dict[str, float]:
    return {r["column_name"]: float(r["cap"]) for r in caps.select("column_name", "cap").collect()}


def pos_infinity_cap(spark: SparkSession, tables_dir: str, fallback: float = CAP_FALLBACK) -> DataFrame:
    """+Infinity of the five upper bounds becomes the column's cap; all else unchanged."""
    df = listings(spark, tables_dir).select("listing_key", "batch_id", *CAPPED_BOUNDS)
    caps = caps_dict(fit_infinity_caps(df, list(CAPPED_BOUNDS), fallback))
    return apply_infinity_caps(df, caps)


TYPED_FILL_COLUMNS = (
    "has_lift", "bedrooms", "nb_parking", "nb_cellars", "garden_m2", "terrace_m2", "pool_m2",
    "balcony_m2", "sea_distance_m", "total_price_min", "floor_text", "description", "updated_at",
)


def typed_null_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps filled by type: numbers -1, booleans 1/0/-1, text parsed as a number or -1."""
    df = listings(spark, tables_dir)
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.select("listing_key", "batch_id", *[fill_by_type(c, types[c]) for c in TYPED_FILL_COLUMNS])


def response_label_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``response`` 1/0 from the exact label text, NULL otherwise; unlabelled input is returned as is.

    The number of labels that are neither accepted value is logged.
    """
    import logging

    df = listings(spark, tables_dir)
    n = invalid_label_count(df)
    logging.getLogger(__name__).log(logging.WARNING if n else logging.INFO, "%d labels are neither accepted value", n)
    return encode_response(df)


def encode_response(df: DataFrame) -> DataFrame:
    if LABEL_COLUMN not in df.columns:
        return df
    return df.select(
        "listing_key", "batch_id", LABEL_COLUMN, encode_label(LABEL_COLUMN, ACCEPTED_LABELS).alias(RESPONSE_COLUMN)
    )


def invalid_label_count(df: DataFrame) -> int:
    """Number of non-NULL labels that are neither accepted value."""
    if LABEL_COLUMN not in df.columns:
        return 0
    label = F.col(LABEL_COLUMN)
    return df.filter(label.isNotNull() & ~label.isin(*ACCEPTED_LABELS)).count()


def listing_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listings column: percentage of rows that are NULL (or '' in text columns)."""
    from featurekiln.operators.quality import null_profile

    return null_profile(listings(spark, tables_dir))


def listing_schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Required columns of the feature job: present, Spark type, and whether the type fits the role."""
    from featurekiln.operators.quality import schema_check
    from featurekiln.sources.resources import load_sparse_attributes

    names = load_sparse_attributes(read_table(spark, tables_dir, "resource_lines"))
    return schema_check(spark, listings(spark, tables_dir).schema, names)


# Reference SQL (DuckDB, tables as views) for the jobs above.

# Text trimmed of surrounding white space and checked against the decimal grammar.
PARSED_DECIMAL_SQL = (
    "CASE WHEN regexp_matches(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), "
    "'^[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?$') "
    "THEN TRY_CAST(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END"
)

DISTINCT_LISTINGS_SQL = "SELECT DISTINCT * FROM listings"

NEG_INFINITY_REPLACED_SQL = """
SELECT listing_key, batch_id, total_price_min AS total_price_min_raw,
       CASE WHEN total_price_min = '-inf'::DOUBLE THEN -1.0 ELSE total_price_min END AS total_price_min
FROM listings
"""

INFINITY_CAPS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name,
       max({c}) FILTER (WHERE isfinite({c})) AS finite_max,
       max({c}) FILTER (WHERE isfinite({c})) IS NULL AS used_fallback,
       3 * coalesce(max({c}) FILTER (WHERE isfinite({c})), 3000.0) + 1 AS cap,
       count(*) FILTER (WHERE {c} = 'inf'::DOUBLE) AS n_pos_inf,
       count(*) FILTER (WHERE isnan({c})) AS n_nan
FROM listings"""
    for c in CAPPED_BOUNDS
)

POS_INFINITY_CAPPED_SQL = (
    "WITH caps AS (SELECT "
    + ", ".join(f"3 * coalesce(max({c}) FILTER (WHERE isfinite({c})), 3000.0) + 1 AS {c}_cap" for c in CAPPED_BOUNDS)
    + " FROM listings)\nSELECT listing_key, batch_id, "
    + ", ".join(f"CASE WHEN {c} = 'inf'::DOUBLE THEN {c}_cap ELSE {c} END AS {c}" for c in CAPPED_BOUNDS)
    + "\nFROM listings, caps"
)

TYPED_NULL_FILL_SQL = f"""
SELECT listing_key, batch_id,
       CASE WHEN has_lift THEN 1 WHEN NOT has_lift THEN 0 ELSE -1 END AS has_lift,
       coalesce(bedrooms, -1) AS bedrooms, coalesce(nb_parking, -1) AS nb_parking,
       coalesce(nb_cellars, -1) AS nb_cellars, coalesce(garden_m2, -1) AS garden_m2,
       coalesce(terrace_m2, -1) AS terrace_m2, coalesce(pool_m2, -1) AS pool_m2,
       coalesce(balcony_m2, -1) AS balcony_m2, coalesce(sea_distance_m, -1) AS sea_distance_m,
       coalesce(total_price_min, -1) AS total_price_min,
       coalesce({PARSED_DECIMAL_SQL.format(c="floor_text")}, -1.0) AS floor_text,
       coalesce({PARSED_DECIMAL_SQL.format(c="description")}, -1.0) AS description,
       updated_at
FROM listings
"""

RESPONSE_LABELS_SQL = """
SELECT listing_key, batch_id, response_value,
       CAST(CASE response_value WHEN 'interested' THEN 1 WHEN 'not_interested' THEN 0 END AS INTEGER) AS response
FROM listings
"""

def listing_null_profile_sql(columns: dict[str, str]) -> str:
    """Null profile SQL for a table whose columns map to 'string' or another type name."""
    parts = []
    for name, kind in columns.items():
        missing = f"{name} IS NULL OR {name} = ''" if kind == "string" else f"{name} IS NULL"
        parts.append(
            f"SELECT '{name}' AS column_name, 100.0 * count(*) FILTER (WHERE {missing}) / nullif(count(*), 0) AS null_pct FROM listings"
        )
    return "\nUNION ALL\n".join(parts)


def _ddl_kinds(ddl: str) -> dict[str, str]:
    out = {}
    for part in ddl.split(","):
        name, kind = part.split()
        out[name] = kind
    return out


LISTING_NULL_PROFILE_SQL = listing_null_profile_sql(_ddl_kinds(LISTING_DDL))
