"""Deduplication, row ids and infinity capping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurekiln.functions.fill import is_finite


def drop_repeats(df: DataFrame) -> DataFrame:
    """One row per distinct row, all columns compared (NULL = NULL, NaN = NaN).

    Spark plans this as a partial aggregate before the shuffle, so repeats
    inside a task are merged before any row leaves it.
    """
    return df.dropDuplicates()


def text_identity(column: str) -> Column:
    """At most 32 bytes that tell texts apart: the text itself if it is shorter, else its SHA-256 digest."""
    text = F.col(column)
    return F.when(F.octet_length(text) < 32, text.cast("binary")).otherwise(F.unhex(F.sha2(text.cast("binary"), 256)))


def with_row_id(df: DataFrame, name: str = "id", offset: int = 0) -> DataFrame:
    """Add a unique 64-bit id (not consecutive, not stable between runs).

    An existing column of that name is replaced.  ``offset`` shifts the ids
    so that separate runs appending to one table stay unique.
    """
    base = df.drop(name) if name in df.columns else df
    return base.withColumn(name, F.monotonically_increasing_id() + F.lit(offset))


def fit_infinity_caps(df: DataFrame, columns: list[str], fallback: float) -> DataFrame:
    """Per column: finite maximum, whether the fallback applied, the cap 3 x m + 1 and counts.

    One aggregate over all columns: a single pass whatever the column count.
    """
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [
            F.max(F.when(is_finite(x), x)).alias(f"{c}__max"),
            F.count_if(x == F.lit(float("inf"))).alias(f"{c}__pinf"),
            F.count_if(F.isnan(x)).alias(f"{c}__nan"),
        ]
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}__max`, `{c}__pinf`, `{c}__nan`" for c in columns)
    long = wide.selectExpr(f"stack({len(columns)}, {stack}) as (column_name, finite_max, n_pos_inf, n_nan)")
    m = F.coalesce(F.col("finite_max"), F.lit(float(fallback)))
    return long.select(
        "column_name",
        F.col("finite_max").cast("double").alias("finite_max"),
        F.col("finite_max").isNull().alias("used_fallback"),
        (F.lit(3.0) * m + F.lit(1.0)).alias("cap"),
        F.col("n_pos_inf").cast("bigint").alias("n_pos_inf"),
        F.col("n_nan").cast("bigint").alias("n_nan"),
    )


def apply_infinity_caps(df: DataFrame, caps: dict[str, float]) -> DataFrame:
    """Replace +Infinity by the column's cap; every other value stays."""
    return df.withColumns(
        {
            c: F.when(F.col(c).cast("double") == F.lit(float("inf")), F.lit(float(cap))).otherwise(F.col(c).cast("double"))
            for c, cap in caps.items()
        }
    )


def caps_per_group(df: DataFrame, columns: list[str], fallback: float, key: str) -> DataFrame:
    """Caps computed separately for every value of ``key`` (one row per key, one cap column per column)."""
    aggs = [
        (F.lit(3.0) * F.coalesce(F.max(F.when(is_finite(F.col(c).cast("double")), F.col(c).cast("double"))), F.lit(float(fallback))) + F.lit(1.0)).alias(f"{c}__cap")
        for c in columns
    ]
    return df.groupBy(key).agg(*aggs)


def apply_group_caps(df: DataFrame, caps: DataFrame, columns: list[str], key: str) -> DataFrame:
    """Replace +Infinity using caps joined on ``key`` (the cap table has one row per key).

    The cap table is broadcast after its size is checked, so a batch holding
    a large share of the rows is never gathered into one join task.
    """
    from featurekiln.sources.tables import checked_broadcast

    joined = df.join(checked_broadcast(caps), key, "left")
    return joined.withColumns(
        {
            c: F.when(F.col(c).cast("double") == F.lit(float("inf")), F.col(f"{c}__cap")).otherwise(F.col(c).cast("double"))
            for c in columns
        }
    ).drop(*[f"{c}__cap" for c in columns])
