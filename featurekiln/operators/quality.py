"""Data-quality reports: missing values, schema fitness and feature-table checks.

Every report is one aggregate over the data (all columns at once) turned
into one row per column with ``stack``; nothing but the per-column counts
leaves the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurekiln.schema import DEFAULT_ROLES, ListingRoles


def _stack(wide: DataFrame, names: list[str], fields: list[str], out_cols: list[str]) -> DataFrame:
    parts = []
    for i, n in enumerate(names):
        quoted = n.replace("'", "\\'")
        parts.append(", ".join([f"'{quoted}'"] + [f"`{f}{i}`" for f in fields]))
    return wide.selectExpr(f"stack({len(names)}, {', '.join(parts)}) as ({', '.join(out_cols)})")


def null_profile(df: DataFrame) -> DataFrame:
    """Per column, 100 x (NULL, or '' in a string column) / rows; NULL for an empty input."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        missing = c.isNull() | (c == F.lit("")) if isinstance(f.dataType, T.StringType) else c.isNull()
        aggs.append(F.count_if(missing).alias(f"n{i}"))
    return _with_pct(df.agg(*aggs), df.columns)


def _with_pct(wide: DataFrame, names: list[str]) -> DataFrame:
    parts = ", ".join(
        f"'{n.replace(chr(39), chr(92) + chr(39))}', try_divide(100.0 * `n{i}`, CAST(__rows AS DOUBLE))"
        for i, n in enumerate(names)
    )
    return wide.selectExpr(f"stack({len(names)}, {parts}) as (column_name, null_pct)").select(
        "column_name", F.col("null_pct").cast("double")
    )


def feature_check(df: DataFrame) -> DataFrame:
    """Per column: numeric or not, NULL count, and NaN/infinity count (0 for non-floating columns)."""
    aggs = []
    info = []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        numeric = isinstance(f.dataType, T.NumericType)
        floating = isinstance(f.dataType, (T.DoubleType, T.FloatType))
        aggs.append(F.count_if(c.isNull()).alias(f"z{i}"))
        if floating:
            bad = F.isnan(c) | (c == F.lit(float("inf"))) | (c == F.lit(float("-inf")))
            aggs.append(F.count_if(bad).alias(f"f{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"f{i}"))
        aggs.append(F.lit(numeric).alias(f"t{i}"))
        info.append(f.name)
    wide = df.agg(*aggs)
    return _stack(wide, info, ["t", "z", "f"], ["column_name", "is_numeric", "null_count", "nonfinite_count"]).select(
        "column_name", "is_numeric", F.col("null_count").cast("bigint"), F.col("nonfinite_count").cast("bigint")
    )


def assert_feature_table(check: DataFrame) -> None:
    """Fail when a numeric column of the feature table holds NULL."""
    bad = check.filter(F.col("is_numeric") & (F.col("null_count") > 0)).select("column_name").collect()
    if bad:
        raise ValueError(f"feature table has NULL in numeric columns: {[r[0] for r in bad]}")


def _role_fits(role: str, data_type: T.DataType) -> bool:
    if role == "money_amount":
        return isinstance(data_type, (T.StringType, T.NumericType))
    if role in ("currency_code", "category", "code_list"):
        return isinstance(data_type, T.StringType)
    if role in ("bound", "capped_bound"):
        return isinstance(data_type, T.DoubleType)
    if role == "sparse_attribute":
        return isinstance(data_type, (T.NumericType, T.BooleanType))
    return False


def required_columns(roles: ListingRoles, sparse_attributes: list[str]) -> list[tuple[str, str]]:
    out = [(a, "money_amount") for a, _ in roles.money_pairs]
    out += [(c, "currency_code") for _, c in roles.money_pairs]
    out += [(roles.lower_bound, "bound")]
    out += [(c, "category") for c in roles.categories]
    out += [(c, "code_list") for c in roles.list_columns]
    out += [(c, "capped_bound") for c in roles.capped_bounds]
    out += [(c, "sparse_attribute") for c in sparse_attributes]
    return out


def schema_rows(schema: T.StructType, sparse_attributes: list[str], roles: ListingRoles = DEFAULT_ROLES) -> list[tuple]:
    """``(column_name, role, present, spark_type, ok)`` per required column, from the schema alone."""
    types = {f.name: f.dataType for f in schema.fields}
    rows = []
    seen = set()
    for name, role in required_columns(roles, sparse_attributes):
        if name in seen:
            continue
        seen.add(name)
        t = types.get(name)
        rows.append((name, role, t is not None, t.simpleString() if t is not None else None, t is not None and _role_fits(role, t)))
    return rows


def schema_check(spark, schema: T.StructType, sparse_attributes: list[str], roles: ListingRoles = DEFAULT_ROLES) -> DataFrame:
    """One row per required column: role, presence, Spark type and whether the type fits the role.

    Works on the schema alone, so it runs before any data is read.
    """
    return spark.createDataFrame(
        schema_rows(schema, sparse_attributes, roles),
        "column_name string, role string, present boolean, spark_type string, ok boolean",
    )


def assert_schema(schema: T.StructType, sparse_attributes: list[str], roles: ListingRoles = DEFAULT_ROLES) -> None:
    """Stop the job when a required column is missing or has the wrong type."""
    bad = [r[0] for r in schema_rows(schema, sparse_attributes, roles) if not r[4]]
    if bad:
        raise ValueError(f"input does not fit the feature job: {bad}")
