"""Saving and loading fitted models as small Parquet tables.

A fitted model (category ranks, list loadings, attribute loadings, caps) is
a table with one row per fitted value plus the parameters it was fitted
with.  Keeping it as an ordinary Parquet dataset on the cluster's file
system means any later batch, on any machine, reloads exactly the same
encoding, and a reader can audit it with plain SQL.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def load_model(spark: SparkSession, path: str) -> DataFrame | None:
    """The saved model table at ``path``, or None when no complete model is there."""
    try:
        df = spark.read.parquet(path)
        _ = df.schema
        return df
    except AnalysisException:
        return None


def save_model(df: DataFrame, path: str) -> DataFrame:
    """Write a model table, replacing any earlier one, and return the saved table."""
    df.coalesce(1).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def record_fit(path: str, models: list[str], rows: DataFrame) -> None:
    """Store beside the model at ``path`` when these models were fitted, and on how many rows.

    Record a fit before its model is saved: a run that stops in between fits and records again.
    """
    n_rows = rows.count()
    facts = rows.sparkSession.createDataFrame([(m, n_rows) for m in models], "model string, fitted_rows long")
    facts = facts.withColumn("fitted_at", F.current_timestamp()).coalesce(1)
    facts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("model").parquet(f"{path}_fits")


def params_json(**params) -> str:
    return json.dumps(params, sort_keys=True)


def check_params(model: DataFrame, expected: str, what: str) -> None:
    """Refuse a saved model whose fitting parameters differ from the job's."""
    found = {r["params"] for r in model.select("params").distinct().limit(2).collect()}
    if found and found != {expected}:
        raise ValueError(f"saved {what} model was fitted with {sorted(found)}, the job asks for {expected}")


def with_params(df: DataFrame, params: str) -> DataFrame:
    return df.withColumn("params", F.lit(params))
