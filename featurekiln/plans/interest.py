"""How likely a listing is to interest: a logistic model on the feature table.

The model minimises the mean log loss plus a penalty on its weights, which has one optimum.
Newton's method finds it in a few passes: each task sums slope and curvature over its own
rows, and only these sums, as large as the number of features squared, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from featurekiln.functions.fill import is_finite
from featurekiln.operators.models import save_model
from featurekiln.plans.features import listing_features
from featurekiln.plans.history import feature_names
from featurekiln.schema import RESPONSE_COLUMN
from featurekiln.sources.tables import new_run_dir

PENALTY = 0.005
MOST_STEPS, PRECISION = 100, 1e-10


def _values(names: list[str]) -> list[Column]:
    """The features as doubles; NaN and infinities count as -1."""
    return [F.when(is_finite(F.col(n).cast("double")), F.col(n).cast("double")).otherwise(-1.0).alias(n) for n in names]


def _matrix(batch: pa.RecordBatch, names: list[str]) -> np.ndarray:
    """The same values as ``_values``, for the rows of a batch."""
    x = np.empty((len(batch), len(names)))
    for i, name in enumerate(names):
        x[:, i] = batch.column(name).cast(pa.float64(), safe=False).to_numpy(zero_copy_only=False)
    return np.where(np.isfinite(x), x, -1.0)


def _column_facts(rows: DataFrame, names: list[str]) -> list[Row]:
    """Number of rows, mean, least and greatest value of each column, in the order of ``names``."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = 0, np.zeros(len(names))
        low, high = np.full(len(names), np.inf), np.full(len(names), -np.inf)
        for batch in batches:
            if len(batch):
                x = _matrix(batch, names)
                count, total = count + len(x), total + x.sum(axis=0)
                low, high = np.minimum(low, x.min(axis=0)), np.maximum(high, x.max(axis=0))
        if count:
            counts = np.full(len(names), count)
            yield pa.RecordBatch.from_pydict({"i": np.arange(len(names)), "n": counts, "total": total, "low": low, "high": high})

    parts = rows.mapInArrow(measured, "i long, n long, total double, low double, high double")
    mean = F.sum("total") / F.sum("n")
    return parts.groupBy("i").agg(F.sum("n").alias("n"), mean.alias("mean"), F.min("low").alias("low"), F.max("high").alias("high")).orderBy("i").collect()


def _sums(
    rows: DataFrame, names: list[str], means: np.ndarray, deviations: np.ndarray, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Log loss, slope and curvature at ``weights`` (the last one stands alone), summed over all rows."""
    size = len(weights)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loss, slope, curvature = 0.0, np.zeros(size), np.zeros((size, size))
        for batch in batches:
            x = np.column_stack([(_matrix(batch, names) - means) / deviations, np.ones(len(batch))])
            y, z = batch.column(RESPONSE_COLUMN).to_numpy(), x @ weights
            p = 1 / (1 + np.exp(-np.clip(z, -700, 700)))
            loss += float((np.logaddexp(0, z) - y * z).sum())
            slope += x.T @ (p - y)
            curvature += (x.T * (p * (1 - p))) @ x
        yield pa.RecordBatch.from_pydict({"loss": [loss], "slope": [slope.tolist()], "curvature": [curvature.ravel().tolist()]})

    parts = rows.select(*names, RESPONSE_COLUMN).mapInArrow(summed, "loss double, slope array<double>, curvature array<double>")
    # Each task gives one row; a numbered sum keeps the driver's share the same for any number of tasks.
    numbered = parts.select("loss", F.posexplode(F.concat("slope", "curvature")).alias("i", "value"))
    found = numbered.groupBy("i").agg(F.sum("value").alias("value"), F.sum("loss").alias("loss")).orderBy("i").toArrow()
    values = found["value"].to_numpy()
    return found["loss"][0].as_py(), values[:size], values[size:].reshape(size, size)


def fit_interest(features: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """The model fitted on rows with response 0 or 1: (position, column_name, mean, deviation, weight).

    The last row, without a column, holds the constant.  Columns that are the same in all
    training rows are left out.
    """
    spark = features.sparkSession
    names = feature_names(features)
    training = features.where(F.col(RESPONSE_COLUMN).isin(0, 1)).select(*names, F.col(RESPONSE_COLUMN).cast("double"))
    *facts, response = _column_facts(training, [*names, RESPONSE_COLUMN]) or [None]
    if not response or response["low"] == response["high"]:
        raise ValueError("the training rows lack one of the two responses")
    count = response["n"]
    varying = [(n, f["mean"]) for n, f in zip(names, facts, strict=True) if f["low"] < f["high"]]
    names, means = [n for n, _ in varying], np.array([m for _, m in varying])

    ridge = np.array([2 * penalty] * len(names) + [0.0])
    objective = lambda loss, w: loss / count + (ridge * w * w).sum() / 2
    weights = np.zeros(len(names) + 1)
    # Without weights every row counts a quarter, so the curvature also holds the squared deviations.
    loss, slope, curvature = _sums(training, names, means, np.ones(len(names)), weights)
    deviations = np.sqrt(4 * np.diag(curvature)[:-1] / (count - 1))
    scale = np.append(deviations, 1.0)
    slope, curvature = slope / scale, curvature / np.outer(scale, scale)
    for _ in range(MOST_STEPS):
        step = np.linalg.solve(curvature / count + np.diag(ridge) + 1e-14 * np.eye(len(ridge)), slope / count + ridge * weights)
        before, length = objective(loss, weights), 1.0
        while True:
            loss, slope, curvature = _sums(training, names, means, deviations, weights - length * step)
            if objective(loss, weights - length * step) <= before + 1e-12 or length < 1e-6:
                break
            length /= 2
        weights = weights - length * step
        if np.abs(length * step).max() < PRECISION:
            break
    rows = zip(range(len(weights)), [*names, None], [*means.tolist(), 0.0], scale.tolist(), weights.tolist(), strict=True)
    return spark.createDataFrame(list(rows), "position int, column_name string, mean double, deviation double, weight double")


def interest_probability(model: DataFrame) -> Column:
    """The probability that a feature row interests, by a saved model."""
    score = F.lit(0.0)
    for r in model.orderBy("position").collect():
        value = _values([r["column_name"]])[0] if r["column_name"] else F.lit(1.0)
        score = score + (value - r["mean"]) / r["deviation"] * r["weight"]
    return 1 / (1 + F.exp(-score))


def interest_scores(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """The probability of interest for every listing without a response."""
    run = new_run_dir(spark, "interest_scores")
    features = listing_features(spark, tables_dir, output_path=f"{run}/features", model_dir=f"{run}/models")
    model = save_model(fit_interest(features), model_path or f"{run}/interest_model")
    return features.where(F.col(RESPONSE_COLUMN) == -1).select("listing_key", "batch_id", interest_probability(model).alias("p_interested"))
