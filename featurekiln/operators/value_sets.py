"""Sets of text values reduced to a few numbers, for vocabularies of any width.

Every row holds a set of values: the tags of a listing, the words of its description.  As a
0/1 vector over the whole vocabulary it is reduced to its scores on the leading principal
components.  A vocabulary may be far too wide for its covariance matrix, so that matrix is
never made.  The fit only needs its product with a few vectors, which is one pass over the
distinct sets: each task multiplies its own sets, and the parts are summed by vocabulary
slot.  Each round looks for better vectors among the present ones, their residuals and
their last steps, and the fit ends when the residuals vanish.

The driver holds a dozen vectors as long as the vocabulary, but no matrix of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurekiln.operators.reduction import signed
from featurekiln.sources.tables import materialize, new_run_dir

#: Vectors carried besides those asked for; they speed up the fit.
SPARE = 3
MOST_ROUNDS = 200


def _products(sets: DataFrame, vectors: np.ndarray) -> np.ndarray:
    """Sum over all rows of x (x . v) for each column v of ``vectors``, x being a row's 0/1 vector."""
    width, count = vectors.shape
    shared = sets.sparkSession.sparkContext.broadcast(vectors)
    names = [f"p{i}" for i in range(count)]

    def multiplied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((count, width))
        for batch in batches:
            slots = batch.column("slots").flatten().to_numpy()
            sizes = np.diff(batch.column("slots").offsets.to_numpy())
            row = np.repeat(np.arange(len(sizes)), sizes)
            for i in range(count):
                scores = np.bincount(row, shared.value[slots, i], len(sizes)) * batch.column("n").to_numpy()
                total[i] += np.bincount(slots, scores[row], width)
        used = np.flatnonzero(total.any(axis=0))
        for at in range(0, len(used), 100_000):
            part = used[at : at + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(part), *(pa.array(t[part]) for t in total)], ["slot", *names])

    schema = ", ".join(["slot long", *(f"{name} double" for name in names)])
    found = sets.mapInArrow(multiplied, schema).groupBy("slot").agg(*(F.sum(name).alias(name) for name in names)).toArrow()
    shared.destroy()
    result = np.zeros((width, count))
    result[found["slot"].to_numpy()] = np.column_stack([found[name].to_numpy() for name in names])
    return result


def leading_components(sets: DataFrame, frequencies: np.ndarray, rows: int, k: int, tolerance: float) -> tuple[np.ndarray, np.ndarray]:
    """The k leading unit eigenvectors of the sample covariance, as columns, and their eigenvalues.

    ``sets`` has the slots of each different set and its number of rows n; ``frequencies``
    has the rows that hold each value.
    """
    width = len(frequencies)
    kept = min(width, k + SPARE)
    best = np.random.default_rng(0).normal(size=(width, kept)) * np.sqrt(frequencies)[:, None]
    space = best
    for _ in range(MOST_ROUNDS):
        basis, weights = np.linalg.qr(space)
        basis = basis[:, np.abs(np.diag(weights)) > 1e-14 * np.abs(np.diag(weights)).max()] if width > space.shape[1] else basis
        images = (_products(sets, basis) - np.outer(frequencies, frequencies @ basis) / rows) / (rows - 1)
        values, turned = np.linalg.eigh((basis.T @ images + images.T @ basis) / 2)
        values, turned = values[::-1][:kept], turned[:, ::-1][:, :kept]
        found, image = basis @ turned, images @ turned
        residuals = image - found * values
        if np.linalg.norm(residuals[:, :k], axis=0).max() <= tolerance * max(values[0], 1e-300) or basis.shape[1] == width:
            break
        steps = found - best @ np.linalg.lstsq(best, found, rcond=None)[0]
        unit = lambda v: v / np.maximum(np.linalg.norm(v, axis=0), 1e-300)
        space, best = np.hstack([found, unit(residuals), unit(steps)])[:, :width], found
    return np.column_stack([signed(found[:, i]) for i in range(k)]), values[:k]


def fit_value_components(sets: DataFrame, k: int, tolerance: float = 1e-12) -> DataFrame:
    """Loadings (position, value, loadings) of every value; position follows the values' code points.

    ``sets`` has one row for each row to fit on, with its distinct ``values``, never NULL.
    """
    spark = sets.sparkSession
    staging = new_run_dir(spark, "value_sets")
    counted = sets.groupBy(F.array_sort("values").alias("values")).agg(F.count("*").alias("n"))
    counted = materialize(counted.withColumn("id", F.monotonically_increasing_id()), f"{staging}/counted")
    rows = counted.agg(F.sum("n")).first()[0] or 0
    values = counted.select("id", "n", F.explode("values").alias("value"))
    vocabulary = values.groupBy("value").agg(F.sum("n").cast("double").alias("rows")).orderBy("value").toArrow()
    if rows < 2 or len(vocabulary) < k:
        raise ValueError(f"{k} components need at least two rows and {k} different values, got {rows} and {len(vocabulary)}")
    slots = pa.table({"value": vocabulary["value"], "slot": pa.array(range(len(vocabulary)), pa.int64())})
    numbered = values.join(spark.createDataFrame(slots), "value").groupBy("id", "n").agg(F.collect_list("slot").alias("slots"))
    numbered = materialize(numbered.select("n", "slots"), f"{staging}/slots")
    vectors, _ = leading_components(numbered, vocabulary["rows"].to_numpy(), rows, k, tolerance)
    loadings = pa.table({
        "position": slots["slot"].cast(pa.int32()), "value": slots["value"], "loadings": pa.array(vectors.tolist(), pa.list_(pa.float64())),
    })
    return spark.createDataFrame(loadings)


def value_scores(sets: DataFrame, key: str, loadings: DataFrame, names: list[str]) -> DataFrame:
    """The scores of each different ``key``, whose set of ``values`` may hold none that is known.

    Only keys with a known value are in the result; all others score 0.
    """
    values = sets.select(key, F.explode("values").alias("value")).join(loadings, "value")
    return values.groupBy(key).agg(*(F.sum(F.get("loadings", F.lit(i))).alias(name) for i, name in enumerate(names)))
