"""Hard negatives: for an anchor and a row of its label, the closest rows of other labels.

A negative is hard if it scores less than the positive, but not much less: between
30 % and 90 % of the positive's score.  Scores are inner products of the components in
whole steps of 1/256, so they are exact and ties are real.

The rows are dealt over blocks, the anchors over groups, and each block meets each
group in a task of its own.  Within a block an inverted multi-index finds the best rows
of an anchor:

* two codebooks, one for each half of the components, put every row into a cell;
* no row of a cell scores more than the sum of its two half bounds, the half score of the
  centre and what the cell's radius can add;
* a heap over the two sorted lists of half bounds visits the cells by falling bound;
* the search ends once no cell left can change a window of results.

So the results are exact, however well the codebooks fit.  The first search finds the
positives, the second one the negatives in the windows that the positives set.

Defined results: rows with a NULL label, a NULL vector, or a NULL or non-finite component
take no part.  A shorter vector counts as filled up with zeros.  Of rows that share a
vec_id, the one with the smallest label and vector counts.  An anchor without other rows
of its label, or without rows in a window, has no result there.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurekiln.sources.tables import materialize, new_run_dir

STEPS = 256
POSITIVES, NEGATIVES = 5, 10
#: A negative's score in hundredths of the positive's.
LOWEST, HIGHEST = 30, 90

#: Centres for each half of the components, and the rows that they are fitted on.
CENTRES, FITTED_ROWS = 16, 4096
#: The most rows of a block and anchors of a group.
BLOCK_ROWS, GROUP_ANCHORS = 100_000, 20_000
#: Cells visited before the search first asks whether it may end.
FIRST_CELLS = 16


class Found(NamedTuple):
    """Rows by falling score, ties by vec_id."""

    scores: np.ndarray
    ids: np.ndarray

    def first(self, count: int) -> Found:
        if len(self.ids) > count:
            near = self.scores >= np.partition(self.scores, len(self.scores) - count)[len(self.scores) - count]
            self = Found(self.scores[near], self.ids[near])
        order = np.lexsort((self.ids, -self.scores))[:count]
        return Found(self.scores[order], self.ids[order])


def fitted_codebook(halves: np.ndarray, centres: int = CENTRES, steps: int = 10) -> np.ndarray:
    """Centres that lie close to the given half vectors, by Lloyd's steps."""
    found = halves[:: max(1, len(halves) // centres)][:centres].astype(float)
    for _ in range(steps):
        nearest = _nearest(halves, found)
        for i in np.unique(nearest):
            found[i] = halves[nearest == i].mean(axis=0)
    return found


def _nearest(halves: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (np.square(centres).sum(axis=1) - 2 * halves @ centres.T).argmin(axis=1)


def cells_by_bound(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """All pairs of entries of two lists with their sum, the largest sums first."""
    a, b = np.argsort(-first), np.argsort(-second)
    heap = [(-(first[a[0]] + second[b[0]]), 0, 0)]
    while heap:
        bound, i, j = heapq.heappop(heap)
        yield -bound, int(a[i]), int(b[j])
        if j + 1 < len(b):
            heapq.heappush(heap, (-(first[a[i]] + second[b[j + 1]]), i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (-(first[a[i + 1]] + second[b[0]]), i + 1, 0))


class MultiIndex:
    """A block of rows in the cells of two codebooks."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, codebooks: list[np.ndarray], largest: float) -> None:
        """``largest`` is the greatest length of an anchor; it decides which numbers hold the scores exactly."""
        self.half = codebooks[0].shape[1]
        self.codebooks = codebooks
        halves = vectors[:, : self.half].astype(float), vectors[:, self.half :].astype(float)
        codes = [_nearest(half, centres) for half, centres in zip(halves, codebooks, strict=True)]
        self.radii = []
        for half, centres, code in zip(halves, codebooks, codes, strict=True):
            radius = np.full(len(centres), -np.inf)
            np.maximum.at(radius, code, np.linalg.norm(half - centres[code], axis=1))
            self.radii.append(radius)
        cell = codes[0] * len(codebooks[1]) + codes[1]
        order = np.argsort(cell, kind="stable")
        self.starts = np.searchsorted(cell[order], np.arange(len(codebooks[0]) * len(codebooks[1]) + 1))
        reach = largest * float(np.sqrt(np.square(vectors.astype(float)).sum(axis=1).max(initial=0)))
        self.number = np.float32 if reach < 2**24 else np.float64 if reach < 2**53 else object
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order].astype(self.number)

    def batches(self, anchor: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Places and scores of more and more rows, with a bound for all rows still to come."""
        halves = anchor[: self.half].astype(float), anchor[self.half :].astype(float)
        bounds = [
            centres @ half + np.linalg.norm(half) * radius * (1 + 1e-9) + 1e-3 if np.any(half) else np.where(radius < 0, -np.inf, 0.0)
            for half, centres, radius in zip(halves, self.codebooks, self.radii, strict=True)
        ]
        anchor = anchor.astype(self.number)
        places, scores, visited, due = [], [], 0, FIRST_CELLS
        for bound, i, j in cells_by_bound(*bounds):
            if bound == -np.inf:
                break
            if visited >= due and places:
                yield np.concatenate(places), np.concatenate(scores), bound
                places, scores, due = [], [], 2 * due
            visited += 1
            cell = i * len(self.codebooks[1]) + j
            start, end = self.starts[cell], self.starts[cell + 1]
            if start < end:
                places.append(np.arange(start, end))
                scores.append(self.vectors[start:end] @ anchor)
        if places:
            yield np.concatenate(places), np.concatenate(scores), -np.inf

    def _exact(self, scores: np.ndarray) -> np.ndarray:
        """Scores as 64-bit numbers; those beyond count as the nearest one."""
        return np.clip(scores, -(2**63), 2**63 - 1).astype(np.int64) if self.number is object else scores.astype(np.int64)

    def positives(self, anchor_id: int, label: int, anchor: np.ndarray, count: int) -> Found:
        """The best rows of the anchor's label."""
        best = Found(np.zeros(0, np.int64), np.zeros(0, np.int64))
        for places, scores, bound in self.batches(anchor):
            chosen = (self.labels[places] == label) & (self.ids[places] != anchor_id)
            best = _joined(best, self._exact(scores[chosen]), self.ids[places[chosen]]).first(count)
            if len(best.ids) == count and bound < best.scores[-1]:
                break
        return best

    def negatives(self, label: int, anchor: np.ndarray, positive_scores: list[int], count: int) -> list[Found]:
        """For each positive, the best rows of other labels in its window."""
        best = [Found(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in positive_scores]
        limits = [(-(-LOWEST * score // 100), HIGHEST * score // 100) for score in positive_scores]
        for places, scores, bound in self.batches(anchor):
            other = self.labels[places] != label
            scores, ids = self._exact(scores[other]), self.ids[places[other]]
            for k, (low, high) in enumerate(limits):
                within = (scores >= low) & (scores <= high)
                best[k] = _joined(best[k], scores[within], ids[within]).first(count)
            if all(bound < low or len(b.ids) == count and bound < b.scores[-1] for b, (low, _) in zip(best, limits, strict=True)):
                break
        return best


def _joined(found: Found, scores: np.ndarray, ids: np.ndarray) -> Found:
    return Found(np.concatenate([found.scores, scores]), np.concatenate([found.ids, ids]))


def _vectors(table: pa.Table, width: int) -> np.ndarray:
    return table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _searched(rows: DataFrame, anchors: DataFrame, codebooks: list[np.ndarray], search: Callable, schema: str) -> DataFrame:
    """What ``search`` finds for each anchor in each block; ``schema`` has its columns after anchor_id."""
    width = sum(codebook.shape[1] for codebook in codebooks)
    kinds = [pa.int64()] * (schema.count(",") + 2)
    names = ["anchor_id", *(column.split()[0] for column in schema.split(", "))]

    def searched(block: pa.Table, group: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if len(block) and len(group):
            wanted = _vectors(group, width)
            largest = float(np.sqrt(np.square(wanted.astype(float)).sum(axis=1).max()))
            index = MultiIndex(block["vec_id"].to_numpy(), block["label"].to_numpy(), _vectors(block, width), codebooks, largest)
            others = group.drop_columns(["vector"]).to_pylist()
            for anchor, vector in zip(others, wanted, strict=True):
                found += [(anchor["vec_id"], *row) for row in search(index, anchor, vector)]
        columns = list(zip(*found, strict=True)) or [[]] * len(names)
        return pa.table([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], names)

    return rows.groupBy("block", "group").cogroup(anchors.groupBy("block", "group")).applyInArrow(searched, f"anchor_id long, {schema}")


def _positives(index: MultiIndex, anchor: dict, vector: np.ndarray) -> Iterator[tuple]:
    found = index.positives(anchor["vec_id"], anchor["label"], vector, POSITIVES)
    return zip(found.ids.tolist(), found.scores.tolist(), strict=True)


def _negatives(index: MultiIndex, anchor: dict, vector: np.ndarray) -> Iterator[tuple]:
    positives = anchor["positives"]
    windows = index.negatives(anchor["label"], vector, [p["positive_score"] for p in positives], NEGATIVES)
    for positive, found in zip(positives, windows, strict=True):
        for row, score in zip(found.ids.tolist(), found.scores.tolist(), strict=True):
            yield positive["positive_id"], positive["positive_score"], row, score


def _taking_part(vectors: DataFrame) -> DataFrame:
    """vec_id, label and the vector in whole steps, one row for each vec_id."""
    double = F.col("embedding").cast("array<double>")
    finite = F.forall(double, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    vector = F.transform(double, lambda x: F.floor(x * STEPS))
    row = F.struct(F.col("label").cast("long").alias("label"), vector.alias("vector"))
    return usable.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(row).alias("row")).select("vec_id", "row.*")


def hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """The hard negatives of the rows for which ``is_anchor`` holds, a condition on vec_id and label.

    ``vectors`` has vec_id, embedding (an array of numbers) and label (a whole number).
    """
    spark = vectors.sparkSession
    path = f"{new_run_dir(spark, 'hard_negatives')}/rows"
    rows = materialize(_taking_part(vectors), path)
    size = rows.agg(F.count("*").alias("rows"), F.count_if(is_anchor).alias("anchors"), F.max(F.size("vector")).alias("width")).first()
    width = max(2, size["width"] or 0)
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector")))
    rows, anchors = (spark.read.parquet(path).withColumn("vector", filled) for _ in range(2))

    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FITTED_ROWS).select("vector").toArrow()
    fitted = _vectors(sample, width) if len(sample) else np.zeros((1, width))
    codebooks = [fitted_codebook(half) for half in (fitted[:, : width // 2], fitted[:, width // 2 :])]

    # Enough blocks to keep all cores busy; beyond that they hold as many rows as a task can take.
    in_block = min(BLOCK_ROWS, max(1000, size["rows"] // spark.sparkContext.defaultParallelism))
    blocks, groups = -(-size["rows"] // in_block) or 1, -(-size["anchors"] // GROUP_ANCHORS) or 1
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    share = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    dealt = rows.withColumn("block", share(blocks)).withColumn("group", every(groups))
    anchors = anchors.where(is_anchor).withColumn("group", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(groups)).cast("int"))

    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    positives = (
        _searched(dealt, anchors.withColumn("block", every(blocks)), codebooks, _positives, "positive_id long, positive_score long")
        .withColumn("place", F.row_number().over(best)).where(F.col("place") <= POSITIVES)
        .groupBy(F.col("anchor_id").alias("vec_id"))
        .agg(F.sort_array(F.collect_list(F.struct("place", "positive_id", "positive_score"))).alias("positives"))
    )
    wanted = anchors.join(positives, "vec_id").withColumn("block", every(blocks))
    found = _searched(
        dealt, wanted, codebooks, _negatives, "positive_id long, positive_score long, negative_id long, negative_score long"
    )
    closest = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(closest)).where(F.col("rank") <= NEGATIVES).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
