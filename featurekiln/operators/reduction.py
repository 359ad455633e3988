"""Principal-component reduction of code lists and sparse attributes.

Code lists: each list is a 0/1 vector (multi-hot) and is reduced to its
score on the first principal component.  The covariance of 0/1 vectors only
needs co-occurrence counts ``G[i][j]`` (rows holding both codes i and j) and
the row count N: ``cov = (G - g g^T / N) / (N - 1)`` with ``g = diag(G)``.
The counts are exact integers.  They are built in two passes: a grouped
count of the raw list texts over the rows (string hashing only, with
map-side partial aggregation absorbing frequent texts), then, over the
distinct texts, one parse per text and a merge into distinct code sets,
whose counts are spread over ``G`` (see ``list_cooccurrence``).

Sparse attributes: a handful of numeric columns, NULL filled with -1,
reduced to k components.  Means and covariances come from one aggregate that
stays accurate when values are large, and those of several groups of rows can
be merged.

In both cases only the small ``n x n`` matrix reaches the driver, where
NumPy's symmetric eigensolver gives the loadings.  Scores are not centred
(``x . w``), so an empty list scores 0, and every eigenvector is signed
so that its first element within 1e-9 of the largest magnitude is
positive, which makes the encoding reproducible.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekiln.functions.fill import fill_by_type
from featurekiln.functions.parsing import range_slots, vocabulary_codes

# The driver holds width^2 covariance values per list.
MAX_LIST_WIDTH = 8_192
SIGN_TOLERANCE = 1e-9


@dataclass(frozen=True)
class ListSpec:
    """One list encoder: source column, output name, and a width or a vocabulary."""

    column: str
    output: str
    width: int | None = None
    vocabulary: tuple[int, ...] | None = None

    def __post_init__(self):
        if (self.width is None) == (self.vocabulary is None):
            raise ValueError("give either a width or a vocabulary, not both and not neither")
        if self.vocabulary is not None and len(self.vocabulary) == 0:
            raise ValueError("the vocabulary is empty")
        if self.size > MAX_LIST_WIDTH:
            raise ValueError(f"list {self.column} is wider than {MAX_LIST_WIDTH} slots")

    @property
    def size(self) -> int:
        return self.width if self.width is not None else len(self.vocabulary)

    def items(self) -> list[int]:
        """Distinct codes the encoder counts, in slot order (a repeated vocabulary code counts at its first slot)."""
        if self.width is not None:
            return list(range(self.width))
        return list(dict.fromkeys(int(v) for v in self.vocabulary))

    def item_slots(self) -> list[int]:
        """Slot of each item: its first position in the vocabulary, or the code itself."""
        if self.width is not None:
            return self.items()
        first: dict[int, int] = {}
        for pos, code in enumerate(self.vocabulary):
            first.setdefault(int(code), pos)
        return [first[v] for v in self.items()]

    def present(self, text: Column) -> Column:
        """Distinct counted codes of a list text (never NULL)."""
        if self.width is not None:
            return range_slots(text, self.width)
        return vocabulary_codes(text, list(self.vocabulary))

    def slot_codes(self) -> list[int]:
        return list(range(self.width)) if self.width is not None else list(self.vocabulary)

    def params(self) -> str:
        from featurekiln.operators.models import params_json

        return params_json(column=self.column, width=self.width, vocabulary=list(self.vocabulary or []))


def signed(w: np.ndarray) -> np.ndarray:
    """Flip ``w`` so its first element within 1e-9 of the largest magnitude is positive."""
    mags = np.abs(w)
    first = int(np.argmax(mags >= mags.max() - SIGN_TOLERANCE))
    return -w if w[first] < 0 else w


def top_components(cov: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, float]:
    """The k leading unit eigenvectors (as columns), their eigenvalues and the trace."""
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1][:k]
    comps = np.column_stack([signed(vectors[:, i]) for i in order])
    return comps, values[order], float(np.trace(cov))


def list_cooccurrence(df: DataFrame, specs: list[ListSpec]) -> tuple[int, dict[str, np.ndarray]]:
    """Row count and exact co-occurrence counts of every list's items (see ``list_cooccurrence_by``)."""
    found = list_cooccurrence_by(df.withColumn("__group", F.lit(0)), specs, "__group")
    return found.get(0, (0, {spec.output: np.zeros((len(spec.items()),) * 2) for spec in specs}))


def list_cooccurrence_by(df: DataFrame, specs: list[ListSpec], by: str) -> dict[object, tuple[int, dict[str, np.ndarray]]]:
    """For each value of ``by``, the row count and exact co-occurrence counts of every list's items.

    The counts of several groups add up to those of all their rows.

    Pass 1 (over the rows): one grouped count of the raw list texts, all
    lists at once.  No text is parsed here; partial aggregation before the
    shuffle collapses the many rows sharing a text (an empty list, a common
    bundle) inside each task, so a dominant text costs nothing extra.
    Pass 2 (over the distinct texts, a small table): each text is parsed
    once into its set of codes and texts with the same set are merged.
    Every set adds its count to each pair of its codes, and only the summed
    pairs, at most width x width per list, reach the driver.  The text counts
    are checkpointed (in spark.checkpoint.dir), so the rows are read once.
    Matrices are indexed by item (see ``ListSpec.items``).
    """
    from featurekiln.sources.tables import work_root

    work_root(df.sparkSession)
    lists = F.array(*(F.struct(F.lit(k).alias("k"), F.col(spec.column).alias("text")) for k, spec in enumerate(specs)))
    texts = df.select(F.col(by).alias("by"), F.explode(lists).alias("l")).groupBy("by", "l.k", "l.text").agg(F.count(F.lit(1)).alias("n"))
    texts = texts.checkpoint(eager=True)

    per_list = [
        texts.filter(F.col("k") == k).select("by", "k", F.array_sort(spec.present(F.col("text"))).alias("codes"), "n")
        for k, spec in enumerate(specs)
    ]
    sets = reduce(DataFrame.unionByName, per_list).groupBy("by", "k", "codes").agg(F.sum("n").alias("n"))
    firsts = sets.select("by", "k", "n", "codes", F.explode("codes").alias("a"))
    pairs = firsts.select("by", "k", "n", "a", F.explode("codes").alias("b"))

    rows = texts.filter(F.col("k") == 0).groupBy("by").agg(F.sum("n").alias("n")).collect()
    found = {r["by"]: (int(r["n"]), {spec.output: np.zeros((len(spec.items()),) * 2) for spec in specs}) for r in rows}
    index = [{v: i for i, v in enumerate(spec.items())} for spec in specs]
    for r in pairs.groupBy("by", "k", "a", "b").agg(F.sum("n").alias("n")).collect():
        found[r["by"]][1][specs[r["k"]].output][index[r["k"]][r["a"]], index[r["k"]][r["b"]]] = float(r["n"])
    return found


def _expand_to_slots(item_counts: np.ndarray, spec: ListSpec) -> np.ndarray:
    """Item co-occurrence placed on the slot grid; slots of repeated vocabulary codes stay zero."""
    slots = spec.item_slots()
    full = np.zeros((spec.size, spec.size))
    full[np.ix_(slots, slots)] = item_counts
    return full


def covariance_from_counts(g: np.ndarray, n: int) -> np.ndarray:
    if n < 2:
        raise ValueError("principal components need at least two rows")
    diag = np.diag(g)
    return (g - np.outer(diag, diag) / n) / (n - 1)


def fit_list_loadings(df: DataFrame, specs: list[ListSpec]) -> DataFrame:
    """Fitted first-component loadings of every list: ``(column_name, slot, code, loading, explained, params)``."""
    return loadings_from_counts(df.sparkSession, specs, *list_cooccurrence(df, specs))


def loadings_from_counts(spark: SparkSession, specs: list[ListSpec], n: int, mats: dict[str, np.ndarray]) -> DataFrame:
    """The table of ``fit_list_loadings``, from a row count and co-occurrence counts."""
    out = []
    for spec in specs:
        counts = _expand_to_slots(mats[spec.output], spec)
        cov = covariance_from_counts(counts, n)
        comps, values, trace = top_components(cov, 1)
        explained = float(values[0] / trace) if trace != 0 else float("nan")
        for slot, code in enumerate(spec.slot_codes()):
            out.append((spec.output, slot, int(code), float(comps[slot, 0]), explained, spec.params()))
    return spark.createDataFrame(
        out, "column_name string, slot int, code int, loading double, explained double, params string"
    )


def list_score(spec: ListSpec, loadings: list[float], text: Column) -> Column:
    """Score of one list on its first component: the sum of the loadings of its distinct counted codes."""
    items = spec.items()
    weights = [float(loadings[slot]) for slot in spec.item_slots()]
    if spec.width is not None:
        w = F.array(*[F.lit(v) for v in weights])
        return F.aggregate(spec.present(text), F.lit(0.0), lambda acc, code: acc + F.element_at(w, code + 1))
    table = F.map_from_arrays(F.array(*[F.lit(v) for v in items]), F.array(*[F.lit(v) for v in weights]))
    return F.aggregate(spec.present(text), F.lit(0.0), lambda acc, code: acc + F.element_at(table, code))


def loadings_by_column(loadings: DataFrame) -> dict[str, list[float]]:
    rows = loadings.select("column_name", "slot", "loading").collect()
    by_col: dict[str, dict[int, float]] = {}
    for r in rows:
        by_col.setdefault(r["column_name"], {})[r["slot"]] = r["loading"]
    return {c: [v[i] for i in range(len(v))] for c, v in by_col.items()}


def apply_list_loadings(df: DataFrame, specs: list[ListSpec], loadings: dict[str, list[float]]) -> DataFrame:
    """Replace every list text by its score (written under the spec's output name)."""
    cols = {spec.output: list_score(spec, loadings[spec.output], F.col(spec.column)) for spec in specs}
    out = df.withColumns(cols)
    drop = [spec.column for spec in specs if spec.column != spec.output]
    return out.drop(*drop)


def _filled_attributes(df: DataFrame, names: list[str]) -> dict[str, Column]:
    types = {f.name: f.dataType for f in df.schema.fields}
    missing = [n for n in names if n not in types]
    if missing:
        raise ValueError(f"sparse attributes not in the input: {missing}")
    return {n: fill_by_type(n, types[n]).cast("double") for n in names}


def attribute_vector(df: DataFrame, names: list[str]) -> list[Column]:
    """The attributes as doubles with gaps filled by type (NULL -> -1)."""
    return [c.alias(n) for n, c in _filled_attributes(df, names).items()]


class Moments(NamedTuple):
    """Row count, means and summed centred products of some columns."""

    rows: int
    means: np.ndarray
    products: np.ndarray

    def merged(self, other: Moments) -> Moments:
        """The moments of both groups of rows together."""
        rows = self.rows + other.rows
        if not rows:
            return self
        apart = other.means - self.means
        between = np.outer(apart, apart) * (self.rows * other.rows / rows)
        return Moments(rows, self.means + apart * (other.rows / rows), self.products + other.products + between)


def attribute_moments(df: DataFrame, names: list[str], by: str) -> dict[object, Moments]:
    """The moments of the filled attributes for each value of ``by``, in one pass."""
    x = df.select(F.col(by).alias("__by"), *attribute_vector(df, names))
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    sums = x.groupBy("__by").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(name).alias(f"m{i}") for i, name in enumerate(names)],
        *[F.covar_pop(names[i], names[j]).alias(f"c{i}_{j}") for i, j in pairs],
    )
    found = {}
    for r in sums.collect():
        products = np.zeros((len(names), len(names)))
        for i, j in pairs:
            products[i, j] = products[j, i] = r[f"c{i}_{j}"] * r["n"]
        found[r["__by"]] = Moments(r["n"], np.array([r[f"m{i}"] for i in range(len(names))]), products)
    return found


def fit_attribute_components(df: DataFrame, names: list[str], k: int) -> DataFrame:
    """k leading components of the filled attributes: ``(component, column_name, loading, explained, params)``."""
    moments = attribute_moments(df.withColumn("__group", F.lit(0)), names, "__group")
    return components_from_moments(df.sparkSession, names, k, moments.get(0))


def components_from_moments(spark: SparkSession, names: list[str], k: int, moments: Moments | None) -> DataFrame:
    """The table of ``fit_attribute_components``, from the attributes' moments."""
    if len(names) < k:
        raise ValueError(f"{k} components need at least {k} attributes, got {len(names)}")
    if moments is None or moments.rows < 2:
        raise ValueError("principal components need at least two rows")
    cov = moments.products / (moments.rows - 1)
    comps, values, trace = top_components(cov, k)
    from featurekiln.operators.models import params_json

    params = params_json(columns=list(names), k=k)
    rows = [
        (c + 1, name, float(comps[i, c]), float(values[c] / trace) if trace != 0 else float("nan"), params)
        for c in range(k)
        for i, name in enumerate(names)
    ]
    return spark.createDataFrame(
        rows, "component int, column_name string, loading double, explained double, params string"
    )


def apply_attribute_components(df: DataFrame, components: DataFrame, prefix: str = "pca_") -> DataFrame:
    """Add ``pca_1 .. pca_k`` = filled attributes dot loadings and drop the attributes."""
    rows = components.select("component", "column_name", "loading", "params").collect()
    names = json.loads(rows[0]["params"])["columns"]
    k = max(r["component"] for r in rows)
    weights = {(r["component"], r["column_name"]): r["loading"] for r in rows}
    filled = _filled_attributes(df, names)
    scores = {}
    for comp in range(1, k + 1):
        expr = None
        for n in names:
            term = filled[n] * F.lit(float(weights[(comp, n)]))
            expr = term if expr is None else expr + term
        scores[f"{prefix}{comp}"] = expr
    return df.withColumns(scores).drop(*names)
