"""Frequency-rank encoding of category columns.

A category is replaced by its 0-based rank among the column's labels: most
frequent first, ties by label in code-point order.  NULL and labels unseen
at fitting time share one extra index, the number of labels.  The fitted
ranks are a ``(column_name, label, n_rows, index)`` table; applying them is
a broadcast hash join when the label table is small enough, and an ordinary
shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Above this many labels per column the rank table is joined without broadcasting.
BROADCAST_MAX_LABELS = 200_000


def fit_levels(df: DataFrame, columns: list[str]) -> DataFrame:
    """Ranks of every label of every column, plus one NULL row per column.

    All columns are counted in one aggregate over exploded ``(column, label)``
    pairs; map-side partial aggregation keeps a dominant label from
    overloading one task.  The label table is checkpointed, so the pass over
    the rows runs once, then ranked (see ``_ranked``).  Each column's NULL
    row carries the NULL count and the label count.
    """
    from featurekiln.sources.tables import work_root

    work_root(df.sparkSession)
    return levels_from_counts(label_rows(df, columns).checkpoint(eager=True), columns)


def label_rows(df: DataFrame, columns: list[str], *by: str) -> DataFrame:
    """How many rows hold each label of each column, for each combination of ``by``."""
    pairs = df.select(
        *by,
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("label")) for c in columns])
        ).alias("p")
    ).select(*by, "p.*")
    return pairs.groupBy(*by, "column_name", "label").agg(F.count(F.lit(1)).alias("n_rows"))


def levels_from_counts(counts: DataFrame, columns: list[str]) -> DataFrame:
    """The table of ``fit_levels``, from checkpointed counts (column_name, label, n_rows)."""
    ranked = _ranked(counts)
    # Columns without any NULL still get their NULL row (count 0); an empty input gets one per column.
    spark = counts.sparkSession
    zero = spark.createDataFrame([(c, None, 0, None) for c in columns], "column_name string, label string, n_rows bigint, index double")
    missing_null = zero.join(ranked.filter(F.col("label").isNull()).select("column_name"), "column_name", "left_anti")
    label_total = ranked.groupBy("column_name").agg(F.count("label").cast("double").alias("n_labels"))
    filled = missing_null.join(label_total, "column_name", "left").select(
        "column_name", "label", "n_rows", F.coalesce(F.col("n_labels"), F.lit(0.0)).alias("index")
    )
    return ranked.select("column_name", "label", F.col("n_rows").cast("bigint"), "index").unionByName(filled)


def _ranked(counts: DataFrame) -> DataFrame:
    """Label counts with their 0-based rank as ``index``; NULL rows carry the column's label count."""
    labelled = counts.filter(F.col("label").isNotNull())
    nulls = counts.filter(F.col("label").isNull())
    n_labels = labelled.groupBy("column_name").agg(F.count(F.lit(1)).cast("double").alias("index"))
    null_rows = nulls.join(n_labels, "column_name", "left").select(
        "column_name", "label", "n_rows", F.coalesce(F.col("index"), F.lit(0.0)).alias("index")
    )
    return _rank_across_partitions(labelled).select("column_name", "label", "n_rows", "index").unionByName(null_rows)


def _rank_across_partitions(labelled: DataFrame) -> DataFrame:
    """Ranks numbered without gathering a column's labels into one task.

    The labels are range-partitioned in rank order and checkpointed; each
    partition numbers its own labels per column, and the number of labels
    of the same column in earlier partitions (a table of partitions x
    columns) is added as an offset.
    """
    spark = labelled.sparkSession
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    placed = (
        labelled.repartitionByRange(parts, "column_name", F.desc("n_rows"), F.asc("label"))
        .withColumn("part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local = Window.partitionBy("part", "column_name").orderBy(F.desc("n_rows"), F.asc("label"))
    sizes = placed.groupBy("part", "column_name").agg(F.count(F.lit(1)).alias("size"))
    earlier = Window.partitionBy("column_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("offset", F.coalesce(F.sum("size").over(earlier), F.lit(0))).select("part", "column_name", "offset")
    numbered = placed.withColumn("local", F.row_number().over(local) - 1).join(F.broadcast(offsets), ["part", "column_name"])
    return numbered.withColumn("index", (F.col("offset") + F.col("local")).cast("double")).drop("part", "local", "offset")


def label_counts(levels: DataFrame) -> dict[str, int]:
    """Number of labels per column of a fitted rank table (its NULL rows carry it)."""
    rows = levels.filter(F.col("label").isNull()).select("column_name", "index").collect()
    return {r["column_name"]: int(r["index"]) for r in rows}


def apply_levels(
    df: DataFrame, levels: DataFrame, columns: list[str], suffix: str = "", keep_raw: str | None = None
) -> DataFrame:
    """Replace each category by its rank (or add ``<col><suffix>`` when suffix is given).

    With ``keep_raw`` set, the raw text is kept as ``<col><keep_raw>``.
    """
    counts = label_counts(levels)
    out = df
    for c in columns:
        n = counts.get(c)
        if n is None:
            raise ValueError(f"no fitted ranks for column {c}")
        table = levels.filter((F.col("column_name") == c) & F.col("label").isNotNull()).select(
            F.col("label").alias(f"__label_{c}"), F.col("index").alias(f"__index_{c}")
        )
        if n <= BROADCAST_MAX_LABELS:
            table = F.broadcast(table)
        out = out.join(table, F.col(c) == F.col(f"__label_{c}"), "left")
        encoded = F.coalesce(F.col(f"__index_{c}"), F.lit(float(n)))
        target = f"{c}{suffix}" if suffix else c
        if keep_raw:
            out = out.withColumn(f"{c}{keep_raw}", F.col(c))
        out = out.withColumn(target, encoded).drop(f"__label_{c}", f"__index_{c}")
    return out
