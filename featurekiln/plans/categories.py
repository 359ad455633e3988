"""Category-rank jobs: fit, reuse on later batches, export, and drift of unseen labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekiln.operators.categories import BROADCAST_MAX_LABELS, apply_levels, fit_levels
from featurekiln.operators.cleaning import drop_repeats
from featurekiln.operators.models import check_params, load_model, params_json, record_fit, save_model, with_params
from featurekiln.schema import CATEGORY_COLUMNS
from featurekiln.sources.tables import new_run_dir, read_table


def default_cutoff(listings: DataFrame):
    """Arrival time splitting the delivery batches in two halves.

    The smallest batch arrival time at or below which at least half of the
    distinct arrival times lie; rows before it are the fitting history.
    """
    times = listings.select(F.unix_micros("received_at").alias("t")).distinct()
    middle = F.expr("percentile_disc(0.5) within group (order by t)").cast("long")
    return times.agg(F.timestamp_micros(middle).alias("t")).collect()[0]["t"]


def fitted_levels(spark: SparkSession, rows: DataFrame, model_dir: str, columns=CATEGORY_COLUMNS) -> DataFrame:
    """Load the saved ranks from ``model_dir``, or fit them on ``rows`` and save them."""
    params = params_json(columns=list(columns))
    saved = load_model(spark, model_dir)
    if saved is not None:
        check_params(saved, params, "category rank")
        return saved
    record_fit(model_dir, [f"encode_list_{c}" for c in columns], rows)
    return save_model(with_params(fit_levels(rows, list(columns)), params), model_dir)


def category_index(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Country and mandate type replaced by their frequency rank, fitted on the same rows."""
    df = read_table(spark, tables_dir, "listings").select("listing_key", "batch_id", *CATEGORY_COLUMNS)
    levels = fitted_levels(spark, df, model_dir or new_run_dir(spark, "category_index"))
    out = apply_levels(df, levels, list(CATEGORY_COLUMNS), keep_raw="_raw")
    return out.select(
        "listing_key", "batch_id", *[f"{c}_raw" for c in CATEGORY_COLUMNS], *CATEGORY_COLUMNS
    )


def category_index_reuse(spark: SparkSession, tables_dir: str, cutoff=None, model_dir: str | None = None) -> DataFrame:
    """Later batches encoded with ranks fitted (once) on the rows received before ``cutoff``."""
    df = read_table(spark, tables_dir, "listings").select("listing_key", "batch_id", "received_at", *CATEGORY_COLUMNS)
    cutoff = default_cutoff(df) if cutoff is None else cutoff
    cut = F.lit(cutoff).cast("timestamp")
    levels = fitted_levels(spark, df.filter(F.col("received_at") < cut), model_dir or new_run_dir(spark, "category_index_reuse"))
    later = df.filter(F.col("received_at") >= cut)
    out = apply_levels(later, levels, list(CATEGORY_COLUMNS), suffix="_index")
    return out.select(
        "listing_key", "batch_id", *CATEGORY_COLUMNS, *[f"{c}_index" for c in CATEGORY_COLUMNS]
    )


def category_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fitted ranks as a table: per column and label, its distinct-row count and index."""
    rows = drop_repeats(read_table(spark, tables_dir, "listings"))
    return fit_levels(rows, list(CATEGORY_COLUMNS))


def unseen_category_rate(spark: SparkSession, tables_dir: str, cutoff=None) -> DataFrame:
    """Per later batch and category column: share of NULL or never-fitted labels."""
    df = read_table(spark, tables_dir, "listings").select("batch_id", "received_at", *CATEGORY_COLUMNS)
    cutoff = default_cutoff(df) if cutoff is None else cutoff
    cut = F.lit(cutoff).cast("timestamp")

    def pairs(frame: DataFrame) -> DataFrame:
        return frame.select(
            "batch_id",
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("label")) for c in CATEGORY_COLUMNS])).alias("p"),
        ).select("batch_id", "p.column_name", "p.label")

    fit_labels = (
        pairs(df.filter(F.col("received_at") < cut)).filter(F.col("label").isNotNull())
        .select("column_name", "label").distinct().withColumn("__seen", F.lit(True))
    )
    n_fit = fit_labels.count()
    if n_fit <= BROADCAST_MAX_LABELS:
        fit_labels = F.broadcast(fit_labels)
    later = pairs(df.filter(F.col("received_at") >= cut)).join(fit_labels, ["column_name", "label"], "left")
    counts = later.groupBy("batch_id", "column_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("label").isNull()).alias("n_null"),
        F.count_if(F.col("label").isNotNull() & F.col("__seen").isNull()).alias("n_unseen"),
    )
    return counts.withColumn(
        "unseen_pct", F.lit(100.0) * (F.col("n_null") + F.col("n_unseen")) / F.col("n_rows")
    )


# Reference SQL (DuckDB, tables as views) for the jobs above.

_CATEGORY_PAIRS = (
    "SELECT 'id_ISO_3166_1' AS column_name, id_ISO_3166_1 AS label{extra} FROM {src} "
    "UNION ALL SELECT 'mandate_origin', mandate_origin{extra} FROM {src}"
)


def _levels_sql(src: str) -> str:
    return f"""
p AS ({_CATEGORY_PAIRS.format(src=src, extra='')}),
c AS (SELECT column_name, label, count(*) AS n_rows FROM p GROUP BY column_name, label),
r AS (SELECT column_name, label, n_rows,
             CAST(row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, label) - 1 AS DOUBLE) AS idx
      FROM c WHERE label IS NOT NULL),
n AS (SELECT column_name, count(*) AS n_labels FROM r GROUP BY column_name)"""


CATEGORY_LEVELS_SQL = "WITH d AS (SELECT DISTINCT * FROM listings)," + _levels_sql("d") + """
SELECT column_name, label, n_rows, idx AS index FROM r
UNION ALL
SELECT k.column_name, NULL, coalesce(c.n_rows, 0), CAST(coalesce(n.n_labels, 0) AS DOUBLE)
FROM (VALUES ('id_ISO_3166_1'), ('mandate_origin')) k(column_name)
LEFT JOIN n USING (column_name) LEFT JOIN c ON c.column_name = k.column_name AND c.label IS NULL
"""

CATEGORY_INDEX_SQL = "WITH" + _levels_sql("listings") + """
SELECT l.listing_key, l.batch_id, l.id_ISO_3166_1 AS id_ISO_3166_1_raw, l.mandate_origin AS mandate_origin_raw,
       coalesce(a.idx, (SELECT n_labels FROM n WHERE column_name = 'id_ISO_3166_1')) AS id_ISO_3166_1,
       coalesce(b.idx, (SELECT n_labels FROM n WHERE column_name = 'mandate_origin')) AS mandate_origin
FROM listings l
LEFT JOIN r a ON a.column_name = 'id_ISO_3166_1' AND a.label = l.id_ISO_3166_1
LEFT JOIN r b ON b.column_name = 'mandate_origin' AND b.label = l.mandate_origin
"""

# Default cutoff: smallest batch arrival time with at least half of the arrival times at or below it.
CUTOFF_SQL = """cutoff AS (SELECT min(t) AS t FROM (
    SELECT t, cume_dist() OVER (ORDER BY t) AS cd FROM (SELECT DISTINCT received_at AS t FROM listings))
  WHERE cd >= 0.5)"""

CATEGORY_INDEX_REUSE_SQL = "WITH " + CUTOFF_SQL + ", fit AS (SELECT l.* FROM listings l, cutoff WHERE l.received_at < cutoff.t)," + _levels_sql("fit") + """
SELECT l.listing_key, l.batch_id, l.id_ISO_3166_1, l.mandate_origin,
       coalesce(a.idx, (SELECT CAST(coalesce(max(n_labels), 0) AS DOUBLE) FROM n WHERE column_name = 'id_ISO_3166_1')) AS id_ISO_3166_1_index,
       coalesce(b.idx, (SELECT CAST(coalesce(max(n_labels), 0) AS DOUBLE) FROM n WHERE column_name = 'mandate_origin')) AS mandate_origin_index
FROM listings l CROSS JOIN cutoff
LEFT JOIN r a ON a.column_name = 'id_ISO_3166_1' AND a.label = l.id_ISO_3166_1
LEFT JOIN r b ON b.column_name = 'mandate_origin' AND b.label = l.mandate_origin
WHERE l.received_at >= cutoff.t
"""

UNSEEN_CATEGORY_RATE_SQL = "WITH " + CUTOFF_SQL + """,
fit AS (SELECT l.* FROM listings l, cutoff WHERE l.received_at < cutoff.t),
later AS (SELECT l.* FROM listings l, cutoff WHERE l.received_at >= cutoff.t),
seen AS (SELECT DISTINCT column_name, label FROM (""" + _CATEGORY_PAIRS.format(src="fit", extra="") + """) WHERE label IS NOT NULL),
p AS (""" + _CATEGORY_PAIRS.format(src="later", extra=", batch_id") + """)
SELECT p.batch_id, p.column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE p.label IS NULL) AS n_null,
       count(*) FILTER (WHERE p.label IS NOT NULL AND s.label IS NULL) AS n_unseen,
       100.0 * (count(*) FILTER (WHERE p.label IS NULL) + count(*) FILTER (WHERE p.label IS NOT NULL AND s.label IS NULL)) / count(*) AS unseen_pct
FROM p LEFT JOIN seen s ON s.column_name = p.column_name AND s.label = p.label
GROUP BY p.batch_id, p.column_name
"""
