"""Delivery-batch reports: manifest reconciliation, repeats, lateness, labels, latest versions.

All of them group by ``batch_id`` or ``listing_key``; Spark's partial
aggregation merges rows inside each task before the shuffle, so a batch or
an agency holding a large share of the rows does not overload one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekiln.operators.models import load_model
from featurekiln.schema import LABEL_COLUMN
from featurekiln.sources.tables import checked_broadcast, materialize, new_run_dir, read_table


def manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivery manifest, one row per batch (entries sent twice are copies)."""
    return read_table(spark, tables_dir, "listing_batches").dropDuplicates(["batch_id"])


def duplicate_rows_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: rows, distinct rows, repeats removed by deduplication, distinct listings."""
    df = read_table(spark, tables_dir, "listings")
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
    return per_row.groupBy("batch_id").agg(
        F.sum("__copies").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        (F.sum("__copies") - F.count(F.lit(1))).cast("bigint").alias("n_repeats"),
        F.countDistinct("listing_key").alias("n_listings"),
    )


def batch_manifest_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared versus received rows per batch, and batches present on one side only."""
    declared = manifest(spark, tables_dir).select("batch_id", "declared_rows", F.lit(True).alias("__m"))
    actual = read_table(spark, tables_dir, "listings").groupBy("batch_id").agg(F.count(F.lit(1)).alias("actual_rows"))
    both = declared.join(actual.withColumn("__r", F.lit(True)), "batch_id", "full_outer")
    in_manifest = F.coalesce(F.col("__m"), F.lit(False))
    has_rows = F.coalesce(F.col("__r"), F.lit(False))
    status = (
        F.when(in_manifest & has_rows & (F.col("declared_rows") == F.col("actual_rows")), "ok")
        .when(in_manifest & has_rows, "count_mismatch")
        .when(in_manifest, "missing_rows")
        .otherwise("unlisted")
    )
    return both.select(
        "batch_id",
        in_manifest.alias("in_manifest"),
        has_rows.alias("has_rows"),
        F.col("declared_rows").cast("bigint"),
        F.coalesce(F.col("actual_rows"), F.lit(0)).cast("bigint").alias("actual_rows"),
        status.alias("status"),
    )


def not_ok(check: DataFrame) -> DataFrame:
    """Rows of a manifest check whose delivery is not reconciled."""
    return check.filter(F.col("status") != "ok")


def held_back_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches the feature job must not encode until their delivery is reconciled, with the reason."""
    return not_ok(batch_manifest_check(spark, tables_dir))


def late_rows_by_batch(spark: SparkSession, tables_dir: str, delay_days: int = 30) -> DataFrame:
    """Per batch: lines without update time, lines updated long before arrival, lines updated after it."""
    df = read_table(spark, tables_dir, "listings")
    lag_micros = F.unix_micros("received_at") - F.unix_micros("updated_at")
    return df.groupBy("batch_id").agg(
        F.max("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("updated_at").isNull()).alias("n_no_update"),
        F.count_if(F.col("updated_at") < F.col("received_at") - F.make_dt_interval(F.lit(delay_days))).alias("n_late"),
        F.count_if(F.col("updated_at") > F.col("received_at")).alias("n_ahead"),
        F.max(F.floor(lag_micros / F.lit(1_000_000))).cast("bigint").alias("max_lag_seconds"),
    )


def label_balance_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: interested, not-interested, invalid and missing labels, with the manifest flag."""
    df = read_table(spark, tables_dir, "listings")
    label = F.col(LABEL_COLUMN)
    counts = df.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(label == "interested").alias("n_interested"),
        F.count_if(label == "not_interested").alias("n_not_interested"),
        F.count_if(label.isNotNull() & ~label.isin("interested", "not_interested")).alias("n_invalid"),
        F.count_if(label.isNull()).alias("n_missing"),
    )
    flags = manifest(spark, tables_dir).select("batch_id", "labelled")
    return counts.join(flags, "batch_id", "left").select(
        "batch_id", "labelled", "n_rows", "n_interested", "n_not_interested", "n_invalid", "n_missing"
    )


def _version_state(df: DataFrame) -> DataFrame:
    """Per listing: the current row's ordering key, row count and batch count of ``df``."""
    current = F.struct(
        F.col("updated_at").isNotNull().alias("has_update"),
        F.col("updated_at").alias("updated_at"),
        F.col("received_at").alias("received_at"),
        F.col("batch_id").alias("batch_id"),
    )
    return df.groupBy("listing_key").agg(
        F.max(current).alias("current"),
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("batch_id").alias("n_batches"),
    )


def _state_columns(state: DataFrame) -> DataFrame:
    return state.select(
        "listing_key",
        F.col("current.batch_id").alias("batch_id"),
        F.col("current.received_at").alias("received_at"),
        F.col("current.updated_at").alias("updated_at"),
        F.col("n_rows").cast("bigint"),
        F.col("n_batches").cast("bigint"),
    )


def listing_latest_version(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Current version of every listing: greatest update time (NULL lowest), then arrival, then batch.

    With a ``state_dir`` of an earlier run, only batches that arrived since are merged.
    """
    return merge_batches(read_table(spark, tables_dir, "listings"), state_dir or f"{new_run_dir(spark, 'listing_latest_version')}/state")


def merge_batches(listings: DataFrame, state_dir: str) -> DataFrame:
    """Merge all delivery batches that the current-state table lacks into it, and return it.

    Every merge writes a new version of the table and then names the batches in it.  So a
    batch counts once however often it is given, and a merge that stopped halfway is redone.
    """
    spark = listings.sparkSession
    merged = load_model(spark, f"{state_dir}/merged_batches")
    version, current, new = 0, None, listings
    if merged is not None:
        version = merged.agg(F.max("version")).first()[0]
        current = spark.read.parquet(f"{state_dir}/listings/{version}")
        new = listings.join(checked_broadcast(merged.select("batch_id")), "batch_id", "left_anti")
    batches = new.select("batch_id").distinct().checkpoint()
    if current is not None and batches.isEmpty():
        return current
    state = materialize(upsert_latest_versions(current, new), f"{state_dir}/listings/{version + 1}")
    batches.write.mode("overwrite").parquet(f"{state_dir}/merged_batches/version={version + 1}")
    return state


def upsert_latest_versions(current: DataFrame | None, batch_rows: DataFrame) -> DataFrame:
    """Merge one delivery batch into a current-state table keyed by ``listing_key``.

    An older version never replaces a newer one, and merging batches in any
    order gives the same table as computing it over all rows at once (each
    batch is merged once).
    """
    incoming = _version_state(batch_rows)
    if current is None:
        return _state_columns(incoming)
    previous = current.select(
        "listing_key",
        F.struct(
            F.col("updated_at").isNotNull().alias("has_update"),
            F.col("updated_at").alias("updated_at"),
            F.col("received_at").alias("received_at"),
            F.col("batch_id").alias("batch_id"),
        ).alias("current"),
        "n_rows",
        "n_batches",
    )
    merged = previous.unionByName(incoming).groupBy("listing_key").agg(
        F.max("current").alias("current"), F.sum("n_rows").alias("n_rows"), F.sum("n_batches").alias("n_batches")
    )
    return _state_columns(merged)


# Reference SQL (DuckDB, tables as views) for the jobs above.

DUPLICATE_ROWS_BY_BATCH_SQL = """
WITH d AS (SELECT DISTINCT * FROM listings)
SELECT a.batch_id, a.n_rows, b.n_distinct, a.n_rows - b.n_distinct AS n_repeats, a.n_listings
FROM (SELECT batch_id, count(*) AS n_rows, count(DISTINCT listing_key) AS n_listings FROM listings GROUP BY batch_id) a
JOIN (SELECT batch_id, count(*) AS n_distinct FROM d GROUP BY batch_id) b USING (batch_id)
"""

BATCH_MANIFEST_CHECK_SQL = """
WITH m AS (SELECT DISTINCT batch_id, declared_rows FROM listing_batches),
     a AS (SELECT batch_id, count(*) AS actual_rows FROM listings GROUP BY batch_id)
SELECT coalesce(m.batch_id, a.batch_id) AS batch_id,
       m.batch_id IS NOT NULL AS in_manifest,
       a.batch_id IS NOT NULL AS has_rows,
       m.declared_rows,
       coalesce(a.actual_rows, 0) AS actual_rows,
       CASE WHEN m.batch_id IS NOT NULL AND a.batch_id IS NOT NULL AND m.declared_rows = a.actual_rows THEN 'ok'
            WHEN m.batch_id IS NOT NULL AND a.batch_id IS NOT NULL THEN 'count_mismatch'
            WHEN m.batch_id IS NOT NULL THEN 'missing_rows'
            ELSE 'unlisted' END AS status
FROM m FULL OUTER JOIN a ON m.batch_id = a.batch_id
"""

LATEST_LISTING_VERSIONS_SQL = """
WITH ranked AS (
  SELECT listing_key, batch_id, received_at, updated_at,
         row_number() OVER (PARTITION BY listing_key
                            ORDER BY updated_at DESC NULLS LAST, received_at DESC, batch_id DESC) AS rn,
         count(*) OVER (PARTITION BY listing_key) AS n_rows
  FROM listings),
nb AS (SELECT listing_key, count(DISTINCT batch_id) AS n_batches FROM listings GROUP BY listing_key)
SELECT r.listing_key, r.batch_id, r.received_at, r.updated_at, r.n_rows, nb.n_batches
FROM ranked r JOIN nb USING (listing_key) WHERE rn = 1
"""

LATE_ROWS_BY_BATCH_SQL = """
SELECT batch_id, max(received_at) AS received_at, count(*) AS n_rows,
       count(*) FILTER (WHERE updated_at IS NULL) AS n_no_update,
       count(*) FILTER (WHERE updated_at < received_at - INTERVAL 30 DAY) AS n_late,
       count(*) FILTER (WHERE updated_at > received_at) AS n_ahead,
       CAST(max(floor((epoch_us(received_at) - epoch_us(updated_at)) / 1000000.0)) AS BIGINT) AS max_lag_seconds
FROM listings GROUP BY batch_id
"""

LABEL_BALANCE_BY_BATCH_SQL = """
WITH m AS (SELECT DISTINCT batch_id, labelled FROM listing_batches)
SELECT l.batch_id, m.labelled, count(*) AS n_rows,
       count(*) FILTER (WHERE response_value = 'interested') AS n_interested,
       count(*) FILTER (WHERE response_value = 'not_interested') AS n_not_interested,
       count(*) FILTER (WHERE response_value IS NOT NULL AND response_value NOT IN ('interested', 'not_interested')) AS n_invalid,
       count(*) FILTER (WHERE response_value IS NULL) AS n_missing
FROM listings l LEFT JOIN m USING (batch_id)
GROUP BY l.batch_id, m.labelled
"""

HELD_BACK_BATCHES_SQL = "SELECT * FROM (" + BATCH_MANIFEST_CHECK_SQL + ") WHERE status <> 'ok'"
