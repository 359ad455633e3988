"""Streaming jobs on small deliveries built by the tests: final tables, restarts, watermarks."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurekiln.schema import LISTING_DDL
from featurekiln.sources.tables import read_table
from tests.compare import normalized


def _deliver(spark, rows, landing: str, seq: int) -> None:
    """Write one delivery file into the landing folder, newer than the ones before."""
    tmp = f"{landing}_tmp/{seq}"
    rows.coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.startswith("part-")][0]
    os.makedirs(landing, exist_ok=True)
    target = f"{landing}/{seq:04d}.parquet"
    os.replace(f"{tmp}/{part}", target)
    os.utime(target, (1_600_000_000 + seq, 1_600_000_000 + seq))


def _batches(spark, tables_dir):
    df = read_table(spark, tables_dir, "listings")
    order = df.groupBy("batch_id").agg(F.max("received_at").alias("t")).orderBy("t", "batch_id").collect()
    return df, [r["batch_id"] for r in order]


def test_streamed_features_survive_restart_and_equal_batch_scoring(spark, odd, scratch):
    from featurekiln.plans.categories import default_cutoff
    from featurekiln.plans.features import fit_or_load_models, score_new_batches
    from featurekiln.sources import resources
    from featurekiln.streaming.features import stream_listing_features

    listings = read_table(spark, odd, "listings")
    fetches = read_table(spark, odd, "rate_fetches")
    lines = read_table(spark, odd, "resource_lines")
    cutoff = default_cutoff(listings)
    later = listings.filter(F.col("received_at") >= F.lit(cutoff))
    models = fit_or_load_models(
        spark,
        listings.filter(F.col("received_at") < F.lit(cutoff)).dropDuplicates(),
        f"{scratch}/models",
        resources.load_vocabulary(lines),
        resources.load_sparse_attributes(lines),
    )
    _, order = _batches(spark, odd)
    order = [b for b in order if later.filter(F.col("batch_id") == b).limit(1).count()]
    args = (spark, f"{scratch}/landing", fetches, models, f"{scratch}/out", f"{scratch}/ckpt")
    _deliver(spark, later.filter(F.col("batch_id") == order[0]), f"{scratch}/landing", 0)
    stream_listing_features(*args)
    for i, b in enumerate(order[1:], start=1):
        _deliver(spark, later.filter(F.col("batch_id") == b), f"{scratch}/landing", i)
    streamed = stream_listing_features(*args)

    batch = score_new_batches(spark, listings, fetches, lines, cutoff, f"{scratch}/batches", f"{scratch}/models")
    cols = [c for c in batch.columns if c != "id"]
    assert normalized(streamed.select(*cols).collect()) == normalized(batch.select(*cols).collect())
    assert streamed.select("id").distinct().count() == streamed.count()
    # One micro-batch for each run, though the second one had several deliveries to read.
    assert len(order) > 2 and len(_micro_batches(f"{scratch}/ckpt")) == 2
    # Micro-batches without lines, which follow to clear old state, are not encoded.
    assert len([f for f in os.listdir(f"{scratch}/out") if f.startswith("epoch=")]) == 2


def _micro_batches(checkpoint: str) -> list[str]:
    return [f for f in os.listdir(f"{checkpoint}/sources/0") if f.isdigit()]


def _deliver_small_lines(spark, landing: str) -> None:
    """Six deliveries of two equal lines each, made up for the test."""
    schema = T.StructType.fromDDL(LISTING_DDL)
    empty = {f.name: None for f in schema.fields}
    for i in range(6):
        day = dt.datetime(2025, 1 + i, 1)
        line = {**empty, "listing_key": i, "batch_id": i, "agency_id": 1, "received_at": day, "updated_at": day}
        _deliver(spark, spark.createDataFrame([line, line], schema), landing, i)
