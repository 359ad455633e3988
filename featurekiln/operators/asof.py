"""As-of join: attach to each probe time the latest event at or before it.

Spark has no as-of join, and pairing every probe with every earlier event is
quadratic.  Instead both sides are cut into calendar buckets (months by
default).  Each bucket's opening value, the last event of any earlier
bucket, is carried forward over the small table of buckets; then, inside
each (key, bucket), events and probes are merged into one timeline and the
latest event is carried forward with a window.  A task thus holds at most
one bucket of one key, however long the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_latest(
    probes: DataFrame,
    events: DataFrame,
    keys: list[str],
    values: list[str],
    probe_ts: str = "ts",
    event_ts: str = "ts",
    bucket: str = "month",
) -> DataFrame:
    """Probe rows ``(keys, probe_ts)`` with the values and time of the latest event at or before them.

    Returns ``keys, probe_ts, event_time, values`` with NULLs where no event
    precedes the probe.  Probes should be distinct.
    """
    ev = events.select(*keys, F.col(event_ts).alias("__ts"), *values).withColumn(
        "__b", F.date_trunc(bucket, "__ts")
    )
    pr = probes.select(*keys, F.col(probe_ts).alias("__ts")).withColumn("__b", F.date_trunc(bucket, "__ts"))
    payload = F.struct(F.col("__ts").alias("event_time"), *[F.col(v) for v in values])

    last_in_bucket = ev.groupBy(*keys, "__b").agg(F.max_by(payload, "__ts").alias("__last"))
    probe_buckets = pr.select(*keys, "__b").distinct().withColumn("__last", F.lit(None).cast(last_in_bucket.schema["__last"].dataType))
    # One row per (key, bucket), so the opening value comes from strictly earlier buckets only.
    buckets = last_in_bucket.unionByName(probe_buckets).groupBy(*keys, "__b").agg(F.max("__last").alias("__last"))
    earlier = Window.partitionBy(*keys).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    opening = (
        buckets.withColumn("__open", F.last("__last", ignorenulls=True).over(earlier))
        .filter(F.col("__open").isNotNull())
        .select(*keys, "__b", "__open")
    )

    kinds = [
        ev.select(*keys, "__b", "__ts", F.lit(0).alias("__kind"), payload.alias("__v")),
        opening.select(*keys, "__b", F.col("__open.event_time").alias("__ts"), F.lit(0).alias("__kind"), F.col("__open").alias("__v")),
        pr.select(*keys, "__b", "__ts", F.lit(1).alias("__kind"), F.lit(None).cast(last_in_bucket.schema["__last"].dataType).alias("__v")),
    ]
    timeline = kinds[0].unionByName(kinds[1]).unionByName(kinds[2])
    upto = Window.partitionBy(*keys, "__b").orderBy("__ts", "__kind").rowsBetween(Window.unboundedPreceding, 0)
    carried = timeline.withColumn("__cur", F.last("__v", ignorenulls=True).over(upto)).filter(F.col("__kind") == 1)
    return carried.select(
        *keys,
        F.col("__ts").alias(probe_ts),
        F.col("__cur.event_time").alias("event_time"),
        *[F.col(f"__cur.{v}").alias(v) for v in values],
    )
