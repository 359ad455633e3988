"""Exchange-rate snapshots from stored rate-service replies.

Each call to the rate service is stored as one ``rate_fetches`` row with the
raw reply.  A reply is usable when the call returned HTTP 200 and the body
is a JSON object with ``success: true``, an integer epoch ``timestamp``, a
text ``source`` (the base currency) and a ``quotes`` object whose keys are
the base code followed by a currency code (``USDEUR``: units of EUR per
1 USD).  Unusable replies are kept aside with a reason instead of being
silently dropped, so no run converts money with a failed reply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPLY_SCHEMA = "success boolean, timestamp bigint, source string, quotes map<string,string>"
STALE_AFTER_SECONDS = 86_400


def _parsed(fetches: DataFrame) -> DataFrame:
    return fetches.select(
        "fetch_id",
        "fetched_at",
        "http_status",
        "payload",
        F.from_json("payload", "map<string,string>").alias("_object"),
        F.from_json("payload", REPLY_SCHEMA).alias("_reply"),
        F.schema_of_variant(F.try_variant_get(F.try_parse_json("payload"), "$.source", "variant")).alias("_source_type"),
    )


def _reason() -> Column:
    reply = F.col("_reply")
    return (
        F.when(F.col("http_status") != 200, F.lit("http_status"))
        .when(F.col("payload").isNull(), F.lit("no_payload"))
        .when(F.col("_object").isNull(), F.lit("bad_json"))
        .when(~F.coalesce(reply["success"], F.lit(False)), F.lit("not_success"))
        .when(
            reply["timestamp"].isNull() | reply["source"].isNull() | reply["quotes"].isNull() | (F.col("_source_type") != "STRING"),
            F.lit("no_quotes"),
        )
    )


def quarantined_replies(fetches: DataFrame) -> DataFrame:
    """One row per unusable reply (repeats included) with the first reason that applies."""
    return (
        _parsed(fetches)
        .withColumn("reason", _reason())
        .filter(F.col("reason").isNotNull())
        .select("fetch_id", "fetched_at", "http_status", "reason")
    )


def store_quarantined_replies(fetches: DataFrame, path: str) -> DataFrame:
    """Write the unusable replies as a Parquet table at ``path`` (replacing it) and return the stored table."""
    quarantined_replies(fetches).write.mode("overwrite").parquet(path)
    return fetches.sparkSession.read.parquet(path)


def usable_replies(fetches: DataFrame) -> DataFrame:
    """Usable replies with their parsed fields, for tables and streams; copies of a fetch stay."""
    return (
        _parsed(fetches)
        .filter(_reason().isNull())
        .select(
            "fetch_id",
            "fetched_at",
            F.timestamp_seconds(F.col("_reply.timestamp")).alias("snapshot_ts"),
            F.col("_reply.source").alias("base"),
            F.col("_reply.quotes").alias("quotes"),
        )
    )


def valid_replies(fetches: DataFrame) -> DataFrame:
    """Usable replies, one per distinct fetch, with their parsed fields."""
    return usable_replies(fetches.dropDuplicates(["fetch_id"]))


def quoted_rates(replies: DataFrame) -> DataFrame:
    """One row per reply and quoted currency; quotes that aren't numbers are left out."""
    quotes = replies.select("fetch_id", "snapshot_ts", "base", F.explode("quotes").alias("quote_key", "quote_text"))
    return quotes.filter(F.col("quote_key").startswith(F.col("base"))).select(
        "fetch_id",
        "snapshot_ts",
        "base",
        F.expr("substring(quote_key, length(base) + 1)").alias("currency"),
        F.col("quote_text").try_cast("double").alias("rate"),
    ).filter(F.col("rate").isNotNull())


def snapshot_rates(fetches: DataFrame) -> DataFrame:
    """One row per (snapshot_ts, base, currency) with the quoted rate.

    A quote key that starts with the base code gives the currency after
    that prefix (``USDUSD`` gives USD).  When several replies carry the same
    snapshot, the largest fetch_id wins.  Zero rates are kept here.
    """
    return quoted_rates(valid_replies(fetches)).groupBy("snapshot_ts", "base", "currency").agg(
        F.max_by("rate", "fetch_id").alias("rate")
    )


def usable_rates(fetches: DataFrame) -> DataFrame:
    """Snapshot rates without zero quotes, plus the base's own rate 1.0 for every valid snapshot."""
    quoted = snapshot_rates(fetches).filter((F.col("rate") != 0.0) & (F.col("currency") != F.col("base")))
    identity = valid_replies(fetches).select(
        "snapshot_ts", "base", F.col("base").alias("currency"), F.lit(1.0).alias("rate")
    ).dropDuplicates(["snapshot_ts", "base"])
    return quoted.unionByName(identity)


def latest_snapshot_time(fetches: DataFrame):
    """Time of the latest valid snapshot, the default ``as_of`` of conversions."""
    row = valid_replies(fetches).agg(F.max("snapshot_ts").alias("ts")).collect()[0]
    return row["ts"]


def rates_as_of(fetches: DataFrame, as_of) -> DataFrame:
    """Per (base, currency), the rate of the latest snapshot at or before ``as_of``.

    The base currency always has rate 1.0 at the latest valid snapshot.
    ``age_seconds`` is the age of that snapshot at ``as_of``; a rate is
    stale from 24 hours on.
    """
    as_of_col = F.lit(as_of).cast("timestamp")
    current = (
        usable_rates(fetches)
        .filter(F.col("snapshot_ts") <= as_of_col)
        .groupBy("base", "currency")
        .agg(F.max_by("rate", "snapshot_ts").alias("rate"), F.max("snapshot_ts").alias("snapshot_ts"))
    )
    return current.select(
        "base",
        "currency",
        "snapshot_ts",
        "rate",
        _whole_seconds_between("snapshot_ts", as_of_col).alias("age_seconds"),
    ).withColumn("stale", F.col("age_seconds") >= STALE_AFTER_SECONDS)


def _whole_seconds_between(start: Column | str, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down."""
    start = F.col(start) if isinstance(start, str) else start
    micros = F.unix_micros(end) - F.unix_micros(start)
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


def daily_rates(fetches: DataFrame) -> DataFrame:
    """Per UTC day and quoted currency, the last rate of the day other than zero; no gap filling."""
    from featurekiln.functions.fill import utc_day

    rates = snapshot_rates(fetches).filter(F.col("rate") != 0.0).withColumn("day", utc_day("snapshot_ts"))
    return rates.groupBy("day", "base", "currency").agg(
        F.max("snapshot_ts").alias("snapshot_ts"), F.max_by("rate", "snapshot_ts").alias("rate")
    ).select("day", "base", "currency", "snapshot_ts", "rate")


def rates_at_times(fetches: DataFrame, times: DataFrame, time_col: str = "as_of") -> DataFrame:
    """As-of join: for every distinct time of ``times``, each currency's latest rate at or before it.

    Returns ``(time_col, base, currency, rate, snapshot_ts)``; currencies
    without an earlier rate are absent.
    """
    from featurekiln.operators.asof import as_of_latest

    rates = usable_rates(fetches)
    probe = _probes_per_currency(times.select(F.col(time_col).alias("ts")).distinct(), rates.select("base", "currency").distinct())
    joined = as_of_latest(probe, rates, ["base", "currency"], ["rate"], probe_ts="ts", event_ts="snapshot_ts")
    return joined.filter(F.col("rate").isNotNull()).select(
        F.col("ts").alias(time_col), "base", "currency", "rate", F.col("event_time").alias("snapshot_ts")
    )


def _probes_per_currency(probe: DataFrame, keys: DataFrame) -> DataFrame:
    """Every probe time on every currency timeline.

    The currency list is a property of the rate service (a few hundred
    codes at most), so it is collected, checked and inlined as a literal
    array; the probe times stay distributed.
    """
    pairs = keys.limit(MAX_CURRENCIES + 1).collect()
    if len(pairs) > MAX_CURRENCIES:
        raise ValueError(f"more than {MAX_CURRENCIES} currencies in the rate history")
    if not pairs:
        literal = F.array().cast("array<struct<base:string,currency:string>>")
    else:
        literal = F.array(*[F.struct(F.lit(r["base"]).alias("base"), F.lit(r["currency"]).alias("currency")) for r in pairs])
    return probe.select("ts", F.explode(literal).alias("k")).select("ts", "k.base", "k.currency")


# ISO 4217 lists under 200 active codes; this leaves ample room.
MAX_CURRENCIES = 2_000
