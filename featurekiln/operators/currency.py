"""Conversion of money amounts to the rate service's base currency (US dollars).

An amount is its text parsed as a decimal number divided by the rate of its
own currency-code column.  Codes match rate currencies exactly: ``eur`` or
``EUR `` have no rate.  A code without a rate (unknown, empty or NULL)
converts to 0.0, so every row keeps a number; a NULL amount stays NULL.

Two ways to pick the rate:

* one ``as_of`` time for the whole run: the rate table is a few hundred
  entries, checked and inlined as a map literal, so all eight money columns
  convert inside one projection with no join;
* the arrival time of each row's batch: as-of joins give each distinct
  arrival time its snapshot, and each snapshot one small ``currency -> rate``
  map.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurekiln.functions.parsing import parse_decimal
from featurekiln.operators.asof import as_of_latest
from featurekiln.sources.rates import MAX_CURRENCIES, rates_as_of, rates_at_times, valid_replies

BASE_CURRENCY = "USD"


def rate_table_as_of(fetches: DataFrame, as_of, base: str = BASE_CURRENCY) -> dict[str, float]:
    """``currency -> rate`` valid at ``as_of`` for the given base, checked to be small."""
    rows = (
        rates_as_of(fetches, as_of)
        .filter(F.col("base") == base)
        .select("currency", "rate")
        .limit(MAX_CURRENCIES + 1)
        .collect()
    )
    if len(rows) > MAX_CURRENCIES:
        raise ValueError(f"more than {MAX_CURRENCIES} currencies valid at {as_of}")
    return {r["currency"]: float(r["rate"]) for r in rows}


def rate_map_literal(rates: dict[str, float]) -> Column:
    if not rates:
        return F.create_map().cast("map<string,double>")
    keys = sorted(rates)
    return F.map_from_arrays(
        F.array(*[F.lit(k) for k in keys]), F.array(*[F.lit(float(rates[k])) for k in keys])
    )


def convert_amount(amount: Column, code: Column, rate_map: Column, missing: float = 0.0) -> Column:
    """``amount / rate[code]``; ``missing`` when the code has no rate; NULL amount stays NULL."""
    rate = F.try_element_at(rate_map, code)
    return F.when(amount.isNotNull(), F.coalesce(amount / rate, F.lit(float(missing))))


def money_to_usd(df: DataFrame, pairs, rate_map: Column, drop_codes: bool = True) -> DataFrame:
    """Parse and convert every ``(amount, code)`` pair in place; drop the code columns."""
    out = df.withColumns(
        {amount: convert_amount(parse_decimal(amount), F.col(code), rate_map) for amount, code in pairs}
    )
    return out.drop(*[code for _, code in pairs]) if drop_codes else out


def rate_maps_by_snapshot(fetches: DataFrame, base: str = BASE_CURRENCY) -> DataFrame:
    """One row per snapshot time (``__since``) with the ``currency -> rate`` map valid from then on."""
    snapshots = valid_replies(fetches).select(F.col("snapshot_ts").alias("__since")).distinct()
    rates = rates_at_times(fetches, snapshots, "__since").filter(F.col("base") == base)
    return rates.groupBy("__since").agg(F.map_from_entries(F.collect_list(F.struct("currency", "rate"))).alias("__rates"))


def snapshots_at_arrival(fetches: DataFrame, df: DataFrame, time_col: str = "received_at") -> DataFrame:
    """Each distinct arrival time (``__arrived``) with the latest snapshot at or before it (``__since``)."""
    arrivals = df.select(F.lit(0).alias("service"), F.col(time_col).alias("ts")).distinct()
    snapshots = valid_replies(fetches).select(F.lit(0).alias("service"), "snapshot_ts").distinct()
    latest = as_of_latest(arrivals, snapshots, ["service"], [], probe_ts="ts", event_ts="snapshot_ts")
    return latest.select(F.col("ts").alias("__arrived"), F.col("event_time").alias("__since"))


def money_to_usd_at_arrival(
    df: DataFrame, fetches: DataFrame, pairs, time_col: str = "received_at", drop_codes: bool = True
) -> DataFrame:
    """Convert every pair with the rates valid at each row's arrival time.

    Both the snapshot of each arrival time (two times a row) and the rate map
    of each snapshot are broadcast after their size is checked, so a delivery
    holding a large share of the rows is never gathered into one join task.
    Only the rate history makes the maps more.
    """
    from featurekiln.sources.tables import checked_broadcast

    snapshots = checked_broadcast(snapshots_at_arrival(fetches, df, time_col))
    maps = checked_broadcast(rate_maps_by_snapshot(fetches))
    joined = df.join(snapshots, F.col(time_col) == F.col("__arrived"), "left").join(maps, "__since", "left")
    joined = joined.drop("__arrived", "__since")
    rate_map = F.coalesce(F.col("__rates"), F.create_map().cast("map<string,double>"))
    out = joined.withColumns(
        {amount: convert_amount(parse_decimal(amount), F.col(code), rate_map) for amount, code in pairs}
    ).drop("__rates")
    return out.drop(*[code for _, code in pairs]) if drop_codes else out
