"""The bucketed as-of join against a brute-force search on generated timelines."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from featurekiln.operators.asof import as_of_latest


def _brute(events, probes):
    out = {}
    for key, t in probes:
        best = None
        for k, et, v in events:
            if k == key and et <= t and (best is None or et > best[0]):
                best = (et, v)
        out[(key, t)] = best
    return out


@pytest.mark.parametrize("seed", [7, 11, 23, 42])
def test_as_of_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    start = dt.datetime(2024, 1, 1)
    # Made-up timelines for the test: sparse events (gaps of months) and probes on both sides of them.
    events = []
    for key in ("EUR", "GBP", "ZAR"):
        t = start
        for _ in range(rng.randint(0, 25)):
            t += dt.timedelta(hours=rng.randint(1, 24 * 70))
            events.append((key, t, round(rng.uniform(0.5, 2.0), 6)))
    probes = sorted({(key, start + dt.timedelta(hours=rng.randint(0, 24 * 800))) for key in ("EUR", "GBP", "ZAR", "CHF") for _ in range(40)})
    probes += [(k, t) for k, t, _ in events[:10]]  # probes exactly at an event time
    ev = spark.createDataFrame(events, "currency string, ts timestamp, rate double") if events else spark.createDataFrame([], "currency string, ts timestamp, rate double")
    pr = spark.createDataFrame(sorted(set(probes)), "currency string, ts timestamp")
    got = {(r["currency"], r["ts"]): (r["event_time"], r["rate"]) if r["event_time"] is not None else None
           for r in as_of_latest(pr, ev, ["currency"], ["rate"]).collect()}
    want = _brute(events, sorted(set(probes)))
    assert got == want


def test_as_of_without_keys(spark):
    events = [(dt.datetime(2024, 1, 31, 23), 1.0), (dt.datetime(2024, 3, 15), 2.0)]
    probes = [(dt.datetime(2024, 1, 1),), (dt.datetime(2024, 2, 20),), (dt.datetime(2024, 3, 15),), (dt.datetime(2024, 5, 1),)]
    ev = spark.createDataFrame(events, "ts timestamp, v double")
    pr = spark.createDataFrame(probes, "ts timestamp")
    got = sorted((r["ts"], r["v"]) for r in as_of_latest(pr, ev, [], ["v"]).collect())
    assert got == [
        (dt.datetime(2024, 1, 1), None), (dt.datetime(2024, 2, 20), 1.0),
        (dt.datetime(2024, 3, 15), 2.0), (dt.datetime(2024, 5, 1), 2.0),
    ]
