"""Readers: delivered CSV round trip and rejected lines, resources, catalogs."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from featurekiln.sources import resources
from featurekiln.sources.listing_csv import read_listing_csv, read_listing_csv_inferred, write_listing_csv
from featurekiln.sources.rates import daily_rates, quarantined_replies
from featurekiln.sources.tables import read_table


def _canon(rows):
    out = []
    for r in rows:
        vals = []
        for v in r:
            if v == "":
                v = None
            if isinstance(v, float) and v != v:
                v = "nan"
            vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=repr)


def test_csv_round_trip_keeps_every_row(spark, odd, scratch):
    listings = read_table(spark, odd, "listings")
    write_listing_csv(listings, f"{scratch}/delivery")
    rows, rejected = read_listing_csv(spark, f"{scratch}/delivery")
    assert rejected.count() == 0
    assert rows.schema == listings.schema or [f.dataType for f in rows.schema] == [f.dataType for f in listings.schema]
    assert _canon(rows.collect()) == _canon(listings.collect())


def test_csv_lines_that_do_not_fit_are_set_aside(spark, scratch):
    path = f"{scratch}/bad"
    import os

    os.makedirs(path)
    # Made-up delivery for the test: the second line has text in the bigint key column.
    with open(f"{path}/feed.csv", "w") as fh:
        fh.write("listing_key,batch_id,received_at\n1,2,2024-01-01T00:00:00.000000Z\nabc,2,2024-01-01T00:00:00.000000Z\n")
    rows, rejected = read_listing_csv(spark, path, "listing_key bigint, batch_id bigint, received_at timestamp")
    assert rows.count() == 1
    bad = rejected.collect()
    assert len(bad) == 1 and bad[0]["source_file"].endswith("feed.csv") and bad[0]["line"].startswith("abc")


def test_csv_inferred_reads_all_lines(spark, tiny, scratch):
    listings = read_table(spark, tiny, "listings")
    write_listing_csv(listings, f"{scratch}/delivery")
    assert read_listing_csv_inferred(spark, f"{scratch}/delivery").count() == listings.count()


def test_vocabulary_trims_and_rejects(spark):
    # Made-up resource lines for the test.
    lines = spark.createDataFrame(
        [("equipment_type_array.csv", 1, "  "), ("equipment_type_array.csv", 2, "10, 20 ,,30 "), ("equipment_type_array.csv", 3, "99")],
        "resource string, line_no int, line string",
    )
    assert resources.load_vocabulary(lines) == [10, 20, 30]
    bad = spark.createDataFrame([("equipment_type_array.csv", 1, "10,x")], "resource string, line_no int, line string")
    with pytest.raises(Exception):
        resources.load_vocabulary(bad)
    empty = spark.createDataFrame([("equipment_type_array.csv", 1, " ")], "resource string, line_no int, line string")
    with pytest.raises(ValueError):
        resources.load_vocabulary(empty)


def test_quarantine_is_stored_as_a_table(spark, odd, scratch):
    from featurekiln.sources import rates

    fetches = read_table(spark, odd, "rate_fetches")
    stored = rates.store_quarantined_replies(fetches, f"{scratch}/quarantine")
    assert stored.count() == rates.quarantined_replies(fetches).count() > 0
    assert set(r["reason"] for r in stored.collect()) <= {"http_status", "no_payload", "bad_json", "not_success", "no_quotes"}


def test_daily_rates_hold_quoted_currencies_only(spark):
    def reply(time, source, **quotes):
        return json.dumps({"success": True, "timestamp": time, "source": source, "quotes": quotes})

    fetches = spark.createDataFrame(
        [
            (1, 200, reply(86_400, "USD", USDEUR=0.9, USDMUR=45.0)),
            (2, 200, reply(90_000, "USD", USDEUR=0.8, USDMUR=0.0, USDUSD=1.5)),
            (3, 200, reply(172_800, "USD", USDEUR=0.7)),
            (4, 200, reply(176_400, 5, USDEUR=0.1)),
        ],
        "fetch_id long, http_status int, payload string",
    ).withColumn("fetched_at", F.timestamp_seconds(F.lit(200_000)))
    found = {(str(r["day"]), r["currency"]): r["rate"] for r in daily_rates(fetches).collect()}
    assert found == {
        ("1970-01-02", "EUR"): 0.8, ("1970-01-02", "MUR"): 45.0, ("1970-01-02", "USD"): 1.5, ("1970-01-03", "EUR"): 0.7,
    }
    assert [(r["fetch_id"], r["reason"]) for r in quarantined_replies(fetches).collect()] == [(4, "no_quotes")]


def test_csv_with_columns_in_another_order_is_read(spark, tiny, scratch):
    rows = read_table(spark, tiny, "listings").limit(5)
    write_listing_csv(rows.select(*reversed(rows.columns)), f"{scratch}/csv")
    found, rejected = read_listing_csv(spark, f"{scratch}/csv", staging=f"{scratch}/parsed")
    assert found.columns == rows.columns and rejected.count() == 0
    assert _canon(found.collect()) == _canon(rows.collect())
