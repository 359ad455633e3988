"""Batch-level jobs: upsert law of the current-state table, sizing estimates, schema checks."""

from __future__ import annotations

from pyspark.sql import functions as F

from featurekiln.plans import batches, cleaning, sizing
from featurekiln.sources.tables import read_table


def test_upserting_batches_in_any_order_equals_one_pass(spark, odd):
    rows = read_table(spark, odd, "listings")
    once = sorted(map(tuple, batches.listing_latest_version(spark, odd).collect()))
    ids = [r[0] for r in rows.select("batch_id").distinct().collect()]
    for order in (sorted(ids), sorted(ids, reverse=True)):
        state = None
        for b in order:
            state = batches.upsert_latest_versions(state, rows.filter(F.col("batch_id") == b))
            state = spark.createDataFrame(state.collect(), state.schema)
        assert sorted(map(tuple, state.collect())) == once


def test_a_batch_merges_once_into_the_stored_table(spark, odd, scratch):
    rows = read_table(spark, odd, "listings")
    ids = sorted(r[0] for r in rows.select("batch_id").distinct().collect())
    once = sorted(map(tuple, batches.listing_latest_version(spark, odd).collect()))
    state = f"{scratch}/state"
    for some in (ids[1:], ids[1:], ids[:1], ids):
        found = batches.merge_batches(rows.filter(F.col("batch_id").isin(some)), state)
    assert sorted(map(tuple, found.collect())) == once
    assert spark.read.parquet(f"{state}/merged_batches").count() == len(ids)
    # A merge that stopped before it named its batches leaves a version that the next one replaces.
    rows.limit(3).write.parquet(f"{state}/listings/3")
    more = rows.limit(1).withColumns({"batch_id": F.lit(-1).cast("long"), "listing_key": F.lit(-1).cast("long")})
    assert batches.merge_batches(more, state).count() == len(once) + 1


def test_sketches_within_five_percent(spark, sf001):
    for row in sizing.approx_category_cardinality(spark, sf001).collect():
        assert abs(row["approx_distinct"] - row["true_distinct"]) <= 0.05 * row["true_distinct"]
    exact = {r["agency_id"]: r["n"] for r in read_table(spark, sf001, "listings").groupBy("agency_id").agg(F.countDistinct("listing_key").alias("n")).collect()}
    for row in sizing.approx_listings_per_agency(spark, sf001).collect():
        assert abs(row["approx_listings"] - exact[row["agency_id"]]) <= 0.05 * exact[row["agency_id"]]


def test_exact_cardinality_sql_agrees(spark, sf001):
    from tests.compare import duck

    got = {r["column_name"]: r["true_distinct"] for r in sizing.approx_category_cardinality(spark, sf001).collect()}
    want = {r[0]: r[1] for r in duck(sf001).sql(sizing.EXACT_CARDINALITY_SQL).fetchall()}
    assert got == want


def test_schema_check_flags_missing_and_mistyped(spark, tiny):
    df = read_table(spark, tiny, "listings").drop("list_views").withColumn("surf_max", F.col("surf_max").cast("string"))
    from featurekiln.operators.quality import schema_check

    rows = {r["column_name"]: r for r in schema_check(spark, df.schema, ["nb_parking"]).collect()}
    assert not rows["list_views"]["present"] and not rows["list_views"]["ok"]
    assert rows["surf_max"]["spark_type"] == "string" and not rows["surf_max"]["ok"]
    assert rows["nb_parking"]["ok"]
    assert all(r["ok"] for r in cleaning.listing_schema_check(spark, tiny).collect())


def test_null_profile_of_empty_input_is_null(spark, tiny):
    from featurekiln.operators.quality import null_profile

    empty = read_table(spark, tiny, "listings").limit(0)
    assert all(r["null_pct"] is None for r in null_profile(empty).collect())


def test_unlabelled_input_passes_unchanged(spark, tiny):
    df = read_table(spark, tiny, "listings").drop("response_value")
    assert cleaning.encode_response(df).columns == df.columns
    assert cleaning.invalid_label_count(df) == 0


def test_invalid_labels_are_counted(spark, odd, caplog):
    import logging

    from featurekiln.plans.features import report_invalid_labels

    rows = read_table(spark, odd, "listings")
    label = F.col("response_value")
    want = rows.filter(label.isNotNull() & ~label.isin("interested", "not_interested")).count()
    assert want > 0
    with caplog.at_level(logging.INFO):
        assert report_invalid_labels(rows) == want
    assert any(str(want) in r.getMessage() for r in caplog.records)
    assert cleaning.invalid_label_count(rows) == want
