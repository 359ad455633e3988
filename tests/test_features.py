"""The feature job: shape, gap-free numbers, model reuse, reruns and later-batch scoring."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from featurekiln.operators.cleaning import text_identity
from featurekiln.operators.quality import feature_check
from featurekiln.operators.reduction import ListSpec
from featurekiln.plans import features
from featurekiln.plans.categories import default_cutoff
from featurekiln.plans.features import FEATURE_COLUMNS, features_from_csv, run_feature_job, score_new_batches
from featurekiln.schema import ListingRoles
from featurekiln.sources.listing_csv import write_listing_csv
from featurekiln.sources.tables import read_table
from tests.compare import normalized


def _inputs(spark, d):
    return (read_table(spark, d, "listings"), read_table(spark, d, "rate_fetches"), read_table(spark, d, "resource_lines"))


def _values(df):
    """Rows without id, as a sorted list, for value-for-value comparison."""
    cols = [c for c in df.columns if c != "id"]
    return normalized(df.select(*cols).collect())


@pytest.fixture(scope="module")
def first_run(spark, tiny, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("features"))
    listings, fetches, lines = _inputs(spark, tiny)
    out = run_feature_job(spark, listings, fetches, lines, f"{root}/out", f"{root}/models")
    return root, _values(out)


def _written(spark, root):
    return spark.read.parquet(f"{root}/out")


def test_shape_and_gap_free(spark, tiny, first_run):
    root, _ = first_run
    out = _written(spark, root)
    assert tuple(out.columns) == FEATURE_COLUMNS
    distinct = read_table(spark, tiny, "listings").dropDuplicates().count()
    assert out.count() == distinct
    assert out.select("id").distinct().count() == distinct
    check = {r["column_name"]: r for r in feature_check(out).collect()}
    assert all(r["null_count"] == 0 for r in check.values() if r["is_numeric"])
    assert not check["received_at"]["is_numeric"]


def test_models_saved_and_reused_on_rerun(spark, tiny, first_run):
    root, expected = first_run
    models = f"{root}/models"
    saved = sorted(os.listdir(models))
    assert "category_ranks" in saved and "sparse_components" in saved and "list_loadings" in saved
    assert "column_name=room_list" in os.listdir(f"{models}/list_loadings")
    stamp = os.path.getmtime(f"{models}/category_ranks")
    listings, fetches, lines = _inputs(spark, tiny)
    again = run_feature_job(spark, listings, fetches, lines, f"{root}/out", models)
    assert os.path.getmtime(f"{models}/category_ranks") == stamp
    assert _values(again) == expected


def test_rerun_after_interrupted_attempt(spark, tiny, first_run, tmp_path):
    _, expected = first_run
    listings, fetches, lines = _inputs(spark, tiny)
    models, output = str(tmp_path / "models"), str(tmp_path / "out")
    # An attempt that saved one model and left other rows and a temporary folder in the output.
    from featurekiln.plans.categories import fitted_levels

    fitted_levels(spark, listings.dropDuplicates(), f"{models}/category_ranks")
    listings.write.parquet(output)
    os.makedirs(os.path.join(output, "_temporary", "0"))
    out = run_feature_job(spark, listings, fetches, lines, output, models)
    assert _values(out) == expected


def test_saved_model_with_other_parameters_is_refused(spark, tiny, tmp_path):
    from featurekiln.plans.lists import fitted_list_loadings

    df = read_table(spark, tiny, "listings")
    fitted_list_loadings(spark, df, [ListSpec("list_security", "list_security", width=12)], str(tmp_path))
    with pytest.raises(ValueError):
        fitted_list_loadings(spark, df, [ListSpec("list_security", "list_security", width=13)], str(tmp_path))


def test_category_and_list_columns_follow_their_fits(spark, tiny, first_run):
    out = _written(spark, first_run[0])
    distinct = read_table(spark, tiny, "listings").dropDuplicates()
    from featurekiln.operators.categories import fit_levels

    levels = {(r["column_name"], r["label"]): r["index"] for r in fit_levels(distinct, ["id_ISO_3166_1"]).collect()}
    got = out.select("listing_key", "batch_id", "updated_at", "id_ISO_3166_1").collect()
    raw = distinct.select("listing_key", "batch_id", "updated_at", "id_ISO_3166_1").collect()
    n = levels[("id_ISO_3166_1", None)]
    want = sorted((r[0], r[1], str(r[2]), levels.get(("id_ISO_3166_1", r[3]), n)) for r in raw)
    assert sorted((r[0], r[1], str(r[2]), r[3]) for r in got) == want


def test_new_batches_scored_with_earlier_models(spark, odd, tmp_path):
    listings, fetches, lines = _inputs(spark, odd)
    cutoff = default_cutoff(listings)
    root = str(tmp_path)
    out = score_new_batches(spark, listings, fetches, lines, cutoff, f"{root}/batches", f"{root}/models")
    later = listings.filter(F.col("received_at") >= F.lit(cutoff)).dropDuplicates()
    assert out.count() == later.count()
    assert out.select("id").distinct().count() == out.count()
    batch_dirs = [d for d in os.listdir(f"{root}/batches") if d.startswith("batch_id=")]
    assert len(batch_dirs) == later.select("batch_id").distinct().count()

    # Scoring again skips complete batches and changes nothing.
    before = _values(out)
    again = score_new_batches(spark, listings, fetches, lines, cutoff, f"{root}/batches", f"{root}/models")
    assert _values(again) == before

    # A batch's values do not depend on which other batches are scored with it.
    one = later.select("batch_id").distinct().orderBy("batch_id").first()["batch_id"]
    alone_rows = listings.filter((F.col("received_at") < F.lit(cutoff)) | (F.col("batch_id") == one))
    alone = score_new_batches(spark, alone_rows, fetches, lines, cutoff, f"{root}/alone", f"{root}/models")
    assert _values(alone) == _values(out.filter(F.col("batch_id") == one))


def test_listing_prices_slice_matches_full_job(spark, tiny, first_run):
    out = _written(spark, first_run[0])
    slice_ = features.listing_prices_usd(spark, tiny)
    full = out.select("listing_key", "provided_total_price", "id_ISO_3166_1", "list_security")
    assert normalized(slice_.collect()) == normalized(full.collect())


def test_unlabelled_input_has_no_response_column(spark, tiny, tmp_path):
    listings, fetches, lines = _inputs(spark, tiny)
    out = run_feature_job(spark, listings.drop("response_value"), fetches, lines, str(tmp_path / "out"), str(tmp_path / "models"))
    assert tuple(out.columns) == tuple(c for c in FEATURE_COLUMNS if c != "response")
    assert out.count() == listings.drop("response_value").dropDuplicates().count()


def test_missing_required_column_stops_the_job(spark, tiny, tmp_path):
    listings, fetches, lines = _inputs(spark, tiny)
    with pytest.raises(ValueError):
        run_feature_job(spark, listings.drop("list_views"), fetches, lines, str(tmp_path / "out"), str(tmp_path / "models"))
    assert not os.path.exists(tmp_path / "out")


def test_odd_rows_give_a_gap_free_table(spark, odd, tmp_path):
    listings, fetches, lines = _inputs(spark, odd)
    out = run_feature_job(spark, listings, fetches, lines, str(tmp_path / "out"), str(tmp_path / "models"))
    check = feature_check(out).collect()
    assert all(r["null_count"] == 0 for r in check if r["is_numeric"])
    assert out.count() == listings.dropDuplicates().count()
    assert out.filter(F.col("total_price_min") == float("-inf")).count() == 0
    assert out.filter(F.col("surf_max") == float("inf")).count() == 0


def test_saved_models_with_other_vocabulary_or_k_are_refused(spark, tiny, tmp_path):
    from featurekiln.plans.lists import fitted_attribute_components, fitted_list_loadings

    df = read_table(spark, tiny, "listings")
    fitted_list_loadings(spark, df, [ListSpec("list_equipment", "list_equipment", vocabulary=(10, 20, 30))], str(tmp_path))
    with pytest.raises(ValueError):
        fitted_list_loadings(spark, df, [ListSpec("list_equipment", "list_equipment", vocabulary=(10, 20, 40))], str(tmp_path))
    names = ["nb_parking", "nb_cellars", "garden_m2", "terrace_m2", "pool_m2", "balcony_m2"]
    fitted_attribute_components(spark, df, names, 5, str(tmp_path / "sparse"))
    with pytest.raises(ValueError):
        fitted_attribute_components(spark, df, names, 4, str(tmp_path / "sparse"))
    with pytest.raises(ValueError):
        fitted_attribute_components(spark, df, names[:-1] + ["sea_distance_m"], 5, str(tmp_path / "sparse"))


def test_half_written_batch_is_redone_when_it_comes_back(spark, tiny, tmp_path):
    listings, fetches, lines = _inputs(spark, tiny)
    cutoff = default_cutoff(listings)
    late = listings.where(F.col("received_at") >= F.lit(cutoff))
    batch = late.groupBy("batch_id").count().orderBy(F.desc("count")).first()["batch_id"]
    expected = late.where(F.col("batch_id") == batch).dropDuplicates().count()
    root, models = str(tmp_path / "batches"), str(tmp_path / "models")
    whole = score_new_batches(spark, listings, fetches, lines, cutoff, str(tmp_path / "other"), models)
    whole.where(F.col("batch_id") == batch).limit(1).write.partitionBy("batch_id").parquet(root)

    without = score_new_batches(spark, listings.where(F.col("batch_id") != batch), fetches, lines, cutoff, root, models)
    assert without.where(F.col("batch_id") == batch).count() == 0
    found = score_new_batches(spark, listings, fetches, lines, cutoff, root, models)
    assert found.where(F.col("batch_id") == batch).count() == expected
    assert found.count() == whole.count()


def test_partly_saved_list_model_is_fitted_again(spark, tiny, first_run, tmp_path):
    root, expected = first_run
    models = str(tmp_path / "models")
    saved = spark.read.parquet(f"{root}/models/list_loadings")
    part = saved.where("column_name <> 'list_rooms' and (column_name <> 'list_security' or slot < 5)")
    part.write.partitionBy("column_name").parquet(f"{models}/list_loadings")
    listings, fetches, lines = _inputs(spark, tiny)
    assert _values(run_feature_job(spark, listings, fetches, lines, str(tmp_path / "out"), models)) == expected
    assert spark.read.parquet(f"{models}/infinity_caps").count() == 5


def test_csv_files_to_feature_table_in_one_call(spark, tiny, scratch):
    listings, fetches, lines = _inputs(spark, tiny)
    write_listing_csv(listings, f"{scratch}/delivery")
    # Made-up line for the test: text stands where the listing key belongs.
    with open(f"{scratch}/delivery/late.csv", "w") as file:
        file.write(",".join(listings.columns) + "\nabc" + "," * (len(listings.columns) - 1) + "\n")
    out = features_from_csv(
        spark, f"{scratch}/delivery", fetches, lines, f"{scratch}/out", f"{scratch}/models", f"{scratch}/rejected"
    )
    assert tuple(out.columns) == FEATURE_COLUMNS
    # CSV has no empty text beside NULL.
    texts = {c: F.nullif(F.col(c), F.lit("")) for c, kind in listings.dtypes if kind == "string"}
    same = run_feature_job(
        spark, listings.withColumns(texts), fetches, lines, f"{scratch}/table_out", f"{scratch}/table_models"
    )
    assert _values(out) == _values(same)
    assert [r["line"][:4] for r in spark.read.parquet(f"{scratch}/rejected").collect()] == ["abc,"]


def test_lines_with_long_texts_are_told_apart_by_short_identities(spark):
    # Made-up lines for the test: long texts that differ in their last letter, a number written long, and gaps.
    texts = ["x" * 5000 + "a", "x" * 5000 + "b", "x" * 5000 + "a", "7", "7.0", "7", "0" * 40 + "7", "", None, None]
    lines = spark.createDataFrame([(1, t) for t in texts], "listing_key long, description string")
    roles = ListingRoles(money_pairs=(), range_lists={}, categories=())
    found = features.distinct_rows(lines, [], roles)
    assert found.columns == ["listing_key", "description"]
    values = sorted((r["description"] for r in found.collect()), key=lambda v: (v is not None, v))
    assert values == [None] * 4 + [7.0] * 3
    sizes = lines.select(F.octet_length(text_identity("description")).alias("n")).collect()
    assert [r["n"] for r in sizes] == [32, 32, 32, 1, 3, 1, 32, 0, None, None]
