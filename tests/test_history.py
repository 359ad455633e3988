"""Refits through time, saved models, drift and interest scores against NumPy and single fits."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from featurekiln.plans import history
from featurekiln.plans.categories import default_cutoff
from featurekiln.plans.features import run_feature_job, score_new_batches
from featurekiln.plans.history import drift_by_batch, encode_walk_forward, feature_names, saved_models
from featurekiln.plans.interest import fit_interest, interest_probability
from featurekiln.schema import CAPPED_BOUNDS
from featurekiln.sources.tables import read_table


@pytest.fixture(scope="module")
def inputs(spark, tiny):
    return [read_table(spark, tiny, name) for name in ("listings", "rate_fetches", "resource_lines")]


@pytest.fixture(scope="module")
def job(spark, inputs, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("job"))
    return run_feature_job(spark, *inputs, f"{root}/features", f"{root}/models"), root


@pytest.fixture(scope="module")
def years(spark, sf001):
    """The inputs of a folder whose deliveries span several quarters."""
    return [read_table(spark, sf001, name) for name in ("listings", "rate_fetches", "resource_lines")]


@pytest.fixture(scope="module")
def walked(spark, years, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("walk"))
    return encode_walk_forward(spark, *years, f"{root}/features", f"{root}/models"), root


def values(rows, *without):
    columns = [c for c in rows.columns if c not in ("id", *without)]
    plain = lambda v: repr(round(v, 6) + 0.0) if isinstance(v, float) and math.isfinite(v) else repr(v)
    return sorted(tuple(map(plain, r)) for r in rows.select(*columns).collect())


def test_each_quarter_equals_a_fit_of_its_own(spark, years, walked, scratch):
    found, _ = walked
    starts = sorted(r[0] for r in found.select("fitted_before").distinct().collect())
    assert found.select("id").distinct().count() == found.count()
    last = starts[-1]
    single = score_new_batches(spark, *years, last, f"{scratch}/features", f"{scratch}/models")
    own = found.where(F.col("fitted_before") == F.lit(last)).drop("fitted_before")
    assert values(own, *CAPPED_BOUNDS) == values(single, *CAPPED_BOUNDS)
    earlier = years[0].where(F.col("received_at") < F.lit(last)).select(*CAPPED_BOUNDS).collect()
    infinite = {c for r in years[0].where(F.col("received_at") >= F.lit(last)).collect() for c in CAPPED_BOUNDS if r[c] == math.inf}
    for c in infinite:
        finite = [r[c] for r in earlier if r[c] is not None and math.isfinite(r[c])]
        assert own.where(F.col(c) == 3 * max(finite) + 1).count() > 0


def test_later_rows_change_no_earlier_quarter(spark, years, walked, scratch):
    found, _ = walked
    start = found.agg(F.max("fitted_before")).first()[0]
    # A delivery made up for the test: the last quarter's rows arrive again 100 days later, with wider bounds.
    later = years[0].where(F.col("received_at") >= F.lit(start)).withColumns({
        "received_at": F.col("received_at") + F.expr("interval 100 days"), "batch_id": F.col("batch_id") + 1, "surf_max": F.col("surf_max") * 50,
    })
    longer = encode_walk_forward(spark, years[0].unionByName(later), *years[1:], f"{scratch}/features", f"{scratch}/models")
    assert values(longer.where(F.col("fitted_before") <= F.lit(start))) == values(found)
    assert longer.where(F.col("fitted_before") > F.lit(start)).count() == later.distinct().count()


def test_complete_quarters_are_not_fitted_again(spark, years, walked, monkeypatch, scratch):
    found, root = walked
    monkeypatch.setattr(history, "fit_quarters", lambda *_: pytest.fail("fitted again"))
    again = encode_walk_forward(spark, *years, f"{scratch}/features", f"{root}/models")
    assert values(again) == values(found)


def test_no_quarter_with_rows_before_it(spark, inputs, job, scratch):
    empty = encode_walk_forward(spark, *inputs, f"{scratch}/features", f"{scratch}/models")
    assert empty.count() == 0 and empty.dtypes[:-1] == job[0].dtypes


def test_saved_models_keep_their_facts(spark, inputs, job, scratch):
    _, root = job
    first = {r["model"]: r for r in saved_models(spark, f"{root}/models").collect()}
    assert len(first) == 9 and all(r["fitted_rows"] == inputs[0].distinct().count() for r in first.values())
    labels = [r[0] for r in inputs[0].distinct().where("id_ISO_3166_1 is not null").groupBy("id_ISO_3166_1").count().orderBy(F.desc("count"), "id_ISO_3166_1").collect()]
    ranks = first["encode_list_id_ISO_3166_1"]
    assert (ranks["vocabulary"], ranks["width"], ranks["k"], ranks["input_columns"]) == (labels, len(labels), None, ["id_ISO_3166_1"])
    assert (first["pca_main"]["k"], first["pca_room_list"]["width"], first["pca_room_list"]["vocabulary"]) == (5, 80, None)
    assert len(first["pca_list_equipment"]["vocabulary"]) == first["pca_list_equipment"]["width"]
    run_feature_job(spark, *inputs, f"{scratch}/features", f"{root}/models")
    assert {r["model"]: r for r in saved_models(spark, f"{root}/models").collect()} == first


def test_drift(job, inputs):
    features, _ = job
    cutoff = default_cutoff(inputs[0])
    rows = [r.asDict() for r in features.withColumn("surf_max", F.when(F.col("id") % 5 == 0, float("nan")).otherwise(F.col("surf_max"))).collect()]
    changed = features.withColumn("surf_max", F.when(F.col("id") % 5 == 0, float("nan")).otherwise(F.col("surf_max")))
    found = {(r["batch_id"], r["column_name"]): r for r in drift_by_batch(changed, cutoff).collect()}
    later = {r["batch_id"] for r in rows if r["received_at"] >= cutoff}
    assert set(found) == {(b, n) for b in later for n in feature_names(features)}
    for (batch, name), r in found.items():
        own = np.array([x[name] for x in rows if x["batch_id"] == batch], float)
        fit = np.array([x[name] for x in rows if x["received_at"] < cutoff], float)
        assert (r["n_rows"], r["n_nonfinite"]) == (len(own), (~np.isfinite(own)).sum())
        own, fit = own[np.isfinite(own)], fit[np.isfinite(fit)]
        expected = own.mean(), own.std(ddof=1), fit.mean(), fit.std(ddof=1)
        assert np.allclose([r["mean"], r["stddev"], r["fit_mean"], r["fit_stddev"]], expected, rtol=1e-9, atol=1e-9)
        if fit.std() == 0:
            assert r["mean_shift"] is None and r["spread_ratio"] is None
        elif fit.std() > 1e-9:
            assert math.isclose(r["mean_shift"], (expected[0] - expected[2]) / expected[3], abs_tol=1e-9)


def test_interest_equals_a_plain_fit(job):
    features, _ = job
    model = fit_interest(features)
    names = feature_names(features)
    rows = features.withColumn("p", interest_probability(model)).collect()
    x = np.array([[r[n] for n in names] for r in rows], float)
    x[~np.isfinite(x)] = -1
    y = np.array([r["response"] for r in rows])
    train = x[y >= 0]
    used = np.ptp(train, axis=0) > 0
    scale = lambda v: (v[:, used] - train[:, used].mean(axis=0)) / train[:, used].std(axis=0, ddof=1)
    z, t, w = np.hstack([scale(train), np.ones((len(train), 1))]), y[y >= 0], np.zeros(used.sum() + 1)
    ridge = np.array([0.01] * used.sum() + [0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-z @ w))
        w -= np.linalg.solve((z.T * (p * (1 - p))) @ z / len(t) + np.diag(ridge), z.T @ (p - t) / len(t) + ridge * w)
    assert np.allclose([r["p"] for r in rows], 1 / (1 + np.exp(-(scale(x) @ w[:-1] + w[-1]))), atol=1e-7)


def test_interest_fit_stores_no_copy_of_its_rows(spark, job, monkeypatch):
    def refused(*_, **__):
        raise AssertionError("the training rows were stored again")

    monkeypatch.setattr(type(job[0]), "checkpoint", refused)
    monkeypatch.setattr(type(job[0].write), "parquet", refused)
    # NULL, NaN and infinities count as -1.
    place = F.col("id") % 5
    gaps = F.when(place == 0, float("inf")).when(place == 1, float("nan")).when(place > 2, 2.0)
    filled = F.when(place > 2, 2.0).otherwise(-1.0)
    found, expected = (fit_interest(job[0].withColumn("gaps", c)).toPandas() for c in (gaps, filled))
    assert "gaps" in list(found["column_name"]) and np.allclose(found["weight"], expected["weight"], atol=1e-9)


def test_interest_of_equal_rows_is_the_share_of_responses(spark):
    rows = spark.createDataFrame([(1.0, 1), (1.0, 0), (1.0, 0), (1.0, 0)], "surface double, response int")
    [constant] = fit_interest(rows).collect()
    assert constant["column_name"] is None and math.isclose(constant["weight"], math.log(1 / 3), abs_tol=1e-9)


def test_interest_needs_both_responses(job):
    with pytest.raises(ValueError, match="lack one"):
        fit_interest(job[0].where("response <> 1"))


def test_quarters_are_utc(spark):
    times = [dt.datetime(2024, 3, 31, 23, 59, 59, tzinfo=dt.timezone.utc), dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)]
    rows = spark.createDataFrame([(t,) for t in times], "t timestamp").select(history.quarter_of("t")).collect()
    assert [r[0] for r in rows] == [dt.date(2024, 1, 1), dt.date(2024, 4, 1)]
