"""Value sets reduced without a matrix against NumPy's eigenvectors of the whole covariance."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from featurekiln.operators.reduction import signed
from featurekiln.operators.value_sets import fit_value_components
from featurekiln.plans import tags
from featurekiln.sources.tables import read_table


def covariance(sets):
    vocabulary = sorted(set().union(*sets))
    slot = {value: i for i, value in enumerate(vocabulary)}
    x = np.zeros((len(sets), len(vocabulary)))
    for row, values in enumerate(sets):
        x[row, [slot[v] for v in values]] = 1
    return vocabulary, x, np.atleast_2d(np.cov(x, rowvar=False))


@pytest.mark.parametrize("width", [3, 12, 400])
def test_components_equal_those_of_the_matrix(spark, width):
    draw = random.Random(width)
    names = [f"v{i}é" for i in range(width)]
    groups = [draw.sample(names, min(width, 3)) for _ in range(8)]
    sets = [set(draw.choices(names, k=draw.randint(0, 3))) | set(draw.choice(groups[: 1 + i % 8]) if i % 3 else []) for i in range(900)]
    vocabulary, _, cov = covariance(sets)
    values, vectors = np.linalg.eigh(cov)
    rows = spark.createDataFrame([(sorted(s),) for s in sets], "values array<string>")
    found = fit_value_components(rows, 2).orderBy("position").collect()
    assert [r["value"] for r in found] == vocabulary
    for i in range(2):
        assert np.allclose([r["loadings"][i] for r in found], signed(vectors[:, -1 - i]), atol=1e-10), values[-4:]


def test_tag_lists(spark, sf001):
    found = tags.tag_list_reduce(spark, sf001).collect()
    sets = [{t for part in (r["list_tags"] or "")[1:-1].split(",") if (t := part.strip(" \t\n\x0b\f\r"))} for r in found]
    _, x, cov = covariance(sets)
    expected = x @ signed(np.linalg.eigh(cov)[1][:, -1])
    assert np.allclose([r["score"] for r in found], expected, atol=1e-9) and np.ptp(expected) > 0.5
    assert [r["n_values"] for r in found] == list(map(len, sets))
    assert len({(r["batch_id"], r["line_no"]) for r in found}) == len(found)


def test_saved_model_scores_known_values_only(spark, scratch):
    rows = spark.createDataFrame([(1, "[a,b]"), (2, "[a, a]"), (3, "[]"), (4, None), (5, "[b,c]")], "id long, tags string")
    values = tags.list_values(F.col("tags"))
    first = {r["id"]: r["score"] for r in tags.reduced_values(rows, "tags", values, ["score"], f"{scratch}/model").collect()}
    later = spark.createDataFrame([(1, "[x]"), (2, "[b,x,a]")], "id long, tags string")
    second = {r["id"]: r["score"] for r in tags.reduced_values(later, "tags", values, ["score"], f"{scratch}/model").collect()}
    assert first[3] == first[4] == second[1] == 0.0 and abs(second[2] - first[1]) < 1e-15


def test_description_features_keep_the_variance(spark, sf001):
    found = tags.description_features(spark, sf001).collect()
    rows = read_table(spark, sf001, "listings").distinct().select("description").collect()
    sets = [{w.lower() for w in re.findall(r"[^\W\d_]+", r[0] or "")} for r in rows]
    _, _, cov = covariance(sets)
    variance = np.var([[r[f"text_{i}"] for i in range(1, 6)] for r in found], axis=0, ddof=1).sum()
    assert variance >= 0.99 * np.linalg.eigvalsh(cov)[-5:].sum()
    assert sorted(r["n_words"] for r in found) == sorted(map(len, sets))


def test_too_few_values(spark):
    with pytest.raises(ValueError, match="2 different values"):
        fit_value_components(spark.createDataFrame([(["a"],), ([],)], "values array<string>"), 2)
