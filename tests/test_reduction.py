"""PCA reduction checked against a brute-force NumPy computation on the same rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from featurekiln.operators.categories import fit_levels
from featurekiln.operators.reduction import (
    ListSpec,
    apply_attribute_components,
    apply_list_loadings,
    fit_attribute_components,
    fit_list_loadings,
    list_cooccurrence,
    loadings_by_column,
    signed,
)
from featurekiln.plans import lists
from featurekiln.sources.tables import read_table


def _numpy_first_component(x: np.ndarray) -> np.ndarray:
    cov = np.cov(x, rowvar=False, ddof=1)
    values, vectors = np.linalg.eigh(cov)
    return signed(vectors[:, np.argmax(values)])


def _brute_multi_hot(texts, width):
    out = np.zeros((len(texts), width))
    for r, t in enumerate(texts):
        if t is None:
            continue
        inner = t[1:-1] if len(t) >= 2 else ""
        for tok in inner.split(","):
            tok = tok.strip()
            head = tok.split(".")[0] if tok.count(".") <= 1 else ""
            body = tok.lstrip("+-")
            if body and all(p.isdigit() for p in body.split(".")) and tok.count(".") <= 1 and "." not in (tok[-1], tok.lstrip("+-")[0]):
                v = int(head)
                if 0 <= v < width:
                    out[r, v] = 1.0
    return out


def test_sign_rule():
    assert list(signed(np.array([-0.5, 0.5, 0.1]))) == [0.5, -0.5, -0.1]
    assert list(signed(np.array([0.1, -0.7]))) == [-0.1, 0.7]


def test_range_list_loadings_match_numpy(spark, sf001):
    df = read_table(spark, sf001, "listings").select("listing_key", "list_security", "list_views")
    specs = [ListSpec("list_security", "list_security", width=12), ListSpec("list_views", "list_views", width=15)]
    fitted = loadings_by_column(fit_list_loadings(df, specs))
    pdf = df.toPandas()
    for spec in specs:
        x = _brute_multi_hot(list(pdf[spec.column]), spec.width)
        w = _numpy_first_component(x)
        assert np.allclose(fitted[spec.output], w, atol=1e-9)
        scores = apply_list_loadings(df, [spec], fitted).select("listing_key", spec.output).toPandas()
        assert np.allclose(np.sort(scores[spec.output].to_numpy()), np.sort(x @ w), atol=1e-9)


def test_vocabulary_list_loadings_match_numpy(spark, sf001):
    vocab = lists.vocabulary(spark, sf001)
    df = read_table(spark, sf001, "listings").select("list_equipment")
    spec = ListSpec("list_equipment", "list_equipment", vocabulary=tuple(vocab))
    fitted = loadings_by_column(fit_list_loadings(df, [spec]))["list_equipment"]
    vec = df.select(F.col("list_equipment")).toPandas()["list_equipment"]
    x = np.zeros((len(vec), len(vocab)))
    pos = {}
    for i, v in enumerate(vocab):
        pos.setdefault(v, i)
    for r, t in enumerate(vec):
        if t is None or len(t) < 2:
            continue
        for tok in t[1:-1].split(","):
            tok = tok.strip()
            if tok.lstrip("+-").isdigit() and int(tok) in pos:
                x[r, pos[int(tok)]] = 1.0
    assert np.allclose(fitted, _numpy_first_component(x), atol=1e-9)


def test_list_score_ignores_order_and_repeats(spark):
    rows = [("[1,2]",), ("[2,1]",), ("[2,2,1]",), ("[1,2,99]",), ("[0]",), ("[3]",), ("[]",), (None,)]
    df = spark.createDataFrame(rows, "codes string")
    spec = ListSpec("codes", "codes", width=4)
    fitted = loadings_by_column(fit_list_loadings(df, [spec]))
    scores = [r[0] for r in apply_list_loadings(df, [spec], fitted).collect()]
    assert scores[0] == pytest.approx(scores[1]) == pytest.approx(scores[2]) == pytest.approx(scores[3])
    assert scores[6] == 0.0 and scores[7] == 0.0


def test_width_and_vocabulary_are_exclusive():
    with pytest.raises(ValueError):
        ListSpec("c", "c", width=3, vocabulary=(1, 2))
    with pytest.raises(ValueError):
        ListSpec("c", "c")


def test_attribute_components_match_numpy(spark, sf001):
    names = lists.sparse_attributes(spark, sf001)
    df = read_table(spark, sf001, "listings").select("listing_key", *names)
    comps = fit_attribute_components(df, names, 5)
    pdf = df.toPandas()
    x = np.column_stack([pdf[n].astype(float).fillna(-1.0).to_numpy() for n in names])
    cov = np.cov(x, rowvar=False, ddof=1)
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1][:5]
    fitted = {(r["component"], r["column_name"]): r["loading"] for r in comps.collect()}
    for c, i in enumerate(order, start=1):
        w = signed(vectors[:, i])
        assert np.allclose([fitted[(c, n)] for n in names], w, atol=1e-9)
    scored = apply_attribute_components(df, comps).orderBy("listing_key").toPandas()
    ref = x[np.argsort(pdf["listing_key"].to_numpy(), kind="stable")] @ signed(vectors[:, order[0]])
    assert np.allclose(scored["pca_1"].to_numpy(), ref, atol=1e-6)


def test_attribute_components_need_rows_and_width(spark):
    df = spark.createDataFrame([(1.0, 2.0)], "a double, b double")
    with pytest.raises(ValueError):
        fit_attribute_components(df, ["a", "b"], 5)
    with pytest.raises(ValueError):
        fit_attribute_components(df, ["a", "b"], 2)


def test_cooccurrence_counts_every_pair_of_codes(spark, odd):
    rows = read_table(spark, odd, "listings")
    specs = [ListSpec("list_rooms", "room_list", width=80), ListSpec("list_equipment", "list_equipment", vocabulary=(10, 20, 10, 30, 140))]
    n, found = list_cooccurrence(rows, specs)
    assert n == rows.count()
    for spec in specs:
        index = {code: i for i, code in enumerate(spec.items())}
        expected = np.zeros((len(index), len(index)))
        for row in rows.select(spec.present(F.col(spec.column)).alias("codes")).collect():
            places = [index[code] for code in row["codes"]]
            expected[np.ix_(places, places)] += 1
        assert np.array_equal(found[spec.output], expected)


def test_category_ranks_follow_counts_then_labels(spark, odd):
    columns = ["id_ISO_3166_1", "mandate_origin", "floor_text"]
    rows = read_table(spark, odd, "listings").select(*columns)
    levels = fit_levels(rows, columns).where("label is not null").collect()
    pairs = rows.toPandas()
    for column in columns:
        counts = pairs[column].value_counts()
        expected = sorted(counts.index, key=lambda label: (-counts[label], label.encode()))
        found = {r["label"]: r["index"] for r in levels if r["column_name"] == column}
        assert found == {label: float(i) for i, label in enumerate(expected)}
