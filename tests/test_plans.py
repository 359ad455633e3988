"""Physical plans: no Python in the row path, pruned scans, no shuffle of the big table when encoding."""

from __future__ import annotations

import contextlib
import io

import pytest

from featurekiln.operators.cleaning import fit_infinity_caps
from featurekiln.plans import batches, categories
from featurekiln.plans import features as feature_jobs
from featurekiln.schema import DEFAULT_ROLES
from featurekiln.sources import rates, resources
from featurekiln.sources.tables import materialize, read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas", "MapInArrow")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("money_mode", ["as_of", "arrival"])
def test_feature_encoding_does_not_shuffle_rows(spark, tiny, scratch, money_mode):
    listings = read_table(spark, tiny, "listings")
    fetches = read_table(spark, tiny, "rate_fetches")
    lines = read_table(spark, tiny, "resource_lines")
    distinct = materialize(listings.dropDuplicates(), f"{scratch}/distinct")
    models = feature_jobs.fit_or_load_models(
        spark, distinct, f"{scratch}/models", resources.load_vocabulary(lines), resources.load_sparse_attributes(lines)
    )
    bounds = list(DEFAULT_ROLES.capped_bounds)
    fitted = fit_infinity_caps(distinct.select(*bounds), bounds, DEFAULT_ROLES.cap_fallback).collect()
    caps = {r["column_name"]: float(r["cap"]) for r in fitted} if money_mode == "as_of" else None
    encoded = feature_jobs.encode(distinct, models, money_mode, fetches, as_of=rates.latest_snapshot_time(fetches), caps=caps)
    text = plan_text(encoded)
    assert "SortMergeJoin" not in text and "ShuffledHashJoin" not in text
    exchanges = [line for line in text.splitlines() if "Exchange" in line and "Broadcast" not in line and line.lstrip().startswith(("+-", ":-", "Exchange", "("))]
    assert not [line for line in exchanges if "hashpartitioning" in line.lower()]
