"""Text parsing expressions on small rows, including malformed ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from featurekiln.functions.fill import fill_by_type, replace_neg_infinity
from featurekiln.functions.parsing import (
    encode_label,
    multi_hot,
    multi_hot_range,
    multi_hot_vocabulary,
    parse_code_list,
    parse_decimal,
)


def _one(spark, value, expr, ddl="s string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).collect()[0]["r"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("12", 12.0), ("-3.50", -3.5), ("1.250000e+06", 1250000.0), (" 42 ", 42.0), ("+5", 5.0),
        ("n/a", None), ("", None), ("1 250 000", None), ("Infinity", None), ("NaN", None),
        ("1d", None), (".5", None), ("0x10", None), (None, None), ("7\n", 7.0),
    ],
)
def test_parse_decimal(spark, text, expected):
    assert _one(spark, text, parse_decimal("s")) == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("[1, 4]", [1, 4]), ("[]", [None]), ("[ ]", [None]), ("", [None]), ("7", [None]),
        ("{3,4}", [3, 4]), ("[a,2]", [None, 2]), ("[1.9]", [1]), (" [0,1] ", [None, None]),
        ("1,2", [None, None]), ("[-1,2]", [-1, 2]), ("[1;3]", [None]), ('["1"]', [None]),
        ("[99999999999]", [None]), ("[2,2,2]", [2, 2, 2]), (None, None),
    ],
)
def test_parse_code_list(spark, text, expected):
    assert _one(spark, text, parse_code_list("s")) == expected


def test_multi_hot_range_ignores_repeats_out_of_range_and_nulls(spark):
    got = _one(spark, "[2,2,-1,7,a,0]", multi_hot_range(parse_code_list("s"), 4))
    assert got == [1.0, 0.0, 1.0, 0.0]
    assert _one(spark, None, multi_hot_range(parse_code_list("s"), 3)) == [0.0, 0.0, 0.0]


def test_multi_hot_vocabulary_uses_first_position(spark):
    vocab = [10, 20, 10, 30]
    assert _one(spark, "[10,30,99]", multi_hot_vocabulary(parse_code_list("s"), vocab)) == [1.0, 0.0, 0.0, 1.0]


@pytest.mark.parametrize(
    "text, expected",
    [("interested", 1), ("not_interested", 0), ("Interested", None), (" interested", None), ("maybe", None), ("", None), (None, None)],
)
def test_encode_label(spark, text, expected):
    assert _one(spark, text, encode_label("s", {"interested": 1, "not_interested": 0})) == expected


def test_fill_by_type(spark):
    from pyspark.sql import types as T

    df = spark.createDataFrame(
        [(None, None, None, None), (True, 3, float("nan"), "0 "), (False, None, 2.5, "ground")],
        "b boolean, i int, d double, s string",
    )
    rows = df.select(*[fill_by_type(f.name, f.dataType) for f in df.schema.fields]).collect()
    assert [tuple(r) for r in rows][0] == (-1, -1, -1.0, -1.0)
    assert rows[1]["b"] == 1 and rows[1]["i"] == 3 and rows[1]["s"] == 0.0
    assert rows[1]["d"] != rows[1]["d"]  # NaN stays
    assert rows[2]["b"] == 0 and rows[2]["s"] == -1.0
    types = {f.name: f.dataType for f in df.select(*[fill_by_type(f.name, f.dataType) for f in df.schema.fields]).schema.fields}
    assert isinstance(types["i"], T.IntegerType) and isinstance(types["b"], T.IntegerType)


def test_replace_neg_infinity(spark):
    df = spark.createDataFrame([(float("-inf"),), (float("inf"),), (None,), (3.0,)], "x double")
    assert [r[0] for r in df.select(replace_neg_infinity("x")).collect()] == [-1.0, float("inf"), None, 3.0]


def test_parsing_same_with_ansi_off(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert _one(spark, "n/a", parse_decimal("s")) is None
        assert _one(spark, "[a,2]", parse_code_list("s")) == [None, 2]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_range_vector_from_text_equals_parsed_path(spark, odd):
    from featurekiln.functions.parsing import multi_hot_range_text
    from featurekiln.sources.tables import read_table

    df = read_table(spark, odd, "listings").select("list_rooms", "list_security")
    rows = df.select(
        multi_hot_range(parse_code_list("list_rooms"), 80).alias("a"), multi_hot_range_text("list_rooms", 80).alias("b"),
        multi_hot_range(parse_code_list("list_security"), 12).alias("c"), multi_hot_range_text("list_security", 12).alias("d"),
    ).collect()
    assert all(r["a"] == r["b"] and r["c"] == r["d"] for r in rows)


def test_slots_are_computed_once_for_a_vector(spark):
    # A random slot made up for the test: computed anew for each element, it would be set several times or never.
    slot = F.array(F.floor(F.rand(7) * 50).cast("int"))
    vectors = spark.range(200).select(multi_hot(slot, 50).alias("v")).collect()
    assert [sum(r["v"]) for r in vectors] == [1.0] * 200
