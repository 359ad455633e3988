"""Delivered CSV lines against a plain parser that reads character by character."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import Counter, defaultdict

import pytest

from featurekiln.plans import deliveries, features
from featurekiln.schema import LISTING_DDL
from featurekiln.sources.delivery_lines import delivered_listings, read_delivery_lines
from featurekiln.sources.listing_csv import read_listing_csv
from featurekiln.sources.tables import materialize, read_table

TYPES = dict(column.split() for column in LISTING_DDL.split(", "))
del TYPES["batch_id"], TYPES["received_at"]
NUMBER = r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"


def record_fields(line):
    """The field texts of a record, or None if a quote is misplaced."""
    found, i = [], 0
    while True:
        text = ""
        if line[i : i + 1] == '"':
            i += 1
            while line[i : i + 2] == '""' or line[i : i + 1] not in ('"', ""):
                text += line[i]
                i += 2 if line[i : i + 2] == '""' else 1
            if line[i : i + 1] != '"' or line[i + 1 : i + 2] not in (",", ""):
                return None
            i += 1
        else:
            while line[i : i + 1] not in (",", ""):
                text += line[i]
                i += 1
        found.append(text)
        if i >= len(line):
            return found
        i += 1


def value_of(text, kind):
    """The value, or an error if the text has another form."""
    if text == "":
        return None
    if kind in ("bigint", "int"):
        value, bits = int(re.fullmatch(r"-?[0-9]+", text)[0]), 63 if kind == "bigint" else 31
        assert -(2**bits) <= value < 2**bits
        return value
    if kind == "double":
        if text in ("NaN", "Infinity", "-Infinity"):
            return float(text)
        value = float(re.fullmatch(NUMBER, text)[0])
        assert math.isfinite(value)
        return value
    if kind == "boolean":
        return {"true": True, "false": False}[text]
    if kind == "timestamp":
        return dt.datetime.strptime(re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{6}Z", text)[0], "%Y-%m-%dT%H:%M:%S.%fZ")
    return text


def read_plainly(lines):
    """For each data line its reason or its values."""
    headers = {batch: record_fields(line) for batch, number, line in lines if number == 1}
    found = {}
    for batch, number, line in lines:
        if number == 1 or not line.strip(" \t\n\x0b\f\r"):
            continue
        names, fields = headers.get(batch), record_fields(line)
        if not names or len(set(names)) < len(names) or not {"listing_key", "agency_id"} <= set(names):
            found[batch, number] = "bad_header"
        elif fields is None or len(fields) != len(names):
            found[batch, number] = "malformed"
        else:
            texts = dict(zip(names, fields, strict=True))
            try:
                row = {name: value_of(texts.get(name, ""), kind) for name, kind in TYPES.items()}
                found[batch, number] = "missing_key" if None in (row["listing_key"], row["agency_id"]) else row
            except (TypeError, AssertionError, KeyError, ValueError):
                found[batch, number] = "bad_value"
    return found


#: Made-up records of small files: (batch, line number, record).
MADE_UP = [
    (1, 1, 'agency_id,"listing_key",updated_at,surf_max,has_lift,floor_text,unknown'),
    (1, 2, '5,7,2025-07-10T08:30:17.730704Z,1.5E3,true,"a ""b"", c\nd",x'), (1, 3, '5,7,,Infinity,,,'), (1, 4, '"5","7","","","","",""'),
    (1, 5, '5,7,,,,"open,,'), (1, 6, '5,7,,,,"a"b,'), (1, 7, "5,7"), (1, 8, ""), (1, 9, " \t"), (1, 10, '5,7,,,,a"b",'),
    (1, 11, "5,7,2025-02-30T08:30:17.730704Z,,,,"), (1, 12, "5,99999999999999999999,,,,,"), (1, 13, "5,7,,1e999,,,"), (1, 14, "5,7,, 1,,,"),
    (1, 15, "5,,,,,,"), (1, 16, "5,7,,,TRUE,,"), (1, 17, "5,7,,NaN,false,,"), (1, 18, "5,7,10/07/2025,,,,"), (1, 19, ",,,x,,,"), (1, 20, "--"),
    (2, 1, "agency_id,surf_max"), (2, 2, "1,2"), (3, 2, "no header"), (4, 1, "listing_key,agency_id,agency_id"), (4, 2, "1,2,2"),
    (5, 1, 'listing_key,"agency_id'), (5, 2, "1,2"), (6, 1, "listing_key,agency_id,,x"), (6, 2, "1,2,3," + "long " * 50_000),
    (6, 3, '1,2,3,"' + '""' * 100_000 + '"'),
]


def plain(value):
    return "nan" if isinstance(value, float) and math.isnan(value) else value


def compared(read, lines):
    expected = read_plainly(lines)
    rows = {(r["batch_id"], r["line_no"]): r for r in read.collect()}
    assert set(rows) == set(expected)
    for key, found in expected.items():
        if isinstance(found, str):
            assert rows[key]["reason"] == found, key
        else:
            assert rows[key]["reason"] is None, key
            assert {n: plain(rows[key][n]) for n in TYPES} == {n: plain(v) for n, v in found.items()}
    return expected


def test_every_reason(spark):
    lines = spark.createDataFrame(MADE_UP, "batch_id long, line_no long, line string")
    expected = compared(read_delivery_lines(lines), MADE_UP)
    assert Counter(v for v in expected.values() if isinstance(v, str)) == {"bad_header": 4, "malformed": 4, "bad_value": 7, "missing_key": 1}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_delivered_files(spark, request, folder):
    tables = request.getfixturevalue(folder)
    lines = [tuple(r) for r in read_table(spark, tables, "delivery_lines").select("batch_id", "line_no", "line").collect()]
    expected = compared(read_delivery_lines(read_table(spark, tables, "delivery_lines")), lines)
    manifest = {r["batch_id"]: r for r in read_table(spark, tables, "listing_batches").collect()}
    accepted = Counter(batch for (batch, _), v in expected.items() if not isinstance(v, str))
    texts = {(batch, number): line for batch, number, line in lines}
    rejected = deliveries.rejected_csv_lines(spark, tables).collect()
    assert sorted(map(tuple, rejected)) == sorted(
        (b, manifest[b]["source_file"], n, v, texts[b, n], manifest[b]["declared_rows"], accepted[b])
        for (b, n), v in expected.items() if isinstance(v, str)
    )


def test_source_lines(spark, odd):
    lines = [tuple(r) for r in read_table(spark, odd, "delivery_lines").select("batch_id", "line_no", "line").collect()]
    headers = {batch: record_fields(line) for batch, number, line in lines if number == 1}
    by_line = defaultdict(list)
    comparable = lambda row, batch: (batch, *("" if row[n] is None else plain(row[n]) for n in TYPES if n in headers[batch]))
    for (batch, number), row in read_plainly(lines).items():
        if not isinstance(row, str):
            by_line[comparable(row, batch)].append(number)
    rows = Counter(tuple((n, plain(v)) for n, v in r.asDict().items()) for r in read_table(spark, odd, "listings").collect())
    expected = []
    for row, n_rows in rows.items():
        row = dict(row)
        if row["batch_id"] in headers:
            expected.append((row["listing_key"], row["batch_id"], row["updated_at"], n_rows, sorted(by_line[comparable(row, row["batch_id"])])))
    found = [(r["listing_key"], r["batch_id"], r["updated_at"], r["n_rows"], r["line_nos"]) for r in deliveries.listing_source_lines(spark, odd).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    assert any(len(lines) > 1 for *_, lines in found)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_lost_and_altered_lines(spark, request, scratch, folder):
    tables = request.getfixturevalue(folder)
    lines = [tuple(r) for r in read_table(spark, tables, "delivery_lines").select("batch_id", "line_no", "line").collect()]
    headers = {batch: sorted(set(record_fields(line)) & set(TYPES)) for batch, number, line in lines if number == 1}
    values = lambda row, batch: tuple("" if row[n] is None else plain(row[n]) for n in headers[batch])
    delivered = {key: values(row, key[0]) for key, row in read_plainly(lines).items() if not isinstance(row, str)}
    stored = {(r["batch_id"], values(r, r["batch_id"])) for r in read_table(spark, tables, "listings").collect() if r["batch_id"] in headers}
    spare = defaultdict(list)
    for batch, row in stored - {(batch, row) for (batch, _), row in delivered.items()}:
        if "listing_key" in headers[batch]:
            spare[batch, row[headers[batch].index("listing_key")]].append(row)
    expected = {}
    for (batch, number), row in delivered.items():
        if (batch, row) not in stored:
            others = spare[batch, row[headers[batch].index("listing_key")]]
            changes = [[n for n, a, b in zip(headers[batch], row, other) if a != b] for other in others]
            expected[batch, number] = min(changes, key=lambda names: (len(names), names)) if changes else None
    found = deliveries.lost_delivery_lines(spark, tables, f"{scratch}/restored").collect()
    assert {(r["batch_id"], r["line_no"]): r["changed_columns"] for r in found} == expected and len(found) == len(expected)
    assert all((r["status"] == "lost") == (r["changed_columns"] is None) for r in found)
    restored = spark.read.parquet(f"{scratch}/restored")
    assert restored.columns == read_table(spark, tables, "listings").columns
    assert Counter((r["batch_id"], r["listing_key"]) for r in restored.collect()) == Counter(
        (r["batch_id"], r["listing_key"]) for r in found if r["status"] == "lost"
    )
    if folder == "sf001":
        assert {r["status"] for r in found} == {"lost", "altered"}


def test_features_equal_those_of_the_same_listings(spark, sf001, scratch):
    read = materialize(read_delivery_lines(read_table(spark, sf001, "delivery_lines")), f"{scratch}/read")
    listings = delivered_listings(read, read_table(spark, sf001, "listing_batches"))
    others = [read_table(spark, sf001, name) for name in ("rate_fetches", "resource_lines")]
    expected = features.run_feature_job(spark, listings, *others, f"{scratch}/features", f"{scratch}/models")
    found = deliveries.delivery_csv_features(spark, sf001)
    canon = lambda rows: sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows.drop("id").collect()), key=repr)
    assert found.columns == list(features.FEATURE_COLUMNS)
    assert repr(canon(found)) == repr(canon(expected))


def test_files_with_columns_in_another_order(spark, scratch):
    with open(f"{scratch}/a.csv", "w") as a, open(f"{scratch}/b.csv", "w") as b:
        a.write('agency_id,listing_key,unknown,floor_text\n1,2,x,"two\nlines"\n1,2,x\n')
        b.write("listing_key,agency_id\n4,3\n")
    rows, rejected = read_listing_csv(spark, f"{scratch}/*.csv", staging=f"{scratch}/staging")
    assert sorted(map(tuple, rows.select("listing_key", "agency_id", "floor_text").collect())) == [(2, 1, "two\nlines"), (4, 3, None)]
    assert [(r["source_file"][-5:], r["line_no"], r["reason"], r["line"]) for r in rejected.collect()] == [("a.csv", 3, "malformed", "1,2,x")]
