"""Column helpers shared by the operators that work with DataFrame functions alone."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: ASCII white space: blank and the characters from tab to carriage return.
SPACE = " \t\n\x0b\f\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body's lambdas use it."""
    return F.transform(F.array(value), body)[0]


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other letter as it is."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def running_sums(values: Column, block: int = 256) -> Column:
    """The sum of each array element and all before it, in blocks, so that very long arrays take no quadratic time."""

    def summed(part: Column) -> Column:
        start = F.array().cast("array<long>")
        return F.aggregate(
            part, start,
            lambda sums, x: F.concat(sums, F.array(F.coalesce(F.get(sums, F.size(sums) - 1), F.lit(0)) + x)),
        )

    def shifted(parts: Column) -> Column:
        def one(part: Column, i: Column) -> Column:
            before = F.aggregate(F.slice(parts, 1, i), F.lit(0).cast("long"), lambda total, p: total + F.get(p, F.size(p) - 1))
            return let(before, lambda offset: F.transform(part, lambda x: x + offset))

        return F.flatten(F.transform(parts, one))

    def parts(longs: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(longs), F.lit(block))
        return let(F.transform(starts, lambda at: summed(F.slice(longs, at, block))), shifted)

    return F.when(F.size(values) > 0, let(values.cast("array<long>"), parts)).otherwise(F.array().cast("array<long>"))


def matches(text: Column, pattern: str) -> Column:
    """All matches, leftmost first, as an array of (start, end, value, before, after).

    Positions are in characters; ``before`` and ``after`` are the texts between a
    match and its neighbours.
    """

    def placed(parts: Column) -> Column:
        found, between = parts["found"], parts["between"]
        lengths = F.transform(found, lambda value, i: F.length(F.get(between, i)) + F.length(value))
        return let(running_sums(lengths), lambda ends: F.transform(found, lambda value, i: F.struct(
            (F.get(ends, i) - F.length(value)).alias("start"), F.get(ends, i).alias("end"), value.alias("value"),
            F.get(between, i).alias("before"), F.get(between, i + 1).alias("after"))))

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return let(F.struct(found.alias("found"), F.split(text, pattern, -1).alias("between")), placed)
