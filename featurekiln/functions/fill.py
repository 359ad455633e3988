"""Type-driven gap filling and infinity replacement.

The feature table must be numeric and free of NULLs.  Each column is filled
according to its Spark type: numbers keep their type with -1 for NULL,
booleans become 1/0/-1, text is parsed as a decimal number or becomes -1.
NaN is kept on purpose, and other types (timestamps) pass through.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurekiln.functions.parsing import parse_decimal


def fill_by_type(name: str, data_type: T.DataType) -> Column:
    """Filled version of column ``name`` of type ``data_type``, keeping its name."""
    c = F.col(name)
    if isinstance(data_type, T.BooleanType):
        out = F.coalesce(c.cast("int"), F.lit(-1))
    elif isinstance(data_type, T.NumericType):
        out = F.coalesce(c, F.lit(-1).cast(data_type))
    elif isinstance(data_type, T.StringType):
        out = F.coalesce(parse_decimal(c), F.lit(-1.0))
    else:
        out = c
    return out.alias(name)


def replace_neg_infinity(c: Column | str, value: float = -1.0) -> Column:
    """-Infinity becomes ``value``; NULL, NaN and +Infinity stay."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col == F.lit(float("-inf")), F.lit(value)).otherwise(col)


def is_finite(c: Column) -> Column:
    """True for a non-NULL value that is neither NaN nor an infinity."""
    return c.isNotNull() & ~F.isnan(c) & (c != F.lit(float("inf"))) & (c != F.lit(float("-inf")))


MICROS_PER_DAY = 86_400_000_000


def utc_day(ts) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_day_end(ts) -> Column:
    """The instant the UTC day of ``ts`` ends (the next midnight, UTC)."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros((F.floor(F.unix_micros(col) / F.lit(MICROS_PER_DAY)) + 1) * F.lit(MICROS_PER_DAY))
