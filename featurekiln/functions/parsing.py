"""Lenient text parsing that stays inside Spark's generated code.

Spark's own string-to-number cast accepts forms the feed must not (``1d``,
``.5``, ``Infinity``), and with ANSI mode on a plain cast of ``n/a`` fails
the job.  These expressions first check the text against the accepted
grammar and only then use ``try_cast``, so they give the same answer with
ANSI on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
# Code-list token: optional sign, digits, optional fraction that is dropped.
CODE_TOKEN_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# White space removed around numbers and tokens: blank, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove surrounding white space (blanks, tabs, line breaks) in one linear pass."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def parse_decimal(c: Column | str) -> Column:
    """Text to double; NULL for anything that is not a plain decimal number.

    '12', '-3.50', ' 1.25e+06 ' parse; 'n/a', '', '1 250 000', 'Infinity'
    and NULL give NULL.
    """
    text = strip_space(c)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_code_token(token: Column) -> Column:
    """One code-list token to int: fraction dropped, NULL if bad or too large."""
    text = strip_space(token)
    whole = F.regexp_extract(text, r"^([+-]?[0-9]+)", 1)
    return F.when(text.rlike(CODE_TOKEN_PATTERN), whole.try_cast("int"))


def parse_code_list(c: Column | str) -> Column:
    """Code-list text to array<int>, as the list encoder reads it.

    The first and last characters are dropped without checking that they
    are brackets, the rest is split on ',', and each token becomes an int
    or a NULL element.  Order and repeats are kept; NULL text gives NULL.
    """
    text = _col(c)
    inner = text.substr(F.lit(2), F.length(text) - F.lit(2))
    return F.transform(F.split(inner, ","), parse_code_token)


# One well-formed token between commas (or the ends): its integer part is captured.
_CODE_IN_LIST = r"(?:^|,)\s*([+-]?[0-9]+)(?:\.[0-9]+)?\s*(?=,|$)"


def well_formed_codes(c: Column | str) -> Column:
    """The integer codes of the well-formed tokens of a list text, bad tokens left out.

    Same tokens and values as ``parse_code_list`` without its NULL elements,
    computed with one regular expression per text and an element-wise
    ``try_cast``, all inside generated code.  NULL text gives NULL.
    """
    text = _col(c)
    inner = text.substr(F.lit(2), F.length(text) - F.lit(2))
    return F.regexp_extract_all(inner, F.lit(_CODE_IN_LIST), 1).try_cast("array<int>")


def range_slots(c: Column | str, width: int) -> Column:
    """Distinct codes of a list text inside 0 .. width - 1 (never NULL)."""
    return F.coalesce(valid_range_codes(well_formed_codes(c), width), F.array().cast("array<int>"))


def vocabulary_codes(c: Column | str, vocabulary: list[int]) -> Column:
    """Distinct codes of a list text that appear in the vocabulary (never NULL)."""
    known = F.filter(well_formed_codes(c), lambda x: x.isin([int(v) for v in vocabulary]))
    return F.coalesce(F.array_distinct(known), F.array().cast("array<int>"))


def valid_range_codes(codes: Column, width: int) -> Column:
    """Distinct non-NULL codes inside 0 .. width - 1."""
    kept = F.filter(codes, lambda x: x.isNotNull() & (x >= 0) & (x < width))
    return F.array_distinct(kept)


def vocabulary_slots(codes: Column, vocabulary: list[int]) -> Column:
    """Distinct 0-based slots of the codes found in the vocabulary.

    A code listed at several positions maps to its first position only.
    """
    vocab = F.array(*[F.lit(int(v)) for v in vocabulary]) if vocabulary else F.array().cast("array<int>")
    slots = F.transform(codes, lambda x: F.array_position(vocab, x).cast("int") - F.lit(1))
    return F.array_distinct(F.filter(slots, lambda s: s.isNotNull() & (s >= 0)))


def multi_hot(slots: Column, width: int) -> Column:
    """0/1 double vector of the given width with the listed slots set.

    A NULL slot array gives all zeros.  The slots go in as the one element of an
    array: named directly in the inner function, they would be computed for every slot.
    """
    safe = F.coalesce(slots, F.array().cast("array<int>"))

    def vector(found: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.lit(width - 1)),
            lambda i: F.when(F.array_contains(found, i), F.lit(1.0)).otherwise(F.lit(0.0)),
        )

    return F.transform(F.array(safe), vector)[0]


def multi_hot_range(codes: Column, width: int) -> Column:
    """Slot i is 1.0 when code i occurs; other codes and NULLs are ignored."""
    return multi_hot(valid_range_codes(codes, width), width)


def multi_hot_range_text(text: Column | str, width: int) -> Column:
    """``multi_hot_range`` straight from list text, via the well-formed codes (same result, no per-token parse)."""
    return multi_hot(well_formed_codes(text), width)


def multi_hot_vocabulary(codes: Column, vocabulary: list[int]) -> Column:
    """Slot j is 1.0 when the code at vocabulary position j occurs (first position only)."""
    return multi_hot(vocabulary_slots(codes, vocabulary), len(vocabulary))


def encode_label(c: Column | str, accepted: dict[str, int]) -> Column:
    """Exact label text to int; NULL for NULL and any other text."""
    out = None
    for text, value in accepted.items():
        out = (F if out is None else out).when(_col(c) == F.lit(text), F.lit(value))
    return out.cast("int")
