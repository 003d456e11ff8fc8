"""Column expressions for text fields: null tokens, decimals, date-times and fixed-width output.

All of them are built-in Spark expressions, so they run inside whole-stage code
generation on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from solarchive.layout import NULL_TOKENS

# A decimal number: optional sign, digits with an optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"
# A wall-clock date-time, date and time separated by a space or a T.
DATETIME_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})\z"


def drop_trailing_cr(col: Column) -> Column:
    """The line without one CR at its end (files written with CR LF endings)."""
    return F.regexp_replace(col, "\r\\z", "")


def strip_leading_blanks(col: Column) -> Column:
    """The text without leading spaces and tabs."""
    return F.regexp_replace(col, "^[ \t]+", "")


def null_if_token(col: Column, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Null when the field is one of the missing-value tokens, else the field."""
    return F.when(~col.isin(*tokens), col)


def plain_decimal(col: Column) -> Column:
    """A double as text without an exponent, so that `is_decimal` accepts it; at most 18 decimals."""
    text = col.cast("string")
    long_form = F.regexp_replace(col.try_cast("decimal(38,18)").cast("string"), r"\.?0+$", "")
    return F.when(text.contains("E"), F.coalesce(long_form, F.format_string("%.0f", col))).otherwise(text)


def is_decimal(col: Column) -> Column:
    return col.rlike(DECIMAL_PATTERN)


def all_decimal(texts: Column, numbers: Column) -> Column:
    """True when every text of an array that is not null is a decimal number; `numbers` are the texts cast to doubles.

    The cast also reads exponents, suffixes and names such as Infinity. Texts of nothing but digits,
    signs and points are cast just when they are decimals, so one search over all of them is enough.
    """
    plain = ~F.array_join(texts, "").rlike("[^0-9+.-]")
    return plain & (F.size(F.array_compact(texts)) == F.size(F.array_compact(numbers)))


def parse_decimal(col: Column) -> Column:
    """The field as a double when it is a decimal number, else null."""
    return F.when(is_decimal(col), col.try_cast("double"))


def parse_datetime_ntz(col: Column) -> Column:
    """`yyyy-MM-dd HH:mm:ss` (space or T) as TIMESTAMP_NTZ; null for other forms or impossible dates."""
    return F.when(col.rlike(DATETIME_PATTERN), col.try_cast("timestamp_ntz"))


def one_decimal(col: Column) -> Column:
    """A double printed with one decimal: its exact binary value rounded half to even, sign kept (-0.0)."""
    return F.call_function("format_number", col.cast("double"), F.lit("0.0"))


def fixed_width(layout: Sequence[tuple[str | None, int, str]], values: dict[str, Column]) -> Column:
    """One right-aligned, space-padded line from a layout of (field, width, kind).

    Widths are minimums: a wider value lengthens the line instead of being cut.
    """
    fmt = []
    args = []
    for name, width, kind in layout:
        if kind == "blank":
            fmt.append(" " * width)
        elif kind == "int":
            fmt.append(f"%{width}d")
            args.append(values[name].cast("long"))
        elif kind == "f1":
            fmt.append(f"%{width}s")
            args.append(one_decimal(values[name]))
        else:
            raise ValueError(f"unknown field kind {kind!r}")
    return F.format_string("".join(fmt), *args)


def split_lines(col: Column) -> Column:
    """Lines of a whole text: split at LF, CR LF or a lone CR; a final terminator adds no empty line."""
    body = F.regexp_replace(col, "(\r\n|\r|\n)\\z", "")
    return F.split(body, "\r\n|\r|\n", -1)


def ascii_printable(col: Column) -> Column:
    """True when every character is in ASCII 32 to 126."""
    return ~col.rlike("[^\\x20-\\x7E]")
