"""Missing-value codes of the archive format: -99.9 for one-decimal measures, -999 for integers.

Integers are rounded half to even on the exact binary value (`rint`), as NumPy does;
`round` rounds half up and would differ on exact halves. There is no range check:
negative values and logger error codes pass through, and a real reading equal to a
missing code looks missing. A measure that neither of a request's headers names
stays null, so filling twice gives the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solarchive.layout import FLOAT_MEASURES, INT_MEASURES, KEY, MISSING_FLOAT, MISSING_INT
from solarchive.operators.timeseries import REQUEST_INPUTS_CTES, measure_bit


def _filled(measures: tuple[str, ...], code: float) -> Column:
    """The measures as one array of doubles, missing values as `code`; null where no header names the measure.

    One array keeps generated code short. An expression for each measure, inlined into the
    rendered lines, would be too long for the JVM to compile.
    """
    values = F.array(*[F.col(m).cast("double") for m in measures])
    bits = F.array(*[F.lit(measure_bit(m)) for m in measures])
    return F.zip_with(values, bits, lambda value, bit: F.when(
        F.col("named_mask").bitwiseAND(bit) != 0, F.when(value.isNull() | F.isnan(value), F.lit(code)).otherwise(value)
    ))


def floats_filled() -> Column:
    return _filled(FLOAT_MEASURES, MISSING_FLOAT)


def ints_filled() -> Column:
    return F.transform(_filled(INT_MEASURES, float(MISSING_INT)), lambda value: F.rint(value).cast("long"))


def _items(array: str, measures: tuple[str, ...]) -> dict[str, Column]:
    return {m: F.col(array)[i] for i, m in enumerate(measures)}


def fill_missing_float(aligned: DataFrame) -> DataFrame:
    """The six one-decimal measures with nulls replaced by -99.9 (needs the internal `named_mask` column)."""
    filled = aligned.select(*KEY, "ts", floats_filled().alias("floats"))
    return filled.select(*KEY, "ts", *[c.alias(m) for m, c in _items("floats", FLOAT_MEASURES).items()])


def fill_missing_int(aligned: DataFrame) -> DataFrame:
    """The thirteen integer measures with nulls replaced by -999, rounded ties to even, as BIGINT."""
    filled = aligned.select(*KEY, "ts", ints_filled().alias("ints"))
    return filled.select(*KEY, "ts", *[c.alias(m) for m, c in _items("ints", INT_MEASURES).items()])


def filled_frame(aligned: DataFrame) -> DataFrame:
    """The aligned frame with all 19 measures filled; internal columns kept."""
    filled = aligned.withColumns({"floats": floats_filled(), "ints": ints_filled()})
    return filled.withColumns({**_items("floats", FLOAT_MEASURES), **_items("ints", INT_MEASURES)})


FILLED_COLUMNS = (*KEY, "ts", *FLOAT_MEASURES, *INT_MEASURES)


def filled_minutes(aligned: DataFrame) -> DataFrame:
    return filled_frame(aligned).select(*FILLED_COLUMNS)


# Reference SQL (DuckDB): the filled minutes, over the aligned minutes of the alignment SQL.


def _sql_named(m: str) -> str:
    return f"(list_contains(sd_names, '{m}') OR list_contains(md_names, '{m}'))"


FILLED_CTES = REQUEST_INPUTS_CTES + ", filled AS (\n  SELECT station, file_year, file_month, ts, sd_names, md_names,\n" + ",\n".join(
    [f"    CASE WHEN {_sql_named(m)} THEN coalesce({m}, {MISSING_FLOAT}) END AS {m}" for m in FLOAT_MEASURES]
    + [f"    CASE WHEN {_sql_named(m)} THEN CAST(round_even(coalesce({m}, {MISSING_INT}), 0) AS BIGINT) END AS {m}"
       for m in INT_MEASURES]
) + "\n  FROM aligned\n)\n"

FILL_MISSING_FLOAT_SQL = FILLED_CTES + f"SELECT station, file_year, file_month, ts, {', '.join(FLOAT_MEASURES)} FROM filled"
FILL_MISSING_INT_SQL = FILLED_CTES + f"SELECT station, file_year, file_month, ts, {', '.join(INT_MEASURES)} FROM filled"
FILLED_MINUTES_SQL = FILLED_CTES + (
    f"SELECT station, file_year, file_month, ts, {', '.join(FLOAT_MEASURES)}, {', '.join(INT_MEASURES)} FROM filled"
)
