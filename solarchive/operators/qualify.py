"""Pre-qualification of normalised logger rows against named checks.

A check is a (name, predicate) pair; a row fails a check when the predicate is false
or null. The caller supplies the checks; this library's own
set (`default_checks`): the timestamp is present and each measure, when present, lies in a broad
physical range. Splitting is one projection, so valid and invalid rows come from a
single pass over the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Broad physical ranges of the measures, in W/m2, degrees Celsius, % and hPa.
MEASURE_RANGES = (
    ("glo_avg", -4.0, 2000.0), ("dir_avg", -4.0, 1500.0), ("dif_avg", -4.0, 1000.0),
    ("lw_calc_avg", 40.0, 700.0), ("tp_sfc", -80.0, 60.0), ("humid_sfc", 0.0, 100.0),
    ("press", 500.0, 1100.0),
)


def range_check(measure: str, low: float, high: float) -> tuple[str, Column]:
    c = F.col(measure)
    return f"{measure}_range", c.isNull() | c.between(low, high)


def default_checks() -> list[tuple[str, Column]]:
    """This library's checks: a timestamp is present and each measure lies in its broad range."""
    return [("ts_present", F.col("ts").isNotNull()), *[range_check(m, lo, hi) for m, lo, hi in MEASURE_RANGES]]


def with_failed_checks(rows: DataFrame, checks: Sequence[tuple[str, Column]] | None = None) -> DataFrame:
    """Adds `failed` (names of failed checks, in list order) and `valid` to every row."""
    checks = default_checks() if checks is None else checks
    flags = [F.when(~F.coalesce(pred, F.lit(False)), F.lit(name)) for name, pred in checks]
    failed = F.filter(F.array(*flags), lambda n: n.isNotNull()) if flags else F.array().cast("array<string>")
    return rows.withColumn("failed", failed).withColumn("valid", F.size("failed") == 0)


def split_valid_invalid(rows: DataFrame, checks: Sequence[tuple[str, Column]] | None = None) -> DataFrame:
    return with_failed_checks(rows, checks).select("path", "seq", "failed", "valid")


def write_split(rows: DataFrame, out_dir: str, checks: Sequence[tuple[str, Column]] | None = None) -> DataFrame:
    """Writes valid and invalid rows to `out_dir/valid` and `out_dir/invalid`; returns the split report."""
    checked = with_failed_checks(rows, checks)
    checked.write.mode("overwrite").parquet(f"{out_dir}/_checked")
    stored = rows.sparkSession.read.parquet(f"{out_dir}/_checked")
    stored.where("valid").drop("valid", "failed").write.mode("overwrite").parquet(f"{out_dir}/valid")
    stored.where("NOT valid").drop("valid").write.mode("overwrite").parquet(f"{out_dir}/invalid")
    return stored.select("path", "seq", "failed", "valid")
