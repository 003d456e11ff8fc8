"""Consolidating the formatted feed files into one Parquet base per feed kind.

Values are carried as parsed, with no deduplication or filtering: off-grid,
out-of-month and repeated readings stay. Besides the 19 measures, every other
header column of the files is carried as text (missing-value tokens as null), so
the base keeps what each file held. The set of extra names is the only thing taken
to the driver: a handful of distinct header names, not data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarchive.layout import DEFAULT_FEED_ROOT, MEASURES
from solarchive.functions.text import null_if_token
from solarchive.session import shared_dir
from solarchive.sources.feed_csv import READING_COLUMNS, FeedScan, bind_lines, field_at, place_of

BASE_SCHEMA = (
    "path STRING, seq BIGINT, station STRING, file_year INT, file_month INT, feed STRING, ts TIMESTAMP_NTZ, "
    + ", ".join(f"{m} DOUBLE" for m in MEASURES)
)


def extra_columns(scan: FeedScan, reserved: tuple[str, ...] = READING_COLUMNS) -> dict[str, str]:
    """Column names for all header names but the timestamp and the 19 measures, over all files.

    A name keeps its spelling unless it equals another column's, upper and lower case
    apart; then `header_`, and a number if need be, make it different.
    """
    names = scan.files.select(F.explode("names").alias("name")).distinct()
    taken, columns = {c.lower() for c in reserved}, {}
    for name in sorted(r["name"] for r in names.collect() if r["name"] and r["name"] not in ("timestamp", *MEASURES)):
        column, k = name, 1
        while column.lower() in taken:
            column, k = f"header_{name}" if k == 1 else f"header_{name}_{k}", k + 1
        taken.add(column.lower())
        columns[name] = column
    return columns


def base_rows(scan: FeedScan, extras: dict[str, str], failed: DataFrame) -> DataFrame:
    """Readings of the files that are not in `failed`, with every extra header column as text."""
    files = scan.files.withColumn("extra_places", F.array(*[place_of(e) for e in extras]).cast("array<int>"))
    parsing = files.join(failed.select("path"), "path", "left_anti")
    rows = bind_lines(scan.lines, parsing, scan.separator).where("is_data")
    texts = rows.withColumn("extra_texts", F.transform("extra_places", lambda p: null_if_token(field_at(p))))
    return texts.select(*READING_COLUMNS, *[F.col("extra_texts")[i].alias(c) for i, c in enumerate(extras.values())])


def failed_files(scan: FeedScan) -> DataFrame:
    """The files that do not parse with their first offending line, checkpointed so that their lines are checked once."""
    shared_dir(scan.lines.sparkSession)
    return scan.summary().where("failed").select(
        "path", F.col("first_failure.seq").alias("seq"), F.col("first_failure.reason").alias("reason")
    ).checkpoint(eager=True)


def consolidate_parquet(feed_lines: DataFrame, out_dir: str, root: str = DEFAULT_FEED_ROOT) -> DataFrame:
    """Writes the base under `out_dir`, one table per feed kind, and the failing files.

    `out_dir/feed=SD` and `out_dir/feed=MD` are the two tables, each partitioned by
    station and file_year; `out_dir/_failed` lists the files that do not parse with
    their first offending line. Returns the consolidated rows read back.
    """
    spark = feed_lines.sparkSession
    scan = FeedScan(feed_lines, root)
    out_dir = out_dir.rstrip("/")
    failed = failed_files(scan)
    rows = base_rows(scan, extra_columns(scan), failed)
    (rows.hint("rebalance", "feed", "station", "file_year")
         .write.mode("overwrite").partitionBy("feed", "station", "file_year").parquet(out_dir))
    failed.write.mode("overwrite").parquet(f"{out_dir}/_failed")
    return read_base(spark, out_dir)


def read_base(spark, out_dir: str) -> DataFrame:
    """The consolidated rows of both feed tables with the fixed reading columns; a feed without rows has no folder."""
    return spark.read.schema(BASE_SCHEMA).parquet(out_dir).where("feed IN ('SD', 'MD')").select(*READING_COLUMNS)
