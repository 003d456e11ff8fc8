"""The upstream formatting job: raw logger day files to monthly formatted station CSV files.

Steps: normalise each raw logger table (header detection and name map), take the
station and file type from the collected-file path, pre-qualify the rows, then
render one CSV file per station, feed and month of the reading, valid and invalid
rows apart. Line 0 is the header; data lines follow in time order. The output has
the layout the archive job reads (`{root}/{EST}/{Solarimetricos|Meteorologicos}/{YYYY}/...`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solarchive.functions.paths import expected_feed_path
from solarchive.functions.text import plain_decimal
from solarchive.layout import DEFAULT_FEED_ROOT, MD_MEASURES, SD_MEASURES
from solarchive.operators.qualify import with_failed_checks
from solarchive.plans.sinks import write_named_text
from solarchive.sources.collected import file_type, station_columns
from solarchive.sources.logger import normalize_raw

FEED_MEASURES = {"SD": SD_MEASURES, "MD": MD_MEASURES}


def _csv_value(c):
    """A measure as CSV text: empty when missing."""
    return F.coalesce(plain_decimal(c), F.lit(""))


def formatted_lines(logger_lines: DataFrame, root: str = DEFAULT_FEED_ROOT, checks=None) -> DataFrame:
    """Lines of the monthly formatted files: `path`, `seq`, `line` and `valid` (which output they go to)."""
    rows = with_failed_checks(normalize_raw(logger_lines), checks)
    station = station_columns(F.col("path"))["station"]
    name = F.element_at(F.split(F.col("path"), "/"), -1)
    typed = rows.withColumns({"_station": F.upper(station), "feed": file_type(name)})
    typed = typed.where(F.col("_station").isNotNull() & F.col("feed").isin("SD", "MD") & F.col("ts").isNotNull())
    per_feed = []
    for feed, measures in FEED_MEASURES.items():
        part = typed.where(F.col("feed") == feed)
        target = expected_feed_path(F.col("_station"), F.year("ts"), F.month("ts"), feed, root)
        values = [
            F.col("_station"), F.date_format("ts", "yyyy-MM-dd HH:mm:ss"), F.year("ts").cast("string"),
            F.dayofyear("ts").cast("string"), (F.hour("ts") * 60 + F.minute("ts")).cast("string"),
            *[_csv_value(F.col(m)) for m in measures],
        ]
        header = ",".join(("acronym", "timestamp", "year", "day", "min", *measures))
        per_feed.append(part.select(
            target.alias("out_path"), "valid", "ts", F.col("path").alias("source"), F.col("seq").alias("source_seq"),
            F.concat_ws(",", *values).alias("line"), F.lit(header).alias("header"),
        ))
    body = per_feed[0].unionByName(per_feed[1])
    order = Window.partitionBy("out_path", "valid").orderBy("ts", "source", "source_seq")
    numbered = body.withColumn("seq", F.row_number().over(order).cast("long"))
    headers = numbered.groupBy("out_path", "valid").agg(F.first("header").alias("line")).withColumn("seq", F.lit(0).cast("long"))
    return headers.select(F.col("out_path").alias("path"), "seq", "line", "valid").unionByName(
        numbered.select(F.col("out_path").alias("path"), "seq", "line", "valid")
    )


def format_logger_files(logger_lines: DataFrame, out_dir: str, root: str = DEFAULT_FEED_ROOT) -> DataFrame:
    """Writes valid lines under `out_dir/valid` and invalid ones under `out_dir/invalid`, one file per month.

    Returns one row per written file: `path` (the formatted-layout path), `valid`,
    `n_lines` and `n_bytes`.
    """
    lines = formatted_lines(logger_lines, root)
    results = []
    for valid, folder in ((True, "valid"), (False, "invalid")):
        part = lines.where(F.col("valid") == valid).withColumn("_name", F.regexp_replace("path", "^/+", ""))
        written = write_named_text(part, "_name", "seq", "line", f"{out_dir.rstrip('/')}/{folder}")
        results.append(written.select(
            F.concat(F.lit("/"), F.col("name")).alias("path"), F.lit(valid).alias("valid"), "n_lines", "n_bytes"
        ))
    return results[0].unionByName(results[1])
