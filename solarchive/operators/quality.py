"""Data-quality reports over feed files and filled minutes.

All are aggregations by file or by station-month over frames that are already
partitioned by `path` (readings, kept readings), so they add no shuffle of the
readings themselves; per-measure counts are taken in one pass and unpivoted after
aggregation, when only one row per station-month is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solarchive.layout import FLOAT_MEASURES, KEY, MEASURES, MINUTES_PER_DAY, MISSING_FLOAT, MISSING_INT
from solarchive.operators.render import RECORDS_CTES
from solarchive.operators.timeseries import KEPT_CTES, REQUEST_INPUTS_CTES, minute_of_day
from solarchive.operators.requests import month_bound_columns
from solarchive.sources.collected import CATALOG_FILES_SQL
from solarchive.sources.feed_csv import FEED_SCAN_CTES
from solarchive.sources.feed_files import AVAILABLE_STATION_MONTHS_SQL

# Averages that show a sensor's typical day.
TYPICAL_MEASURES = ("glo_avg", "dir_avg", "dif_avg", "lw_calc_avg")


def _in_file_month(ts: Column) -> Column:
    return (F.year(ts) == F.col("file_year")) & (F.month(ts) == F.col("file_month"))


def _whole_minute(ts: Column) -> Column:
    return F.second(ts) == 0


def unmatched_readings(readings: DataFrame) -> DataFrame:
    """Readings off the whole minute ('off_grid') or on a whole minute outside their file's month."""
    ts = F.col("ts")
    reason = (
        F.when(~_whole_minute(ts), F.lit("off_grid"))
        .when(~_in_file_month(ts), F.lit("out_of_month"))
    )
    return (
        readings.where(ts.isNotNull())
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("path", "seq", "ts", "reason", F.year("ts").alias("ts_year"), F.month("ts").alias("ts_month"))
    )


def feed_coverage(files: DataFrame, bound: DataFrame) -> DataFrame:
    """Per feed file: lines, junk, repeated, off-grid and out-of-month readings, and minutes covered.

    `files` has one row per file header and `bound` the lines after the headers. The four
    reading counts are null for files that fail.
    """
    ts = F.col("ts")
    timed = F.col("is_data") & ts.isNotNull()
    first = F.row_number().over(Window.partitionBy("path", "ts", "is_data").orderBy("seq")) == 1
    per_file = bound.withColumn("_first", first).groupBy("path").agg(
        F.count("*").alias("_n_body"),
        F.count_if("is_data").alias("n_data"),
        F.max(F.col("reason").isNotNull()).alias("failed"),
        F.count_if(timed & ~_whole_minute(ts)).alias("n_off_grid"),
        F.count_if(timed & _whole_minute(ts) & ~_in_file_month(ts)).alias("n_out_of_month"),
        F.count_if(timed & ~F.col("_first")).alias("n_duplicates"),
        F.count_if(timed & F.col("_first") & _whole_minute(ts) & _in_file_month(ts)).alias("n_minutes"),
    )
    month_minutes = F.dayofmonth(F.last_day(month_bound_columns()["month_start"])).cast("long") * MINUTES_PER_DAY
    keys = files.select("path", "station", "file_year", "file_month", "feed", month_minutes.alias("month_minutes"))
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long")
    reading_counts = ("n_off_grid", "n_out_of_month", "n_duplicates", "n_minutes")
    return keys.join(per_file, "path", "left").select(
        "path", "station", "file_year", "file_month", "feed",
        (count("_n_body") + 1).alias("n_lines"), count("n_data").alias("n_data"),
        (count("_n_body") - count("n_data")).alias("n_rejected"), "month_minutes",
        *[F.when(~F.coalesce("failed", F.lit(False)), count(c)).alias(c) for c in reading_counts],
    )


def typical_day(kept: DataFrame) -> DataFrame:
    """Median irradiance by station, calendar month and minute of day over all years.

    `kept` holds the keep-first readings. Those of solar feeds count that are on a whole
    minute within their file's month. A group has at most one reading for each day of that month.
    """
    ts = F.col("ts")
    solar = kept.where((F.col("feed") == "SD") & _whole_minute(ts) & _in_file_month(ts))
    return solar.groupBy("station", F.month(ts).alias("month"), minute_of_day(ts).alias("minute_of_day")).agg(
        F.count("*").alias("n_readings"), *[F.median(m).alias(m) for m in TYPICAL_MEASURES]
    )


def formatting_backlog(catalog: DataFrame, formatted: DataFrame) -> DataFrame:
    """Collected and formatted files by station, year and feed; a count of 0 marks the side that lacks them.

    `catalog` holds the index of collected files, `formatted` one row per formatted feed file.
    """
    collected = catalog.where(F.col("station").isNotNull() & F.col("year").isNotNull() & F.col("file_type").isin("SD", "MD"))
    sides = collected.select(
        F.lower("station").alias("station"), "year", F.col("file_type").alias("feed"), F.lit(1).alias("_collected"), "size_bytes", F.lit(0).alias("_formatted")
    ).unionByName(formatted.select(
        F.lower("station").alias("station"), F.col("file_year").alias("year"), "feed", F.lit(0).alias("_collected"), F.lit(0).cast("long").alias("size_bytes"), F.lit(1).alias("_formatted")
    ))
    return sides.groupBy("station", "year", "feed").agg(
        F.sum("_collected").alias("n_collected"), F.sum("size_bytes").alias("n_bytes"), F.sum("_formatted").alias("n_formatted")
    )


def sentinel_counts(filled: DataFrame) -> DataFrame:
    """Per renderable station-month and measure: minutes carrying the missing-value code."""
    complete = filled.where("all_named")
    code = {m: (MISSING_FLOAT if m in FLOAT_MEASURES else MISSING_INT) for m in MEASURES}
    counts = complete.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_minutes"),
        *[F.count_if(F.col(m) == F.lit(code[m])).alias(m) for m in MEASURES],
    )
    return counts.select(
        *KEY,
        F.inline(F.array(*[
            F.struct(F.lit(m).alias("measure"), F.col(m).cast("long").alias("n_missing")) for m in MEASURES
        ])),
        F.col("n_minutes").cast("long").alias("n_minutes"),
    )


def daily_coverage(aligned: DataFrame) -> DataFrame:
    """Per usable station-month and day of month: minutes, and minutes with an SD, an MD and both readings.

    A minute counts for a feed when one of that feed's kept readings falls on it;
    the other minutes of the day are filled with missing codes for the measures that
    feed supplies. One aggregation by day over the aligned frame, partial on the map
    side, so at most one row per station-day leaves each task.
    """
    sd, md = F.col("sd_seq").isNotNull(), F.col("md_seq").isNotNull()
    by_day = aligned.groupBy(*KEY, F.dayofmonth("ts").alias("day_of_month")).agg(
        F.count(F.lit(1)).alias("n_minutes"),
        F.count_if(sd).alias("n_sd_minutes"),
        F.count_if(md).alias("n_md_minutes"),
        F.count_if(sd & md).alias("n_both_minutes"),
    )
    return by_day.select(
        *KEY, "day_of_month",
        *[F.col(c).cast("long").alias(c) for c in ("n_minutes", "n_sd_minutes", "n_md_minutes", "n_both_minutes")],
    )


# Reference SQL (DuckDB) over views `feed_lines` (and `archive_requests`).

_SQL_IN_MONTH = "(year(ts) = file_year AND month(ts) = file_month)"

UNMATCHED_READINGS_SQL = FEED_SCAN_CTES + f"""SELECT path, seq, ts,
  CASE WHEN second(ts) <> 0 THEN 'off_grid' ELSE 'out_of_month' END AS reason,
  CAST(year(ts) AS INTEGER) AS ts_year, CAST(month(ts) AS INTEGER) AS ts_month
FROM readings WHERE ts IS NOT NULL AND (second(ts) <> 0 OR NOT {_SQL_IN_MONTH})"""

FEED_COVERAGE_SQL = FEED_SCAN_CTES + f""", per_file AS (
  SELECT path, count(*) + 1 AS n_lines, count(*) FILTER (WHERE is_data) AS n_data,
    count(*) FILTER (WHERE NOT is_data) AS n_rejected
  FROM body GROUP BY path
), per_reading AS (
  SELECT path,
    count(*) FILTER (WHERE ts IS NOT NULL AND second(ts) <> 0) AS n_off_grid,
    count(*) FILTER (WHERE ts IS NOT NULL AND second(ts) = 0 AND NOT {_SQL_IN_MONTH}) AS n_out_of_month,
    count(ts) - count(DISTINCT ts) AS n_duplicates,
    count(DISTINCT ts) FILTER (WHERE second(ts) = 0 AND {_SQL_IN_MONTH}) AS n_minutes
  FROM readings GROUP BY path
)
SELECT f.path, f.station, f.file_year, f.file_month, f.feed,
  CAST(coalesce(p.n_lines, 1) AS BIGINT) AS n_lines, CAST(coalesce(p.n_data, 0) AS BIGINT) AS n_data,
  CAST(coalesce(p.n_rejected, 0) AS BIGINT) AS n_rejected,
  CAST(day(last_day(make_date(f.file_year, f.file_month, 1))) AS BIGINT) * 1440 AS month_minutes,
  CAST(CASE WHEN f.path NOT IN (SELECT path FROM file_failures) THEN coalesce(r.n_off_grid, 0) END AS BIGINT) AS n_off_grid,
  CAST(CASE WHEN f.path NOT IN (SELECT path FROM file_failures) THEN coalesce(r.n_out_of_month, 0) END AS BIGINT)
    AS n_out_of_month,
  CAST(CASE WHEN f.path NOT IN (SELECT path FROM file_failures) THEN coalesce(r.n_duplicates, 0) END AS BIGINT)
    AS n_duplicates,
  CAST(CASE WHEN f.path NOT IN (SELECT path FROM file_failures) THEN coalesce(r.n_minutes, 0) END AS BIGINT) AS n_minutes
FROM files f LEFT JOIN per_file p USING (path) LEFT JOIN per_reading r USING (path)
"""

SENTINEL_COUNTS_SQL = RECORDS_CTES + ", counts AS (\n  SELECT station, file_year, file_month, count(*) AS n_minutes,\n" + ",\n".join(
    f"    count(*) FILTER (WHERE {m} = {MISSING_FLOAT if m in FLOAT_MEASURES else MISSING_INT}) AS {m}"
    for m in MEASURES
) + "\n  FROM renderable GROUP BY ALL\n)\n" + "\nUNION ALL\n".join(
    f"SELECT station, file_year, file_month, '{m}' AS measure, CAST({m} AS BIGINT) AS n_missing, "
    f"CAST(n_minutes AS BIGINT) AS n_minutes FROM counts"
    for m in MEASURES
)

DAILY_COVERAGE_SQL = REQUEST_INPUTS_CTES + """SELECT station, file_year, file_month,
  CAST(day(ts) AS INTEGER) AS day_of_month,
  CAST(count(*) AS BIGINT) AS n_minutes,
  CAST(count(sd_seq) AS BIGINT) AS n_sd_minutes,
  CAST(count(md_seq) AS BIGINT) AS n_md_minutes,
  CAST(count(*) FILTER (WHERE sd_seq IS NOT NULL AND md_seq IS NOT NULL) AS BIGINT) AS n_both_minutes
FROM aligned GROUP BY ALL"""

TYPICAL_DAY_SQL = KEPT_CTES + f"""SELECT station, CAST(month(ts) AS INTEGER) AS month,
  CAST(hour(ts) * 60 + minute(ts) AS INTEGER) AS minute_of_day, count(*) AS n_readings,
  {", ".join(f"median({m}) AS {m}" for m in TYPICAL_MEASURES)}
FROM kept WHERE feed = 'SD' AND second(ts) = 0 AND year(ts) = file_year AND month(ts) = file_month GROUP BY ALL"""

FORMATTING_BACKLOG_SQL = f"""
WITH sides AS (
  SELECT station, year, file_type AS feed, 1 AS c, size_bytes, 0 AS f FROM ({CATALOG_FILES_SQL})
  WHERE station IS NOT NULL AND year IS NOT NULL AND file_type IN ('SD', 'MD')
  UNION ALL SELECT lower(station), file_year, 'SD', 0, 0, 1 FROM ({AVAILABLE_STATION_MONTHS_SQL}) WHERE has_sd
  UNION ALL SELECT lower(station), file_year, 'MD', 0, 0, 1 FROM ({AVAILABLE_STATION_MONTHS_SQL}) WHERE has_md
)
SELECT station, year, feed, CAST(sum(c) AS BIGINT) AS n_collected, CAST(sum(size_bytes) AS BIGINT) AS n_bytes, CAST(sum(f) AS BIGINT) AS n_formatted
FROM sides GROUP BY ALL
"""
