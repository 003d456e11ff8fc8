"""Job entry points: each takes a session and the folder holding the input tables.

Every function reads the Parquet tables it needs from `tables_dir` and returns the
result as a DataFrame. Jobs that write files take an output folder; when none is
given they write under a fresh folder in the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solarchive.layout import DEFAULT_FEED_ROOT
from solarchive.operators import irradiance, missing, qualify, quality, render, requests as req, stored, timeseries, validate
from solarchive.plans import archives, consolidate, formatting, wind
from solarchive.session import new_output_dir, send_package
from solarchive.sources import collected, feed_csv, feed_files, logger
from solarchive.streaming import incremental
from solarchive.sources.tables import StationTables
from solarchive.sources.templates import check_header_templates as _check_templates


def _tables(spark: SparkSession, tables_dir: str, root: str = DEFAULT_FEED_ROOT) -> StationTables:
    return StationTables(spark, tables_dir, root)


def _archive_inputs(t: StationTables, stored: bool = True) -> archives.ArchiveInputs:
    return archives.ArchiveInputs(t.feed_lines, t.archive_requests, t.template_lines, t.root, stored)


# Requests, grid and calendar.

def month_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return req.month_bounds(_tables(spark, tables_dir).archive_requests)


def minute_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.minute_grid(req.distinct_requests(_tables(spark, tables_dir).archive_requests))


def record_time_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return render.record_time_key(minute_grid(spark, tables_dir))


def archive_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return req.archive_name(_tables(spark, tables_dir).archive_requests)


def archive_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return req.archive_name_conflicts(_tables(spark, tables_dir).archive_requests)


def scan_station_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return req.scan_station_month(t.archive_requests, t.inventory, t.root)


def missing_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return req.missing_inputs(t.archive_requests, t.inventory, t.header_files, t.root)


# Feed files.

def filter_station_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return feed_files.filter_station_lines(t.feed_lines, t.root)


def rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return feed_files.rejected_lines(t.feed_lines, t.root)


def feed_schemas(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return feed_files.feed_schemas(t.feed_lines, t.root)


def available_station_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return feed_files.available_station_months(t.feed_lines, t.root)


def scan_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return t.readings.select(*feed_csv.READING_COLUMNS)


def parse_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return feed_csv.parse_timestamp(t.feed_lines, t.root)


def failed_feed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return feed_csv.failed_feed_files(t.feed_lines, t.root)


def calendar_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.calendar_columns(_tables(spark, tables_dir).readings)


def dedup_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept = timeseries.dedup_keep_first(_tables(spark, tables_dir).readings)
    return kept.select("path", "ts", "station", "file_year", "file_month", "feed", "seq", *timeseries.MEASURES)


def dropped_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.dropped_duplicates(_tables(spark, tables_dir).readings)


# Alignment and filling.

def project_new_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Needs the header line of each feed file only."""
    t = _tables(spark, tables_dir)
    headers = feed_files.feed_headers(t.feed_lines).select("path", F.col("columns").alias("names"), F.lit(False).alias("failed"), F.lit(1).alias("n_lines"))
    inputs = req.request_inputs(req.distinct_requests(t.archive_requests), headers, t.header_files, t.root)
    return timeseries.project_new_columns(inputs)


def join_grid_solar(spark: SparkSession, tables_dir: str) -> DataFrame:
    job = _archive_inputs(_tables(spark, tables_dir), stored=False)
    return timeseries.join_grid_solar(job.inputs, job.kept())


def join_grid_meteo(spark: SparkSession, tables_dir: str) -> DataFrame:
    job = _archive_inputs(_tables(spark, tables_dir))
    return timeseries.join_grid_meteo(job.inputs, job.kept())


def _aligned(spark: SparkSession, tables_dir: str) -> DataFrame:
    job = _archive_inputs(_tables(spark, tables_dir))
    return timeseries.aligned_frame(job.inputs, job.kept())


def align_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _aligned(spark, tables_dir).select(*timeseries.GRID_COLUMNS, *timeseries.MEASURES)


def fill_missing_float(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missing.fill_missing_float(_aligned(spark, tables_dir))


def fill_missing_int(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missing.fill_missing_int(_aligned(spark, tables_dir))


def filled_minutes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the gap-free minute table as Parquet and returns it read back."""
    out_dir = out_dir or new_output_dir(spark, "filled_minutes")
    missing.filled_minutes(_aligned(spark, tables_dir)).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


# Rendering.

def _filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missing.filled_frame(_aligned(spark, tables_dir))


def format_line1(spark: SparkSession, tables_dir: str) -> DataFrame:
    return render.format_line1(_filled(spark, tables_dir))


def format_line2(spark: SparkSession, tables_dir: str) -> DataFrame:
    return render.format_line2(_filled(spark, tables_dir))


def archive_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return render.archive_records(_filled(spark, tables_dir))


def interleave_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return render.interleave_records(archive_records(spark, tables_dir))


def scan_header_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _tables(spark, tables_dir).template_lines


def check_header_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _check_templates(_tables(spark, tables_dir).header_files)


def stamp_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return render.stamp_header(req.distinct_requests(t.archive_requests), t.template_lines)


def assemble_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return archives.assemble(t.feed_lines, t.archive_requests, t.template_lines, t.root)


# Whole jobs.

def build_station_archives(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           station_month: tuple[str, int, int] | None = None) -> DataFrame:
    """The archives of all requests, or of one `station_month`: station code, year and month."""
    t = _tables(spark, tables_dir)
    out_dir = out_dir or new_output_dir(spark, "archives")
    requests = t.archive_requests
    if station_month is not None:
        requests = spark.createDataFrame([station_month], "station string, file_year int, file_month int")
    return archives.build_station_archives(t.feed_lines, requests, t.template_lines, out_dir, t.root)


def archive_all_available(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = _tables(spark, tables_dir)
    out_dir = out_dir or new_output_dir(spark, "archives_all")
    # Stored, because the job asks for its requests many times and each time would read all feed lines.
    available = new_output_dir(spark, "available")
    feed_files.available_station_months(t.feed_lines, t.root).write.parquet(available)
    requests = spark.read.parquet(available)
    return archives.build_station_archives(t.feed_lines, requests, t.template_lines, out_dir, t.root)


def write_archives(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = _tables(spark, tables_dir)
    out_dir = out_dir or new_output_dir(spark, "written_archives")
    return archives.write_archives(t.feed_lines, t.archive_requests, t.template_lines, out_dir, t.root)


def publish_archives(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = _tables(spark, tables_dir)
    out_dir = out_dir or new_output_dir(spark, "published")
    return archives.publish_archives(t.feed_lines, t.archive_requests, t.template_lines, out_dir, t.root)


# Checks and quality reports.

def validate_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate.validate_archive(_tables(spark, tables_dir).table("archive_file_lines"))


def gzip_archives(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes `<out_dir><path>.gz` for every archive file path of the table."""
    t = _tables(spark, tables_dir)
    out_dir = out_dir or new_output_dir(spark, "gzip")
    return archives.gzip_lines(t.table("archive_file_lines"), out_dir)


def feed_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return quality.feed_coverage(t.scan.files, t.bound)


def typical_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.typical_day(timeseries.dedup_keep_first(_tables(spark, tables_dir).readings))


def formatting_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return quality.formatting_backlog(collected.catalog_rows(t.table("collected_files")), feed_files.formatted_files(t.feed_lines, t.root))


def read_archives(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reads existing archive files back into typed minutes; lines in no valid record are stored beside them."""
    out_dir = out_dir or new_output_dir(spark, "archive_minutes")
    return stored.read_archives(_tables(spark, tables_dir).table("archive_file_lines"), out_dir)


def archive_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a rebuild would change in the archive files stored earlier."""
    t = _tables(spark, tables_dir)
    return archives.diff_stored(t.feed_lines, t.archive_requests, t.template_lines, t.table("stored_archive_lines"), t.root)


def unmatched_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unmatched_readings(_tables(spark, tables_dir).readings)


def sentinel_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.sentinel_counts(_filled(spark, tables_dir))


def daily_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.daily_coverage(_aligned(spark, tables_dir))


# Irradiance against the sun, and gaps in the record.

def _sun_checked(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return irradiance.sun_checked(timeseries.dedup_keep_first(t.readings), t.template_lines)


def flag_irradiance(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every solar reading with the checks it fails; the failing ones are also stored with their values."""
    t = _tables(spark, tables_dir)
    return irradiance.flag_irradiance(timeseries.dedup_keep_first(t.readings), t.template_lines, out_dir or new_output_dir(spark, "irradiance"))


def monthly_irradiance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return irradiance.monthly_irradiance(_sun_checked(spark, tables_dir))


def clock_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    send_package(spark)
    return irradiance.clock_offsets(_sun_checked(spark, tables_dir))


def sensor_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return irradiance.sensor_steps(_sun_checked(spark, tables_dir))


def station_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return irradiance.station_outages(timeseries.dedup_keep_first(_tables(spark, tables_dir).readings), timeseries.MEASURES)


# Collected files and raw logger tables.

def station_from_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    return collected.station_from_path(_tables(spark, tables_dir).table("collected_files"))


def station_from_path_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return collected.station_from_path_legacy(_tables(spark, tables_dir).table("collected_files"))


def classify_file_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return collected.classify_file_type(_tables(spark, tables_dir).table("collected_files"))


def catalog_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the index of collected .dat files as JSON and returns it read back."""
    out_dir = out_dir or new_output_dir(spark, "catalog")
    rows = collected.catalog_rows(_tables(spark, tables_dir).table("collected_files"))
    return collected.write_catalog(rows, out_dir)


def normalize_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logger.normalize_raw(_tables(spark, tables_dir).table("logger_lines"))


def skipped_logger_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logger.skipped_logger_files(_tables(spark, tables_dir).table("logger_lines"))


def recover_headerless_logs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed rows of the logger files without a header; lines that give none are stored beside them."""
    return logger.recover_headerless(_tables(spark, tables_dir).table("logger_lines"), out_dir or new_output_dir(spark, "recovered"))


def header_template_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The months that each station's template was stamped for in all stored archives."""
    t = _tables(spark, tables_dir)
    lines = [t.table(name).select("path", "line_no", "line") for name in ("archive_file_lines", "stored_archive_lines")]
    return validate.header_template_months(lines[0].unionByName(lines[1]))


def split_valid_invalid(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pre-qualifies the normalised logger rows with the default checks; writes both outputs."""
    out_dir = out_dir or new_output_dir(spark, "qualified")
    rows = logger.normalize_raw(_tables(spark, tables_dir).table("logger_lines"))
    return qualify.write_split(rows, out_dir)


def format_logger_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_output_dir(spark, "formatted")
    return formatting.format_logger_files(_tables(spark, tables_dir).table("logger_lines"), out_dir)


def consolidate_parquet(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = _tables(spark, tables_dir)
    out_dir = out_dir or new_output_dir(spark, "consolidated")
    return consolidate.consolidate_parquet(t.feed_lines, out_dir, t.root)


def consolidate_wind(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the wind files into the Parquet base as its third feed and returns their rows."""
    t = _tables(spark, tables_dir)
    return wind.consolidate_wind(t.table("wind_lines"), out_dir or new_output_dir(spark, "consolidated_wind"), t.root)


# Streams over the tables' Parquet files.

def _source(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet*"


def catalog_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_output_dir(spark, "catalog_stream")
    return incremental.catalog_stream(spark, _source(tables_dir, "collected_files"), f"{out_dir}/index",
                                      f"{out_dir}/_checkpoint")


def consolidate_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_output_dir(spark, "consolidate_stream")
    return incremental.consolidate_stream(spark, _source(tables_dir, "feed_lines"), f"{out_dir}/base",
                                          f"{out_dir}/_checkpoint")


def refresh_archives_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = _tables(spark, tables_dir)
    out_dir = out_dir or new_output_dir(spark, "archive_stream")
    return incremental.refresh_archives_stream(
        spark, _source(tables_dir, "feed_lines"), _source(tables_dir, "archive_requests"),
        t.header_files, f"{out_dir}/state", f"{out_dir}/_checkpoint",
    )
