"""Every query that SQL can state is compared with its DuckDB reference SQL on whole tables."""

from __future__ import annotations

import pytest

from conftest import assert_same_as_sql
from solarchive import jobs
from solarchive.operators import missing, quality, render, requests, stored, timeseries, validate
from solarchive.sources import collected, feed_csv, feed_files, templates

CASES = {
    "month_bounds": requests.MONTH_BOUNDS_SQL,
    "minute_grid": timeseries.MINUTE_GRID_SQL,
    "archive_name": requests.ARCHIVE_NAME_SQL,
    "archive_name_conflicts": requests.ARCHIVE_NAME_CONFLICTS_SQL,
    "scan_station_month": requests.SCAN_STATION_MONTH_SQL,
    "missing_inputs": requests.MISSING_INPUTS_SQL,
    "filter_station_lines": feed_files.FILTER_STATION_LINES_SQL,
    "rejected_lines": feed_files.REJECTED_LINES_SQL,
    "available_station_months": feed_files.AVAILABLE_STATION_MONTHS_SQL,
    "scan_csv": feed_csv.SCAN_CSV_SQL,
    "parse_timestamp": feed_csv.PARSE_TIMESTAMP_SQL,
    "failed_feed_files": feed_csv.FAILED_FEED_FILES_SQL,
    "calendar_columns": timeseries.CALENDAR_COLUMNS_SQL,
    "dedup_keep_first": timeseries.DEDUP_KEEP_FIRST_SQL,
    "dropped_duplicates": timeseries.DROPPED_DUPLICATES_SQL,
    "project_new_columns": timeseries.PROJECT_NEW_COLUMNS_SQL,
    "join_grid_solar": timeseries.JOIN_GRID_SOLAR_SQL,
    "join_grid_meteo": timeseries.JOIN_GRID_METEO_SQL,
    "align_feeds": timeseries.ALIGN_FEEDS_SQL,
    "fill_missing_float": missing.FILL_MISSING_FLOAT_SQL,
    "fill_missing_int": missing.FILL_MISSING_INT_SQL,
    "filled_minutes": missing.FILLED_MINUTES_SQL,
    "record_time_key": render.RECORD_TIME_KEY_SQL,
    "format_line1": render.FORMAT_LINE1_SQL,
    "format_line2": render.FORMAT_LINE2_SQL,
    "archive_records": render.ARCHIVE_RECORDS_SQL,
    "interleave_records": render.INTERLEAVE_RECORDS_SQL,
    "scan_header_templates": templates.SCAN_HEADER_TEMPLATES_SQL,
    "check_header_templates": templates.CHECK_HEADER_TEMPLATES_SQL,
    "stamp_header": render.STAMP_HEADER_SQL,
    "assemble_archive": render.ASSEMBLE_ARCHIVE_SQL,
    "build_station_archives": render.BUILD_STATION_ARCHIVES_SQL,
    "write_archives": render.WRITE_ARCHIVES_SQL,
    "validate_archive": validate.VALIDATE_ARCHIVE_SQL,
    "gzip_archives": validate.GZIP_ARCHIVES_SQL,
    "unmatched_readings": quality.UNMATCHED_READINGS_SQL,
    "feed_coverage": quality.FEED_COVERAGE_SQL,
    "sentinel_counts": quality.SENTINEL_COUNTS_SQL,
    "daily_coverage": quality.DAILY_COVERAGE_SQL,
    "typical_day": quality.TYPICAL_DAY_SQL,
    "formatting_backlog": quality.FORMATTING_BACKLOG_SQL,
    "read_archives": stored.READ_ARCHIVES_SQL,
    "archive_diff": stored.ARCHIVE_DIFF_SQL,
    "station_from_path": collected.STATION_FROM_PATH_SQL,
    "station_from_path_legacy": collected.STATION_FROM_PATH_LEGACY_SQL,
    "classify_file_type": collected.CLASSIFY_FILE_TYPE_SQL,
    "catalog_files": collected.CATALOG_FILES_SQL,
    "consolidate_stream": feed_csv.SCAN_CSV_SQL,
    "refresh_archives_stream": render.BUILD_STATION_ARCHIVES_SQL,
}

# The scan-level reports also run on the copy of the tables with nulls, repeated
# rows and repeated keys.
ODD_CASES = (
    "scan_station_month", "missing_inputs", "filter_station_lines", "rejected_lines", "scan_csv",
    "failed_feed_files", "dedup_keep_first", "dropped_duplicates", "feed_coverage", "unmatched_readings", "daily_coverage",
    "check_header_templates", "stamp_header", "validate_archive", "station_from_path", "catalog_files",
    "archive_name_conflicts", "build_station_archives", "project_new_columns", "typical_day", "formatting_backlog", "read_archives",
)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, name):
    tables = f"{data_dir}/sf0.001"
    assert_same_as_sql(getattr(jobs, name)(spark, tables), tables, CASES[name])


@pytest.mark.parametrize("name", ODD_CASES)
def test_matches_reference_sql_on_odd_rows(spark, data_dir, name):
    tables = f"{data_dir}/odd"
    assert_same_as_sql(getattr(jobs, name)(spark, tables), tables, CASES[name])
