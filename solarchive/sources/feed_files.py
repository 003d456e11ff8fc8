"""Formatted feed files stored as lines: keys from paths, junk-line filtering and headers.

A feed file is one station-month of one feed (SD solar, MD meteorological) written
as CSV. The table holds one row per line: `path`, `seq` (0-based line number, 0 is
the header) and `line`. Every operator here is one pass of built-in expressions,
plus an aggregation by `path` where a per-file answer is asked for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solarchive.functions.paths import file_name_parts, is_feed_path, station_code
from solarchive.functions.text import drop_trailing_cr, strip_leading_blanks
from solarchive.layout import DEFAULT_FEED_ROOT, MD_MEASURES, MEASURES, SD_MEASURES, TIME_FIELDS


def is_station_line(seq: Column, line: Column, code: Column) -> Column:
    """A data line: after the header, it starts with the file's station code once leading blanks go.

    The test is case-sensitive, so lower-case codes, quoted codes, blank lines,
    repeated headers and unit rows are not data; indented lines and codes with a
    suffix (a calibration line such as VRACAL,...) are.
    """
    return (seq > 0) & (code != "") & strip_leading_blanks(line).startswith(code)


def with_file_keys(lines: DataFrame, root: str = DEFAULT_FEED_ROOT) -> DataFrame:
    """Adds the station code, the key parts and the feed kind taken from each line's path."""
    parts = file_name_parts(F.col("path"))
    return lines.withColumns({
        "station_code": station_code(F.col("path"), root),
        **parts,
    })


def filter_station_lines(feed_lines: DataFrame, root: str = DEFAULT_FEED_ROOT) -> DataFrame:
    """Lines after the header that carry the file's station code; text kept as stored."""
    code = station_code(F.col("path"), root)
    return feed_lines.where(is_station_line(F.col("seq"), F.col("line"), code)).select("path", "seq", "line")


def rejected_lines(feed_lines: DataFrame, root: str = DEFAULT_FEED_ROOT) -> DataFrame:
    """Quarantine: lines after the header that are not station data lines."""
    code = station_code(F.col("path"), root)
    keep = is_station_line(F.col("seq"), F.col("line"), code)
    return feed_lines.where((F.col("seq") > 0) & ~keep).select("path", "seq", "line")


def header_names(header_line: Column) -> Column:
    """Column names of a header line: trailing CR dropped, split on commas."""
    return F.split(drop_trailing_cr(header_line), ",", -1)


def feed_headers(feed_lines: DataFrame) -> DataFrame:
    """One row per file: `path` and `columns`, its header names in order."""
    return (
        feed_lines.where(F.col("seq") == 0)
        .select("path", header_names(F.col("line")).alias("columns"))
    )


def feed_schemas(feed_lines: DataFrame, root: str = DEFAULT_FEED_ROOT) -> DataFrame:
    """Each file's header: its columns, the expected measures it lacks and the unexpected names."""
    expected_sd = F.array(*[F.lit(m) for m in SD_MEASURES])
    expected_md = F.array(*[F.lit(m) for m in MD_MEASURES])
    known = F.array(*[F.lit(c) for c in TIME_FIELDS + MEASURES])
    headers = with_file_keys(feed_headers(feed_lines), root)
    expected = F.when(F.col("feed") == "SD", expected_sd).when(F.col("feed") == "MD", expected_md)
    return headers.select(
        "path", "station", "file_year", "file_month", "feed", "columns",
        F.filter(expected, lambda m: ~F.array_contains(F.col("columns"), m)).alias("absent"),
        F.filter(F.col("columns"), lambda c: ~F.array_contains(known, c)).alias("extra"),
    )


def file_inventory(feed_lines: DataFrame) -> DataFrame:
    """One row per file with its number of lines (partial aggregation before the shuffle)."""
    return feed_lines.groupBy("path").agg(F.count(F.lit(1)).alias("n_lines"))


def formatted_files(feed_lines: DataFrame, root: str = DEFAULT_FEED_ROOT) -> DataFrame:
    """One row per feed file of the formatted layout, with its key parts and feed kind."""
    files = file_inventory(feed_lines)
    # Asking for the count keeps Spark from testing the path of every line before it groups them.
    in_layout = F.when(F.col("n_lines") > 0, is_feed_path(F.col("path"), root))
    return with_file_keys(files.where(in_layout).select("path"), root)


def available_station_months(feed_lines: DataFrame, root: str = DEFAULT_FEED_ROOT) -> DataFrame:
    """Every station-month with at least one feed file of the formatted layout, and which feeds exist."""
    return (
        formatted_files(feed_lines, root).groupBy("station", "file_year", "file_month")
        .agg(
            F.max(F.col("feed") == "SD").alias("has_sd"),
            F.max(F.col("feed") == "MD").alias("has_md"),
        )
    )


# Reference SQL (DuckDB) over a view `feed_lines`, for the default root.

_SQL_IS_STATION_LINE = (
    "seq > 0 AND regexp_extract(path, '^/data/formatted/([^/]+)/', 1) <> '' "
    "AND starts_with(ltrim(line, ' ' || chr(9)), regexp_extract(path, '^/data/formatted/([^/]+)/', 1))"
)

FILTER_STATION_LINES_SQL = f"SELECT path, seq, line FROM feed_lines WHERE {_SQL_IS_STATION_LINE}"

REJECTED_LINES_SQL = f"SELECT path, seq, line FROM feed_lines WHERE seq > 0 AND NOT ({_SQL_IS_STATION_LINE})"

_SQL_LAYOUT = r"^/data/formatted/([^/]+)/(Solarimetricos|Meteorologicos)/([0-9]{4})/([^/]+)_([0-9]{4})_([0-9]{2})_(SD|MD)_formatado[.]csv$"

AVAILABLE_STATION_MONTHS_SQL = f"""
WITH p AS (
  SELECT DISTINCT path FROM feed_lines
), k AS (
  SELECT regexp_extract(path, '{_SQL_LAYOUT}', 4) AS station,
    CAST(regexp_extract(path, '{_SQL_LAYOUT}', 5) AS INTEGER) AS file_year,
    CAST(regexp_extract(path, '{_SQL_LAYOUT}', 6) AS INTEGER) AS file_month,
    regexp_extract(path, '{_SQL_LAYOUT}', 7) AS feed
  FROM p
  WHERE regexp_matches(path, '{_SQL_LAYOUT}')
    AND regexp_extract(path, '{_SQL_LAYOUT}', 1) = regexp_extract(path, '{_SQL_LAYOUT}', 4)
    AND regexp_extract(path, '{_SQL_LAYOUT}', 3) = regexp_extract(path, '{_SQL_LAYOUT}', 5)
    AND regexp_extract(path, '{_SQL_LAYOUT}', 2) =
        CASE regexp_extract(path, '{_SQL_LAYOUT}', 7) WHEN 'SD' THEN 'Solarimetricos' ELSE 'Meteorologicos' END
)
SELECT station, file_year, file_month, bool_or(feed = 'SD') AS has_sd, bool_or(feed = 'MD') AS has_md
FROM k GROUP BY ALL
"""
