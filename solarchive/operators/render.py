"""Rendering the archive: fixed-width record lines, stamped headers, names and line order.

Each minute becomes two text lines built by one `format_string` each; one-decimal
fields go through `format_number(x, '0.0')`, which rounds the exact binary value half
to even and keeps the sign of -0.0. Line order is a column computed from the
timestamp, so no window or global sort is needed before writing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solarchive.functions.text import fixed_width
from solarchive.layout import KEY, LINE1_LAYOUT, LINE2_LAYOUT, MEASURES, MINUTES_PER_DAY
from solarchive.operators.missing import FILLED_CTES
from solarchive.operators.requests import template_name_col
from solarchive.operators.timeseries import MINUTE_GRID_SQL, minute_of_day
from solarchive.sources.templates import TEMPLATE_LINES_SQL


def record_time_key(grid: DataFrame) -> DataFrame:
    """Day of month and minute of day of every grid minute: the time key that opens each record."""
    return grid.select(
        *KEY, "ts",
        F.dayofmonth("ts").alias("day_of_month"),
        minute_of_day(F.col("ts")).alias("minute_of_day"),
    )


def _values() -> dict:
    values = {m: F.col(m) for m in MEASURES}
    values["day_of_month"] = F.dayofmonth("ts")
    values["minute_of_day"] = minute_of_day(F.col("ts"))
    return values


def line1_col():
    return fixed_width(LINE1_LAYOUT, _values())


def line2_col():
    return fixed_width(LINE2_LAYOUT, _values())


def renderable(filled: DataFrame) -> DataFrame:
    """Filled minutes of requests whose two headers together name all 19 measures."""
    return filled.where("all_named")


def format_line1(filled: DataFrame) -> DataFrame:
    return renderable(filled).select(*KEY, "ts", line1_col().alias("line1"))


def format_line2(filled: DataFrame) -> DataFrame:
    return renderable(filled).select(*KEY, "ts", line2_col().alias("line2"))


def archive_records(filled: DataFrame) -> DataFrame:
    """Both record lines of every minute of every renderable station-month."""
    return renderable(filled).select(*KEY, "ts", line1_col().alias("line1"), line2_col().alias("line2"))


def interleave_records(records: DataFrame) -> DataFrame:
    """Line 1 then line 2 of every minute, numbered 1 to twice the month's minutes in time order."""
    slot = (F.dayofmonth("ts") - 1).cast("long") * MINUTES_PER_DAY + minute_of_day(F.col("ts"))
    first = 2 * slot + 1
    return records.select(
        *KEY,
        F.inline(F.array(
            F.struct(first.alias("body_no"), F.col("line1").alias("line")),
            F.struct((first + 1).alias("body_no"), F.col("line2").alias("line")),
        )),
    )


def stamp_header(requests: DataFrame, template_lines: DataFrame) -> DataFrame:
    """Each request's template with line 2 rewritten as id, month, year and version in widths 3, 3, 5, 3.

    `requests` holds distinct keys; `template_lines` is the output of
    `scan_header_templates`. Requests without a template give no rows.
    """
    keyed = requests.select(*KEY).withColumn("file_name", template_name_col())
    joined = keyed.join(template_lines, "file_name")
    tokens = F.split(F.regexp_replace(F.col("line"), r"^\s+|\s+$", ""), r"\s+", -1)

    def number(place: int) -> Column:
        """The token as an integer; a template that lacks it must not be stamped with a null."""
        wrong = F.raise_error(F.concat(F.lit("line 2 of the header template needs four integers: "), F.col("file_name")))
        return F.coalesce(F.try_element_at(tokens, F.lit(place)).try_cast("int"), wrong.cast("int"))

    stamped = F.format_string("%3d%3d%5d%3d", number(1), F.col("file_month"), F.col("file_year"), number(4))
    return joined.select(
        *KEY, "line_no",
        F.when(F.col("line_no") == 2, stamped).otherwise(F.col("line")).alias("line"),
    )


def assemble_archive(ok_requests: DataFrame, header: DataFrame, body: DataFrame) -> DataFrame:
    """Stamped header lines 1 to H, then every body line at H + body_no, per ok request.

    `ok_requests` holds distinct keys with their `archive` name, `header` the
    `stamp_header` rows and `body` the `interleave_records` rows.
    """
    keys = ok_requests.select(*KEY, "archive")
    head = header.join(keys, list(KEY))
    # One row per archive with its header length; the body needs only this small table.
    sizes = head.groupBy(*KEY, "archive").agg(F.max("line_no").cast("long").alias("_h"))
    head_lines = head.select(*KEY, "archive", F.col("line_no").cast("long").alias("line_no"), "line")
    body_lines = (
        body.join(sizes, list(KEY))
        .select(*KEY, "archive", (F.col("_h") + F.col("body_no")).alias("line_no"), "line")
    )
    return head_lines.unionByName(body_lines)


# Reference SQL (DuckDB) over views `archive_requests`, `feed_lines` and `header_files`.

def _sql_printf(layout) -> tuple[str, list[str]]:
    fmt, args = "", []
    for name, width, kind in layout:
        if kind == "blank":
            fmt += " " * width
        elif kind == "int":
            fmt += f"%{width}d"
            args.append(name)
        else:
            fmt += f"%{width}.1f"
            args.append(name)
    return fmt, args


def _sql_line(layout) -> str:
    fmt, args = _sql_printf(layout)
    return f"printf('{fmt}', {', '.join(args)})"


RECORDS_CTES = FILLED_CTES + """, renderable AS (
  SELECT *, CAST(day(ts) AS BIGINT) AS day_of_month, CAST(hour(ts) * 60 + minute(ts) AS BIGINT) AS minute_of_day
  FROM filled WHERE len(list_intersect(list_concat(sd_names, md_names), """ + "[" + ", ".join(f"'{m}'" for m in MEASURES) + "]" + """)) = 19
), records AS (
  SELECT station, file_year, file_month, ts, """ + _sql_line(LINE1_LAYOUT) + " AS line1, " + _sql_line(LINE2_LAYOUT) + """ AS line2
  FROM renderable
), body_lines AS (
  SELECT station, file_year, file_month,
    2 * ((day(ts) - 1) * 1440 + hour(ts) * 60 + minute(ts)) + 1 AS body_no, line1 AS line FROM records
  UNION ALL
  SELECT station, file_year, file_month,
    2 * ((day(ts) - 1) * 1440 + hour(ts) * 60 + minute(ts)) + 2, line2 FROM records
)
"""

FORMAT_LINE1_SQL = RECORDS_CTES + "SELECT station, file_year, file_month, ts, line1 FROM records"
FORMAT_LINE2_SQL = RECORDS_CTES + "SELECT station, file_year, file_month, ts, line2 FROM records"
ARCHIVE_RECORDS_SQL = RECORDS_CTES + "SELECT station, file_year, file_month, ts, line1, line2 FROM records"
INTERLEAVE_RECORDS_SQL = RECORDS_CTES + "SELECT station, file_year, file_month, CAST(body_no AS BIGINT) AS body_no, line FROM body_lines"

RECORD_TIME_KEY_SQL = """
SELECT station, file_year, file_month, ts, CAST(day(ts) AS INTEGER) AS day_of_month,
  CAST(hour(ts) * 60 + minute(ts) AS INTEGER) AS minute_of_day
FROM (""" + MINUTE_GRID_SQL + ")"

STAMP_HEADER_SQL = """
WITH tl AS (""" + TEMPLATE_LINES_SQL + """),
req AS (SELECT DISTINCT station, file_year, file_month FROM archive_requests)
SELECT r.station, r.file_year, r.file_month, tl.line_no,
  CASE WHEN tl.line_no = 2 THEN printf('%3d%3d%5d%3d',
      TRY_CAST(regexp_split_to_array(regexp_replace(tl.line, '^\\s+|\\s+$', '', 'g'), '\\s+')[1] AS INTEGER),
      r.file_month, r.file_year,
      TRY_CAST(regexp_split_to_array(regexp_replace(tl.line, '^\\s+|\\s+$', '', 'g'), '\\s+')[4] AS INTEGER))
    ELSE tl.line END AS line
FROM req r JOIN tl ON tl.file_name = 'header_' || lower(r.station) || '.txt'
"""

# The status of every distinct request and the lines of the ok ones.
ARCHIVE_CTES = RECORDS_CTES + """, templates AS (SELECT DISTINCT file_name FROM header_files),
status_base AS (
  SELECT i.station, i.file_year, i.file_month,
    printf('%s%02d%02d.dat', lower(i.station), i.file_month, i.file_year % 100) AS archive,
    CASE WHEN NOT has_sd THEN 'no_sd_file' WHEN NOT has_md THEN 'no_md_file'
         WHEN sd_failed OR md_failed THEN 'bad_data'
         WHEN ('header_' || lower(i.station) || '.txt') NOT IN (SELECT file_name FROM templates) THEN 'no_template'
         WHEN len(list_intersect(list_concat(sd_names, md_names), """ + "[" + ", ".join(f"'{m}'" for m in MEASURES) + "]" + """)) < 19
           THEN 'missing_measure' END AS failure
  FROM inputs i
), status AS (
  SELECT station, file_year, file_month, archive,
    CASE WHEN failure IS NOT NULL THEN failure
         WHEN count(*) FILTER (WHERE failure IS NULL) OVER (PARTITION BY archive) > 1 THEN 'name_conflict'
         ELSE 'ok' END AS status
  FROM status_base
), header AS (""" + STAMP_HEADER_SQL + """), assembled AS (
  SELECT s.station, s.file_year, s.file_month, s.archive, CAST(h.line_no AS BIGINT) AS line_no, h.line
  FROM status s JOIN header h USING (station, file_year, file_month) WHERE s.status = 'ok'
  UNION ALL
  SELECT s.station, s.file_year, s.file_month, s.archive,
    CAST(b.body_no + (SELECT max(h.line_no) FROM header h WHERE h.station = s.station AND h.file_year = s.file_year
                      AND h.file_month = s.file_month) AS BIGINT), b.line
  FROM status s JOIN body_lines b USING (station, file_year, file_month) WHERE s.status = 'ok'
)
"""

ASSEMBLE_ARCHIVE_SQL = ARCHIVE_CTES + "SELECT station, file_year, file_month, archive, line_no, line FROM assembled"

BUILD_STATION_ARCHIVES_SQL = ARCHIVE_CTES + """, counts AS (
  SELECT archive, count(*) AS n_lines, sum(strlen(line) + 1) AS n_bytes FROM assembled GROUP BY archive
)
SELECT s.station, s.file_year, s.file_month, s.archive, s.status,
  CAST(CASE WHEN s.status = 'ok' THEN c.n_lines END AS BIGINT) AS n_lines,
  CAST(CASE WHEN s.status = 'ok' THEN c.n_bytes END AS BIGINT) AS n_bytes
FROM status s LEFT JOIN counts c USING (archive)
"""

WRITE_ARCHIVES_SQL = ARCHIVE_CTES + """
SELECT station, file_year, file_month, archive, CAST(count(*) AS BIGINT) AS n_lines,
  CAST(sum(strlen(line) + 1) AS BIGINT) AS n_bytes
FROM assembled GROUP BY ALL
"""
