"""Archive files that already exist: read back as typed minutes, and compared with a rebuild.

The record lines of a file are those after its first marker line. Every window below is
over the lines of one file, which a month bounds at about 89,000.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solarchive.functions.paths import last_segment
from solarchive.layout import BODY_MARKER, LINE1_LAYOUT, LINE2_LAYOUT, MISSING_FLOAT, MISSING_INT
from solarchive.operators.render import ASSEMBLE_ARCHIVE_SQL
from solarchive.operators.validate import header_stamp, layout_matches, sql_layout_matches

#: Characters of the day and minute that open a record, and the blanks that open its second line.
TIME_WIDTH = 8
SECOND_LINE_START = " " * 9


def _body_lines(lines: DataFrame) -> DataFrame:
    """The lines after each file's first marker line, with the month and year stamped in line 2."""
    by_file = Window.partitionBy("path")
    marked = lines.select(
        "path", "line_no", "line",
        F.min(F.when(F.col("line") == BODY_MARKER, F.col("line_no"))).over(by_file).alias("_marker"),
        F.max(F.when(F.col("line_no") == 2, header_stamp(F.col("line")))).over(by_file).alias("stamp"),
    )
    return marked.where(F.col("line_no") > F.col("_marker")).drop("_marker")


def _fields(line: Column, layout) -> dict[str, Column]:
    """The numbers of one record line by field; missing codes are null."""
    fields, offset = {}, 1
    for name, width, kind in layout:
        text = F.trim(F.substring(line, offset, width))
        if kind == "int":
            fields[name] = F.nullif(text.try_cast("long"), F.lit(MISSING_INT).cast("long"))
        elif kind == "f1":
            fields[name] = F.nullif(text.try_cast("double"), F.lit(MISSING_FLOAT))
        offset += width
    return fields


def read_archives(lines: DataFrame, out_dir: str) -> DataFrame:
    """Writes the typed minutes of archive files to `out_dir`, and apart from them the lines in no valid record.

    A record is a line in the first layout directly followed by one in the second; its time
    is the day and minute that open it, in the month stamped in the header. Returns the
    minutes; `set_aside_lines` reads the other lines.
    """
    in_order = Window.partitionBy("path").orderBy("line_no")
    body = _body_lines(lines)
    following = F.lead("line").over(in_order)
    paired = body.withColumn("_second", F.when(layout_matches(F.col("line"), LINE1_LAYOUT) & layout_matches(following, LINE2_LAYOUT), following))
    day, minute = (F.substring("line", start, width).try_cast("int") for start, width in ((1, 3), (4, 5)))
    midnight = F.try_make_timestamp_ntz(F.col("stamp.year"), F.col("stamp.month"), day, F.lit(0), F.lit(0), F.lit(0))
    ts = F.when(F.col("_second").isNotNull() & minute.between(0, 1439), midnight + F.make_dt_interval(mins=minute))
    timed = paired.withColumn("ts", ts)
    used = F.coalesce(F.lag(F.col("ts").isNotNull()).over(in_order), F.lit(False))
    fields = _fields(F.col("line"), LINE1_LAYOUT) | _fields(F.col("_second"), LINE2_LAYOUT)
    measures = {name: value for name, value in fields.items() if name not in ("day_of_month", "minute_of_day")}
    good = F.col("ts").isNotNull()
    rows = timed.withColumn("_used", used).where(~F.col("_used")).select(
        "path", "line_no", "ts", *[F.when(good, value).alias(name) for name, value in measures.items()],
        F.when(~good, F.col("line")).alias("line"), (~good).alias("set_aside"),
    )
    rows.write.mode("overwrite").partitionBy("set_aside").parquet(out_dir)
    return lines.sparkSession.read.schema(rows.schema).parquet(out_dir).where("NOT set_aside").drop("line", "set_aside")


def set_aside_lines(spark, out_dir: str) -> DataFrame:
    """The lines that `read_archives` found in no valid record: `path`, `line_no` and `line`."""
    schema = "path string, line_no long, line string, set_aside boolean"
    return spark.read.schema(schema).parquet(out_dir).where("set_aside").drop("set_aside")


def archive_diff(stored_lines: DataFrame, records: DataFrame) -> DataFrame:
    """The record lines in which stored archive files differ from their rebuild.

    `records` holds `archive`, `line1` and `line2` of every rebuilt minute. Lines are matched
    by minute, part of the record and occurrence, so lost lines and other headers shift nothing.
    """
    in_order = Window.partitionBy("path").orderBy("line_no")
    part = F.when(F.col("line").startswith(SECOND_LINE_START), 2).otherwise(1)
    opened = F.when(F.col("part") == 1, F.substring("line", 1, TIME_WIDTH))
    old = _body_lines(stored_lines).withColumn("part", part)
    old = old.withColumn("minute", F.coalesce(F.last(opened, ignorenulls=True).over(in_order), F.lit("")))
    occurrence = F.row_number().over(Window.partitionBy("path", "minute", "part").orderBy("line_no")).cast("long")
    old = old.select("path", "minute", "part", occurrence.alias("n"), F.col("line").alias("old_line"))

    files = stored_lines.select("path").distinct().withColumn("archive", last_segment(F.col("path")))
    lines = F.inline(F.array(*[F.struct(F.lit(i).alias("part"), F.col(f"line{i}").alias("new_line")) for i in (1, 2)]))
    new = records.join(files, "archive").select("path", F.substring("line1", 1, TIME_WIDTH).alias("minute"), lines).withColumn("n", F.lit(1).cast("long"))

    rebuilt = files.join(records.select("archive").distinct(), "archive", "left_semi").select("path")
    both = old.join(rebuilt, "path", "left_semi").join(new, ["path", "minute", "part", "n"], "full")
    changed = both.where(~F.col("old_line").eqNullSafe(F.col("new_line")))
    return changed.select("path", last_segment(F.col("path")).alias("archive"), "minute", "part", "n", "old_line", "new_line")


# Reference SQL (DuckDB) over a view `archive_file_lines`.

def _sql_fields(line: str, layout, offset: int) -> list[str]:
    fields = []
    for name, width, kind in layout:
        kind_sql, missing = ("BIGINT", MISSING_INT) if kind == "int" else ("DOUBLE", MISSING_FLOAT)
        if name:
            fields.append(f"nullif(TRY_CAST(trim(substring({line}, {offset}, {width})) AS {kind_sql}), {missing}) AS {name}")
        offset += width
    return fields


READ_ARCHIVES_SQL = rf"""
WITH stamps AS (
  SELECT path, regexp_extract_all(line, '\S+') AS t FROM archive_file_lines WHERE line_no = 2
), markers AS (
  SELECT path, min(line_no) AS marker FROM archive_file_lines WHERE line = '{BODY_MARKER}' GROUP BY path
), body AS (
  SELECT path, line_no, line, lead(line) OVER (PARTITION BY path ORDER BY line_no) AS second
  FROM archive_file_lines JOIN markers USING (path) WHERE line_no > marker
), records AS (
  SELECT * FROM body WHERE {sql_layout_matches(LINE1_LAYOUT)} AND {sql_layout_matches(LINE2_LAYOUT).replace('line', 'second')}
), timed AS (
  SELECT r.*, TRY_CAST(substring(line, 4, 5) AS INTEGER) AS minute,
    TRY_CAST(printf('%04d-%02d-%02d', TRY_CAST(t[3] AS INTEGER), TRY_CAST(t[2] AS INTEGER), TRY_CAST(substring(line, 1, 3) AS INTEGER)) AS DATE) AS day
  FROM records r JOIN stamps USING (path) WHERE len(t) = 4 AND list_bool_and(list_transform(t, lambda x: regexp_full_match(x, '[+-]?[0-9]+')))
)
SELECT path, line_no, CAST(day AS TIMESTAMP) + to_minutes(minute) AS ts,
  {", ".join(_sql_fields('line', LINE1_LAYOUT[2:], 9) + _sql_fields('second', LINE2_LAYOUT, 1))}
FROM timed WHERE day IS NOT NULL AND minute BETWEEN 0 AND 1439
"""

# Over views `archive_requests`, `feed_lines`, `header_files` and `stored_archive_lines`.
ARCHIVE_DIFF_SQL = f"""
WITH rebuilt AS (SELECT archive, line_no, line FROM ({ASSEMBLE_ARCHIVE_SQL})),
files AS (
  SELECT DISTINCT path, regexp_extract(path, '[^/]+$') AS archive FROM stored_archive_lines
  WHERE regexp_extract(path, '[^/]+$') IN (SELECT archive FROM rebuilt)
), lines AS (
  SELECT 'old' AS side, path, line_no, line FROM stored_archive_lines JOIN files USING (path)
  UNION ALL SELECT 'new', path, line_no, line FROM rebuilt JOIN files USING (archive)
), body AS (
  SELECT side, path, line_no, line, CASE WHEN starts_with(line, '{SECOND_LINE_START}') THEN 2 ELSE 1 END AS part
  FROM lines JOIN (SELECT side, path, min(line_no) AS marker FROM lines WHERE line = '{BODY_MARKER}' GROUP BY ALL) USING (side, path)
  WHERE line_no > marker
), timed AS (
  SELECT *, coalesce(last_value(CASE WHEN part = 1 THEN left(line, {TIME_WIDTH}) END IGNORE NULLS)
    OVER (PARTITION BY side, path ORDER BY line_no), '') AS minute FROM body
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY side, path, minute, part ORDER BY line_no) AS n FROM timed
), sides AS (
  SELECT path, minute, part, n, max(line) FILTER (WHERE side = 'old') AS old_line, max(line) FILTER (WHERE side = 'new') AS new_line
  FROM numbered GROUP BY ALL
)
SELECT path, archive, minute, part, n, old_line, new_line FROM sides JOIN files USING (path) WHERE old_line IS DISTINCT FROM new_line
"""
