"""Checking station-to-archive files: line length, characters and the fixed-width record layout.

Body lines are the lines after the first line reading exactly `*U0100`. Odd body
lines must match layout 1 and even ones layout 2 (see `layout.py`). A field of
width w is spaces, an optional minus and digits filling w exactly; a one-decimal
field ends in a point and one digit. One pattern checks all fields of a line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solarchive.functions.text import ascii_printable
from solarchive.layout import BODY_MARKER, LINE1_LAYOUT, LINE2_LAYOUT, MAX_LINE_LENGTH


def _field_pattern(width: int, kind: str) -> str:
    """A pattern for a field that fills its width exactly."""
    if kind == "blank":
        return f" {{{width}}}"
    if kind == "f1":
        return _field_pattern(width - 2, "int") + "[.][0-9]"
    forms = [f" {{{width - n}}}[0-9]{{{n}}}" for n in range(1, width + 1)]
    forms += [f" {{{width - n - 1}}}-[0-9]{{{n}}}" for n in range(1, width)]
    return f"(?:{'|'.join(forms)})"


def layout_matches(line: Column, layout) -> Column:
    """True when the line is exactly as long as the layout and every field has its form."""
    return line.rlike("^" + "".join(_field_pattern(width, kind) for _, width, kind in layout) + r"\z")


def check_lines(lines: DataFrame, key: str) -> DataFrame:
    """Per `key`: n_lines, bad_length, bad_chars, bad_format and ok, over lines numbered by `line_no`.

    Lines are ranked by `line_no` within each file; the body starts after the first
    marker line, and its odd and even lines follow layouts 1 and 2.
    """
    by_file = Window.partitionBy(key)
    ranked = lines.withColumn("_rank", F.row_number().over(by_file.orderBy("line_no")))
    marked = ranked.withColumn(
        "_marker", F.min(F.when(F.col("line") == BODY_MARKER, F.col("_rank"))).over(by_file)
    )
    body_no = F.col("_rank") - F.col("_marker")
    in_body = F.col("_marker").isNotNull() & (body_no > 0)
    good_format = (
        F.when(F.col("_marker").isNull(), F.lit(False))
        .when(~in_body, F.lit(True))
        .when(body_no % 2 == 1, layout_matches(F.col("line"), LINE1_LAYOUT))
        .otherwise(layout_matches(F.col("line"), LINE2_LAYOUT))
    )
    counts = marked.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.length("line") > MAX_LINE_LENGTH).alias("bad_length"),
        F.count_if(~ascii_printable(F.col("line"))).alias("bad_chars"),
        F.count_if(~good_format).alias("bad_format"),
    )
    return counts.select(
        key,
        *[F.col(c).cast("long").alias(c) for c in ("n_lines", "bad_length", "bad_chars", "bad_format")],
        ((F.col("bad_length") == 0) & (F.col("bad_chars") == 0) & (F.col("bad_format") == 0)).alias("ok"),
    )


def header_stamp(line: Column) -> Column:
    """The year and month in line 2 of an archive file, the third and second of its four integers; null for other lines."""
    tokens = F.split(F.trim(F.regexp_replace(line, r"\s+", " ")), " ")
    numbers = F.transform(tokens, lambda x: F.when(x.rlike(r"\A[+-]?[0-9]+\z"), x.try_cast("int")))
    whole = (F.size(numbers) == 4) & F.forall(numbers, lambda x: x.isNotNull())
    return F.when(whole, F.struct(numbers[2].alias("year"), numbers[1].alias("month")))


def header_template_months(lines: DataFrame) -> DataFrame:
    """Per station template and stamped month, the number of archives and those whose name tells another month.

    Takes the lines of archive files named `{station}{MM}{YY}.dat`. Line 2 of a file holds four
    integers, the second and third of which are the month and year it was stamped for; a
    file without them is counted under nulls and always disagrees.
    """
    name = F.regexp_extract("path", r"([^/]*)\z", 1)
    pattern = r"\A(.+)([0-9]{2})([0-9]{2})\.dat\z"
    stamp = F.when(F.col("line_no") == 2, header_stamp(F.col("line")))
    files = lines.where(name.rlike(pattern)).groupBy("path").agg(F.max(stamp).alias("stamp"))
    part = lambda i: F.regexp_extract(name, pattern, i)
    agrees = (F.col("stamp.month") == part(2).cast("int")) & (F.pmod("stamp.year", F.lit(100)) == part(3).cast("int"))
    named = files.select("path", part(1).alias("station"), F.col("stamp.year").alias("stamped_year"), F.col("stamp.month").alias("stamped_month"), F.coalesce(agrees, F.lit(False)).alias("agrees"))
    return named.groupBy("station", "stamped_year", "stamped_month").agg(
        F.count("*").alias("n_archives"), F.array_sort(F.collect_list(F.when(~F.col("agrees"), F.col("path")))).alias("disagreeing")
    )


def validate_archive(archive_file_lines: DataFrame) -> DataFrame:
    """Per archive file path: its name, line count, the three defect counts and ok."""
    checked = check_lines(archive_file_lines, "path")
    return checked.select(
        "path", F.element_at(F.split("path", "/"), -1).alias("archive"),
        "n_lines", "bad_length", "bad_chars", "bad_format", "ok",
    )


# Reference SQL (DuckDB) over a view `archive_file_lines`.

def sql_layout_matches(layout) -> str:
    total = sum(width for _, width, _ in layout)
    parts = [f"length(line) = {total}"]
    offset = 1
    for _, width, kind in layout:
        piece = f"substring(line, {offset}, {width})"
        if kind == "blank":
            parts.append(f"{piece} = '{' ' * width}'")
        elif kind == "int":
            parts.append(f"regexp_full_match({piece}, ' *-?[0-9]+')")
        else:
            parts.append(f"regexp_full_match({piece}, ' *-?[0-9]+[.][0-9]')")
        offset += width
    return " AND ".join(parts)


def check_lines_sql(source: str, key: str) -> str:
    """Per-file checks over `source` (a relation with `key`, `line_no` and `line`)."""
    return f"""
WITH ranked AS (
  SELECT {key}, line, row_number() OVER (PARTITION BY {key} ORDER BY line_no) AS rk FROM {source}
), marked AS (
  SELECT *, min(CASE WHEN line = '{BODY_MARKER}' THEN rk END) OVER (PARTITION BY {key}) AS marker FROM ranked
), flagged AS (
  SELECT *,
    CASE WHEN marker IS NULL THEN false
         WHEN rk <= marker THEN true
         WHEN (rk - marker) % 2 = 1 THEN coalesce({sql_layout_matches(LINE1_LAYOUT)}, false)
         ELSE coalesce({sql_layout_matches(LINE2_LAYOUT)}, false) END AS good_format
  FROM marked
)
SELECT {key}, CAST(count(*) AS BIGINT) AS n_lines,
  CAST(count(*) FILTER (WHERE length(line) > {MAX_LINE_LENGTH}) AS BIGINT) AS bad_length,
  CAST(count(*) FILTER (WHERE regexp_matches(line, '[^\\x20-\\x7E]')) AS BIGINT) AS bad_chars,
  CAST(count(*) FILTER (WHERE NOT good_format) AS BIGINT) AS bad_format
FROM flagged GROUP BY {key}
"""


VALIDATE_ARCHIVE_SQL = f"""
SELECT path, regexp_extract(path, '[^/]*$') AS archive, n_lines, bad_length, bad_chars, bad_format,
  bad_length = 0 AND bad_chars = 0 AND bad_format = 0 AS ok
FROM ({check_lines_sql('archive_file_lines', 'path')})
"""

GZIP_ARCHIVES_SQL = """
SELECT path, path || '.gz' AS gz_path, CAST(sum(strlen(line) + 1) AS BIGINT) AS n_bytes
FROM archive_file_lines GROUP BY path
"""
