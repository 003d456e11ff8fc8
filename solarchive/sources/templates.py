"""Station header templates: whole-file text split into numbered lines, and their checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarchive.functions.text import ascii_printable, split_lines
from solarchive.layout import HEADER_LINES, HEADER_MARKERS, MAX_LINE_LENGTH


def scan_header_templates(header_files: DataFrame) -> DataFrame:
    """One row per template line: file_name, line_no from 1 and the line with its trailing spaces."""
    return header_files.select(
        "file_name", F.posexplode(split_lines(F.col("content"))).alias("pos", "line")
    ).select("file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def check_header_templates(header_files: DataFrame) -> DataFrame:
    """Per template file: size, widest line, characters, a stampable line 2 and the record markers."""
    lines = header_files.select("file_name", split_lines(F.col("content")).alias("lines"))
    line2 = F.try_element_at(F.col("lines"), F.lit(2))
    tokens = F.split(F.regexp_replace(line2, r"^\s+|\s+$", ""), r"\s+", -1)
    line2_ok = (
        line2.isNotNull()
        & (F.size(tokens) == 4)
        & F.forall(tokens, lambda t: t.rlike(r"^[+-]?[0-9]+\z"))
    )
    markers_ok = F.lit(True)
    for line_no, marker in HEADER_MARKERS:
        markers_ok = markers_ok & F.coalesce(
            F.rtrim(F.try_element_at(F.col("lines"), F.lit(line_no))) == marker, F.lit(False)
        )
    name_code = F.regexp_extract(F.col("file_name"), r"^header_(.*)[.]txt\z", 1)
    checked = lines.select(
        "file_name",
        F.when(name_code.rlike("^[A-Za-z]{3}\\z"), F.upper(name_code)).alias("station"),
        F.size("lines").cast("int").alias("n_lines"),
        F.aggregate(F.col("lines"), F.lit(0), lambda acc, l: F.greatest(acc, F.length(l))).cast("int").alias("max_length"),
        F.forall(F.col("lines"), lambda l: ascii_printable(l)).alias("ascii_ok"),
        F.coalesce(line2_ok, F.lit(False)).alias("line2_ok"),
        markers_ok.alias("markers_ok"),
        (F.col("file_name") == F.lower(F.col("file_name"))).alias("_lower_name"),
    )
    usable = (
        F.col("_lower_name")
        & (F.col("n_lines") == HEADER_LINES)
        & (F.col("max_length") <= MAX_LINE_LENGTH)
        & F.col("ascii_ok") & F.col("line2_ok") & F.col("markers_ok")
    )
    return checked.withColumn("usable", usable).drop("_lower_name")


# Reference SQL (DuckDB) over a view `header_files`.

TEMPLATE_LINES_SQL = r"""
SELECT file_name, CAST(i AS INTEGER) AS line_no, lines[i] AS line
FROM (
  SELECT file_name, lines, generate_subscripts(lines, 1) AS i
  FROM (SELECT file_name, regexp_split_to_array(regexp_replace(content, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') AS lines
        FROM header_files)
)
"""

SCAN_HEADER_TEMPLATES_SQL = TEMPLATE_LINES_SQL

CHECK_HEADER_TEMPLATES_SQL = r"""
WITH t AS (
  SELECT file_name, regexp_split_to_array(regexp_replace(content, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') AS lines
  FROM header_files
), c AS (
  SELECT file_name,
    CASE WHEN regexp_full_match(regexp_extract(file_name, '^header_(.*)[.]txt$', 1), '[A-Za-z]{3}')
         THEN upper(regexp_extract(file_name, '^header_(.*)[.]txt$', 1)) END AS station,
    CAST(len(lines) AS INTEGER) AS n_lines,
    CAST(list_max(list_transform(lines, lambda l: length(l))) AS INTEGER) AS max_length,
    NOT list_bool_or(list_transform(lines, lambda l: regexp_matches(l, '[^\x20-\x7E]'))) AS ascii_ok,
    coalesce(len(lines) >= 2
      AND len(regexp_split_to_array(regexp_replace(lines[2], '^\s+|\s+$', '', 'g'), '\s+')) = 4
      AND list_bool_and(list_transform(regexp_split_to_array(regexp_replace(lines[2], '^\s+|\s+$', '', 'g'), '\s+'),
                                       lambda x: regexp_full_match(x, '[+-]?[0-9]+'))), false) AS line2_ok,
    coalesce(rtrim(lines[1]) = '*U0001' AND rtrim(lines[4]) = '*U0002' AND rtrim(lines[13]) = '*U0003'
      AND rtrim(lines[15]) = '*U0004' AND rtrim(lines[27]) = '*U0007' AND rtrim(lines[35]) = '*U0008'
      AND rtrim(lines[76]) = '*U0009' AND rtrim(lines[81]) = '*U0100', false) AS markers_ok
  FROM t
)
SELECT *, file_name = lower(file_name) AND n_lines = 81 AND max_length <= 80 AND ascii_ok AND line2_ok AND markers_ok
  AS usable
FROM c
"""
