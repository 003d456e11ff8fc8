"""Parsing formatted feed files into typed readings, binding columns by each file's own header.

Files differ in column sets and order, so a multi-file CSV read (which binds by
position against one schema) would swap values. Instead every line carries its own
file's header: the header line of each file is turned once into the positions of
the wanted columns (`array_position`), joined to the file's lines on `path`, and
each line picks its fields by position. Later windows over `path` (file failure,
keep-first) reuse the partitioning of that join.

A file fails, and gives no readings, when one of its data lines has more fields
than header names, a timestamp that does not parse, or a measure that is neither a
missing-value token nor a decimal number.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solarchive.functions.paths import file_name_parts, is_feed_path, station_code
from solarchive.functions.text import DECIMAL_PATTERN, null_if_token, parse_datetime_ntz
from solarchive.layout import DEFAULT_FEED_ROOT, MEASURES, NULL_TOKENS

# Raw text fields carried along for reports that show them as stored.
TEXT_FIELDS = ("acronym", "year", "day", "min")

# The rules that a data line can break; its file then fails.
REASONS = ("too_many_fields", "bad_timestamp", "bad_number")

# What `FeedScan.store` keeps of a parsed line.
STORED_COLUMNS = ("path", "seq", "station", "file_year", "file_month", "feed", "in_layout", "is_data", "reason", "ts", "numbers")

READING_COLUMNS = ("path", "seq", "station", "file_year", "file_month", "feed", "ts", *MEASURES)


def _without_cr(line: Column) -> Column:
    """The line without one trailing CR."""
    return F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def _literal(separator: str) -> str:
    """A pattern that matches the separator itself; for one character, one that Spark splits by without a regex."""
    return re.escape(separator)


def feed_file_headers(feed_lines: DataFrame, root: str = DEFAULT_FEED_ROOT, separator: str = ",") -> DataFrame:
    """One row per file, computed once per file: keys, station code, header names and field positions.

    The positions are 0-based and -1 for names that the header lacks: `time_place` of the
    timestamp, `text_places` of TEXT_FIELDS and `places` of the measures, in their order.
    """
    headers = feed_lines.where(F.col("seq") == 0).select("path", _without_cr(F.col("line")).alias("header"))
    named = headers.withColumn("names", F.split(F.col("header"), _literal(separator), -1))
    parts = file_name_parts(F.col("path"))

    def places(names: tuple[str, ...]) -> Column:
        return F.array(*[place_of(n) for n in names])

    return named.select(
        "path", "names",
        *[v.alias(k) for k, v in parts.items()],
        station_code(F.col("path"), root).alias("station_code"),
        is_feed_path(F.col("path"), root).alias("in_layout"),
        F.size("names").alias("n_names"),
        place_of("timestamp").alias("time_place"),
        places(TEXT_FIELDS).alias("text_places"),
        places(MEASURES).alias("places"),
    )


class FeedScan:
    """The feed lines of a set of files, bound to their headers.

    `files` has one row per file with a header (see `feed_file_headers`); `bound`
    one row per line after the header (see `bind_lines`). `only_paths` (a DataFrame
    with a `path` column) restricts the scan to those files before any other work.
    """

    def __init__(self, feed_lines: DataFrame, root: str = DEFAULT_FEED_ROOT,
                 only_paths: DataFrame | None = None, separator: str = ","):
        lines = feed_lines.select("path", "seq", "line")
        if only_paths is not None:
            lines = lines.join(only_paths.select("path").distinct(), "path", "left_semi")
        # One shuffle of the raw text by file: parsing then runs in parallel after it,
        # and the joins and windows by `path` that follow need no other exchange.
        lines = lines.repartition("path")
        self.root, self.separator = root, separator
        self.lines = lines
        self.files = feed_file_headers(lines, root, separator)
        self.bound = bind_lines(lines, self.files, separator)

    def store(self, folder: str) -> None:
        """Parses the lines now, into a new `folder`; all that follows reads STORED_COLUMNS from there."""
        parsed = self.bound.select(*STORED_COLUMNS)
        parsed.write.parquet(folder)
        self.bound = parsed.sparkSession.read.schema(parsed.schema).parquet(folder)

    def readings(self) -> DataFrame:
        return readings(self.bound)

    def data_lines(self) -> DataFrame:
        """The data lines of all files, for jobs that leave out failing files themselves."""
        return self.bound.where("is_data")

    def summary(self) -> DataFrame:
        return file_summary(self.files, self.bound)


def bound_lines(feed_lines: DataFrame, root: str = DEFAULT_FEED_ROOT, separator: str = ",") -> DataFrame:
    return FeedScan(feed_lines, root, separator=separator).bound


def bind_lines(lines: DataFrame, files: DataFrame, separator: str = ",") -> DataFrame:
    """Every line after the header, with its file's header bound: keys, data-line flag, fields and broken rule.

    Per-file work (path keys, header positions) is done once per file in
    `feed_file_headers` and joined to the lines on `path`; each line only splits its
    own text and picks fields by position. The measures of many lines are picked,
    checked and cast at once (see `fields_parser`), several times faster than line by line.
    """
    # The headers are few, so each task keeps its files' in a hash table and need not sort the lines.
    body = lines.where(F.col("seq") > 0).join(files.hint("shuffle_hash"), "path")
    body = body.withColumns({
        "is_data": (F.col("station_code") != "")
        & F.ltrim(F.col("line"), F.lit(" \t")).startswith(F.col("station_code")),
        "fields": F.split(_without_cr(F.col("line")), _literal(separator), -1),
    })
    parsed = fields_parser(separator)(_without_cr(F.col("line")), F.col("time_place"), F.col("places"))
    body = body.withColumns({"texts": F.transform("text_places", field_at), "parsed": parsed})
    body = body.withColumns({
        "ts_text": F.col("parsed.ts_text"),
        "time": null_if_token(F.col("parsed.ts_text")),
        "numbers": F.col("parsed.numbers"),
    }).withColumn("ts", parse_datetime_ntz(F.col("time")))
    reason = (
        F.when(~F.col("is_data"), F.lit(None).cast("string"))
        .when(F.col("parsed.n_fields") > F.col("n_names"), F.lit("too_many_fields"))
        .when(F.col("time").isNotNull() & F.col("ts").isNull(), F.lit("bad_timestamp"))
        .when(~F.col("parsed.all_decimal"), F.lit("bad_number"))
    )
    return body.withColumns({
        "reason": reason,
        **{f"{c}_text": F.col("texts")[i] for i, c in enumerate(TEXT_FIELDS)},
        **{m: F.col("numbers")[i] for i, m in enumerate(MEASURES)},
    })


def fields_parser(separator: str) -> Callable[..., Column]:
    """A function of lines, the place of their timestamp and those of their measures, for whole batches of lines.

    Gives each line's number of fields, the text of its timestamp, its measures as `numbers`, null for
    missing-value tokens, and whether all others are decimal numbers.
    """
    tokens, decimal = list(NULL_TOKENS), DECIMAL_PATTERN

    @F.arrow_udf("n_fields int, ts_text string, numbers array<double>, all_decimal boolean")
    def parse(lines: pa.Array, time_place: pa.Array, places: pa.Array) -> pa.Array:
        fields = pc.split_pattern(lines, separator)
        ends = fields.offsets.to_numpy()
        n_fields = np.diff(ends)

        def at(place: np.ndarray) -> pa.Array:
            lacking = (place < 0) | (place >= n_fields[:, None])
            return fields.values.take(pa.array((ends[:-1, None] + place).ravel(), mask=lacking.ravel()))

        wanted = places.flatten().to_numpy().reshape(len(lines), -1)
        texts = at(wanted)
        texts = pc.if_else(pc.is_in(texts, pa.array(tokens, texts.type)), pa.scalar(None, texts.type), texts)
        good = pc.match_substring_regex(texts, decimal)
        plain = pc.utf8_ltrim(pc.if_else(good, texts, pa.scalar(None, texts.type)), "+")
        try:
            numbers = plain.cast(pa.float64())
        except pa.ArrowInvalid:  # a number beyond the range of doubles
            numbers = pa.array([None if t is None else float(t) for t in plain.to_pylist()], pa.float64())
        all_good = good.fill_null(True).to_numpy(zero_copy_only=False).reshape(wanted.shape).all(axis=1)
        starts = pa.array(np.arange(len(lines) + 1) * wanted.shape[1], pa.int32())
        return pa.StructArray.from_arrays(
            [pa.array(n_fields, pa.int32()), at(time_place.to_numpy()[:, None]), pa.ListArray.from_arrays(starts, numbers), pa.array(all_good)],
            ["n_fields", "ts_text", "numbers", "all_decimal"],
        )

    return parse


def place_of(name: str) -> Column:
    """The 0-based place of a name in the file's header, -1 when absent."""
    return (F.array_position(F.col("names"), F.lit(name)) - 1).cast("int")


def field_at(place: Column) -> Column:
    """The line's field at a 0-based place; null for place -1 and for fields that the line lacks."""
    return F.get(F.col("fields"), place)


def data_lines(bound: DataFrame) -> DataFrame:
    """Data lines of all files, with a `failed` flag telling whether their file fails."""
    by_file = Window.partitionBy("path")
    data = bound.where("is_data")
    return data.withColumn("failed", F.max(F.col("reason").isNotNull()).over(by_file))


def readings(bound: DataFrame) -> DataFrame:
    """Typed readings: the data lines of every file that does not fail (internal columns kept)."""
    return data_lines(bound).where(~F.col("failed"))


def scan_csv(feed_lines: DataFrame, root: str = DEFAULT_FEED_ROOT, separator: str = ",") -> DataFrame:
    """One typed row per data line of every file that parses, columns bound by the file's header."""
    return readings(bound_lines(feed_lines, root, separator)).select(*READING_COLUMNS)


def file_summary(files: DataFrame, bound: DataFrame) -> DataFrame:
    """One row per file with a header: keys, header names, line counts, and number and rule of the first offending line.

    `files` is `feed_file_headers`, `bound` holds the lines after the header. The first
    offending line is found as one number, its `seq` and the place of its rule in REASONS,
    so that lines are counted in a hash table and neither sorted nor kept.
    """
    rules = F.array(*[F.lit(r) for r in REASONS])
    offending = F.when(
        F.col("reason").isNotNull(),
        F.col("seq") * len(REASONS) + F.array_position(rules, F.col("reason")) - 1,
    )
    per_file = bound.groupBy("path").agg(
        F.count(F.lit(1)).alias("_n_body"),
        F.count_if(F.col("is_data")).alias("n_data"),
        F.count_if(~F.col("is_data")).alias("n_rejected"),
        F.min(offending).alias("_first"),
    )
    first = F.struct(
        F.expr(f"_first div {len(REASONS)}").alias("seq"),
        F.get(rules, F.pmod(F.col("_first"), F.lit(len(REASONS))).cast("int")).alias("reason"),
    )
    joined = files.select("path", "names", "station", "file_year", "file_month", "feed", "in_layout").join(
        per_file, "path", "left"
    )
    return joined.select(
        "path", "names", "station", "file_year", "file_month", "feed", "in_layout",
        (F.coalesce(F.col("_n_body"), F.lit(0)) + 1).alias("n_lines"),
        F.coalesce(F.col("n_data"), F.lit(0)).alias("n_data"),
        F.coalesce(F.col("n_rejected"), F.lit(0)).alias("n_rejected"),
        F.when(F.col("_first").isNotNull(), first).alias("first_failure"),
        F.col("_first").isNotNull().alias("failed"),
    )


def failed_feed_files(feed_lines: DataFrame, root: str = DEFAULT_FEED_ROOT) -> DataFrame:
    """Files that cannot be parsed, with their first offending data line and the rule it breaks."""
    summary = FeedScan(feed_lines, root).summary()
    failed = summary.where("failed").select(
        "path", "station", "file_year", "file_month", "feed",
        F.col("first_failure.seq").alias("seq"),
        F.col("first_failure.reason").alias("reason"),
    )
    # Lines with the same path and number are copies.
    lines = feed_lines.join(failed.select("path", "seq"), ["path", "seq"], "left_semi").groupBy("path", "seq")
    return failed.join(lines.agg(F.min("line").alias("line")), ["path", "seq"]).select(*failed.columns, "line")


def parse_timestamp(feed_lines: DataFrame, root: str = DEFAULT_FEED_ROOT) -> DataFrame:
    """The timestamp text of every data line (failing files included) and its date-time reading."""
    bound = bound_lines(feed_lines, root).where("is_data")
    return bound.select("path", "seq", "ts_text", parse_datetime_ntz(F.col("ts_text")).alias("ts"))


# Reference SQL (DuckDB) for the scan, over a view `feed_lines` and the default root.
# The common table expressions below are shared by the reference SQL of the reports
# built on the scan.

def _sql_field(name: str) -> str:
    pos = f"coalesce(list_position(names, '{name}'), 0)"
    return f"CASE WHEN {pos} > 0 THEN flds[{pos}] END"


def _sql_null_token(expr: str) -> str:
    tokens = ", ".join("'" + t + "'" for t in NULL_TOKENS_SQL)
    return f"CASE WHEN ({expr}) IN ({tokens}) THEN NULL ELSE ({expr}) END"


NULL_TOKENS_SQL = ("", "NA", "N/A", "n/a", "NaN", "nan", "NAN", "NULL", "null", "None", "<NA>")
_SQL_DECIMAL = "[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)"
_SQL_DATETIME = "[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}"
_SQL_NAME = r"([^/]+)_([0-9]{4})_([0-9]{2})_(SD|MD)_formatado[.]csv$"
_SQL_LAYOUT = r"^/data/formatted/([^/]+)/(Solarimetricos|Meteorologicos)/([0-9]{4})/([^/]+)_([0-9]{4})_([0-9]{2})_(SD|MD)_formatado[.]csv$"


def _sql_measure_columns() -> str:
    return ",\n".join(f"  {_sql_null_token(_sql_field(m))} AS {m}_raw" for m in MEASURES)


FEED_SCAN_CTES = f"""
WITH files AS (
  SELECT path,
    string_split(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, ',') AS names,
    regexp_extract(path, '{_SQL_NAME}', 1) AS station,
    TRY_CAST(regexp_extract(path, '{_SQL_NAME}', 2) AS INTEGER) AS file_year,
    TRY_CAST(regexp_extract(path, '{_SQL_NAME}', 3) AS INTEGER) AS file_month,
    regexp_extract(path, '{_SQL_NAME}', 4) AS feed,
    regexp_extract(path, '^/data/formatted/([^/]+)/', 1) AS code,
    regexp_matches(path, '{_SQL_LAYOUT}')
      AND regexp_extract(path, '{_SQL_LAYOUT}', 1) = regexp_extract(path, '{_SQL_LAYOUT}', 4)
      AND regexp_extract(path, '{_SQL_LAYOUT}', 3) = regexp_extract(path, '{_SQL_LAYOUT}', 5)
      AND regexp_extract(path, '{_SQL_LAYOUT}', 2) =
          CASE regexp_extract(path, '{_SQL_LAYOUT}', 7) WHEN 'SD' THEN 'Solarimetricos' ELSE 'Meteorologicos' END
      AS in_layout
  FROM feed_lines WHERE seq = 0
),
body AS (
  SELECT l.path, l.seq, l.line, f.names, f.station, f.file_year, f.file_month, f.feed, f.in_layout,
    f.code <> '' AND starts_with(ltrim(l.line, ' ' || chr(9)), f.code) AS is_data,
    string_split(CASE WHEN suffix(l.line, chr(13)) THEN left(l.line, length(l.line) - 1) ELSE l.line END, ',') AS flds
  FROM feed_lines l JOIN files f USING (path) WHERE l.seq > 0
),
parsed AS (
  SELECT *,
  len(flds) AS n_fields,
  {_sql_field('timestamp')} AS ts_text,
  {_sql_field('acronym')} AS acronym_text,
  {_sql_field('year')} AS year_text,
  {_sql_field('day')} AS day_text,
  {_sql_field('min')} AS min_text,
{_sql_measure_columns()}
  FROM body
),
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match({_sql_null_token('ts_text')}, '{_SQL_DATETIME}')
         THEN try_strptime(replace(ts_text, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ts,
    {" AND ".join(f"({m}_raw IS NULL OR regexp_full_match({m}_raw, '{_SQL_DECIMAL}'))" for m in MEASURES)} AS numbers_ok
  FROM parsed
),
checked AS (
  SELECT *,
    CASE WHEN NOT is_data THEN NULL
         WHEN n_fields > len(names) THEN 'too_many_fields'
         WHEN {_sql_null_token('ts_text')} IS NOT NULL AND ts IS NULL THEN 'bad_timestamp'
         WHEN NOT numbers_ok THEN 'bad_number' END AS reason
  FROM typed
),
file_failures AS (
  SELECT path, arg_min(seq, seq) AS seq, arg_min(reason, seq) AS reason, arg_min(line, seq) AS line
  FROM checked WHERE reason IS NOT NULL GROUP BY path
),
readings AS (
  SELECT c.path, c.seq, c.station, c.file_year, c.file_month, c.feed, c.in_layout, c.ts,
    c.acronym_text, c.year_text, c.day_text, c.min_text,
    {", ".join(f"TRY_CAST({m}_raw AS DOUBLE) AS {m}" for m in MEASURES)}
  FROM checked c WHERE c.is_data AND c.path NOT IN (SELECT path FROM file_failures)
)
"""

READING_SELECT_SQL = "path, seq, station, file_year, file_month, feed, ts, " + ", ".join(MEASURES)

SCAN_CSV_SQL = FEED_SCAN_CTES + f"SELECT {READING_SELECT_SQL} FROM readings"

PARSE_TIMESTAMP_SQL = FEED_SCAN_CTES + """SELECT path, seq, ts_text,
  CASE WHEN regexp_full_match(ts_text, '""" + _SQL_DATETIME + """')
       THEN try_strptime(replace(ts_text, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ts
FROM parsed WHERE is_data"""

FAILED_FEED_FILES_SQL = FEED_SCAN_CTES + """SELECT f.path, fl.station, fl.file_year, fl.file_month, fl.feed,
  f.seq, f.reason, f.line
FROM file_failures f JOIN files fl USING (path)"""
