"""Raw logger day files stored as lines: header detection, name mapping and typed rows.

A logger table opens with quoted info lines; its header is the first line whose
first field, unquoted, is TIMESTAMP. Names are mapped to the standard measure
names; data lines are later lines whose first field is a date-time. As for the
formatted feeds, the header of each file is found once per file (an aggregation by
`path`), turned into field positions and joined back to the file's lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solarchive.functions.text import is_decimal, parse_datetime_ntz, parse_decimal
from solarchive.layout import LOGGER_HEADER_FIRST_FIELD, LOGGER_NAME_MAP, LOGGER_NULL_TOKENS, MD_MEASURES, MEASURES, SD_MEASURES
from solarchive.sources.collected import file_type, station_columns

NORMALIZED_COLUMNS = ("path", "seq", "ts", "record", *MEASURES)


def _unquote(field: Column) -> Column:
    return F.regexp_replace(field, '"', "")


def _fields(line: Column) -> Column:
    return F.split(line, ",", -1)


def logger_headers(logger_lines: DataFrame, header_first_field: str = LOGGER_HEADER_FIRST_FIELD) -> DataFrame:
    """One row per file that has a header: its seq and the unquoted header names."""
    first = _unquote(F.element_at(_fields(F.col("line")), 1))
    candidates = logger_lines.where(first == header_first_field)
    header = candidates.groupBy("path").agg(F.min_by(F.struct("seq", "line"), F.col("seq")).alias("_h"))
    return header.select(
        "path",
        F.col("_h.seq").alias("header_seq"),
        F.transform(_fields(F.col("_h.line")), _unquote).alias("names"),
    )


def normalize_raw(logger_lines: DataFrame,
                  name_map: Sequence[tuple[str, str]] = LOGGER_NAME_MAP,
                  header_first_field: str = LOGGER_HEADER_FIRST_FIELD) -> DataFrame:
    """Typed rows of every logger file with a header; measures the file lacks are null."""
    headers = logger_headers(logger_lines, header_first_field)
    positions = headers.select(
        "path", "header_seq",
        *[F.array_position(F.col("names"), F.lit(raw)).cast("int").alias(f"_pos_{std}") for raw, std in name_map],
    )
    lines = logger_lines.join(positions, "path").where(F.col("seq") > F.col("header_seq"))
    fields = F.transform(_fields(F.col("line")), _unquote)
    lines = lines.withColumn("_f", fields)
    first = F.element_at(F.col("_f"), 1)
    data = lines.where(parse_datetime_ntz(first).isNotNull() & first.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} "))
    std_names = {std for _, std in name_map}

    def value(std: str) -> Column:
        pos = F.col(f"_pos_{std}")
        raw = F.when(pos > 0, F.try_element_at(F.col("_f"), pos))
        return F.when(~raw.isin(*LOGGER_NULL_TOKENS), parse_decimal(raw))

    out = {
        "ts": parse_datetime_ntz(first),
        "record": value("record").cast("long") if "record" in std_names else F.lit(None).cast("long"),
    }
    for m in MEASURES:
        out[m] = value(m) if m in std_names else F.lit(None).cast("double")
    return data.select("path", "seq", *[c.alias(k) for k, c in out.items()])


def skipped_logger_files(logger_lines: DataFrame,
                         header_first_field: str = LOGGER_HEADER_FIRST_FIELD) -> DataFrame:
    """Files without a header line, which give no rows: `path`, `station`, `file_type` and `n_lines`."""
    first = _unquote(F.element_at(_fields(F.col("line")), 1))
    is_header = F.coalesce(first == header_first_field, F.lit(False))
    files = logger_lines.groupBy("path").agg(F.count("*").alias("n_lines"), F.max(is_header).alias("named")).where(~F.col("named"))
    name = F.element_at(F.split("path", "/"), -1)
    return files.select("path", station_columns(F.col("path"))["station"].alias("station"), file_type(name).alias("file_type"), "n_lines")


def recover_headerless(logger_lines: DataFrame, out_dir: str, header_first_field: str = LOGGER_HEADER_FIRST_FIELD) -> DataFrame:
    """Typed rows of the files without a header, whose lines hold station, year, day of year, `hhmm` and all measures of one feed.

    Quotes, spaces around fields and a CR at the end are ignored; 2400 is midnight of the next day.
    Lines with another number of fields, an impossible time or a value that is no number are
    written to `out_dir/set_aside` with their path and seq; empty and NaN values are null.
    """
    headless = skipped_logger_files(logger_lines, header_first_field).select("path")
    text = F.regexp_replace("line", '["\r]', "")
    fields = logger_lines.join(headless, "path", "left_semi").withColumn("f", F.transform(F.split(text, ",", -1), lambda x: F.trim(x)))
    digits = lambda i: F.when(F.get("f", F.lit(i)).rlike(r"^[0-9]{1,4}\z"), F.get("f", F.lit(i)).try_cast("int"))
    fields = fields.withColumns({"year": digits(1), "day": digits(2), "time": digits(3), "n": F.size("f") - 4})
    start = F.try_make_timestamp_ntz("year", F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    moment = F.expr("timestampadd(MINUTE, (day - 1) * 1440 + time div 100 * 60 + time % 100, start)")
    timed = fields.withColumn("start", start).withColumn("ts", F.when(
        (F.col("day") >= 1) & (F.col("day") <= F.dayofyear(F.make_date("year", F.lit(12), F.lit(31)))) & (F.col("time") % 100 < 60) & (F.col("time") <= 2400), moment,
    ))
    values = F.transform(F.slice("f", 5, len(SD_MEASURES)), lambda x: F.when(~(F.lower(x) == "nan") & (x != ""), x))
    typed = timed.withColumn("values", values).withColumn("good", F.coalesce(
        F.col("ts").isNotNull() & F.col("n").isin(len(SD_MEASURES), len(MD_MEASURES)) & F.forall("values", lambda x: x.isNull() | is_decimal(x)), F.lit(False),
    ))

    def value(measure: str) -> Column:
        names = SD_MEASURES if measure in SD_MEASURES else MD_MEASURES
        return F.when(F.col("n") == len(names), F.get("values", F.lit(names.index(measure))).try_cast("double")).alias(measure)

    typed.where(~F.col("good")).select("path", "seq", "line").write.mode("overwrite").parquet(f"{out_dir}/set_aside")
    return typed.where("good").select("path", "seq", "ts", *map(value, MEASURES))
