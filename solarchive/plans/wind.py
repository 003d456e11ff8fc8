"""Consolidating the formatted wind files into the Parquet base, beside the solar and meteorological feeds.

A wind file measures speed and direction at one or more heights, so each of its data lines
gives a row for every height that its header names. Files are read by the rules of the other
feeds (see `sources/feed_csv`): fields are bound by the file's own header, and a file with a
line that can't be read fails as a whole. Timestamps may carry fractions and an offset from UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solarchive.functions.paths import station_code
from solarchive.functions.text import drop_trailing_cr, is_decimal, null_if_token, parse_datetime_ntz
from solarchive.layout import DEFAULT_FEED_ROOT

WIND_MEASURES = ("ws_avg", "ws_std", "ws_min", "ws_max", "wd_avg", "wd_std")
_NAME = r"([^/]+)_([0-9]{4})_([0-9]{2})_AN_formatado[.]csv\z"
_COLUMN = r"^(ws_[0-9]+_(avg|std|min|max)|wd_[0-9]+_(avg|std))\z"
_TIME = r"^(.{19})([.][0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
COLUMNS = ("path", "seq", "height", "station", "file_year", "file_month", "ts", *WIND_MEASURES)


def parse_zoned(text: Column) -> Column:
    """A date-time in UTC from text with an optional fraction of a second and an optional offset; null for other forms."""
    part = lambda i: F.regexp_extract(text, _TIME, i)
    offset = F.when(part(3).isin("", "Z"), 0).otherwise(
        F.concat(F.substring(part(3), 1, 1), F.lit("1")).try_cast("int") * (F.substring(part(3), 2, 2).try_cast("int") * 60 + F.substring(part(3), 5, 2).try_cast("int"))
    )
    micros = F.rpad(F.substring(part(2), 2, 6), 6, "0").try_cast("int")
    return F.when(text.rlike(_TIME), parse_datetime_ntz(part(1)) + F.make_dt_interval(mins=-offset) + F.make_dt_interval(secs=(micros / 1_000_000).cast("decimal(18,6)")))


def wind_files(wind_lines: DataFrame, root: str = DEFAULT_FEED_ROOT) -> DataFrame:
    """One row per file with a header: its keys, column names, and the places of all wind columns and of each height's."""
    names = F.split(drop_trailing_cr(F.col("line")), ",", -1)
    part = lambda i: F.regexp_extract("path", _NAME, i)
    files = wind_lines.where("seq = 0").select(
        "path", names.alias("names"), F.when(part(1) != "", part(1)).alias("station"), part(2).try_cast("int").alias("file_year"),
        part(3).try_cast("int").alias("file_month"), station_code(F.col("path"), root).alias("code"),
    )
    measured = F.filter("names", lambda n: n.rlike(_COLUMN))
    heights = F.array_sort(F.array_distinct(F.transform(measured, lambda n: F.regexp_extract(n, "_([0-9]+)_", 1))))

    def places(height: Column) -> Column:
        named = [F.concat(F.lit(m[:3]), height, F.lit(m[2:])) for m in WIND_MEASURES]
        return F.struct(height.try_cast("int").alias("height"), *[F.array_position("names", n).cast("int").alias(m) for n, m in zip(named, WIND_MEASURES, strict=True)])

    return files.withColumns({"measured": F.transform(measured, lambda n: F.array_position("names", n).cast("int")), "heights": F.transform(heights, places)})


def wind_data_lines(wind_lines: DataFrame, files: DataFrame) -> DataFrame:
    """Every data line bound to its file, with `ts` and `reason`: the rule that it breaks, if any."""
    lines = wind_lines.where("seq > 0").join(files, "path")
    lines = lines.where((F.col("code") != "") & F.ltrim("line", F.lit(" \t")).startswith(F.col("code"))).withColumn("fields", F.split(drop_trailing_cr(F.col("line")), ",", -1))
    time = null_if_token(F.try_element_at("fields", F.array_position("names", F.lit("timestamp")).cast("int")))
    numbers = F.transform("measured", lambda p: null_if_token(F.try_element_at("fields", p)))
    timed = lines.withColumns({"time": F.when(F.array_contains("names", "timestamp"), time), "numbers": numbers}).withColumn("ts", parse_zoned(F.col("time")))
    return timed.withColumn("reason", F.when(F.size("fields") > F.size("names"), "too_many_fields")
                            .when(F.col("time").isNotNull() & F.col("ts").isNull(), "bad_timestamp")
                            .when(F.exists("numbers", lambda x: ~is_decimal(x)), "bad_number"))


def consolidate_wind(wind_lines: DataFrame, out_dir: str, root: str = DEFAULT_FEED_ROOT) -> DataFrame:
    """Writes the wind table of the base to `out_dir/feed=AN`, partitioned by station and file_year, and returns its rows.

    There is a row for each data line and height; nothing is filtered or deduplicated. All other
    header columns are kept as text in the map `other`. `out_dir/_failed_wind` lists the files
    that can't be read, with their first offending line.
    """
    spark, out_dir = wind_lines.sparkSession, out_dir.rstrip("/")
    lines = wind_data_lines(wind_lines.repartition("path"), wind_files(wind_lines, root))
    broken = lines.where(F.col("reason").isNotNull()).groupBy("path").agg(F.min(F.struct("seq", "reason", "line")).alias("first")).select("path", "first.*")
    broken.write.mode("overwrite").parquet(f"{out_dir}/_failed_wind")
    failed = spark.read.schema("path string, seq long, reason string, line string").parquet(f"{out_dir}/_failed_wind")
    value = lambda m: F.when(F.col(f"at.{m}") > 0, null_if_token(F.try_element_at("fields", F.col(f"at.{m}"))).try_cast("double")).alias(m)
    pairs = F.filter(F.arrays_zip(F.col("names").alias("name"), F.col("fields").alias("field")), lambda x: (x["name"] != "timestamp") & ~x["name"].rlike(_COLUMN))
    first_named = F.filter(pairs, lambda x, i: F.array_position(F.transform(pairs, lambda y: y["name"]), x["name"]) == i + 1)
    other = F.map_from_entries(F.transform(first_named, lambda x: F.struct(x["name"], null_if_token(x["field"]))))
    rows = lines.join(failed.select("path"), "path", "left_anti").withColumn("other", other).withColumn("at", F.explode("heights"))
    typed = rows.select("path", "seq", "at.height", "station", "file_year", "file_month", "ts", *map(value, WIND_MEASURES), "other")
    typed.repartition("station", "file_year").write.mode("overwrite").partitionBy("station", "file_year").parquet(f"{out_dir}/feed=AN")
    schema = "path STRING, seq BIGINT, height INT, station STRING, file_year INT, file_month INT, ts TIMESTAMP_NTZ, " + ", ".join(f"{m} DOUBLE" for m in WIND_MEASURES)
    return spark.read.schema(schema).parquet(f"{out_dir}/feed=AN").select(*COLUMNS)
