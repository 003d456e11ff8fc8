"""The listing of collected logger files: station, file type and year from each path.

Paths look like `{base}/{marker}/{STATION}/{YYYY}/{STA}_{YYYY}_{DOY}_{TYPE}.dat`.
Everything here is a per-row expression over the path's segments (the parts between
'/' characters, empty parts ignored), so the listing scales with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solarchive.functions.paths import segments
from solarchive.layout import (
    COLLECTION_MARKERS, FILE_TYPE_FRAGMENTS, LEGACY_MARKER, LEGACY_UNKNOWN_STATION, UNDEFINED_FILE_TYPE,
)


def _marker_index(segs: Column) -> Column:
    """1-based index of the first segment that is a collection marker (any case), 0 when none."""
    markers = F.array(*[F.lit(m) for m in COLLECTION_MARKERS])
    flags = F.transform(segs, lambda s: F.array_contains(markers, F.lower(s)))
    return F.array_position(flags, F.lit(True)).cast("int")


def station_columns(path: Column) -> dict[str, Column]:
    """station, error and the index of the station segment for one path."""
    segs = segments(path)
    idx = _marker_index(segs)
    after = F.when(idx > 0, F.try_element_at(segs, idx + 1))
    valid = after.rlike(r"^[A-Za-z]{3}\z")
    station = F.when(after.isNotNull() & valid, F.lower(after))
    error = (
        F.when(after.isNull(), F.lit("not_found"))
        .when(~valid, F.lit("invalid_structure"))
    )
    return {"station": station, "error": error, "_station_index": F.when(station.isNotNull(), idx + 1)}


def station_from_path(collected_files: DataFrame) -> DataFrame:
    """The station folder after the first collection marker, lower-cased if it is three letters."""
    cols = station_columns(F.col("path"))
    return collected_files.select("path", cols["station"].alias("station"), cols["error"].alias("error"))


def station_from_path_legacy(collected_files: DataFrame) -> DataFrame:
    """The older rule: the folder after the first exact 'coleta' folder as is, else 'desconhecido'."""
    segs = segments(F.col("path"))
    idx = F.array_position(segs, F.lit(LEGACY_MARKER)).cast("int")
    after = F.when(idx > 0, F.try_element_at(segs, idx + 1))
    return collected_files.select(
        "path", F.coalesce(after, F.lit(LEGACY_UNKNOWN_STATION)).alias("station")
    )


def file_type(name: Column) -> Column:
    """'MD' when the name contains '_AMB', else 'SD' when it contains '_RAD', else undefined (case-sensitive)."""
    typed = None
    for fragment, kind in FILE_TYPE_FRAGMENTS:
        typed = (F.when if typed is None else typed.when)(name.contains(fragment), F.lit(kind))
    return typed.otherwise(F.lit(UNDEFINED_FILE_TYPE))


def classify_file_type(collected_files: DataFrame) -> DataFrame:
    name = F.element_at(segments(F.col("path")), -1)
    return collected_files.select("path", name.alias("name"), file_type(name).alias("file_type"))


def catalog_rows(collected_files: DataFrame) -> DataFrame:
    """Index rows of the collected `.dat` files: station, error, type, year, size and time."""
    segs = segments(F.col("path"))
    name = F.element_at(segs, -1)
    cols = station_columns(F.col("path"))
    listed = collected_files.where(name.endswith(".dat"))
    with_station = listed.withColumns({
        "station": cols["station"], "error": cols["error"], "_station_index": cols["_station_index"],
    })
    year_segment = F.when(
        F.col("_station_index").isNotNull(), F.try_element_at(segs, F.col("_station_index") + 1)
    )
    return with_station.select(
        "path", "station", "error",
        file_type(name).alias("file_type"),
        F.when(year_segment.rlike(r"^[0-9]{4}\z"), year_segment.cast("int")).alias("year"),
        "size_bytes", "modified_at",
    )


CATALOG_SCHEMA = (
    "path STRING, station STRING, error STRING, file_type STRING, year INT, "
    "size_bytes BIGINT, modified_at TIMESTAMP_NTZ"
)


def write_catalog(catalog: DataFrame, out_dir: str) -> DataFrame:
    """Writes the index as JSON lines and returns it read back with its schema."""
    catalog.write.mode("overwrite").option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(out_dir)
    spark = catalog.sparkSession
    return (
        spark.read.schema(CATALOG_SCHEMA)
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .json(out_dir)
    )


# Reference SQL (DuckDB) over a view `collected_files`.

_SQL_SEGMENTS = "list_filter(string_split(path, '/'), lambda s: s <> '')"
_SQL_MARKERS = "[" + ", ".join(f"'{m}'" for m in COLLECTION_MARKERS) + "]"

_SQL_STATION_CTE = f"""
WITH s AS (SELECT *, {_SQL_SEGMENTS} AS segs FROM collected_files),
m AS (SELECT *, coalesce(list_position(list_transform(segs, lambda x: list_contains({_SQL_MARKERS}, lower(x))), true), 0)
      AS idx FROM s),
n AS (SELECT *, CASE WHEN idx > 0 THEN segs[idx + 1] END AS after FROM m),
st AS (SELECT *,
  CASE WHEN after IS NOT NULL AND regexp_full_match(after, '[A-Za-z]{{3}}') THEN lower(after) END AS station,
  CASE WHEN after IS NULL THEN 'not_found' WHEN NOT regexp_full_match(after, '[A-Za-z]{{3}}') THEN 'invalid_structure' END
    AS error
  FROM n)
"""

STATION_FROM_PATH_SQL = _SQL_STATION_CTE + "SELECT path, station, error FROM st"

STATION_FROM_PATH_LEGACY_SQL = f"""
SELECT path, coalesce(CASE WHEN coalesce(list_position(segs, '{LEGACY_MARKER}'), 0) > 0
                           THEN segs[list_position(segs, '{LEGACY_MARKER}') + 1] END, '{LEGACY_UNKNOWN_STATION}') AS station
FROM (SELECT path, {_SQL_SEGMENTS} AS segs FROM collected_files)
"""

_SQL_FILE_TYPE = "CASE WHEN contains(name, '_AMB') THEN 'MD' WHEN contains(name, '_RAD') THEN 'SD' ELSE 'INDEFINIDO' END"

CLASSIFY_FILE_TYPE_SQL = f"""
SELECT path, name, {_SQL_FILE_TYPE} AS file_type
FROM (SELECT path, {_SQL_SEGMENTS}[-1] AS name FROM collected_files)
"""

CATALOG_FILES_SQL = _SQL_STATION_CTE + f"""SELECT path, station, error, {_SQL_FILE_TYPE.replace('name', 'segs[-1]')} AS file_type,
  CASE WHEN station IS NOT NULL AND regexp_full_match(segs[idx + 2], '[0-9]{{4}}') THEN CAST(segs[idx + 2] AS INTEGER) END
    AS year,
  size_bytes, modified_at
FROM st WHERE suffix(segs[-1], '.dat')"""
