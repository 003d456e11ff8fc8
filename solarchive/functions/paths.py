"""Column expressions over file paths: feed-file keys, expected paths and path segments."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from solarchive.layout import DEFAULT_FEED_ROOT, FEED_FOLDERS


def feed_path_pattern(root: str = DEFAULT_FEED_ROOT) -> str:
    """Regex of a formatted feed file: {root}/{EST}/{folder}/{YYYY}/{EST}_{YYYY}_{MM}_{SD|MD}_formatado.csv.

    Groups: 1 station folder, 2 kind folder, 3 year folder, 4 station, 5 year, 6 month, 7 feed.
    """
    folders = "|".join(re.escape(f) for f in FEED_FOLDERS.values())
    return (
        "^" + re.escape(root.rstrip("/"))
        + r"/([^/]+)/(" + folders + r")/([0-9]{4})/([^/]+)_([0-9]{4})_([0-9]{2})_(SD|MD)_formatado[.]csv\z"
    )


def station_code(path: Column, root: str = DEFAULT_FEED_ROOT) -> Column:
    """The path segment after the formatted-files root: the code a file's data lines start with."""
    prefix = re.escape(root.rstrip("/"))
    return F.regexp_extract(path, "^" + prefix + r"/([^/]+)/", 1)


def file_name_parts(path: Column) -> dict[str, Column]:
    """Station, year, month and feed from a file name {EST}_{YYYY}_{MM}_{SD|MD}_formatado.csv."""
    pattern = r"([^/]+)_([0-9]{4})_([0-9]{2})_(SD|MD)_formatado[.]csv\z"
    station = F.regexp_extract(path, pattern, 1)
    return {
        "station": F.when(station != "", station),
        "file_year": F.regexp_extract(path, pattern, 2).try_cast("int"),
        "file_month": F.regexp_extract(path, pattern, 3).try_cast("int"),
        "feed": F.when(F.regexp_extract(path, pattern, 4) != "", F.regexp_extract(path, pattern, 4)),
    }


def is_feed_path(path: Column, root: str = DEFAULT_FEED_ROOT) -> Column:
    """True for paths of the formatted layout whose folders agree with the file name."""
    pattern = feed_path_pattern(root)
    groups = {i: F.regexp_extract(path, pattern, i) for i in range(1, 8)}
    folder_for_feed = F.when(groups[7] == "SD", F.lit(FEED_FOLDERS["SD"])).otherwise(F.lit(FEED_FOLDERS["MD"]))
    return (
        path.rlike(pattern)
        & (groups[1] == groups[4])
        & (groups[3] == groups[5])
        & (groups[2] == folder_for_feed)
    )


def expected_feed_path(station: Column, year: Column, month: Column, feed: str,
                       root: str = DEFAULT_FEED_ROOT) -> Column:
    """The path where a station-month's feed file of one kind lives."""
    folder = FEED_FOLDERS[feed]
    template = root.rstrip("/").replace("%", "%%") + "/%s/" + folder + "/%04d/%s_%04d_%02d_" + feed + "_formatado.csv"
    return F.format_string(template, station, year, station, year, month)


def segments(path: Column) -> Column:
    """The non-empty parts of a path between '/' characters."""
    return F.filter(F.split(path, "/", -1), lambda s: s != "")


def last_segment(path: Column) -> Column:
    return F.element_at(segments(path), -1)
