"""Reading the input tables (Parquet, one folder or file per table) and the shared derived frames."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from solarchive.layout import DEFAULT_FEED_ROOT
from solarchive.sources import feed_csv, feed_files
from solarchive.sources.templates import scan_header_templates

TABLES = (
    "feed_lines", "archive_requests", "header_files",
    "collected_files", "logger_lines", "archive_file_lines", "stored_archive_lines",
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


class StationTables:
    """The input tables of one dataset folder and the frames most jobs share, built lazily."""

    def __init__(self, spark: SparkSession, tables_dir: str, root: str = DEFAULT_FEED_ROOT):
        self.spark = spark
        self.tables_dir = tables_dir
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def feed_lines(self) -> DataFrame:
        return self.table("feed_lines")

    @cached_property
    def archive_requests(self) -> DataFrame:
        return self.table("archive_requests")

    @cached_property
    def header_files(self) -> DataFrame:
        return self.table("header_files")

    @cached_property
    def template_lines(self) -> DataFrame:
        return scan_header_templates(self.header_files)

    @cached_property
    def scan(self) -> feed_csv.FeedScan:
        return feed_csv.FeedScan(self.feed_lines, self.root)

    @cached_property
    def bound(self) -> DataFrame:
        return self.scan.bound

    @cached_property
    def readings(self) -> DataFrame:
        return self.scan.readings()

    @cached_property
    def inventory(self) -> DataFrame:
        return feed_files.file_inventory(self.feed_lines)
