"""Structured Streaming jobs that keep the catalog, the Parquet base and the archives current.

All three read their inputs as file streams (new Parquet files landing in a folder)
and restart from a checkpoint. Stateless steps (the catalog) use the exactly-once
file sink. Steps that must revisit earlier rows (a late line changes its whole
file; a new request or line changes its whole station-month) use `foreachBatch`:

* every micro-batch first stores its raw rows under `epoch=<batch id>`, written
  with overwrite, so a replayed batch replaces its own rows and adds nothing;
* it then re-derives only the keys the batch touched, from all stored rows;
* results are appended as versions tagged with the batch id, and readers take
  the latest version of each key (merge on read). A key whose latest version has
  no rows (a file that turned out to fail) contributes nothing.

No step deletes earlier output. Stored lines lie in folders by station and year, and a batch
reads only the folders of the files that it touches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from solarchive.functions.paths import file_name_parts
from solarchive.layout import DEFAULT_FEED_ROOT, KEY
from solarchive.operators import requests as req
from solarchive.plans import archives
from solarchive.plans.consolidate import BASE_SCHEMA, base_rows, extra_columns, failed_files
from solarchive.plans.sinks import withdraw
from solarchive.sources.collected import CATALOG_SCHEMA, catalog_rows
from solarchive.sources.feed_csv import READING_COLUMNS, FeedScan
from solarchive.sources.templates import scan_header_templates

FEED_LINE_SCHEMA = "path STRING, seq BIGINT, line STRING"
REQUEST_SCHEMA = "request_id BIGINT, station STRING, file_year INT, file_month INT, requested_at TIMESTAMP_NTZ"
COLLECTED_SCHEMA = "path STRING, size_bytes BIGINT, modified_at TIMESTAMP_NTZ"
STATUS_SCHEMA = "station STRING, file_year INT, file_month INT, archive STRING, status STRING, n_lines BIGINT, n_bytes BIGINT, epoch BIGINT"
BATCH_BYTES = 2 * 1024 * 1024 * 1024
NTZ_JSON_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _arriving(spark: SparkSession, schema: str, source: str, files_per_batch: int | None) -> DataFrame:
    """New Parquet files as a stream, in batches of BATCH_BYTES or of a fixed number of files.

    Every batch plans and commits a whole job and rebuilds all that its rows touch, so a backlog of
    many small files is taken up in few batches; their size keeps each one's work bounded.
    """
    limit = {"maxBytesPerTrigger": BATCH_BYTES} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    return spark.readStream.schema(schema).options(**limit).parquet(source)


# Catalog of collected files.

def catalog_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                   files_per_batch: int = 1) -> DataFrame:
    """Appends the index entry of each newly listed file to the JSON index at `out_dir`.

    The file sink commits each batch exactly once, so a restart after a stop loses
    and repeats nothing. Runs until the source is drained and returns the index.
    """
    listing = spark.readStream.schema(COLLECTED_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    query = (
        catalog_rows(listing).writeStream.format("json")
        .option("timestampNTZFormat", NTZ_JSON_FORMAT)
        .option("checkpointLocation", checkpoint)
        .option("path", out_dir)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return spark.read.schema(CATALOG_SCHEMA).option("timestampNTZFormat", NTZ_JSON_FORMAT).json(out_dir)


# Stored feed lines.

STORE_FOLDERS = ("file_station", "file_year")
STORE_SCHEMA = f"{FEED_LINE_SCHEMA}, epoch BIGINT, file_station STRING, file_year INT"


def _folders(path: Column) -> dict[str, Column]:
    """The folder values of a file; those of other names share one folder."""
    parts = file_name_parts(path)
    return {"file_station": F.coalesce(parts["station"], F.lit("-")), "file_year": F.coalesce(parts["file_year"], F.lit(0))}


def store_lines(lines: DataFrame, store: str, epoch: int) -> None:
    """Stores one batch's feed lines; folders of few lines get one file, large ones several."""
    placed = lines.select("path", "seq", "line").withColumns(_folders(F.col("path")))
    placed.hint("rebalance", *STORE_FOLDERS).write.mode("overwrite").partitionBy(*STORE_FOLDERS).parquet(f"{store}/epoch={epoch}")


def stored_lines(spark: SparkSession, store: str, paths: DataFrame) -> DataFrame:
    """All stored lines of the files in `paths`, each once.

    Only the names of the stations and years come to the driver, as filters on the folders.
    """
    folders = paths.select(*[c.alias(name) for name, c in _folders(F.col("path")).items()])
    touched = folders.agg(*[F.collect_set(name).alias(name) for name in STORE_FOLDERS]).first()
    lines = spark.read.schema(STORE_SCHEMA).parquet(store)
    for name in STORE_FOLDERS:
        lines = lines.where(F.col(name).isin(touched[name]))
    return lines.select("path", "seq", "line").join(paths, "path", "left_semi").dropDuplicates(["path", "seq"])


# Consolidated Parquet base.

def _latest(versions: DataFrame, keys: list[str]) -> DataFrame:
    """The latest `epoch` of each key."""
    return versions.groupBy(*keys).agg(F.max("epoch").alias("epoch"))


def read_consolidated(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current base: for each file, the rows of its latest version."""
    rows = spark.read.schema(f"{BASE_SCHEMA}, epoch BIGINT").parquet(f"{out_dir}/rows")
    latest = _latest(spark.read.parquet(f"{out_dir}/versions"), ["path"])
    return rows.join(latest, ["path", "epoch"], "left_semi").select(*READING_COLUMNS)


def consolidate_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                       files_per_batch: int | None = None, root: str = DEFAULT_FEED_ROOT) -> DataFrame:
    """Keeps the consolidated base at `out_dir` current as feed lines arrive, in any order.

    Each batch re-parses the files it touched from all stored lines and writes them
    as a new version; a file that fails has a version with no rows. The stored rows also
    hold the files' other header columns, as text; read `out_dir/rows` with `mergeSchema` for all.
    """
    out_dir = out_dir.rstrip("/")
    store = f"{out_dir}/lines"

    def process(batch: DataFrame, epoch: int) -> None:
        s = batch.sparkSession
        store_lines(batch, store, epoch)
        touched = s.read.schema(FEED_LINE_SCHEMA).parquet(f"{store}/epoch={epoch}").select("path").distinct()
        scan = FeedScan(stored_lines(s, store, touched), root)
        rows = base_rows(scan, extra_columns(scan, (*READING_COLUMNS, "epoch")), failed_files(scan))
        rows.withColumn("epoch", F.lit(epoch).cast("long")).write.mode("overwrite").parquet(
            f"{out_dir}/rows/epoch={epoch}"
        )
        touched.withColumn("epoch", F.lit(epoch).cast("long")).write.mode("overwrite").parquet(
            f"{out_dir}/versions/epoch={epoch}"
        )

    stream = _arriving(spark, FEED_LINE_SCHEMA, source, files_per_batch)
    query = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return read_consolidated(spark, out_dir)


# Archives.

def read_archive_status(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current status: for each station-month, its row from the latest batch that touched it."""
    status = spark.read.schema(STATUS_SCHEMA).parquet(f"{out_dir}/status")
    latest = _latest(status, list(KEY))
    return status.join(latest, [*KEY, "epoch"], "left_semi").select(*archives.STATUS_COLUMNS)


def refresh_archives_stream(spark: SparkSession, lines_source: str, requests_source: str,
                            header_files: DataFrame, out_dir: str, checkpoint: str,
                            files_per_batch: int | None = None, root: str = DEFAULT_FEED_ROOT) -> DataFrame:
    """Rebuilds and rewrites the archives of the station-months that new lines or requests touch.

    Feed lines and requests arrive as one stream of tagged rows. A batch stores
    them, finds the touched station-months (from new lines' paths and new
    requests), widens them to every stored request sharing an archive name with
    one of them (name conflicts depend on each other), and runs the archive job
    over those requests only. Archive files go to `out_dir/archives`; status rows
    are appended as versions under `out_dir/status`.
    """
    out_dir = out_dir.rstrip("/")
    templates = scan_header_templates(header_files)
    lines_in = _arriving(spark, FEED_LINE_SCHEMA, lines_source, files_per_batch)
    requests_in = _arriving(spark, REQUEST_SCHEMA, requests_source, files_per_batch)
    tagged = lines_in.select(
        F.lit("line").alias("kind"), "path", "seq", "line",
        *[F.lit(None).cast(t).alias(c) for c, t in (("station", "string"), ("file_year", "int"), ("file_month", "int"))],
    ).unionByName(requests_in.select(
        F.lit("request").alias("kind"),
        *[F.lit(None).cast(t).alias(c) for c, t in (("path", "string"), ("seq", "long"), ("line", "string"))],
        *KEY,
    ))

    def process(batch: DataFrame, epoch: int) -> None:
        s = batch.sparkSession
        store_lines(batch.where("kind = 'line'"), f"{out_dir}/lines", epoch)
        new_paths = s.read.schema(FEED_LINE_SCHEMA).parquet(f"{out_dir}/lines/epoch={epoch}").select("path").distinct()
        asked = f"{out_dir}/requests/epoch={epoch}"
        batch.where("kind = 'request'").select(*KEY).write.mode("overwrite").parquet(asked)
        all_requests = req.distinct_requests(s.read.parquet(f"{out_dir}/requests"))
        parts = file_name_parts(F.col("path"))
        touched = (
            new_paths.select(parts["station"].alias("station"), parts["file_year"].alias("file_year"),
                             parts["file_month"].alias("file_month"))
            .unionByName(s.read.parquet(asked))
            .distinct()
        )
        touched_names = touched.select(req.archive_name_col().alias("archive")).distinct()
        affected = (
            all_requests.withColumn("archive", req.archive_name_col())
            .join(touched_names, "archive", "left_semi")
            .select(*KEY)
        )
        if affected.isEmpty():
            s.createDataFrame([], STATUS_SCHEMA).drop("epoch").write.mode("overwrite").parquet(f"{out_dir}/status/epoch={epoch}")
            return
        wanted = req.expected_feeds(affected, root).select(F.col("expected_path").alias("path")).distinct()
        lines = stored_lines(s, f"{out_dir}/lines", wanted)
        result = archives.build_station_archives(
            lines, affected, templates, f"{out_dir}/runs/epoch={epoch}", root, archive_dir=f"{out_dir}/archives"
        )
        result.write.mode("overwrite").parquet(f"{out_dir}/status/epoch={epoch}")
        # An archive that lost its last ok request must not stay beside the current ones.
        good = result.where("status = 'ok'").select("archive")
        withdraw(f"{out_dir}/archives", result.select("archive").distinct().join(good, "archive", "left_anti"))

    query = (
        tagged.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return read_archive_status(spark, out_dir)

