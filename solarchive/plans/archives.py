"""The archive job: from requests, feed files and templates to one station-to-archive file per request.

Plan, for every requested station-month at once:

    requests -> expected SD/MD paths -> file status (exists, parses, header names)
             -> status per request (first failing check, then name conflicts)
    feed lines of the requested files only -> bind by header -> keep first per minute
    ok requests -> minute grid -> left join SD -> left join MD -> fill -> two lines per minute
    template -> stamp line 2 -> header lines + body lines -> one ordered file per archive

The feed scan is restricted to the requested files with a semi join before the
shuffle, so a job over a few months does not parse the whole feed table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solarchive.functions.paths import last_segment
from solarchive.layout import DEFAULT_FEED_ROOT, KEY
from solarchive.operators import missing, render, requests as req, stored, timeseries
from solarchive.plans.sinks import remove_folder, withdraw, write_named_text
from solarchive.session import new_output_dir, shared_dir
from solarchive.sources import feed_csv

STATUS_COLUMNS = (*KEY, "archive", "status", "n_lines", "n_bytes")


@dataclass
class ArchiveInputs:
    """Inputs of the archive job: feed lines, the request set and the split template lines.

    The requested files are parsed once, into a folder of their own under the session's
    shared folder: both the status of the files and their readings come from there.
    With `stored` off they are parsed where they are used, and readings keep their text fields.
    """

    feed_lines: DataFrame
    requests: DataFrame
    template_lines: DataFrame
    root: str = DEFAULT_FEED_ROOT
    stored: bool = True

    def __post_init__(self):
        self.requests = req.distinct_requests(self.requests)
        expected = req.expected_feeds(self.requests, self.root).select(F.col("expected_path").alias("path"))
        self.scan = feed_csv.FeedScan(self.feed_lines, self.root, only_paths=expected)
        if self.stored:
            self.folder = new_output_dir(self.feed_lines.sparkSession, "parsed_feeds")
            self.scan.store(self.folder)
        self.files = self.scan.summary()
        self.template_names = self.template_lines.select("file_name").distinct()
        self.inputs = req.request_inputs(self.requests, self.files, self.template_names, self.root)

    def kept(self, only: DataFrame | None = None) -> DataFrame:
        """Keep-first readings of the requested files, or only of the files of the `only` requests.

        Files that fail are still among them: the minutes that readings are joined to
        come only from requests whose files parse.
        """
        lines = self.scan.data_lines()
        if only is not None:
            paths = req.expected_feeds(only.select(*KEY), self.root).select(F.col("expected_path").alias("path"))
            lines = lines.join(paths, "path", "left_semi")
        return timeseries.dedup_keep_first(lines.repartition(*timeseries.MINUTE))

    def discard(self) -> None:
        """Deletes the parsed lines, once nothing reads them any more."""
        remove_folder(self.folder)


def request_status(inputs: DataFrame) -> DataFrame:
    """Status of each distinct request: the first check it fails, else a name conflict, else 'ok'."""
    first_failure = (
        F.when(~F.col("has_sd"), F.lit("no_sd_file"))
        .when(~F.col("has_md"), F.lit("no_md_file"))
        .when(F.col("sd_failed") | F.col("md_failed"), F.lit("bad_data"))
        .when(~F.col("has_template"), F.lit("no_template"))
        .when(~F.col("all_named"), F.lit("missing_measure"))
    )
    named = inputs.withColumns({"archive": req.archive_name_col(), "_failure": first_failure})
    passing = F.count(F.when(F.col("_failure").isNull(), F.lit(1))).over(Window.partitionBy("archive"))
    return named.withColumn(
        "status",
        F.when(F.col("_failure").isNotNull(), F.col("_failure"))
        .when(passing > 1, F.lit("name_conflict"))
        .otherwise(F.lit("ok")),
    ).drop("_failure")


def ok_records(job: ArchiveInputs, ok: DataFrame) -> DataFrame:
    """Both record lines of every minute of the requests in `ok`."""
    return render.archive_records(missing.filled_frame(timeseries.aligned_frame(ok, job.kept(ok))))


def archive_lines(job: ArchiveInputs, status: DataFrame) -> DataFrame:
    """Every line of every ok archive: K, archive, 1-based line_no and line."""
    ok = status.where(F.col("status") == "ok")
    header = render.stamp_header(ok.select(*KEY), job.template_lines)
    body = render.interleave_records(ok_records(job, ok))
    return render.assemble_archive(ok.select(*KEY, "archive"), header, body)


def status_table(status: DataFrame, written: DataFrame | None) -> DataFrame:
    """The status rows with line and byte counts for ok archives."""
    base = status.select(*KEY, "archive", "status")
    if written is None:
        return base.withColumns({"n_lines": F.lit(None).cast("long"), "n_bytes": F.lit(None).cast("long")})
    counts = written.select(F.col("name").alias("archive"), "n_lines", "n_bytes")
    joined = base.join(counts, "archive", "left")
    is_ok = F.col("status") == "ok"
    return joined.select(
        *KEY, "archive", "status",
        F.when(is_ok, F.col("n_lines")).cast("long").alias("n_lines"),
        F.when(is_ok, F.col("n_bytes")).cast("long").alias("n_bytes"),
    )


def stored_status(job: ArchiveInputs, out_dir: str | None = None) -> DataFrame:
    """The request status written once as a small table under `out_dir` and read back.

    The status needs a parse of every requested feed file; storing it (one row per
    request) cuts the lineage, so the archive lines and the status table that both
    use it do not parse the files again, and a lost executor recomputes from here.
    Without `out_dir` it is checkpointed into the session's shared checkpoint folder.
    """
    spark = job.feed_lines.sparkSession
    if out_dir is None:
        shared_dir(spark)
        return request_status(job.inputs).checkpoint(eager=True)
    path = f"{out_dir.rstrip('/')}/_requests"
    request_status(job.inputs).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def build_station_archives(feed_lines: DataFrame, requests: DataFrame, template_lines: DataFrame,
                           out_dir: str, root: str = DEFAULT_FEED_ROOT,
                           archive_dir: str | None = None) -> DataFrame:
    """Writes one archive file per ok request into `archive_dir`, by default `out_dir`, and the status table into `out_dir`.

    Returns the status table read back from `out_dir/_status`: one row per distinct
    request with its archive name, status and, for ok rows, the lines and bytes of
    the written file.
    """
    spark = feed_lines.sparkSession
    job = ArchiveInputs(feed_lines, requests, template_lines, root)
    status = stored_status(job, out_dir)
    lines = archive_lines(job, status)
    written = write_named_text(lines, "archive", "line_no", "line", archive_dir or out_dir, n_files=status.where("status = 'ok'").count())
    table = status_table(status, written)
    status_dir = f"{out_dir.rstrip('/')}/_status"
    table.write.mode("overwrite").parquet(status_dir)
    job.discard()
    return spark.read.parquet(status_dir)


def assemble(feed_lines: DataFrame, requests: DataFrame, template_lines: DataFrame,
             root: str = DEFAULT_FEED_ROOT) -> DataFrame:
    """The assembled lines of every ok request, without writing them."""
    job = ArchiveInputs(feed_lines, requests, template_lines, root)
    return archive_lines(job, stored_status(job))


def diff_stored(feed_lines: DataFrame, requests: DataFrame, template_lines: DataFrame, stored_lines: DataFrame,
                root: str = DEFAULT_FEED_ROOT) -> DataFrame:
    """The record lines that a rebuild would change in stored archive files; only their station-months are rebuilt."""
    names = stored_lines.select(last_segment(F.col("path")).alias("archive")).distinct()
    wanted = req.distinct_requests(requests).withColumn("archive", req.archive_name_col()).join(names, "archive", "left_semi")
    job = ArchiveInputs(feed_lines, wanted, template_lines, root)
    ok = stored_status(job).where(F.col("status") == "ok")
    records = ok_records(job, ok).join(ok.select(*KEY, "archive"), list(KEY))
    return stored.archive_diff(stored_lines, records)


def write_archives(feed_lines: DataFrame, requests: DataFrame, template_lines: DataFrame,
                   out_dir: str, root: str = DEFAULT_FEED_ROOT) -> DataFrame:
    """Writes each assembled archive and returns one row per archive with its lines and bytes."""
    job = ArchiveInputs(feed_lines, requests, template_lines, root)
    status = stored_status(job, out_dir)
    lines = archive_lines(job, status)
    ok = status.where(F.col("status") == "ok").select(*KEY, "archive")
    written = write_named_text(lines, "archive", "line_no", "line", out_dir, n_files=ok.count())
    job.discard()
    return ok.join(written.withColumnRenamed("name", "archive"), "archive").select(
        *KEY, "archive", F.col("n_lines").cast("long"), F.col("n_bytes").cast("long")
    )


def gzip_lines(lines: DataFrame, out_root: str, path_col: str = "path") -> DataFrame:
    """Writes `out_root/<path>.gz` per path, decompressing to its lines in line_no order, each with LF."""
    named = lines.withColumn("_name", F.regexp_replace(F.col(path_col), "^/+", ""))
    written = write_named_text(named, "_name", "line_no", "line", out_root, gzipped=True, suffix=".gz")
    return written.select(
        F.concat(F.lit("/"), F.col("name")).alias("path"),
        F.concat(F.lit("/"), F.col("name"), F.lit(".gz")).alias("gz_path"),
        F.col("n_bytes").cast("long").alias("n_bytes"),
    )


def publish_archives(feed_lines: DataFrame, requests: DataFrame, template_lines: DataFrame,
                     out_dir: str, root: str = DEFAULT_FEED_ROOT) -> DataFrame:
    """Builds every requested archive, checks its lines and gzips the ones that pass.

    The assembled lines are written once as a Parquet table under the output folder,
    which cuts the lineage: the text files, the checks and the gzip copies all read
    that table instead of recomputing the alignment. Writes the archives, the
    `.dat.gz` copies of passing ones, the status table and the check report.
    """
    from solarchive.operators.validate import check_lines

    spark = feed_lines.sparkSession
    out_dir = out_dir.rstrip("/")
    job = ArchiveInputs(feed_lines, requests, template_lines, root)
    status = stored_status(job, out_dir)
    archive_lines(job, status).write.mode("overwrite").parquet(f"{out_dir}/_lines")
    job.discard()
    lines = spark.read.parquet(f"{out_dir}/_lines")
    n_files = status.where("status = 'ok'").count()
    written = write_named_text(lines, "archive", "line_no", "line", out_dir, n_files=n_files)
    status_table(status, written).write.mode("overwrite").parquet(f"{out_dir}/_status")
    checks = check_lines(lines, "archive")
    checks.write.mode("overwrite").parquet(f"{out_dir}/_report")
    checks = spark.read.parquet(f"{out_dir}/_report")
    passing = lines.join(checks.where("ok").select("archive"), "archive", "left_semi")
    write_named_text(passing, "archive", "line_no", "line", out_dir, gzipped=True, suffix=".gz", n_files=n_files)
    # What earlier runs left for requests that now have no archive, or none that passes.
    withdraw(out_dir, status.select("archive").join(status.where("status = 'ok'").select("archive"), "archive", "left_anti"))
    withdraw(out_dir, status.select("archive").join(checks.where("ok"), "archive", "left_anti").select(F.concat("archive", F.lit(".gz"))))
    return checks.select(
        "archive", "n_lines", "bad_length", "bad_chars", "bad_format", "ok",
        F.when(F.col("ok"), F.concat(F.col("archive"), F.lit(".gz"))).alias("gz_name"),
    )
