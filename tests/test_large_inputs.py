"""How the work is dealt over tasks and batches when tables grow; all lines here are made up."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from solarchive.functions.text import all_decimal, is_decimal
from solarchive.layout import MEASURES
from solarchive.operators import missing, render, timeseries
from solarchive.operators.validate import layout_matches
from solarchive.plans.archives import ArchiveInputs
from solarchive.plans.consolidate import base_rows, extra_columns, failed_files
from solarchive.plans.sinks import write_named_text
from solarchive.sources.feed_csv import FeedScan
from solarchive.sources.feed_files import available_station_months
from solarchive.streaming import incremental

SCHEMA = incremental.FEED_LINE_SCHEMA


def feed_lines(month: int, value: str = "1.5") -> list[tuple[str, int, str]]:
    path = f"/data/formatted/PTR/Solarimetricos/2020/PTR_2020_{month:02d}_SD_formatado.csv"
    return [(path, 0, "acronym,timestamp,glo_avg,site"), (path, 1, f"PTR,2020-{month:02d}-01 00:00:00,{value},north"), (path, 2, f"PTR,2020-{month:02d}-01 00:01:00,NaN")]


def test_a_backlog_of_small_files_is_one_batch(spark, tmp_path):
    source, base = str(tmp_path / "lines"), str(tmp_path / "base")
    for month in range(1, 5):
        spark.createDataFrame(feed_lines(month), SCHEMA).coalesce(1).write.mode("append").parquet(source)
    found = incremental.consolidate_stream(spark, source, base, str(tmp_path / "checkpoint"))
    assert sorted((r.file_month, r.seq, r.glo_avg) for r in found.collect()) == [(m, s, v) for m in range(1, 5) for s, v in ((1, 1.5), (2, None))]
    assert [f.name for f in (tmp_path / "base/versions").glob("epoch=*")] == ["epoch=0"]


def test_feed_lines_are_parsed_without_sorting_them(spark, capsys):
    scan = FeedScan(spark.createDataFrame(feed_lines(1) + feed_lines(2, "x"), SCHEMA))
    failed = failed_files(scan)
    assert [(r.path[-19:-17], r.seq, r.reason) for r in failed.collect()] == [("02", 1, "bad_number")]
    rows = base_rows(scan, extra_columns(scan), failed)
    assert [(r.seq, r.glo_avg, r.dir_avg, r.site) for r in rows.orderBy("seq").collect()] == [(1, 1.5, None, "north"), (2, None, None, None)]
    rows.explain()
    plan = capsys.readouterr().out
    assert "Window" not in plan and "HashJoin" in plan


def test_minutes_are_made_by_several_tasks(spark):
    asked = spark.createDataFrame([("PTR", 2020, m) for m in range(1, 13)], "station string, file_year int, file_month int")
    grid = timeseries.minute_grid(asked.distinct())
    assert grid.count() == 366 * 1440
    assert grid.selectExpr("spark_partition_id() p").distinct().count() > 1


def test_named_files_are_written_by_tasks_of_their_own(spark, tmp_path):
    lines = spark.range(400).selectExpr("concat('f', id % 40) name", "id place", "'x' line")
    written = write_named_text(lines, "name", "place", "line", str(tmp_path), n_files=40)
    assert written.count() == 40 and {r.n_lines for r in written.collect()} == {10}
    assert len(list(tmp_path.glob("_written-*/part-*"))) > 10


def test_records_are_made_by_code_short_enough_to_be_compiled(spark, capsys):
    asked = spark.createDataFrame(
        [("PTR", 2020, 1, list(MEASURES), ["press"], True, True)],
        "station string, file_year int, file_month int, sd_names array<string>, md_names array<string>, usable boolean, all_named boolean",
    )
    kept = timeseries.dedup_keep_first(FeedScan(spark.createDataFrame(feed_lines(1), SCHEMA)).data_lines())
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # the plan then shows all its code before it runs
    try:
        records = render.archive_records(missing.filled_frame(timeseries.aligned_frame(asked, kept)))
        records.explain("codegen")
        sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
        assert sizes and max(sizes) < 8000  # the JVM only interprets longer methods
        assert [r.line1[:15] for r in records.orderBy("ts").limit(2).collect()] == ["  1    0      2", "  1    1   -999"]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def test_numbers_are_checked_together_as_they_are_one_by_one(spark):
    texts = ["1", "-1.5", "+.5", "5.", None, "1e5", "1d", "Infinity", "-", ".", "1-2", "1.2.3", " 1", "--1"]
    rows = spark.createDataFrame([([t, "7"],) for t in texts], "texts array<string>")
    numbers = F.transform("texts", lambda t: t.try_cast("double"))
    found = rows.select(all_decimal(F.col("texts"), numbers).alias("all"), F.coalesce(is_decimal(F.col("texts")[0]), F.lit(True)).alias("each"))
    assert [r["all"] for r in found.collect()] == [r["each"] for r in found.collect()] == [True] * 5 + [False] * 9


def test_arriving_lines_are_stored_once(spark, tmp_path):
    spark.createDataFrame(feed_lines(1), SCHEMA).write.parquet(str(tmp_path / "lines"))
    asked = spark.sql("SELECT 1L request_id, 'PTR' station, 2020 file_year, 1 file_month, TIMESTAMP_NTZ'2020-02-01 00:00:00' requested_at")
    asked.write.parquet(str(tmp_path / "requests"))
    templates = spark.createDataFrame([("header_ptr.txt", "made up")], "file_name string, content string")
    out = tmp_path / "out"
    found = incremental.refresh_archives_stream(spark, str(tmp_path / "lines"), str(tmp_path / "requests"), templates, str(out), str(tmp_path / "checkpoint"))
    assert [(r.archive, r.status) for r in found.collect()] == [("ptr0120.dat", "no_md_file")]
    holding = [f for f in out.rglob("*.parquet") if "line" in spark.read.parquet(str(f)).columns]
    assert holding and all((out / "lines") in f.parents for f in holding)


def test_requested_files_are_parsed_once_and_their_minutes_sorted_once(spark, capsys):
    asked = spark.createDataFrame([("PTR", 2020, 1)], "station string, file_year int, file_month int")
    templates = spark.createDataFrame([("header_ptr.txt", 1, "made up")], "file_name string, line_no int, line string")
    job = ArchiveInputs(spark.createDataFrame(feed_lines(1), SCHEMA), asked, templates)
    assert [(r.has_sd, r.sd_failed, r.has_md) for r in job.inputs.collect()] == [(True, False, False)]
    pairs = timeseries.paired_feeds(job.kept())
    pairs.explain()
    plan = capsys.readouterr().out
    assert "ArrowEvalPython" not in plan and plan.count("Exchange ") == plan.count(" Sort [") == 1
    assert [(r.sd.seq, r.sd.numbers[0], r.md) for r in pairs.orderBy("ts").collect()] == [(1, 1.5, None), (2, None, None)]


def test_fields_of_many_lines_are_read_as_they_are_one_by_one(spark):
    texts = ["1", "-1.5", "+.5", "5.", "NA", "", "9" * 400, "1e5", "1d", "Infinity", "-", ".", "1-2", "1.2.3", " 1", "--1", "+-1"]
    header, *_ = feed_lines(1)
    lines = [header, *((header[0], seq, feed_lines(1, text)[1][2]) for seq, text in enumerate(texts, 1))]
    found = FeedScan(spark.createDataFrame(lines, SCHEMA)).bound.orderBy("seq").collect()
    assert [r.glo_avg for r in found[:7]] == [1.0, -1.5, 0.5, 5.0, None, None, float("inf")]
    assert [r.reason for r in found] == [None] * 7 + ["bad_number"] * 10


def test_available_months_are_found_from_files_not_lines(spark, tmp_path, capsys):
    spark.createDataFrame(feed_lines(1) + feed_lines(2), SCHEMA).write.parquet(str(tmp_path / "lines"))
    found = available_station_months(spark.read.parquet(str(tmp_path / "lines")))
    found.explain()
    grouped_first = capsys.readouterr().out.split("keys=[path")[-1]
    assert "RLIKE" not in grouped_first
    assert sorted((r.file_month, r.has_sd, r.has_md) for r in found.collect()) == [(1, True, False), (2, True, False)]


def test_a_record_line_is_checked_by_one_pattern(spark, capsys):
    layout = (("a", 3, "int"), (None, 2, "blank"), ("b", 5, "f1"))
    good = ["  1    1.5", "-12  -10.0", "123  999.9", " -1   -0.0"]
    bad = ["  1    1.55", "1 1    1.5", " 1-    1.5", "  -    1.5", "  1     .5", "  1  1   .5", "  1 x  1.5", "", "  1    1.5\n", "1234  1.5 "]
    rows = spark.createDataFrame([(t,) for t in good + bad], "line string").select(layout_matches(F.col("line"), layout).alias("ok"))
    rows.explain()
    assert capsys.readouterr().out.count("RLIKE") == 1
    assert [r.ok for r in rows.collect()] == [True] * len(good) + [False] * len(bad)
