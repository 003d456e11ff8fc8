"""Values and files worked out by hand from the archive's layout; all readings here are made up."""

from __future__ import annotations

import glob
import gzip
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from solarchive.functions.text import parse_datetime_ntz
from solarchive.operators import missing, qualify, render, validate
from solarchive.operators.qualify import with_failed_checks
from solarchive.plans import archives, consolidate, formatting
from solarchive.plans.sinks import write_named_text
from solarchive.sources import logger
from solarchive.sources.feed_csv import scan_csv
from solarchive.sources.templates import scan_header_templates
from solarchive.streaming import incremental

STATS = ("avg", "std", "min", "max")
SD = [f"{group}_{stat}" for group in ("glo", "dir", "dif", "lw_calc") for stat in STATS]
MD = ["tp_sfc", "humid_sfc", "press"]
READING = dict(zip([*SD, *MD], [812.5, 0.25, 801.5, 820.4, 700.6, 0.35, -0.4, 1010.0, 112.49, 0.45, -2.5, 115.5, 401.0, None, 399.9, 402.5, -0.04, 100.0, 968.5], strict=True))
BLANK_LINES = (
    "  1    0   -999 -99.9 -999 -999   -999 -99.9 -999 -999",
    "           -999 -99.9 -999 -999   -999 -99.9 -999 -999    -99.9 -99.9 -999",
)
FULL_LINES = (
    " 15  754    812   0.2  802  820    701   0.3    0 1010",
    "            112   0.5   -2  116    401 -99.9  400  402     -0.0 100.0  968",
)


def feed_path(kind: str, month: int = 4) -> str:
    folder = {"SD": "Solarimetricos", "MD": "Meteorologicos"}[kind]
    return f"/data/formatted/PTR/{folder}/2020/PTR_2020_{month:02d}_{kind}_formatado.csv"


def feed_rows(month: int = 4, separator: str = ",") -> list[tuple]:
    text = lambda names: separator.join("" if READING[n] is None else str(READING[n]) for n in names)
    rows = []
    for kind, names in (("SD", SD), ("MD", MD)):
        rows.append((feed_path(kind, month), 0, separator.join(["acronym", "timestamp", "year", *names])))
        rows.append((feed_path(kind, month), 1, separator.join(["PTR", f"2020-{month:02d}-15 12:34:00", "2020", text(names)])))
    return rows


@pytest.fixture
def tables(spark):
    header = "*U0001\n 72  1 1999  1\n" + "\n".join(["x"] * 79)
    return {
        "lines": spark.createDataFrame(feed_rows(), "path string, seq long, line string"),
        "templates": scan_header_templates(spark.createDataFrame([("header_ptr.txt", header)], "file_name string, content string")),
        "headers": spark.createDataFrame([("header_ptr.txt", header)], "file_name string, content string"),
    }


def requests(spark, *months: int):
    return spark.createDataFrame([("PTR", 2020, m) for m in months], "station string, file_year int, file_month int")


def test_records_of_a_blank_and_a_full_minute(spark):
    kinds = ", ".join(f"{m} double" for m in READING)
    rows = [("PTR", 2020, 4, datetime(2020, 4, 1), True, *[None] * 19), ("PTR", 2020, 4, datetime(2020, 4, 15, 12, 34), True, *READING.values())]
    frame = spark.createDataFrame(rows, f"station string, file_year int, file_month int, ts timestamp_ntz, all_named boolean, {kinds}")
    frame = frame.withColumn("named_mask", F.lit((1 << 19) - 1))  # both headers name every measure
    records = render.archive_records(missing.filled_frame(frame)).orderBy("ts").collect()
    assert [(r.line1, r.line2) for r in records] == [BLANK_LINES, FULL_LINES]


def test_archive_file_has_the_expected_bytes(spark, tables, tmp_path):
    status = archives.build_station_archives(tables["lines"], requests(spark, 4, 5), tables["templates"], str(tmp_path))
    assert {(r.file_month, r.status, r.n_lines) for r in status.collect()} == {(4, "ok", 86_481), (5, "no_sd_file", None)}
    content = (tmp_path / "ptr0420.dat").read_bytes()
    lines = content.decode("ascii").split("\n")
    assert len(lines) == 86_482 and lines[-1] == "" and lines[1] == " 72  4 2020  1"
    assert tuple(lines[81:83]) == BLANK_LINES
    at = 81 + 2 * (14 * 1440 + 754)
    assert tuple(lines[at : at + 2]) == FULL_LINES
    assert len(content) - len("\n".join(lines[:81]) + "\n") == 5_616_000


def test_jobs_without_an_archive_give_their_status(spark, tables, tmp_path):
    status = archives.build_station_archives(tables["lines"], requests(spark, 7), tables["templates"], str(tmp_path / "a"))
    assert [(r.status, r.n_lines) for r in status.collect()] == [("no_sd_file", None)]
    assert archives.publish_archives(tables["lines"], requests(spark, 7), tables["templates"], str(tmp_path / "b")).count() == 0
    nothing = spark.createDataFrame([], "name string, n long, line string")
    assert write_named_text(nothing, "name", "n", "line", str(tmp_path / "c")).count() == 0


def test_gzip_file_holds_the_lines(spark, tmp_path):
    lines = spark.createDataFrame([("/x/a.dat", 2, "two"), ("/x/a.dat", 1, " one ")], "path string, line_no long, line string")
    assert archives.gzip_lines(lines, str(tmp_path)).first().n_bytes == 10
    assert gzip.decompress((tmp_path / "x/a.dat.gz").read_bytes()) == b" one \ntwo\n"


def test_a_sixtieth_second_is_no_time(spark):
    rows = spark.createDataFrame([("2020-04-01 00:00:59",), ("2020-04-01 00:00:60",), ("2020-02-30 00:00:00",)], "t string")
    assert [r[0] for r in rows.select(parse_datetime_ntz(F.col("t"))).collect()] == [datetime(2020, 4, 1, 0, 0, 59), None, None]


def test_other_separators_are_read(spark):
    lines = spark.createDataFrame(feed_rows(separator=";"), "path string, seq long, line string")
    assert {(r.feed, r.glo_avg, r.press) for r in scan_csv(lines, separator=";").collect()} == {("SD", 812.5, None), ("MD", None, 968.5)}


def test_a_template_without_numbers_is_refused(spark, tables):
    wrong = tables["templates"].withColumn("line", F.when(F.col("line_no") == 2, "none").otherwise(F.col("line")))
    with pytest.raises(Exception, match="header_ptr.txt"):
        render.stamp_header(requests(spark, 4), wrong).collect()


def test_consolidated_base_carries_every_header_column(spark, tables, tmp_path):
    assert consolidate.consolidate_parquet(tables["lines"], str(tmp_path)).count() == 2
    stored = spark.read.parquet(str(tmp_path / "feed=SD"))
    assert {"acronym", "year", *SD} <= set(stored.columns)
    assert stored.select("acronym", "year").first() == ("PTR", "2020")


@pytest.mark.parametrize("kinds", [("SD",), ("MD",), ()])
def test_a_base_of_one_feed_or_none_gives_its_rows(spark, tables, tmp_path, kinds):
    lines = tables["lines"].where(F.col("path").isin([feed_path(k) for k in kinds]))
    found = consolidate.consolidate_parquet(lines, str(tmp_path)).collect()
    assert [(r.feed, r.station, r.file_year, r.glo_avg, r.press) for r in found] == [(k, "PTR", 2020, *((812.5, None) if k == "SD" else (None, 968.5))) for k in kinds]


def test_split_names_the_failed_checks_in_order_and_writes_both_parts(spark, tmp_path):
    rows = spark.createDataFrame([("a", 1, 5.0, 1.0), ("a", 2, -5.0, 99.0), ("a", 3, None, 1.0), ("b", 1, 5.0, 99.0)], "path string, seq long, x double, y double")
    checks = [("y_small", F.col("y") < 10), ("x_positive", F.col("x") > 0)]
    expected = {("a", 1): [], ("a", 2): ["y_small", "x_positive"], ("a", 3): ["x_positive"], ("b", 1): ["y_small"]}
    report = qualify.write_split(rows, str(tmp_path), checks).collect()
    assert len(report) == 4 and {(r.path, r.seq): r.failed for r in report} == expected
    assert all(r.valid == (not r.failed) for r in report)
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_path}/valid").collect()] == [("a", 1, 5.0, 1.0)]
    invalid = spark.read.parquet(f"{tmp_path}/invalid").collect()
    assert {(r.path, r.seq): r.failed for r in invalid} == {k: v for k, v in expected.items() if v} and {r.y for r in invalid} == {99.0, 1.0}


def test_publishing_again_withdraws_what_no_longer_passes(spark, tables, tmp_path):
    """The feed file turns bad between two runs: neither the archive nor its gzip copy may stay."""
    templates = tables["templates"].withColumn("line", F.when(F.col("line_no") == 81, "*U0100").otherwise(F.col("line")))
    publish = lambda lines: archives.publish_archives(lines, requests(spark, 4), templates, str(tmp_path)).collect()
    assert [r.gz_name for r in publish(tables["lines"])] == ["ptr0420.dat.gz"]
    assert gzip.decompress((tmp_path / "ptr0420.dat.gz").read_bytes()) == (tmp_path / "ptr0420.dat").read_bytes()
    late = spark.createDataFrame([(feed_path("SD"), 2, "PTR,2020-04-15 12:35:00,2020,broken")], "path string, seq long, line string")
    assert publish(tables["lines"].unionByName(late)) == []
    assert {f.name for f in tmp_path.glob("ptr*")} == set()
    assert {f.name for f in (tmp_path / "_withdrawn").iterdir()} == {"ptr0420.dat", "ptr0420.dat.gz"}


def test_files_are_replaced_whole_and_others_stay(spark, tmp_path):
    (tmp_path / "other.txt").write_text("kept")
    for n in (3000, 2):
        lines = spark.range(n).selectExpr("concat('f', id % 2) name", "-id place", "if(id = 1, null, concat('line é', id)) line").repartition(4)
        written = write_named_text(lines, "name", "place", "line", str(tmp_path), suffix=".txt")
        sizes = {r.name: (r.n_lines, r.n_bytes) for r in written.collect()}
        assert sizes == {f"f{k}": (n // 2, (tmp_path / f"f{k}.txt").stat().st_size) for k in (0, 1)}
    assert [(tmp_path / f"{x}.txt").read_text() for x in ("f0", "f1", "other")] == ["line é0\n", "\n", "kept"]
    assert not list(tmp_path.glob("_staging*"))


def test_logger_files_become_readable_feed_files(spark, tmp_path):
    path = "/data/coleta/PTR/2020/PTR_2020_092_AMB.dat"
    (raw, _), *_ = [(r, s) for r, s in logger.LOGGER_NAME_MAP if s == "tp_sfc"]
    text = ['"TOA5","info"', f'"TIMESTAMP","RECORD","{raw}"', '"2020-04-01 00:00:00",1,0.0004', '"2020-04-01 00:01:00",2,INF', '"2020-04-01 00:02:00",3,"NAN"']
    rows = [(path, i, x) for i, x in enumerate(text)] + [("/data/coleta/PTR/2020/PTR_2020_093_RAD.dat", 0, "12,2020,93,0000,1.5")]
    lines = spark.createDataFrame(rows, "path string, seq long, line string")
    assert [r.tp_sfc for r in logger.normalize_raw(lines).orderBy("seq").collect()] == [0.0004, None, None]
    assert [tuple(r)[1:] for r in logger.skipped_logger_files(lines).collect()] == [("ptr", "SD", 1)]
    assert with_failed_checks(logger.normalize_raw(lines), None).where("valid").count() > 0
    assert formatting.format_logger_files(lines, str(tmp_path)).count() >= 1
    written = glob.glob(f"{tmp_path}/valid/**/*.csv", recursive=True)
    found = spark.createDataFrame([(feed_path("MD"), i, x) for i, x in enumerate(open(written[0]).read().splitlines())], "path string, seq long, line string")
    assert 0.0004 in {r.tp_sfc for r in scan_csv(found).collect()}


def test_stamped_months_are_held_against_file_names(spark):
    rows = [("/a/ptr0420.dat", 2, " 72  4 2020  1"), ("/b/ptr0520.dat", 2, " 72  4 2020  1"), ("/b/ptr0620.dat", 1, "x"), ("/b/readme", 2, "1 2 3 4")]
    found = validate.header_template_months(spark.createDataFrame(rows, "path string, line_no long, line string"))
    assert {(r.stamped_year, r.stamped_month, r.n_archives, tuple(r.disagreeing)) for r in found.collect()} == {
        (2020, 4, 2, ("/b/ptr0520.dat",)), (None, None, 1, ("/b/ptr0620.dat",)),
    }


def test_stream_without_a_request_has_an_empty_status(spark, tables, tmp_path):
    lines, asked = str(tmp_path / "lines"), str(tmp_path / "requests")
    tables["lines"].coalesce(1).write.parquet(lines)
    spark.createDataFrame([], incremental.REQUEST_SCHEMA).write.parquet(asked)
    found = incremental.refresh_archives_stream(spark, lines, asked, tables["headers"], str(tmp_path / "state"), str(tmp_path / "checkpoint"))
    assert found.columns == list(archives.STATUS_COLUMNS) and found.count() == 0


def test_stream_withdraws_an_archive_whose_feed_turned_bad(spark, tables, tmp_path):
    """A restart with one more, broken line: the archive of the first run must not stay."""
    lines, asked, state = (str(tmp_path / x) for x in ("lines", "requests", "state"))
    tables["lines"].coalesce(1).write.parquet(lines)
    requests(spark, 4, 7).selectExpr("1L request_id", "*", "timestamp_ntz'2020-06-01 00:00:00' requested_at").coalesce(1).write.parquet(asked)
    run = lambda: incremental.refresh_archives_stream(spark, lines, asked, tables["headers"], state, str(tmp_path / "checkpoint"), files_per_batch=5)
    assert {(r.file_month, r.status) for r in run().collect()} == {(4, "ok"), (7, "no_sd_file")}
    assert (tmp_path / "state/archives/ptr0420.dat").exists()
    late = spark.createDataFrame([(feed_path("SD"), 2, "PTR,2020-04-15 12:35:00,2020,broken")], "path string, seq long, line string")
    late.coalesce(1).write.mode("append").parquet(lines)
    assert {(r.file_month, r.status) for r in run().collect()} == {(4, "bad_data"), (7, "no_sd_file")}
    assert not (tmp_path / "state/archives/ptr0420.dat").exists()
