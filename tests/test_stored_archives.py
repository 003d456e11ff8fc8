"""Existing archive files read back and compared with a rebuild; all lines here are made up."""

from __future__ import annotations

from datetime import datetime

from solarchive.operators import stored

FIRST = " 15  754    812   0.2  802  820   -999 -99.9    0 1010"
SECOND = "            112   0.5   -2  116    401 -99.9  400  402     -0.0 100.0  968"
OTHER = "           -999 -99.9 -999 -999   -999 -99.9 -999 -999    -99.9 -99.9 -999"
HEADER = ["*U0001", " 72  4 2020  1", "*U0100"]


def lines_of(spark, *body: str, header=HEADER, path="/sent/ptr0420.dat"):
    rows = [(path, i, line) for i, line in enumerate([*header, *body], 1)]
    return spark.createDataFrame(rows, "path string, line_no long, line string")


def test_damaged_lines_cost_only_their_minute(spark, tmp_path):
    unreal = " 31" + FIRST[3:]  # April has 30 days
    lines = lines_of(spark, FIRST, SECOND, FIRST + " ", SECOND, unreal, SECOND, FIRST, FIRST, OTHER)
    minutes = stored.read_archives(lines, str(tmp_path / "out")).orderBy("line_no").collect()
    assert [(r.line_no, r.ts) for r in minutes] == [(4, datetime(2020, 4, 15, 12, 34)), (11, datetime(2020, 4, 15, 12, 34))]
    assert (minutes[0].glo_avg, minutes[0].glo_std, minutes[0].dir_avg, minutes[0].dir_std, minutes[0].press) == (812, 0.2, None, None, 968)
    assert all(v is None for v in minutes[1][11:])
    aside = stored.set_aside_lines(spark, str(tmp_path / "out")).orderBy("line_no").collect()
    assert [r.line_no for r in aside] == [6, 7, 8, 9, 10]
    assert aside[0].line == FIRST + " "


def test_files_without_a_marker_or_stamp_give_no_minutes(spark, tmp_path):
    for i, header in enumerate(([], ["*U0001", "x", "*U0100"])):
        lines = lines_of(spark, FIRST, SECOND, header=header)
        assert stored.read_archives(lines, str(tmp_path / str(i))).count() == 0
        assert stored.set_aside_lines(spark, str(tmp_path / str(i))).count() == 2 * i


def test_diff_is_not_shifted_by_lost_lines_or_longer_headers(spark):
    later = " 15  755" + FIRST[8:]
    records = spark.createDataFrame([("ptr0420.dat", FIRST, SECOND), ("ptr0420.dat", later, SECOND), ("abc0420.dat", FIRST, SECOND)], "archive string, line1 string, line2 string")
    lines = lines_of(spark, FIRST, later, OTHER, later, header=["*U0001", "more", *HEADER[1:]])
    lines = lines.union(lines_of(spark, FIRST, path="/sent/xyz0420.dat"))
    found = stored.archive_diff(lines, records).orderBy("minute", "part", "n").collect()
    assert [tuple(r)[1:] for r in found] == [
        ("ptr0420.dat", " 15  754", 2, 1, None, SECOND),
        ("ptr0420.dat", " 15  755", 1, 2, later, None),
        ("ptr0420.dat", " 15  755", 2, 1, OTHER, SECOND),
    ]
