"""Checks against the sun, outages, wind files and logger files without a header, on readings made up for these tests."""

from __future__ import annotations

import itertools
import math
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from solarchive.operators import irradiance
from solarchive.plans.wind import consolidate_wind
from solarchive.session import send_package
from solarchive.sources.logger import recover_headerless

LINES = "path string, seq long, line string"
READINGS = "path string, feed string, station string, file_year int, file_month int, ts timestamp_ntz, glo_avg double, dir_avg double, dif_avg double, lw_calc_avg double"


def readings(spark, rows, station="AAA", feed="SD"):
    named = [(f"{station}{feed}{ts:%Y%m}", feed, station, ts.year, ts.month, ts, *values) for ts, *values in rows]
    return spark.createDataFrame(named, READINGS)


@pytest.fixture(scope="module")
def templates(spark):
    lines = [("header_aaa.txt", 1, "*U0001"), ("header_aaa.txt", 2, " 72  1"), ("header_aaa.txt", 16, " 90.000 180.000  10 "), ("header_aaa.txt", 40, "  7.5  0.1")]
    return spark.createDataFrame([*lines, ("header_bbb.txt", 1, "no position")], "file_name string, line_no int, line string")


@pytest.mark.parametrize(("moment", "latitude", "longitude", "zenith"), [
    # The sun stands overhead at the tropic at the June solstice and at the equator at an equinox.
    (datetime(2020, 6, 20, 21, 44), 23.437, -145.57, 0), (datetime(2020, 3, 20, 3, 50), 0, 124.36, 0),
    (datetime(2020, 6, 20, 21, 44), 90, 0, 66.563), (datetime(2020, 12, 21, 10, 2), -90, 50, 66.563), (datetime(2020, 12, 21, 10, 2), 90, 50, 113.437),
])
def test_the_sun_stands_where_it_should(moment, latitude, longitude, zenith):
    cosine, distance = irradiance.sun((moment - datetime(2000, 1, 1, 12)).total_seconds() / 86400, latitude, longitude, np)
    assert abs(math.degrees(math.acos(min(1, cosine))) - zenith) < 0.1
    assert 0.983 < distance < 1.017


def test_impossible_and_contradicting_readings_are_named_in_order(spark, templates, tmp_path):
    noon, night = datetime(2020, 3, 20, 12, 7), datetime(2020, 3, 20, 0, 7)
    rows = [
        (noon, 1000.0, 900.0, 100.0, 400.0), (noon + timedelta(minutes=1), 1200.0, 900.0, 100.0, 400.0), (noon + timedelta(minutes=2), 9999.0, 1500.0, -7999.0, 20.0),
        (noon + timedelta(minutes=3), None, None, None, None), (night, 200.0, 0.0, 0.0, 300.0), (noon + timedelta(seconds=30), 1.0, 1.0, 1.0, 1.0),
    ]
    kept = readings(spark, rows).unionByName(readings(spark, rows[:1], station="BBB")).unionByName(readings(spark, rows[:1], feed="MD"))
    found = {(r.station, r.ts): r for r in irradiance.flag_irradiance(kept, templates, str(tmp_path)).collect()}
    assert [found["AAA", r[0]].failed for r in rows[:5]] == [[], ["closure"], ["glo", "dir", "dif", "lw_calc"], [], ["glo"]]
    assert len(found) == 6 and found["AAA", noon].zenith < 0.5 and found["AAA", night].zenith > 179
    assert (found["BBB", noon].zenith, found["BBB", noon].failed) == (None, None)
    flagged = spark.read.parquet(f"{tmp_path}/flagged")
    assert sorted(r.glo_avg for r in flagged.collect()) == [200.0, 1200.0, 9999.0]


def test_monthly_means_weigh_all_quarter_hours_alike(spark, templates):
    start = datetime(2020, 3, 1)
    long_wave = [(start + timedelta(minutes=15 * q + k), None, None, None, 300.0 + q + k) for q in range(96) for k in range(1 + q % 3)]
    extra = [(start + timedelta(days=1), 0.0, None, None, 310.0), (start + timedelta(days=1, minutes=1), None, None, None, 9999.0)]
    found = irradiance.monthly_irradiance(irradiance.sun_checked(readings(spark, [*long_wave, *extra]), templates)).collect()
    means = [np.mean([300 + q + k for k in range(1 + q % 3)] + [310] * (q == 0)) for q in range(96)]
    assert {(r.measure, r.n_quarters, r.mean and round(r.mean, 9)) for r in found} == {("lw_calc_avg", 96, round(float(np.mean(means)), 9)), ("glo_avg", 1, None)}


@pytest.mark.parametrize("ahead", [0, 60, -180])
def test_a_clock_that_runs_ahead_gives_a_negative_offset(spark, templates, ahead):
    send_package(spark)
    true = [datetime(2020, 4, 10) + timedelta(minutes=7 * i) for i in range(600)]
    bright = lambda t: 900 * max(0.0, float(irradiance.sun((t - datetime(2000, 1, 1, 12)).total_seconds() / 86400, 0, 0, np)[0]))
    shown = [(t + timedelta(minutes=ahead), bright(t), None, None, None) for t in true]
    night = [(datetime(2020, 5, 1, 0, i), 1.0, None, None, None) for i in range(5)]
    found = {r.file_month: r for r in irradiance.clock_offsets(irradiance.sun_checked(readings(spark, shown + night), templates)).collect()}
    assert found[4].offset_minutes == -ahead and found[4].correlation > 0.9999 and found[4].n_values == 600
    assert (found[5].n_values, found[5].offset_minutes, found[5].correlation) == (5, None, None)


def test_steps_are_the_cheapest_cut_of_all(spark, templates):
    ratios = [1.0, 1.01, 0.99, 1.1, 1.11, 1.0, 0.9, 0.91, 0.9]
    days = [date(2020, 4, 1 + 2 * i) for i in range(len(ratios))]
    rows = [(datetime(d.year, d.month, d.day, 12, k), 500 * r + k - 1, 0.0, 500.0, None) for d, r in zip(days, ratios, strict=True) for k in range(3)]
    found = irradiance.sensor_steps(irradiance.sun_checked(readings(spark, rows), templates)).orderBy("first_day").collect()

    def cost(cuts):
        runs = [ratios[a:b] for a, b in itertools.pairwise((0, *cuts, len(ratios)))]
        return sum(np.var(run) * len(run) + 0.001 for run in runs)

    best = min((c for n in range(len(ratios)) for c in itertools.combinations(range(1, len(ratios)), n)), key=cost)
    assert [(r.first_day, r.last_day, r.n_days) for r in found] == [(days[a], days[b - 1], b - a) for a, b in itertools.pairwise((0, *best, len(ratios)))]
    assert found[0].change is None and found[1].change == pytest.approx(found[1].mean_ratio - found[0].mean_ratio)


def test_outages_reach_over_months_and_count_empty_readings(spark):
    at = lambda month, day, minute: datetime(2020, month, day) + timedelta(minutes=minute)
    alive, empty = (1.0, None, None, None), (None,) * 4
    rows = [(at(1, 1, 0), *empty), (at(1, 1, 1), *alive), (at(1, 1, 31), *alive), (at(1, 1, 40), *empty), (at(1, 1, 62), *alive), (at(1, 1, 63), *empty),
            (at(2, 1, 0), *empty), (at(2, 1, 5), *empty), (at(4, 1, 0), *empty), (at(4, 1, 9), *alive), (at(4, 1, 99), *empty)]
    found = irradiance.station_outages(readings(spark, rows), ("glo_avg", "dir_avg")).collect()
    assert {tuple(r)[2:] for r in found} == {(at(1, 1, 31), at(1, 1, 62), 30, 1), (at(1, 1, 62), at(4, 1, 9), (31 + 29 + 31) * 1440 - 62 + 9 - 1, 4)}


def test_lines_without_a_header_are_typed_or_set_aside(spark, tmp_path):
    solar = ",".join(map(str, range(16)))
    texts = [f"ABC,2020,366,2400,{solar}", '"ABC", 2020 ,1,5,"NaN",,968.5\r', "ABC,2021,366,0,1,2,3", "ABC,2020,1,1260,1,2,3", "ABC,2020,1,0,1,x,3", "ABC,2020,1,0,1,2", "", "ABC,2020,0,0,1,2,3"]
    rows = [("a", i, t) for i, t in enumerate(texts)] + [("a", 1, texts[1]), ("named", 0, '"TIMESTAMP","RECORD"'), ("named", 1, texts[0])]
    found = recover_headerless(spark.createDataFrame(rows, LINES), str(tmp_path)).orderBy("seq").collect()
    assert [(r.seq, r.ts, r.glo_avg, r.lw_calc_max, r.tp_sfc, r.humid_sfc, r.press) for r in found] == [
        (0, datetime(2021, 1, 1), 0.0, 15.0, None, None, None), *[(1, datetime(2020, 1, 1, 0, 5), None, None, None, None, 968.5)] * 2,
    ]
    assert sorted(r.seq for r in spark.read.parquet(f"{tmp_path}/set_aside").collect()) == [2, 3, 4, 5, 6, 7]


def test_wind_files_give_a_row_for_each_height(spark, tmp_path):
    path = lambda month: f"/data/formatted/ABC/Anemometricos/2020/ABC_2020_{month:02d}_AN_formatado.csv"
    header = "acronym,wd_25_avg,timestamp,ws_10_avg,tp_25,ws_10_max"
    good = [header, "units,deg,-,m/s,C,m/s", "ABC,90.5,2020-01-01 00:30:00.25-03:00,5,20.5,NA\r", " ABC,NaN,2020-01-01T00:40:00Z,-7999", "ABC,1,,2,3,4"]
    rows = [(path(1), i, x) for i, x in enumerate(good)]
    for month, line in enumerate(["ABC,1,2020-01-01 00:3,5,1,1", "ABC,1,2020-01-01 00:30:00,x,1,1", "ABC,1,2020-01-01 00:30:00,1,1,1,1"], 2):
        rows += [(path(month), 0, header), (path(month), 1, line)]
    found = consolidate_wind(spark.createDataFrame(rows, LINES), str(tmp_path)).orderBy("seq", "height").collect()
    assert [(r.seq, r.height, r.ts, r.ws_avg, r.ws_max, r.wd_avg) for r in found] == [
        (2, 10, datetime(2020, 1, 1, 3, 30, 0, 250_000), 5.0, None, None), (2, 25, datetime(2020, 1, 1, 3, 30, 0, 250_000), None, None, 90.5),
        (3, 10, datetime(2020, 1, 1, 0, 40), -7999.0, None, None), (3, 25, datetime(2020, 1, 1, 0, 40), None, None, None),
        (4, 10, None, 2.0, 4.0, None), (4, 25, None, None, None, 1.0),
    ]
    assert spark.read.parquet(f"{tmp_path}/feed=AN").where("seq = 2").first().other == {"acronym": "ABC", "tp_25": "20.5"}
    failed = spark.read.parquet(f"{tmp_path}/_failed_wind").orderBy("path").collect()
    assert [r.reason for r in failed] == ["bad_timestamp", "bad_number", "too_many_fields"]
