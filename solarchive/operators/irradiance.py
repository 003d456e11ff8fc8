"""Checks of measured irradiance against the sun: impossible readings, monthly means, clock offsets and sensor steps.

The sun's place comes from the low-precision formulas of the Astronomical Almanac (within
0.01 degrees from 1950 to 2050), written once for Spark columns and for numpy arrays. A
station's position is read from its header template.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solarchive.operators.requests import template_name_col

#: Irradiance at the top of the atmosphere at one astronomical unit, in W/m2.
SOLAR_CONSTANT = 1361.0
COMPONENTS = ("glo", "dir", "dif", "lw_calc")
VALUES = tuple(f"{c}_avg" for c in COMPONENTS)
#: Components are held against each other while the sun is higher than this zenith and their sum brighter than this.
CLOSURE_ZENITH, CLOSURE_LEAST = 75.0, 50.0
QUARTER_HOURS = 96

_POSITION = r"^\s*([0-9]+[.][0-9]+)\s+([0-9]+[.][0-9]+)(\s|$)"
_SECONDS_SINCE_2000 = "timestampdiff(SECOND, TIMESTAMP_NTZ '2000-01-01 12:00:00', ts)"


def sun(days, latitude, longitude, on=F) -> tuple:
    """The cosine of the sun's zenith angle, and its distance in astronomical units.

    `days` count from 2000-01-01 12:00 UTC; `latitude` and `longitude` are degrees north and
    east. `on` is the module whose functions suit the arguments: Spark's or numpy.
    """
    turn = np.pi / 180
    anomaly = (days * 0.9856003 + 357.528) * turn
    ecliptic = (days * 0.9856474 + 280.460 + on.sin(anomaly) * 1.915 + on.sin(anomaly * 2) * 0.020) * turn
    tilt = (days * -0.0000004 + 23.439) * turn
    ascension = on.atan2(on.cos(tilt) * on.sin(ecliptic), on.cos(ecliptic))
    declination = on.asin(on.sin(tilt) * on.sin(ecliptic))
    hour_angle = (days * 360.98564737 + 280.46062 + longitude) * turn - ascension
    cosine = on.sin(latitude * turn) * on.sin(declination) + on.cos(latitude * turn) * on.cos(declination) * on.cos(hour_angle)
    return cosine, on.cos(anomaly) * -0.01671 + on.cos(anomaly * 2) * -0.00014 + 1.00014


def station_positions(template_lines: DataFrame) -> DataFrame:
    """`file_name`, `latitude` and `longitude` of each template: its first line that opens with two decimal-point numbers."""
    placed = template_lines.where(F.col("line").rlike(_POSITION)).groupBy("file_name").agg(F.min_by("line", "line_no").alias("line"))
    number = lambda i: F.regexp_extract("line", _POSITION, i).cast("double")
    return placed.select("file_name", (number(1) - 90).alias("latitude"), (number(2) - 180).alias("longitude"))


def in_own_month(readings: DataFrame) -> DataFrame:
    """The readings at whole minutes inside their file's month."""
    whole = F.date_trunc("minute", F.col("ts")).cast("timestamp_ntz") == F.col("ts")
    return readings.where(whole & (F.year("ts") == F.col("file_year")) & (F.month("ts") == F.col("file_month")))


def sun_checked(kept: DataFrame, template_lines: DataFrame) -> DataFrame:
    """The solar readings among first readings (`kept`) with `zenith`, `failed` and `parts` (diffuse and direct irradiance on a level plane).

    `failed` names, in this order, the components that no sun can cause and `closure` where global
    irradiance is more than 8 percent off its parts. It and `zenith` are null without a station position.
    """
    solar = in_own_month(kept.where("feed = 'SD'")).select("path", "ts", "station", "file_year", "file_month", *VALUES)
    placed = solar.withColumn("file_name", template_name_col()).join(station_positions(template_lines), "file_name", "left")
    cosine, distance = sun(F.expr(_SECONDS_SINCE_2000) / 86400, F.col("latitude"), F.col("longitude"))
    placed = placed.withColumns({"cosine": F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cosine)), "above": F.lit(SOLAR_CONSTANT) / (distance * distance)})
    placed = placed.withColumns({"zenith": F.when(F.col("latitude").isNotNull(), F.degrees(F.acos("cosine"))), "m": F.greatest(F.lit(0.0), F.col("cosine"))})
    placed = placed.withColumn("parts", F.col("dif_avg") + F.col("m") * F.col("dir_avg"))
    level = F.col("above") * F.pow("m", F.lit(1.2))
    limits = {"glo": (-4, level * 1.5 + 100), "dir": (-4, F.col("above")), "dif": (-4, level * 0.95 + 50), "lw_calc": (40, F.lit(700))}
    checks = [F.when(~F.col(f"{c}_avg").between(low, high), F.lit(c)) for c, (low, high) in limits.items()]
    apart = (F.col("zenith") < CLOSURE_ZENITH) & (F.col("parts") > CLOSURE_LEAST) & (F.abs(F.col("glo_avg") - F.col("parts")) > F.col("parts") * 0.08)
    failed = F.when(F.col("latitude").isNotNull(), F.array_compact(F.array(*checks, F.when(apart, F.lit("closure")))))
    return placed.select("path", "ts", "station", "file_year", "file_month", *VALUES, "latitude", "longitude", "zenith", "parts", failed.alias("failed"))


def flag_irradiance(kept: DataFrame, template_lines: DataFrame, out_dir: str) -> DataFrame:
    """Every solar reading with the sun's zenith angle and the checks it fails; writes the failing ones, with their values, to `out_dir/flagged`."""
    spark, columns = kept.sparkSession, ("path", "ts", "station", "zenith", "failed")
    sun_checked(kept, template_lines).select(*columns, *VALUES).write.mode("overwrite").parquet(f"{out_dir}/readings")
    stored = spark.read.parquet(f"{out_dir}/readings")
    stored.where(F.size("failed") > 0).write.mode("overwrite").parquet(f"{out_dir}/flagged")
    return stored.select(*columns)


def monthly_irradiance(checked: DataFrame) -> DataFrame:
    """Mean irradiance by station, month and component, from possible readings only.

    It is the mean of the 96 quarter hours' own means, so gaps at certain hours do not shift it,
    and null when a quarter hour has no value on any day. Months without any value are left out.
    """
    months = ["station", "file_year", "file_month"]
    quarter = F.floor((F.hour("ts") * 60 + F.minute("ts")) / 15)
    counting = [F.avg(F.when(~F.array_contains("failed", c), F.col(f"{c}_avg"))).alias(f"{c}_avg") for c in COMPONENTS]
    quarters = checked.where(F.col("failed").isNotNull()).groupBy(*months, quarter.alias("quarter")).agg(*counting)
    long = quarters.unpivot([*months, "quarter"], list(VALUES), "measure", "value").where(F.col("value").isNotNull())
    return long.groupBy(*months, "measure").agg(F.count("*").alias("n_quarters"), F.avg("value").alias("mean")).withColumn(
        "mean", F.when(F.col("n_quarters") == QUARTER_HOURS, F.col("mean"))
    )


def clock_offsets(checked: DataFrame, most: int = 360) -> DataFrame:
    """For each solar file, the shift of its clock in minutes at which global irradiance follows the sun's course best.

    Tries every shift up to `most` minutes either way and gives the one with the highest
    correlation; both are null when none is defined. A clock that runs an hour ahead gives -60.
    A task holds one file's month at a time.
    """
    keys = ["path", "station", "file_year", "file_month"]
    usable = checked.where(F.col("zenith").isNotNull() & F.col("glo_avg").between(-50, 2000))
    start = F.make_timestamp_ntz("file_year", "file_month", F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    timed = usable.select(
        *keys, "latitude", "longitude", "glo_avg", F.timestamp_diff("MINUTE", start, F.col("ts")).cast("int").alias("minute"),
        F.timestamp_diff("MINUTE", F.expr("TIMESTAMP_NTZ '2000-01-01 12:00:00'"), start).alias("start"),
    )

    def best(rows: pa.Table) -> pa.Table:
        at, value = rows.column("minute").to_numpy(), rows.column("glo_avg").to_numpy()
        n, first = len(at), {name: rows.column(name)[0].as_py() for name in ("latitude", "longitude", "start")}
        minutes = np.arange(at.max() + 1 + 2 * most) - most
        course = np.maximum(0, sun((minutes + first["start"]) / 1440, first["latitude"], first["longitude"], np)[0])
        present, deviation = np.zeros(at.max() + 1), np.zeros(at.max() + 1)
        present[at], deviation[at] = 1, value - value.mean()
        together = np.correlate(course, deviation, "valid")
        spread = np.correlate(course**2, present, "valid") - np.correlate(course, present, "valid") ** 2 / n
        defined = (spread > 1e-12 * n) & (deviation.any())
        r = np.where(defined, together / np.sqrt(np.where(defined, spread, 1) * max((deviation**2).sum(), 1e-300)), -np.inf)
        shift, highest = (int(r.argmax()) - most, float(r.max())) if defined.any() else (None, None)
        found = {"n_values": pa.array([n], pa.int64()), "offset_minutes": pa.array([shift], pa.int32()), "correlation": pa.array([highest], pa.float64())}
        return pa.table({k: rows.column(k)[:1] for k in keys} | found)

    return timed.groupBy("path").applyInArrow(best, "path string, station string, file_year int, file_month int, n_values long, offset_minutes int, correlation double")


def daily_ratios(checked: DataFrame) -> DataFrame:
    """The median ratio of global irradiance to its parts of each station's day with a high sun."""
    usable = checked.where((F.col("zenith") < CLOSURE_ZENITH) & (F.col("parts") > CLOSURE_LEAST) & F.col("glo_avg").isNotNull())
    return usable.groupBy("station", F.to_date("ts").alias("day")).agg(F.median(F.col("glo_avg") / F.col("parts")).alias("ratio"))


def sensor_steps(checked: DataFrame, penalty: float = 0.001) -> DataFrame:
    """Runs of days over which a station's daily ratios stay level, and the change between runs.

    The days, in order, are cut so that the squared differences from each run's mean plus
    `penalty` for each run add up to the least possible. A task holds one station's days.
    """

    def runs(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("day")
        ratio = rows.column("ratio").to_numpy()
        n, sums, squares = len(ratio), *(np.concatenate([[0], np.cumsum(x)]) for x in (ratio - ratio.mean(), (ratio - ratio.mean()) ** 2))
        least, cut = np.zeros(n + 1), np.zeros(n + 1, np.int64)
        for end in range(1, n + 1):  # the best cut of the first `end` days, by where their last run begins
            sizes = np.arange(end, 0, -1)
            cost = least[:end] + squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / sizes + penalty
            cut[end] = cost.argmin()
            least[end] = cost[cut[end]]
        edges = [n]
        while edges[-1]:
            edges.append(int(cut[edges[-1]]))
        edges.reverse()
        firsts, lasts = np.array(edges[:-1]), np.array(edges[1:]) - 1
        means = np.array([ratio[a : b + 1].mean() for a, b in zip(firsts, lasts, strict=True)])
        return pa.table({
            "station": rows.column("station").take(firsts), "first_day": rows.column("day").take(firsts), "last_day": rows.column("day").take(lasts),
            "n_days": lasts - firsts + 1, "mean_ratio": means, "change": pa.array([None, *np.diff(means)], pa.float64()),
        })

    schema = "station string, first_day date, last_day date, n_days long, mean_ratio double, change double"
    return daily_ratios(checked).groupBy("station").applyInArrow(runs, schema)


def station_outages(kept: DataFrame, measures: tuple[str, ...], minutes: int = 30) -> DataFrame:
    """Every stretch of more than `minutes` between two readings with values of a station's feed, over all its files.

    `n_minutes` counts the whole minutes between them and `n_empty` the readings without any value
    there. Gaps inside a month are found month by month; only one row a month takes part in the
    search across months, so a long record doesn't fill a task.
    """
    series, month = ["station", "feed"], ["file_year", "file_month"]
    alive = F.coalesce(*[F.col(m) for m in measures]).isNotNull()
    rows = in_own_month(kept).select(*series, *month, "ts", alive.alias("alive"))
    in_month = Window.partitionBy(*series, *month).orderBy("ts")
    upto = lambda window, end: window.rowsBetween(Window.unboundedPreceding, end)
    rows = rows.withColumn("empty", F.sum(F.when(F.col("alive"), 0).otherwise(1)).over(upto(in_month, Window.currentRow)))
    mark = F.struct("ts", "empty")
    inside = rows.where("alive").withColumn("before", F.lag(mark).over(in_month)).select(*series, "before", mark.alias("after"))
    marks = F.when(F.col("alive"), mark)
    months = rows.groupBy(*series, *month).agg(F.max("empty").alias("empties"), F.min(marks).alias("first"), F.max(marks).alias("last"))
    by_month = Window.partitionBy(*series).orderBy(*month)
    earlier = F.coalesce(F.sum("empties").over(upto(by_month, -1)), F.lit(0))
    shifted = lambda name: F.struct(F.col(f"{name}.ts").alias("ts"), (F.col(f"{name}.empty") + F.col("earlier")).alias("empty"))
    across = months.withColumn("earlier", earlier).where(F.col("first").isNotNull()).select(*series, F.lag(shifted("last")).over(by_month).alias("before"), shifted("first").alias("after"))
    apart = F.timestamp_diff("MINUTE", F.col("before.ts"), F.col("after.ts"))
    return inside.unionByName(across).where(apart > minutes).select(
        *series, F.col("before.ts").alias("last_ts"), F.col("after.ts").alias("next_ts"),
        (apart - 1).cast("long").alias("n_minutes"), (F.col("after.empty") - F.col("before.empty")).cast("long").alias("n_empty"),
    )
