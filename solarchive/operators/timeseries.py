"""Regularising feed readings onto a complete one-minute grid per station-month.

The grid is generated from the requests (`explode(sequence(...))`), so its size is
fixed by the months asked for: 40,320 to 44,640 rows each. Readings are kept first
per file and timestamp, then attached to the grid with two left equi-joins on the
archive key and the minute. A reading matches only a minute it equals exactly, so
off-grid and out-of-month readings match nothing, and nothing is carried forward.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solarchive.layout import KEY, MD_MEASURES, MEASURES, TIME_FIELDS
from solarchive.operators.requests import month_bound_columns
from solarchive.sources.feed_csv import FEED_SCAN_CTES, READING_SELECT_SQL, TEXT_FIELDS


# What a minute is sorted, dealt and joined by. The timestamp comes first because it alone tells most rows apart.
MINUTE = ("ts", *KEY)


def minute_of_day(ts):
    return F.hour(ts) * 60 + F.minute(ts)


def minute_grid(requests: DataFrame) -> DataFrame:
    """Every minute of each requested month, both ends included, with the frame's calendar columns.

    `requests` holds distinct keys and may carry extra columns (header names, flags); they are kept.
    """
    extra = [c for c in requests.columns if c not in KEY]
    bounds = month_bound_columns()
    # Requests are few and small, so Spark would put them all in one task, which would then make every minute.
    spread = requests.repartition(3 * requests.sparkSession.sparkContext.defaultParallelism)
    source = spread.withColumns({"month_start": bounds["month_start"], "month_end": bounds["month_end"]})
    grid = source.withColumn(
        "ts", F.explode(F.sequence(F.col("month_start"), F.col("month_end"), F.expr("INTERVAL 1 MINUTE")))
    )
    return grid.select(
        *KEY, "ts",
        F.col("station").alias("acronym"),
        F.year("ts").alias("year"),
        F.dayofyear("ts").alias("day"),
        minute_of_day(F.col("ts")).alias("min"),
        *extra,
    )


def calendar_columns(readings: DataFrame) -> DataFrame:
    """Year, day of year and minute of day of each reading's own timestamp (seconds ignored)."""
    return readings.select(
        "path", "seq", "ts",
        F.year("ts").alias("year"),
        F.dayofyear("ts").alias("day"),
        minute_of_day(F.col("ts")).alias("min"),
    )


def _first_per_timestamp() -> Window:
    # A path fixes the archive key, so the key changes no group; rows dealt by minute need no second shuffle or sort.
    return Window.partitionBy(*MINUTE, "path").orderBy("seq")


def dedup_keep_first(readings: DataFrame) -> DataFrame:
    """One reading per file and timestamp: the whole row with the smallest seq. Null timestamps go.

    Groups never span files. Catalyst turns `row_number() == 1` into a window group
    limit, which also trims repeated timestamps before the sort.
    """
    ranked = readings.where(F.col("ts").isNotNull()).withColumn("_rank", F.row_number().over(_first_per_timestamp()))
    return ranked.where(F.col("_rank") == 1).drop("_rank")


def dropped_duplicates(readings: DataFrame) -> DataFrame:
    """Readings that keep-first discards, the seq kept instead and whether all 19 measures agree with it."""
    w = _first_per_timestamp()
    first = F.first(F.struct(F.col("seq"), *[F.col(m) for m in MEASURES])).over(w)
    ranked = readings.where(F.col("ts").isNotNull()).withColumns({
        "_rank": F.row_number().over(w),
        "_kept": first,
    })
    same = F.lit(True)
    for m in MEASURES:
        same = same & F.col(m).eqNullSafe(F.col(f"_kept.{m}"))
    return ranked.where(F.col("_rank") > 1).select(
        "path", "seq", "ts", F.col("_kept.seq").alias("kept_seq"), same.alias("same_values")
    )


def new_meteo_columns(inputs: DataFrame) -> DataFrame:
    """Per request: MD header names that are neither time fields nor SD header names, sorted by code point."""
    taken = F.concat(F.col("sd_names"), F.array(*[F.lit(c) for c in TIME_FIELDS]))
    return inputs.withColumn("md_new", F.array_sort(F.array_except(F.col("md_names"), taken)))


def project_new_columns(inputs: DataFrame) -> DataFrame:
    """One row per new MD column of each request whose two files exist, ranked from 1."""
    both = new_meteo_columns(inputs.where(F.col("has_sd") & F.col("has_md")))
    return both.select(*KEY, F.posexplode("md_new").alias("pos", "column_name")).select(
        *KEY, "column_name", (F.col("pos") + 1).cast("int").alias("ordinal")
    )


def _feed_side(kept: DataFrame, feed: str, prefix: str, with_text: bool = False) -> DataFrame:
    """Kept readings of one feed kind, keyed by the archive key and minute, measures prefixed."""
    cols = [*KEY, "ts", F.col("seq").alias(f"{prefix}seq")]
    cols += [F.col(m).alias(f"{prefix}{m}") for m in MEASURES]
    if with_text:
        cols += [F.col(f"{c}_text").alias(f"{c}_sd") for c in TEXT_FIELDS]
    return kept.where((F.col("feed") == feed) & F.col("in_layout")).select(*cols)


def paired_feeds(kept: DataFrame) -> DataFrame:
    """Kept in-layout readings with the SD and MD reading of each archive key and minute side by side.

    An in-layout path is fixed by the archive key and the feed kind, so a key and
    minute has at most one kept reading of each kind, and `max` over a `when` picks
    it out. A reading (`sd`, `md`) stays one value, its `seq` and its `numbers` in the
    order of MEASURES: an aggregate for each measure would make generated code too
    long for the JVM to compile. Readings that were dealt by MINUTE before keep-first
    are sorted once for it, for this aggregation and for the join to the minutes.
    """
    reading = F.struct("seq", "numbers")
    return kept.where("in_layout").select(*MINUTE, "feed", reading.alias("reading")).groupBy(*MINUTE).agg(
        *[F.max(F.when(F.col("feed") == feed, F.col("reading"))).alias(feed.lower()) for feed in ("SD", "MD")]
    )


GRID_COLUMNS = (*KEY, "ts", "acronym", "year", "day", "min")


def measure_bit(measure: str) -> int:
    """The bit that stands for a measure in a names mask: bit i for the i-th of the 19 measures."""
    return 1 << MEASURES.index(measure)


def names_mask(names: Column, measures: tuple[str, ...] = MEASURES) -> Column:
    """An int with the bit of each of `measures` that the array `names` holds."""
    mask = F.lit(0)
    for m in measures:
        mask = mask.bitwiseOR(F.when(F.array_contains(names, m), F.lit(measure_bit(m))).otherwise(F.lit(0)))
    return mask


def has_measure(mask: Column, measure: str) -> Column:
    return mask.bitwiseAND(F.lit(measure_bit(measure))) != 0


def join_grid_solar(inputs: DataFrame, kept: DataFrame) -> DataFrame:
    """Grid of each request whose SD file exists and parses, with the SD reading of each minute."""
    eligible = inputs.where(F.col("has_sd") & ~F.col("sd_failed")).select(*KEY)
    grid = minute_grid(eligible)
    sd = _feed_side(kept, "SD", "sd_", with_text=True)
    joined = grid.join(sd, [*KEY, "ts"], "left")
    return joined.select(
        *GRID_COLUMNS,
        "sd_seq",
        *[F.col(f"sd_{m}").alias(m) for m in MEASURES],
        *[f"{c}_sd" for c in TEXT_FIELDS],
    )


def aligned_frame(inputs: DataFrame, kept: DataFrame) -> DataFrame:
    """Grid of every usable request with both feeds attached; internal columns kept for later steps.

    Each measure comes from SD when SD's header names it, else from MD when MD's
    header names it, else is null. SD wins even where its value is null. Which
    header names which measure is settled once per request and carried along each
    minute as small bitmasks (`sd_mask`, `md_mask`, `md_new_mask`, `named_mask`),
    so the grid shuffle moves a few integers per row rather than name arrays.
    """
    usable = new_meteo_columns(inputs.where("usable")).select(
        *KEY,
        names_mask(F.col("sd_names")).alias("sd_mask"),
        names_mask(F.col("md_names")).alias("md_mask"),
        names_mask(F.col("md_new"), MD_MEASURES).alias("md_new_mask"),
        "all_named",
    ).withColumn("named_mask", F.col("sd_mask").bitwiseOR(F.col("md_mask")))
    joined = minute_grid(usable).join(paired_feeds(kept), list(MINUTE), "left")
    bits = F.array(*[F.lit(measure_bit(m)) for m in MEASURES])
    values = joined.withColumn("values", F.transform(bits, lambda bit, i: (
        F.when(F.col("sd_mask").bitwiseAND(bit) != 0, F.get(F.col("sd.numbers"), i))
        .when(F.col("md_mask").bitwiseAND(bit) != 0, F.get(F.col("md.numbers"), i))
    )))
    return values.withColumns({
        "sd_seq": F.col("sd.seq"), "md_seq": F.col("md.seq"),
        **{m: F.col("values")[i] for i, m in enumerate(MEASURES)},
    })


def align_feeds(inputs: DataFrame, kept: DataFrame) -> DataFrame:
    return aligned_frame(inputs, kept).select(*GRID_COLUMNS, *MEASURES)


def join_grid_meteo(inputs: DataFrame, kept: DataFrame) -> DataFrame:
    """Grid minutes of usable requests with the MD reading of each minute, new columns only."""
    frame = aligned_frame(inputs, kept)
    return frame.select(
        *KEY, "ts", "md_seq",
        *[F.when(has_measure(F.col("md_new_mask"), m), F.col("md.numbers")[MEASURES.index(m)]).alias(m) for m in MD_MEASURES],
    )


# Reference SQL (DuckDB) over views `archive_requests` and `feed_lines`.

MINUTE_GRID_SQL = """
SELECT station, file_year, file_month, ts, station AS acronym,
  CAST(year(ts) AS INTEGER) AS year, CAST(dayofyear(ts) AS INTEGER) AS day,
  CAST(hour(ts) * 60 + minute(ts) AS INTEGER) AS min
FROM (
  SELECT station, file_year, file_month,
    unnest(generate_series(make_timestamp(file_year, file_month, 1, 0, 0, 0),
                           make_timestamp(file_year, file_month, 1, 0, 0, 0) + INTERVAL 1 MONTH - INTERVAL 1 MINUTE,
                           INTERVAL 1 MINUTE)) AS ts
  FROM (SELECT DISTINCT station, file_year, file_month FROM archive_requests)
)
"""

CALENDAR_COLUMNS_SQL = FEED_SCAN_CTES + """SELECT path, seq, ts,
  CAST(year(ts) AS INTEGER) AS year, CAST(dayofyear(ts) AS INTEGER) AS day,
  CAST(hour(ts) * 60 + minute(ts) AS INTEGER) AS min
FROM readings"""

_KEPT_CTE = """, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY path, ts ORDER BY seq) AS rn FROM readings WHERE ts IS NOT NULL
), kept AS (SELECT * FROM ranked WHERE rn = 1)
"""
KEPT_CTES = FEED_SCAN_CTES + _KEPT_CTE

DEDUP_KEEP_FIRST_SQL = KEPT_CTES + (
    "SELECT path, ts, station, file_year, file_month, feed, seq, " + ", ".join(MEASURES) + " FROM kept"
)

DROPPED_DUPLICATES_SQL = KEPT_CTES + f"""SELECT r.path, r.seq, r.ts, k.seq AS kept_seq,
  {" AND ".join(f"(r.{m} IS NOT DISTINCT FROM k.{m})" for m in MEASURES)} AS same_values
FROM ranked r JOIN kept k ON r.path = k.path AND r.ts = k.ts WHERE r.rn > 1"""

# Per distinct request: expected paths, existence, failure and header names.
REQUEST_INPUTS_CTES = KEPT_CTES + """, req AS (
  SELECT DISTINCT station, file_year, file_month FROM archive_requests
), req_paths AS (
  SELECT *,
    printf('/data/formatted/%s/Solarimetricos/%04d/%s_%04d_%02d_SD_formatado.csv',
           station, file_year, station, file_year, file_month) AS sd_path,
    printf('/data/formatted/%s/Meteorologicos/%04d/%s_%04d_%02d_MD_formatado.csv',
           station, file_year, station, file_year, file_month) AS md_path
  FROM req
), inputs AS (
  SELECT rp.*,
    sd_path IN (SELECT DISTINCT path FROM feed_lines) AS has_sd,
    md_path IN (SELECT DISTINCT path FROM feed_lines) AS has_md,
    sd_path IN (SELECT path FROM file_failures) AS sd_failed,
    md_path IN (SELECT path FROM file_failures) AS md_failed,
    coalesce((SELECT any_value(names) FROM files WHERE files.path = rp.sd_path), []::VARCHAR[]) AS sd_names,
    coalesce((SELECT any_value(names) FROM files WHERE files.path = rp.md_path), []::VARCHAR[]) AS md_names
  FROM req_paths rp
), usable AS (
  SELECT * FROM inputs WHERE has_sd AND has_md AND NOT sd_failed AND NOT md_failed
), grid AS (
  SELECT *, station AS acronym, CAST(year(ts) AS INTEGER) AS year, CAST(dayofyear(ts) AS INTEGER) AS day,
    CAST(hour(ts) * 60 + minute(ts) AS INTEGER) AS min
  FROM (
    SELECT *, unnest(generate_series(make_timestamp(file_year, file_month, 1, 0, 0, 0),
      make_timestamp(file_year, file_month, 1, 0, 0, 0) + INTERVAL 1 MONTH - INTERVAL 1 MINUTE, INTERVAL 1 MINUTE)) AS ts
    FROM usable
  )
), aligned AS (
  SELECT g.station, g.file_year, g.file_month, g.ts, g.acronym, g.year, g.day, g.min,
    g.sd_names, g.md_names, sd.seq AS sd_seq, md.seq AS md_seq,
""" + ",\n".join(
    f"    CASE WHEN list_contains(g.sd_names, '{m}') THEN sd.{m} "
    f"WHEN list_contains(g.md_names, '{m}') THEN md.{m} END AS {m}"
    for m in MEASURES
) + ",\n" + ",\n".join(f"    md.{m} AS md_{m}" for m in MEASURES) + """
  FROM grid g
  LEFT JOIN kept sd ON sd.path = g.sd_path AND sd.ts = g.ts
  LEFT JOIN kept md ON md.path = g.md_path AND md.ts = g.ts
)
"""

GRID_SELECT_SQL = "station, file_year, file_month, ts, acronym, year, day, min"

ALIGN_FEEDS_SQL = REQUEST_INPUTS_CTES + f"SELECT {GRID_SELECT_SQL}, {', '.join(MEASURES)} FROM aligned"

JOIN_GRID_METEO_SQL = REQUEST_INPUTS_CTES + "SELECT station, file_year, file_month, ts, md_seq, " + ", ".join(
    f"CASE WHEN list_contains(md_names, '{m}') AND NOT list_contains(sd_names, '{m}') THEN md_{m} END AS {m}"
    for m in MD_MEASURES
) + " FROM aligned"

PROJECT_NEW_COLUMNS_SQL = REQUEST_INPUTS_CTES + """, new_cols AS (
  SELECT station, file_year, file_month,
    list_sort(list_distinct(list_filter(md_names, lambda x: NOT list_contains(sd_names, x)
      AND x NOT IN ('timestamp', 'acronym', 'year', 'day', 'min')))) AS cols
  FROM inputs WHERE has_sd AND has_md
)
SELECT station, file_year, file_month, cols[i] AS column_name, CAST(i AS INTEGER) AS ordinal
FROM (SELECT *, generate_subscripts(cols, 1) AS i FROM new_cols)"""

JOIN_GRID_SOLAR_SQL = REQUEST_INPUTS_CTES + f""", solar_grid AS (
  SELECT *, station AS acronym, CAST(year(ts) AS INTEGER) AS year, CAST(dayofyear(ts) AS INTEGER) AS day,
    CAST(hour(ts) * 60 + minute(ts) AS INTEGER) AS min
  FROM (
    SELECT *, unnest(generate_series(make_timestamp(file_year, file_month, 1, 0, 0, 0),
      make_timestamp(file_year, file_month, 1, 0, 0, 0) + INTERVAL 1 MONTH - INTERVAL 1 MINUTE, INTERVAL 1 MINUTE)) AS ts
    FROM inputs WHERE has_sd AND NOT sd_failed
  )
)
SELECT g.station, g.file_year, g.file_month, g.ts, g.acronym, g.year, g.day, g.min, sd.seq AS sd_seq,
  {", ".join(f"sd.{m} AS {m}" for m in MEASURES)},
  sd.acronym_text AS acronym_sd, sd.year_text AS year_sd, sd.day_text AS day_sd, sd.min_text AS min_sd
FROM solar_grid g LEFT JOIN kept sd ON sd.path = g.sd_path AND sd.ts = g.ts"""
