"""Archive requests: distinct station-months, their month bounds, file names and inputs.

A request is one (station, file_year, file_month), the archive key. The request table
may repeat a key; every operator here counts it once. The station is used exactly
as typed, so a request in lower case does not find upper-case files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solarchive.functions.paths import expected_feed_path
from solarchive.layout import DEFAULT_FEED_ROOT, KEY, MEASURES, MINUTES_PER_DAY


def distinct_requests(archive_requests: DataFrame) -> DataFrame:
    return archive_requests.select(*KEY).distinct()


def month_bound_columns() -> dict:
    """Expressions for the first minute, last minute and number of minutes of the row's month."""
    start = F.try_make_timestamp_ntz(
        F.col("file_year"), F.col("file_month"), F.lit(1), F.lit(0), F.lit(0), F.lit(0)
    )
    next_month = F.timestamp_add("MONTH", F.lit(1), start)
    return {
        "month_start": start,
        "month_end": F.timestamp_add("MINUTE", F.lit(-1), next_month),
        "n_minutes": F.dayofmonth(F.last_day(start)).cast("long") * MINUTES_PER_DAY,
    }


def month_bounds(requests: DataFrame) -> DataFrame:
    """First minute, last minute and number of minutes of each requested month (wall-clock, no zone)."""
    return distinct_requests(requests).withColumns(month_bound_columns())


def archive_name(requests: DataFrame) -> DataFrame:
    """Lower-cased station, two-digit month, last two digits of the year, '.dat' (vra0420.dat)."""
    return distinct_requests(requests).withColumn("archive", archive_name_col())


def archive_name_col():
    return F.format_string(
        "%s%02d%02d.dat", F.lower(F.col("station")), F.col("file_month"), F.pmod(F.col("file_year"), F.lit(100))
    )


def archive_name_conflicts(requests: DataFrame) -> DataFrame:
    """Distinct requests whose archive file name is also another distinct request's."""
    named = archive_name(requests)
    sharing = F.count(F.lit(1)).over(Window.partitionBy("archive"))
    return (
        named.withColumn("n_sharing", sharing)
        .where(F.col("n_sharing") > 1)
        .select(*KEY, "archive", "n_sharing")
    )


def expected_feeds(requests: DataFrame, root: str = DEFAULT_FEED_ROOT) -> DataFrame:
    """One row per distinct request and feed kind with the path where that file must be."""
    sd = expected_feed_path(F.col("station"), F.col("file_year"), F.col("file_month"), "SD", root)
    md = expected_feed_path(F.col("station"), F.col("file_year"), F.col("file_month"), "MD", root)
    return distinct_requests(requests).select(
        *KEY,
        F.inline(F.array(
            F.struct(F.lit("SD").alias("feed"), sd.alias("expected_path")),
            F.struct(F.lit("MD").alias("feed"), md.alias("expected_path")),
        )),
    )


def scan_station_month(requests: DataFrame, inventory: DataFrame, root: str = DEFAULT_FEED_ROOT) -> DataFrame:
    """For each distinct request and feed: the expected path if the file has lines, and their number."""
    feeds = expected_feeds(requests, root)
    found = inventory.select(F.col("path").alias("expected_path"), "n_lines")
    return feeds.join(found, "expected_path", "left").select(
        *KEY, "feed",
        F.when(F.col("n_lines").isNotNull(), F.col("expected_path")).alias("path"),
        F.coalesce(F.col("n_lines"), F.lit(0)).cast("long").alias("n_lines"),
    )


def template_name_col():
    return F.concat(F.lit("header_"), F.lower(F.col("station")), F.lit(".txt"))


def request_inputs(requests: DataFrame, files: DataFrame, template_names: DataFrame,
                   root: str = DEFAULT_FEED_ROOT) -> DataFrame:
    """Per distinct request: which feed files exist, their header names, whether they fail, the template.

    `files` is one row per feed file (`path`, `names`, `failed`, `n_lines`);
    `template_names` one row per template file name.
    """
    feeds = expected_feeds(requests, root)
    found = files.select(F.col("path").alias("expected_path"), "names", "failed", "n_lines")
    per_feed = feeds.join(found, "expected_path", "left")

    def pick(feed: str, col: str):
        return F.max(F.when(F.col("feed") == feed, F.col(col)))

    per_request = per_feed.groupBy(*KEY).agg(
        pick("SD", "expected_path").alias("sd_path"),
        pick("MD", "expected_path").alias("md_path"),
        F.max((F.col("feed") == "SD") & F.col("n_lines").isNotNull()).alias("has_sd"),
        F.max((F.col("feed") == "MD") & F.col("n_lines").isNotNull()).alias("has_md"),
        F.coalesce(pick("SD", "failed"), F.lit(False)).alias("sd_failed"),
        F.coalesce(pick("MD", "failed"), F.lit(False)).alias("md_failed"),
        F.coalesce(pick("SD", "names"), F.array().cast("array<string>")).alias("sd_names"),
        F.coalesce(pick("MD", "names"), F.array().cast("array<string>")).alias("md_names"),
    )
    templates = template_names.select(F.col("file_name").alias("template_name")).distinct()
    with_template = (
        per_request.withColumn("template_name", template_name_col())
        .join(templates.withColumn("has_template", F.lit(True)), "template_name", "left")
        .withColumn("has_template", F.coalesce(F.col("has_template"), F.lit(False)))
    )
    all_names = F.array_union(F.col("sd_names"), F.col("md_names"))
    measures = F.array(*[F.lit(m) for m in MEASURES])
    return with_template.withColumns({
        "usable": F.col("has_sd") & F.col("has_md") & ~F.col("sd_failed") & ~F.col("md_failed"),
        "named": F.array_intersect(measures, all_names),
    }).withColumn("all_named", F.size(F.col("named")) == len(MEASURES))


def missing_inputs(archive_requests: DataFrame, inventory: DataFrame, template_names: DataFrame,
                   root: str = DEFAULT_FEED_ROOT) -> DataFrame:
    """For each distinct request: whether its SD file, MD file and template exist, and how often it was asked."""
    scanned = scan_station_month(archive_requests, inventory, root)
    per_request = scanned.groupBy(*KEY).agg(
        F.max((F.col("feed") == "SD") & F.col("path").isNotNull()).alias("has_sd"),
        F.max((F.col("feed") == "MD") & F.col("path").isNotNull()).alias("has_md"),
    )
    counts = archive_requests.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_requests"))
    templates = template_names.select(F.col("file_name").alias("template_name")).distinct()
    return (
        per_request.join(counts, list(KEY))
        .withColumn("template_name", template_name_col())
        .join(templates.withColumn("has_template", F.lit(True)), "template_name", "left")
        .select(*KEY, "has_sd", "has_md",
                F.coalesce(F.col("has_template"), F.lit(False)).alias("has_template"),
                "n_requests")
    )


# Reference SQL (DuckDB) over a view `archive_requests` (and `feed_lines`, `header_files`).

DISTINCT_REQUESTS_SQL = "SELECT DISTINCT station, file_year, file_month FROM archive_requests"

MONTH_BOUNDS_SQL = f"""
SELECT station, file_year, file_month,
  make_timestamp(file_year, file_month, 1, 0, 0, 0) AS month_start,
  make_timestamp(file_year, file_month, 1, 0, 0, 0) + INTERVAL 1 MONTH - INTERVAL 1 MINUTE AS month_end,
  CAST(day(last_day(make_date(file_year, file_month, 1))) AS BIGINT) * 1440 AS n_minutes
FROM ({DISTINCT_REQUESTS_SQL})
"""

ARCHIVE_NAME_SQL = f"""
SELECT station, file_year, file_month,
  printf('%s%02d%02d.dat', lower(station), file_month, file_year % 100) AS archive
FROM ({DISTINCT_REQUESTS_SQL})
"""

ARCHIVE_NAME_CONFLICTS_SQL = f"""
SELECT station, file_year, file_month, archive, n_sharing FROM (
  SELECT *, count(*) OVER (PARTITION BY archive) AS n_sharing FROM ({ARCHIVE_NAME_SQL})
) WHERE n_sharing > 1
"""

EXPECTED_PATHS_SQL = f"""
SELECT station, file_year, file_month,
  printf('/data/formatted/%s/Solarimetricos/%04d/%s_%04d_%02d_SD_formatado.csv',
         station, file_year, station, file_year, file_month) AS sd_path,
  printf('/data/formatted/%s/Meteorologicos/%04d/%s_%04d_%02d_MD_formatado.csv',
         station, file_year, station, file_year, file_month) AS md_path
FROM ({DISTINCT_REQUESTS_SQL})
"""

SCAN_STATION_MONTH_SQL = f"""
WITH e AS ({EXPECTED_PATHS_SQL}),
inv AS (SELECT path, count(*) AS n FROM feed_lines GROUP BY path),
per_feed AS (
  SELECT station, file_year, file_month, 'SD' AS feed, sd_path AS expected FROM e
  UNION ALL SELECT station, file_year, file_month, 'MD', md_path FROM e
)
SELECT station, file_year, file_month, feed, CASE WHEN inv.n IS NOT NULL THEN expected END AS path,
  CAST(coalesce(inv.n, 0) AS BIGINT) AS n_lines
FROM per_feed LEFT JOIN inv ON inv.path = per_feed.expected
"""

MISSING_INPUTS_SQL = f"""
WITH e AS ({EXPECTED_PATHS_SQL}),
inv AS (SELECT DISTINCT path FROM feed_lines),
counts AS (SELECT station, file_year, file_month, count(*) AS n_requests FROM archive_requests GROUP BY ALL)
SELECT e.station, e.file_year, e.file_month,
  e.sd_path IN (SELECT path FROM inv) AS has_sd,
  e.md_path IN (SELECT path FROM inv) AS has_md,
  ('header_' || lower(e.station) || '.txt') IN (SELECT file_name FROM header_files) AS has_template,
  CAST(c.n_requests AS BIGINT) AS n_requests
FROM e JOIN counts c USING (station, file_year, file_month)
"""
