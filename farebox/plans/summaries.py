"""Stored monthly summaries that answer later questions without reading the trips again.

Figures are kept per source file, so a file that is sent again replaces its own share and no
other file is read.  Routes are kept as one sketch a month; sketches of several months
merge, and a route driven in each of them still counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.means import PARTS, exact_parts, mean_from_parts
from farebox.operators.conform import conform, union_batches, with_calendar
from farebox.operators.quality import keep_valid, trip_rules
from farebox.plans.lake import LakeFolder
from farebox.plans.resent import RESENT_ROWS_CHECK_SQL
from farebox.plans.trips import CONFORMED_TRIPS_CHECK_SQL, KEEP_CONDITION_CHECK_SQL
from farebox.plans.zones import TRIPS_WITH_ZONES_CHECK_SQL, trips_with_zones
from farebox.schema import DEFAULT_PERIOD, PARTITION_KEYS, Period
from farebox.sources.lake import replace_partitions, write_partitions
from farebox.sources.storage import new_work_dir

FIGURES_SCHEMA = (
    "source_file string, trip_year int, trip_month int, trip_count long, whole long, micro long, rest double, n long, file_key string"
)
#: Buckets of a route sketch, as a power of two; the usual error is below 1 %.
SKETCH_BITS = 14


# Figures by month -----------------------------------------------------------


def _file_key(source_file: str):
    """A landing path as a partition value; the path itself holds slashes."""
    return F.sha1(F.col(source_file))


def file_figures(raw: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Clean trips and the exact parts of their mean amount, per source file and pickup month of raw rows.

    NaN and infinite amounts count as trips but not in the mean.
    """
    trips = with_calendar(keep_valid(conform(raw, keep=["source_file"]), trip_rules(period)))
    finite = F.when(F.abs("total_amount") < float("inf"), F.col("total_amount"))
    parts = [part.alias(name) for name, part in zip(PARTS, exact_parts(finite))]
    figures = trips.groupBy("source_file", *PARTITION_KEYS).agg(F.count("*").alias("trip_count"), *parts)
    return figures.withColumn("file_key", _file_key("source_file"))


def month_figures(figures: DataFrame) -> DataFrame:
    """(trip_year, trip_month, trip_count, avg_total_amount) over all files."""
    mean = mean_from_parts(*[F.sum(name) for name in PARTS])
    return figures.groupBy(*PARTITION_KEYS).agg(F.sum("trip_count").alias("trip_count"), mean.alias("avg_total_amount"))


def refresh_figures(resent: DataFrame, path: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Replace the stored figures of the files in ``resent`` and compare the months before and after.

    Reads only the new rows of these files; equal ones count once.  A second run changes nothing.
    """
    spark = resent.sparkSession

    def now() -> DataFrame:
        """The monthly figures in a place of their own, because the next refresh replaces what is stored."""
        copy = new_work_dir(spark, "monthly-figures")
        month_figures(spark.read.schema(FIGURES_SCHEMA).parquet(path)).write.parquet(copy)
        return spark.read.parquet(copy)

    old = now().withColumnsRenamed({"trip_count": "old_trip_count", "avg_total_amount": "old_avg_total_amount"})
    files = resent.select(_file_key("source_file").alias("file_key")).distinct().collect()
    replace_partitions(file_figures(resent.distinct(), period), path, [x.asDict() for x in files])
    compared = now().join(old, list(PARTITION_KEYS), "full")
    counts = [F.coalesce(name, F.lit(0)).alias(name) for name in ("old_trip_count", "trip_count")]
    return compared.select(*PARTITION_KEYS, *counts, "old_avg_total_amount", "avg_total_amount")


# Routes by month ------------------------------------------------------------


def store_routes(trips: DataFrame, path: str) -> None:
    """One sketch of the routes of each pickup month in ``trips``; other months' sketches stay as they are."""
    route = F.xxhash64("pickup_zone", "dropoff_zone")
    months = with_calendar(trips).groupBy(*PARTITION_KEYS).agg(F.hll_sketch_agg(route, SKETCH_BITS).alias("routes"))
    write_partitions(months, path)


def routes_between(spark: SparkSession, path: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """(first_month, last_month, route_count) for every span of months of the period's year, from the stored sketches."""
    months = [month for _, month in period.year_months()]
    spans = spark.createDataFrame([(a, b) for a in months for b in months if a <= b], "first_month int, last_month int")
    spans = spans.select("*", F.explode(F.sequence("first_month", "last_month")).alias("trip_month"))
    stored = spark.read.schema("routes binary, trip_year int, trip_month int").parquet(path)
    found = spans.join(stored.where(F.col("trip_year") == period.start.year), "trip_month", "left")
    count = F.hll_sketch_estimate(F.hll_union_agg("routes"))
    return found.groupBy("first_month", "last_month").agg(F.coalesce(count, F.lit(0)).alias("route_count"))


# Jobs over a lake folder ----------------------------------------------------


def refreshed_month_figures(spark: SparkSession, lake_dir: str, stored: str | None = None) -> DataFrame:
    """Bring the monthly figures up to date with the files that were sent again, and show how far each moved.

    ``stored`` is the folder of figures that an earlier run left; without one they are first made from both raw tables.
    """
    lake = LakeFolder(lake_dir)
    if stored is None:
        stored = new_work_dir(spark, "month-figures")
        write_partitions(union_batches(map(file_figures, lake.raw_batches(spark))), stored, ["file_key"], mode="new")
    return refresh_figures(lake.resent(spark), stored)


def routes_by_any_period(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Store the routes of each month once, then count the different ones of every span of months."""
    stored = new_work_dir(spark, "month-routes")
    store_routes(trips_with_zones(spark, lake_dir), stored)
    return routes_between(spark, stored)


# DuckDB cross-checks --------------------------------------------------------

REFRESHED_FIGURES_CHECK_SQL = f"""
WITH before AS (SELECT pickup_datetime, total_amount, source_file FROM ({CONFORMED_TRIPS_CHECK_SQL}) WHERE {KEEP_CONDITION_CHECK_SQL}),
after AS (
  SELECT pickup_datetime, total_amount FROM before WHERE source_file NOT IN (SELECT source_file FROM trip_records_resent)
  UNION ALL SELECT pickup_datetime, total_amount FROM ({RESENT_ROWS_CHECK_SQL}) WHERE {KEEP_CONDITION_CHECK_SQL}
),
figures AS (
  SELECT version, CAST(year(pickup_datetime) AS INTEGER) AS trip_year, CAST(month(pickup_datetime) AS INTEGER) AS trip_month, count(*) AS n,
         CAST((2 * sum(cents) + count(cents)) // (2 * count(cents)) AS DOUBLE) / 100 AS mean
  FROM (SELECT *, CASE WHEN isfinite(total_amount) THEN CAST(round(total_amount * 100) AS BIGINT) END AS cents
        FROM (SELECT 'old' AS version, pickup_datetime, total_amount FROM before UNION ALL SELECT 'new', * FROM after))
  GROUP BY ALL
)
SELECT trip_year, trip_month, coalesce(o.n, 0) AS old_trip_count, coalesce(c.n, 0) AS trip_count, o.mean AS old_avg_total_amount, c.mean AS avg_total_amount
FROM (FROM figures WHERE version = 'old') o FULL JOIN (FROM figures WHERE version = 'new') c USING (trip_year, trip_month)
"""

#: Exact counts; the sketches may miss them by 5 %.
ROUTES_BY_PERIOD_SQL = f"""
WITH routes AS (SELECT DISTINCT month(pickup_datetime) AS m, pickup_zone, dropoff_zone FROM ({TRIPS_WITH_ZONES_CHECK_SQL})),
spans AS (SELECT a.range AS first_month, b.range AS last_month FROM range(1, 6) a JOIN range(1, 6) b ON a.range <= b.range)
SELECT CAST(first_month AS INTEGER) AS first_month, CAST(last_month AS INTEGER) AS last_month, count(DISTINCT (pickup_zone, dropoff_zone)) AS route_count
FROM spans LEFT JOIN routes ON m BETWEEN first_month AND last_month GROUP BY ALL
"""
