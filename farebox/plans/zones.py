"""Reports by pickup zone over the cleaned raw trips: demand, and amounts out of the ordinary.

One zone can hold a large share of all trips, so both jobs reduce the trips to counts or
medians before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.quality import keep_valid, trip_rules
from farebox.plans.lake import LakeFolder
from farebox.plans.trips import CLEAN_TRIPS_CHECK_SQL, CONFORMED_TRIPS_CHECK_SQL, KEEP_CONDITION_CHECK_SQL
from farebox.schema import DEFAULT_PERIOD, Period

ZONES = ("PULocationID", "DOLocationID")


def trips_with_zones(spark: SparkSession, lake_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Clean trips of both raw tables with their source file, pickup_zone and dropoff_zone."""
    conformed = LakeFolder(lake_dir).conformed(spark, keep=("source_file", *ZONES))
    return keep_valid(conformed, trip_rules(period)).withColumnsRenamed(dict(zip(ZONES, ("pickup_zone", "dropoff_zone"))))


def outlying_amounts(spark: SparkSession, lake_dir: str, factor: float = 8.0) -> DataFrame:
    """Clean trips that cost more than ``factor`` times the usual amount of their pickup zone.

    The usual amount is the exact lower median.  Its aggregate keeps a count for each distinct
    amount of a zone, so it grows with the prices charged there and not with the trips.
    """
    trips = trips_with_zones(spark, lake_dir)
    median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY total_amount)")
    usual = trips.groupBy(F.col("pickup_zone").alias("zone")).agg(median.alias("usual_amount"))
    return (
        trips.join(usual, F.col("pickup_zone").eqNullSafe(F.col("zone")))
        .where(F.col("total_amount") > factor * F.col("usual_amount"))
        .select("source_file", "pickup_datetime", "dropoff_datetime", "pickup_zone", "dropoff_zone", "total_amount", "usual_amount")
    )


def _dates_by_weekday(period: Period) -> list[int]:
    """How many Mondays, Tuesdays and so on the period has."""
    days = [period.start + dt.timedelta(days=i) for i in range((period.end - period.start).days)]
    return [sum(day.isoweekday() == weekday for day in days) for weekday in range(1, 8)]


def zone_demand_profile(spark: SparkSession, lake_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Pickups per zone, weekday (1 for Monday) and hour: in all, on an average date and on the busiest one.

    The average counts the dates without trips too.
    """
    day, hour = F.to_date("pickup_datetime").alias("day"), F.hour("pickup_datetime").alias("pickup_hour")
    by_date = trips_with_zones(spark, lake_dir, period).groupBy("pickup_zone", day, hour).agg(F.count("*").alias("trips"))
    weekday = (F.weekday("day") + 1).alias("weekday")
    profile = by_date.groupBy("pickup_zone", weekday, "pickup_hour").agg(
        F.sum("trips").alias("trip_count"), F.max("trips").alias("peak_trips")
    )
    dates = F.element_at(F.array(*map(F.lit, _dates_by_weekday(period))), F.col("weekday"))
    return profile.select("pickup_zone", "weekday", "pickup_hour", "trip_count", (F.col("trip_count") / dates).alias("avg_trips"), "peak_trips")


# DuckDB cross-checks ------------------------------------------------------

CONFORMED_WITH_ZONES_CHECK_SQL = CONFORMED_TRIPS_CHECK_SQL.replace("source_file\nFROM", "source_file, PULocationID AS pickup_zone, DOLocationID AS dropoff_zone\nFROM")

TRIPS_WITH_ZONES_CHECK_SQL = f"SELECT * FROM ({CONFORMED_WITH_ZONES_CHECK_SQL}) c WHERE {KEEP_CONDITION_CHECK_SQL}"

OUTLYING_AMOUNTS_CHECK_SQL = f"""
WITH t AS ({TRIPS_WITH_ZONES_CHECK_SQL}),
ranked AS (
  SELECT pickup_zone, total_amount, row_number() OVER (PARTITION BY pickup_zone ORDER BY total_amount) AS place,
         count(*) OVER (PARTITION BY pickup_zone) AS n
  FROM t
),
usual AS (SELECT pickup_zone, total_amount AS usual_amount FROM ranked WHERE place = (n + 1) // 2)
SELECT source_file, pickup_datetime, dropoff_datetime, pickup_zone, dropoff_zone, total_amount, usual_amount
FROM t JOIN usual USING (pickup_zone) WHERE total_amount > 8 * usual_amount
"""

ZONE_DEMAND_CHECK_SQL = f"""
WITH by_date AS (
  SELECT pickup_zone, CAST(pickup_datetime AS DATE) AS day, CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour, count(*) AS trips
  FROM ({CONFORMED_WITH_ZONES_CHECK_SQL}) c WHERE {KEEP_CONDITION_CHECK_SQL} GROUP BY ALL
),
dates AS (
  SELECT isodow(day) AS weekday, count(*) AS n
  FROM (SELECT unnest(generate_series(DATE '2023-01-01', DATE '2023-05-31', INTERVAL 1 DAY)) AS day) GROUP BY ALL
)
SELECT pickup_zone, CAST(isodow(day) AS INTEGER) AS weekday, pickup_hour, CAST(sum(trips) AS BIGINT) AS trip_count,
       sum(trips) / any_value(n) AS avg_trips, max(trips) AS peak_trips
FROM by_date JOIN dates ON dates.weekday = isodow(day) GROUP BY ALL
"""
