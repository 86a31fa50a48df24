"""Demand by pickup zone over time: hours out of the ordinary, lasting shifts, and flows between zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.datetimes import micros_since
from farebox.operators.flow_rank import flow_rank
from farebox.operators.levels import level_shifts
from farebox.operators.quality import wallclock_literal
from farebox.plans.zones import TRIPS_WITH_ZONES_CHECK_SQL, trips_with_zones
from farebox.schema import DEFAULT_PERIOD, Period

#: Days over which the usual demand of an hour is averaged.
USUAL_DAYS = 28


def hour_of_period(period: Period = DEFAULT_PERIOD):
    """The hour of a pickup, counted from the start of the period."""
    return F.call_function("div", micros_since(F.col("pickup_datetime"), period.start), F.lit(3_600_000_000)).cast("int")


def unusual_hours(counts: DataFrame, width: float = 3.0, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """The hours in which a zone's pickups leave their usual range, from ``counts`` (pickup_zone, hour, trips).

    Usual is the mean of the same hour on the USUAL_DAYS days before, hours without pickups included, so the
    first of these days have no result.  The range is ``width`` times the square root of the usual count plus one.
    """
    hours = (period.end - period.start).days * 24
    every = counts.select("pickup_zone").distinct().select("pickup_zone", F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias("hour"))
    trips = every.join(counts, ["pickup_zone", "hour"], "left").select("pickup_zone", "hour", F.coalesce("trips", F.lit(0)).alias("trips"))
    before = Window.partitionBy("pickup_zone", F.col("hour") % 24).orderBy("hour").rowsBetween(-USUAL_DAYS, -1)
    trips = trips.withColumn("usual_trips", F.sum("trips").over(before) / F.lit(USUAL_DAYS)).where(F.col("hour") >= USUAL_DAYS * 24)
    unusual = trips.where(F.abs(F.col("trips") - F.col("usual_trips")) > width * F.sqrt(F.col("usual_trips") + 1))
    start = wallclock_literal(period.start_ts) + F.make_dt_interval(hours=F.col("hour"))
    direction = F.when(F.col("trips") > F.col("usual_trips"), "high").otherwise("low")
    return unusual.select("pickup_zone", start.alias("hour_start"), "trips", "usual_trips", direction.alias("direction"))


# Jobs over a lake folder --------------------------------------------------


def demand_shifts(spark: SparkSession, lake_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """The dates on which a zone's daily pickups move to a new level, with the mean before and after."""
    day = F.date_diff(F.to_date("pickup_datetime"), F.lit(period.start)).alias("day")
    daily = trips_with_zones(spark, lake_dir, period).groupBy(F.col("pickup_zone").alias("key"), day).agg(F.count("*").alias("n"))
    shifts = level_shifts(daily, (period.end - period.start).days)
    return shifts.select(
        F.col("key").alias("pickup_zone"),
        F.date_add(F.lit(period.start), F.col("day")).alias("shift_date"),
        F.col("before").alias("avg_trips_before"),
        F.col("after").alias("avg_trips_after"),
    )


def zone_flow_rank(spark: SparkSession, lake_dir: str) -> DataFrame:
    """How often a taxi passes each zone if it keeps driving on from where it last dropped a passenger."""
    trips = trips_with_zones(spark, lake_dir)
    flows = trips.groupBy(F.col("pickup_zone").alias("start"), F.col("dropoff_zone").alias("end")).agg(F.count("*").alias("n"))
    ranks = flow_rank(flows).withColumnRenamed("node", "zone")
    started = flows.select(F.col("start").alias("zone"), F.col("n").alias("pickups"), F.lit(0).cast("long").alias("dropoffs"))
    ends = started.union(flows.select("end", F.lit(0).cast("long"), "n")).groupBy("zone")
    return ranks.join(ends.agg(F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs")), "zone")


# DuckDB cross-check -------------------------------------------------------

UNUSUAL_HOURS_CHECK_SQL = f"""
WITH t AS (SELECT pickup_zone, date_trunc('hour', pickup_datetime) AS hour_start, count(*) AS n FROM ({TRIPS_WITH_ZONES_CHECK_SQL}) GROUP BY ALL),
h AS (SELECT unnest(generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2023-05-31 23:00:00', INTERVAL 1 HOUR)) AS hour_start),
every AS (SELECT pickup_zone, hour_start, coalesce(n, 0) AS trips FROM (SELECT DISTINCT pickup_zone FROM t) CROSS JOIN h LEFT JOIN t USING (pickup_zone, hour_start)),
usual AS (SELECT *, sum(trips) OVER (PARTITION BY pickup_zone, hour(hour_start) ORDER BY hour_start ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) / 28 AS usual_trips FROM every)
SELECT pickup_zone, hour_start, trips, usual_trips, CASE WHEN trips > usual_trips THEN 'high' ELSE 'low' END AS direction
FROM usual WHERE hour_start >= TIMESTAMP '2023-01-29' AND abs(trips - usual_trips) > 3 * sqrt(usual_trips + 1)
"""
