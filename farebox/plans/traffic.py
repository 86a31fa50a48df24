"""Where the taxis are over time: trips under way each minute, and waits between passengers in a zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.datetimes import micros_since
from farebox.operators.quality import keep_valid, trip_rules, wallclock_literal
from farebox.plans.lake import LakeFolder
from farebox.plans.trips import CLEAN_TRIPS_CHECK_SQL
from farebox.plans.zones import TRIPS_WITH_ZONES_CHECK_SQL, trips_with_zones
from farebox.schema import DEFAULT_PERIOD, Period

MINUTE, HOUR = 60_000_000, 3_600_000_000
MINUTES_A_DAY = 1_440


def under_way(trips: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """(minute_start, trips_under_way) for every minute of the period.

    A trip counts from the first full minute at or after its pickup up to its dropoff.  Trips are
    cut at midnight, so each day adds up its own arrivals and departures, with no running sum
    across the period and no row for each minute of a trip.
    """
    minutes = (period.end - period.start).days * MINUTES_A_DAY

    def first_minute(ts: str):
        return F.call_function("div", micros_since(F.col(ts), period.start) + (MINUTE - 1), F.lit(MINUTE))

    spans = trips.select(
        F.greatest(first_minute("pickup_datetime"), F.lit(0)).alias("start"),
        F.least(first_minute("dropoff_datetime"), F.lit(minutes)).alias("end"),
    ).where("end > start")
    days = F.sequence(F.expr(f"start div {MINUTES_A_DAY}"), F.expr(f"(end - 1) div {MINUTES_A_DAY}"))
    spans = spans.select("start", "end", F.explode(days).alias("day"))
    midnight = F.col("day") * MINUTES_A_DAY
    arrives = F.struct(F.greatest("start", midnight).alias("minute"), F.lit(1).alias("change"))
    departs = F.when(F.col("end") < midnight + MINUTES_A_DAY, F.struct(F.col("end").alias("minute"), F.lit(-1).alias("change")))
    changes = spans.select(F.inline(F.array_compact(F.array(arrives, departs)))).groupBy("minute").agg(F.sum("change").alias("change"))

    so_far = Window.partitionBy(F.expr(f"minute div {MINUTES_A_DAY}")).orderBy("minute")
    every = trips.sparkSession.range(minutes).toDF("minute").join(changes, "minute", "left")
    return every.select(
        (wallclock_literal(period.start_ts) + F.make_dt_interval(mins=F.col("minute").cast("int"))).alias("minute_start"),
        F.sum(F.coalesce("change", F.lit(0))).over(so_far).alias("trips_under_way"),
    )


def waits_in_zone(trips: DataFrame) -> DataFrame:
    """Per dropoff zone and hour: dropoffs, how many a pickup in the zone follows, and the mean wait for it.

    The next pickup is looked for within the hour of the dropoff first, so a busy zone is spread
    over as many tasks as it has hours.  Where the hour has no later one, it is the first pickup of
    the zone's next hour that has any.
    """
    epoch = Period.month(1970, 1).start
    pickups = trips.select(F.col("pickup_zone").alias("zone"), micros_since(F.col("pickup_datetime"), epoch).alias("at"), F.lit(0).alias("n"), F.lit(True).alias("is_pickup"))
    ended = trips.where("dropoff_datetime > pickup_datetime")
    dropoffs = ended.select(F.col("dropoff_zone").alias("zone"), micros_since(F.col("dropoff_datetime"), epoch).alias("at"), F.lit(1).alias("n"), F.lit(False).alias("is_pickup"))
    moments = pickups.union(dropoffs).groupBy("zone", "at").agg(F.sum("n").alias("n"), F.max("is_pickup").alias("is_pickup"))
    moments = moments.withColumn("hour", F.call_function("div", F.col("at"), F.lit(HOUR))).withColumn("pickup_at", F.when(F.col("is_pickup"), F.col("at")))

    later_hours = Window.partitionBy("zone").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = moments.groupBy("zone", "hour").agg(F.min("pickup_at").alias("first_at"))
    hours = hours.select("zone", "hour", F.min("first_at").over(later_hours).alias("later_at"))
    from_here = Window.partitionBy("zone", "hour").orderBy(F.desc("at"))
    followed = moments.withColumn("next_at", F.min("pickup_at").over(from_here)).where("n > 0").join(hours, ["zone", "hour"])
    wait = F.coalesce("next_at", "later_at") - F.col("at")
    followed = followed.select("zone", (F.col("hour") % 24).cast("int").alias("dropoff_hour"), "n", wait.alias("wait"))
    waited = F.sum(F.col("wait").cast("decimal(18,0)") * F.col("n")).cast("double")
    n_followed = F.sum(F.when(F.col("wait").isNotNull(), F.col("n")).otherwise(0))
    return followed.groupBy("zone", "dropoff_hour").agg(
        F.sum("n").alias("dropoffs"),
        n_followed.alias("followed_dropoffs"),
        F.when(n_followed > 0, waited / n_followed / MINUTE).alias("avg_wait_minutes"),
    )


# Jobs over a lake folder --------------------------------------------------


def trips_in_progress(spark: SparkSession, lake_dir: str) -> DataFrame:
    """How many clean trips are under way at each minute from January to May 2023."""
    return under_way(keep_valid(LakeFolder(lake_dir).conformed(spark, keep=()), trip_rules()))


def zone_turnaround(spark: SparkSession, lake_dir: str) -> DataFrame:
    """How long after a dropoff the next passenger is picked up in the same zone, by zone and hour."""
    return waits_in_zone(trips_with_zones(spark, lake_dir))


# DuckDB cross-checks ------------------------------------------------------

TRIPS_IN_PROGRESS_CHECK_SQL = f"""
WITH t AS (SELECT * FROM ({CLEAN_TRIPS_CHECK_SQL}) WHERE dropoff_datetime > pickup_datetime),
c AS (SELECT date_trunc('minute', pickup_datetime + INTERVAL 59999999 MICROSECOND) AS minute_start, 1 AS change FROM t
  UNION ALL SELECT date_trunc('minute', dropoff_datetime + INTERVAL 59999999 MICROSECOND), -1 FROM t
  UNION ALL SELECT unnest(generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2023-05-31 23:59:00', INTERVAL 1 MINUTE)), 0)
SELECT minute_start, CAST(sum(sum(change)) OVER (ORDER BY minute_start) AS BIGINT) AS trips_under_way
FROM c GROUP BY minute_start QUALIFY minute_start < TIMESTAMP '2023-06-01'
"""

ZONE_TURNAROUND_CHECK_SQL = f"""
WITH t AS ({TRIPS_WITH_ZONES_CHECK_SQL}),
d AS (SELECT dropoff_zone AS zone, dropoff_datetime AS at FROM t WHERE dropoff_datetime > pickup_datetime),
w AS (SELECT d.zone, hour(d.at) AS dropoff_hour, epoch_us(p.pickup_datetime) - epoch_us(d.at) AS wait
      FROM d ASOF LEFT JOIN t p ON d.zone = p.pickup_zone AND d.at <= p.pickup_datetime)
SELECT zone, CAST(dropoff_hour AS INTEGER) AS dropoff_hour, count(*) AS dropoffs, count(wait) AS followed_dropoffs,
       CAST(sum(wait) AS DOUBLE) / count(wait) / 60000000 AS avg_wait_minutes
FROM w GROUP BY ALL
"""
