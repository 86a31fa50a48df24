"""Loads that replace a month of the trip table only if enough new trips arrived for it.

A monthly file also carries a few stray trips of other months.  Loaded without a check, they
would take the place of a full month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.plans.trips import KEEP_CONDITION_CHECK_SQL
from farebox.schema import PARTITION_KEYS
from farebox.sources.lake import read_table, write_partitions

VERDICTS = "trip_year int, trip_month int, stored_trips long, new_trips long, status string"


def _monthly(trips: DataFrame, name: str) -> DataFrame:
    return trips.groupBy(*PARTITION_KEYS).agg(F.count("*").alias(name))


def verdicts(stored: DataFrame, new_trips: DataFrame, min_share: float = 0.5) -> DataFrame:
    """(trip_year, trip_month, stored_trips, new_trips, status) for every month with stored or new trips.

    A month without new trips is untouched.  One with new trips is published if they number at least ``min_share``
    times its stored trips, and held otherwise.
    """
    months = _monthly(stored, "stored_trips").join(_monthly(new_trips, "new_trips"), list(PARTITION_KEYS), "full").fillna(0)
    enough = F.col("new_trips") >= F.lit(min_share) * F.col("stored_trips")
    status = F.when(F.col("new_trips") == 0, "untouched").when(enough, "published").otherwise("held")
    return months.withColumn("status", status)


def publish_checked(new_trips: DataFrame, table_path: str, held_path: str, min_share: float = 0.5) -> DataFrame:
    """Replace the published months of the table by ``new_trips`` (clean trips) and store the held trips apart.

    Returns the verdicts with trips_after, the trips of each month in the table afterwards.  Held trips replace those of
    the same month in ``held_path``, which keeps other months for review.  A rerun, also after a stop, leaves the same table.
    """
    spark = new_trips.sparkSession
    # One row for each month, fixed before the table changes.
    found = verdicts(read_table(spark, table_path), new_trips, min_share).collect()

    def months(status: str) -> Column:
        own = [(F.col("trip_year") == x.trip_year) & (F.col("trip_month") == x.trip_month) for x in found if x.status == status]
        return F.array_contains(F.array(*own), True) if own else F.lit(False)

    write_partitions(new_trips.where(months("held")), held_path)
    write_partitions(new_trips.where(months("published")), table_path)
    after = _monthly(read_table(spark, table_path), "trips_after")
    return spark.createDataFrame(found, VERDICTS).join(after, list(PARTITION_KEYS), "left").fillna(0, "trips_after")


# DuckDB cross-check -------------------------------------------------------

PUBLISHED_MONTHS_CHECK_SQL = f"""
WITH new_rows AS (
  SELECT year(pickup_datetime) AS trip_year, month(pickup_datetime) AS trip_month, count(*) AS new_trips
  FROM (SELECT tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
               TRY_CAST(passenger_count AS DOUBLE) AS passenger_count, TRY_CAST(total_amount AS DOUBLE) AS total_amount
        FROM trip_records)
  WHERE {KEEP_CONDITION_CHECK_SQL} GROUP BY ALL
),
stored AS (SELECT trip_year, trip_month, count(*) AS stored_trips FROM trip_table GROUP BY ALL),
months AS (
  SELECT trip_year, trip_month, coalesce(stored_trips, 0) AS stored_trips, coalesce(new_trips, 0) AS new_trips
  FROM stored FULL JOIN new_rows USING (trip_year, trip_month)
)
SELECT CAST(trip_year AS INTEGER) AS trip_year, CAST(trip_month AS INTEGER) AS trip_month, stored_trips, new_trips,
       CASE WHEN new_trips = 0 THEN 'untouched' WHEN new_trips >= 0.5 * stored_trips THEN 'published' ELSE 'held' END AS status,
       CASE WHEN new_trips > 0 AND new_trips >= 0.5 * stored_trips THEN new_trips ELSE stored_trips END AS trips_after
FROM months
"""
