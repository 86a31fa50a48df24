"""Monthly files that the source sent again: what changed, reloading them, and refunds.

A file sent again replaces its earlier version under the same landing path.  A retried
transfer can deliver a row twice, with the same row number, so equal rows of the new
version count once.  Equal rows of earlier versions are trips of their own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.means import exact_parts, mean_from_parts
from farebox.operators.audit import compared, dealt_out
from farebox.operators.conform import conform, union_batches
from farebox.operators.quality import passes, trip_rules
from farebox.plans.lake import LakeFolder
from farebox.plans.table_build import LoadResult, landed_rows, year_of
from farebox.plans.trips import CONFORMED_TRIPS_CHECK_SQL, KEEP_CONDITION_CHECK_SQL, clean_batches
from farebox.schema import CLEAN_COLUMNS, CONFORMED_SCHEMA, DEFAULT_PERIOD, Period
from farebox.sources.lake import read_table, replace_partitions


def _files(resent: DataFrame) -> DataFrame:
    return resent.select(F.col("source_file").alias("path"))


def file_changes(earlier: Sequence[DataFrame], resent: DataFrame) -> DataFrame:
    """Trips kept, removed and added by the files in ``resent``, per file and pickup month.

    ``earlier`` holds raw batches; their other files are left out.  Trips are compared on the
    conformed columns, one to one, so a corrected trip counts as removed and added.
    """
    before = union_batches(conform(x, keep=["source_file"]) for x in landed_rows(earlier, _files(resent)))
    n_resent = resent.count()
    after = conform(dealt_out(resent, resent.columns, n_resent).distinct(), keep=["source_file"])
    n_rows = n_resent + sum(x.count() for x in earlier)
    trips = compared(before, after, ["source_file", *CONFORMED_SCHEMA.names], n_rows)
    month = (F.year("pickup_datetime").alias("pickup_year"), F.month("pickup_datetime").alias("pickup_month"))
    return trips.groupBy("source_file", *month).agg(
        F.sum("n_both").alias("kept_trips"),
        F.sum(F.col("n_left") - F.col("n_both")).alias("removed_trips"),
        F.sum(F.col("n_right") - F.col("n_both")).alias("added_trips"),
    )


def reload_files(
    spark: SparkSession, earlier: Sequence[DataFrame], resent: DataFrame, table_path: str, period: Period = DEFAULT_PERIOD
) -> LoadResult:
    """Bring the stored table up to date with the files in ``resent``.

    Rebuilds the months in which either version of such a file has a clean trip, from the latest
    version of every file of the year, because stray trips sit in other months' files.  Other
    partitions stay as they are, and a month left without trips is emptied.  A second run
    changes nothing.
    """
    year = year_of(period)
    own = F.col("source_file").startswith(f"year={year}/")
    earlier, latest = [x.where(own) for x in earlier], resent.where(own).distinct()
    files = _files(latest).distinct()
    replaced = clean_batches([*landed_rows(earlier, files), latest], period)
    months = sorted(x["trip_month"] for x in replaced.select("trip_month").distinct().collect())
    others = [x.join(F.broadcast(files), x["source_file"] == files["path"], "left_anti") for x in earlier]
    rows = clean_batches([*others, latest], period).where(F.col("trip_month").isin(months))
    written = replace_partitions(rows, table_path, [{"trip_year": year, "trip_month": month} for month in months])
    return LoadResult(written, read_table(spark, table_path))


def amounts_net_of_refunds(raw_batches: Sequence[DataFrame], period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Mean amount per pickup month over all clean trips, and over those that were not refunded.

    A refund is a raw row with a negative amount.  It cancels one trip of the opposite amount with
    the same vendor, times and zones.  Such trips are alike, so counting both sides of each
    group says how many are cancelled, and no trip has to be paired with its refund.
    """
    same = ["VendorID", "PULocationID", "DOLocationID"]
    rows = union_batches(conform(x, keep=same) for x in raw_batches)
    is_trip, amount = passes(trip_rules(period)), F.abs("total_amount").alias("amount")
    alike = rows.groupBy(*same, "pickup_datetime", "dropoff_datetime", amount).agg(
        F.count_if(is_trip).alias("trips"), F.count_if(F.col("total_amount") < 0).alias("refunds")
    )
    alike = alike.where("trips > 0").withColumn("cancelled", F.least("trips", "refunds"))
    kept = F.col("trips") - F.col("cancelled")
    return alike.groupBy(F.year("pickup_datetime").alias("trip_year"), F.month("pickup_datetime").alias("trip_month")).agg(
        F.sum("trips").alias("trip_count"),
        F.sum("cancelled").alias("refunded_trips"),
        mean_from_parts(*exact_parts("amount", times=F.col("trips"))).alias("avg_total_amount"),
        mean_from_parts(*exact_parts("amount", times=kept)).alias("net_avg_total_amount"),
    )


# Jobs over a lake folder --------------------------------------------------


def resent_file_changes(spark: SparkSession, lake_dir: str) -> DataFrame:
    """What the files sent again change, per file and pickup month."""
    lake = LakeFolder(lake_dir)
    return file_changes(lake.raw_batches(spark), lake.resent(spark))


def monthly_avg_amount_net_of_refunds(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Mean amount per trip by month, with and without refunded trips, over the latest version of every file."""
    lake = LakeFolder(lake_dir)
    return amounts_net_of_refunds([lake.raw_batches(spark)[0], lake.resent(spark).distinct()])


# DuckDB cross-checks ------------------------------------------------------

_TRIP = "vendor_id, passenger_count, total_amount, pickup_datetime, dropoff_datetime"

# The new versions: equal rows once, seconds on the wall clock as date-times.
RESENT_ROWS_CHECK_SQL = """
SELECT CAST(VendorID AS INTEGER) AS vendor_id, passenger_count, total_amount,
       TRY_CAST(replace(trim(tpep_pickup_datetime), 'T', ' ') AS TIMESTAMP) AS pickup_datetime,
       make_timestamp(tpep_dropoff_datetime * 1000000) AS dropoff_datetime, source_file, VendorID, PULocationID, DOLocationID
FROM (SELECT DISTINCT * FROM trip_records_resent)
"""

RESENT_FILE_CHANGES_CHECK_SQL = f"""
WITH both_versions AS (
  SELECT source_file, {_TRIP}, 1 AS earlier, 0 AS later FROM ({CONFORMED_TRIPS_CHECK_SQL})
  WHERE source_file IN (SELECT source_file FROM trip_records_resent)
  UNION ALL SELECT source_file, {_TRIP}, 0, 1 FROM ({RESENT_ROWS_CHECK_SQL})
),
trips AS (SELECT source_file, {_TRIP}, sum(earlier) AS a, sum(later) AS b FROM both_versions GROUP BY ALL)
SELECT source_file, CAST(year(pickup_datetime) AS INTEGER) AS pickup_year, CAST(month(pickup_datetime) AS INTEGER) AS pickup_month,
       CAST(sum(least(a, b)) AS BIGINT) AS kept_trips, CAST(sum(a - least(a, b)) AS BIGINT) AS removed_trips,
       CAST(sum(b - least(a, b)) AS BIGINT) AS added_trips
FROM trips GROUP BY ALL
"""

_CLEAN = f"""{_TRIP}, CAST(year(pickup_datetime) AS INTEGER) AS trip_year, CAST(month(pickup_datetime) AS INTEGER) AS trip_month,
       CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour"""

RELOADED_TABLE_CHECK_SQL = f"""
WITH earlier AS (SELECT {_CLEAN}, source_file FROM ({CONFORMED_TRIPS_CHECK_SQL}) WHERE {KEEP_CONDITION_CHECK_SQL} AND source_file LIKE 'year=2023/%'),
later AS (SELECT {_CLEAN}, source_file FROM ({RESENT_ROWS_CHECK_SQL}) WHERE {KEEP_CONDITION_CHECK_SQL} AND source_file LIKE 'year=2023/%'),
files AS (SELECT DISTINCT source_file FROM trip_records_resent),
touched AS (
  SELECT trip_year, trip_month FROM later
  UNION SELECT trip_year, trip_month FROM earlier WHERE source_file IN (FROM files)
)
SELECT {", ".join(CLEAN_COLUMNS)} FROM trip_table WHERE (trip_year, trip_month) NOT IN (SELECT (trip_year, trip_month) FROM touched)
UNION ALL SELECT {", ".join(CLEAN_COLUMNS)} FROM (
  SELECT * FROM later UNION ALL SELECT * FROM earlier WHERE source_file NOT IN (FROM files)
) WHERE (trip_year, trip_month) IN (SELECT (trip_year, trip_month) FROM touched)
"""

# Numbers the trips and the refunds that are alike, and pairs equal numbers.
NET_OF_REFUNDS_CHECK_SQL = f"""
WITH r AS (
  SELECT {_TRIP}, VendorID, PULocationID, DOLocationID FROM ({RESENT_ROWS_CHECK_SQL})
  UNION ALL
  SELECT CAST(VendorID AS INTEGER), passenger_count, total_amount, tpep_pickup_datetime, tpep_dropoff_datetime, VendorID, PULocationID, DOLocationID
  FROM trip_records
),
numbered AS (
  SELECT *, abs(total_amount) AS amount, total_amount < 0 AS refund,
         row_number() OVER (PARTITION BY VendorID, PULocationID, DOLocationID, pickup_datetime, dropoff_datetime, total_amount) AS place
  FROM r WHERE total_amount < 0 OR ({KEEP_CONDITION_CHECK_SQL})
),
trips AS (
  SELECT t.*, f.refund IS NOT NULL AS refunded
  FROM (FROM numbered WHERE NOT refund) t LEFT JOIN (FROM numbered WHERE refund) f
    ON t.VendorID IS NOT DISTINCT FROM f.VendorID AND t.PULocationID = f.PULocationID AND t.DOLocationID = f.DOLocationID
   AND t.pickup_datetime = f.pickup_datetime AND t.dropoff_datetime = f.dropoff_datetime AND t.amount = f.amount AND t.place = f.place
),
cents AS (SELECT *, CAST(round(amount * 100) AS BIGINT) AS c, CASE WHEN NOT refunded THEN CAST(round(amount * 100) AS BIGINT) END AS k FROM trips)
SELECT CAST(year(pickup_datetime) AS INTEGER) AS trip_year, CAST(month(pickup_datetime) AS INTEGER) AS trip_month,
       count(*) AS trip_count, CAST(count_if(refunded) AS BIGINT) AS refunded_trips,
       CAST((2 * sum(c) + count(c)) // (2 * count(c)) AS DOUBLE) / 100 AS avg_total_amount,
       CAST((2 * sum(k) + count(k)) // (2 * count(k)) AS DOUBLE) / 100 AS net_avg_total_amount
FROM cents GROUP BY ALL
"""
