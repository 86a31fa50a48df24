"""Reports over the stored trip table: the business questions and the dashboard.

Question 1 is the mean amount per trip by month; question 2 the mean number
of passengers by pickup hour in May 2023.  Both exist as DataFrame code and as
parameterized SQL against the table registered as ``yellow_taxi_trips``.  Means
are exact before rounding half up to 2 decimals (see ``farebox.functions.means``).
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.means import EXACT_MEAN_SQL, PARTS, mean_from_parts
from farebox.operators import reports
from farebox.plans.lake import LakeFolder
from farebox.schema import PARTITION_KEYS, TABLE_NAME

# Question 1 in SQL: exact mean amount per trip by month of one year.
MONTHLY_AVG_AMOUNT_STATEMENT = f"""
SELECT trip_month, {EXACT_MEAN_SQL.format(x="total_amount")} AS avg_total_amount
FROM yellow_taxi_trips
WHERE trip_year = :year AND trip_month BETWEEN :first_month AND :last_month
GROUP BY trip_month
ORDER BY trip_month
"""

# Question 2 in SQL: exact mean passengers per trip by pickup hour of one month.
HOURLY_AVG_PASSENGERS_STATEMENT = f"""
SELECT pickup_hour, {EXACT_MEAN_SQL.format(x="passenger_count")} AS avg_passenger_count
FROM yellow_taxi_trips
WHERE trip_year = :year AND trip_month = :month
GROUP BY pickup_hour
ORDER BY pickup_hour
"""

# Default statement of the SQL report: trips and mean amount per month of a year.
MONTHLY_TRIPS_STATEMENT = f"""
SELECT trip_month, COUNT(*) AS trip_count, {EXACT_MEAN_SQL.format(x="total_amount")} AS avg_total_amount
FROM yellow_taxi_trips
WHERE trip_year = :year
GROUP BY trip_month
ORDER BY trip_month
"""

REPORT_YEAR, REPORT_MONTH = 2023, 5


# DataFrame forms ----------------------------------------------------------


def monthly_avg_amount_of(trips: DataFrame) -> DataFrame:
    """Mean amount per trip by month; equal months of different years pool."""
    return reports.mean_by(trips, ["trip_month"], "total_amount", "avg_total_amount")


def monthly_avg_amount_fast_of(trips: DataFrame) -> DataFrame:
    """As :func:`monthly_avg_amount_of` in plain floating point (may differ by 0.01)."""
    return reports.mean_by(trips, ["trip_month"], "total_amount", "avg_total_amount", exact=False)


def month_rows(trips: DataFrame, year: int = REPORT_YEAR, month: int = REPORT_MONTH) -> DataFrame:
    """Trips of one pickup month; on a partitioned table only that folder is read."""
    return trips.where((F.col("trip_year") == year) & (F.col("trip_month") == month))


def hourly_avg_passengers_of(trips: DataFrame, year: int = REPORT_YEAR, month: int = REPORT_MONTH) -> DataFrame:
    """Question 2: mean passengers per trip by pickup hour of one month; hours without trips are absent."""
    return reports.mean_by(month_rows(trips, year, month), ["pickup_hour"], "passenger_count", "avg_passenger_count")


def monthly_trip_count_of(trips: DataFrame) -> DataFrame:
    """Trips per month of the year, years pooled."""
    return reports.count_by(trips, ["trip_month"])


def business_answers_of(trips: DataFrame, year: int = REPORT_YEAR, month: int = REPORT_MONTH) -> DataFrame:
    """Both questions in one frame: (question, bucket, value), ordered.

    They are two of the dashboard's figures, so they come from its single
    reading of the table.
    """
    figures = dashboard_figures(trips, year, month).where(
        F.col("report").isin("monthly_avg_amount", "hourly_avg_passengers")
    )
    question = F.when(F.col("report") == "monthly_avg_amount", F.lit("q1")).otherwise(F.lit("q2"))
    return figures.select(question.alias("question"), "bucket", "value").orderBy("question", "bucket")


def dashboard_figures(trips: DataFrame, year: int = REPORT_YEAR, month: int = REPORT_MONTH) -> DataFrame:
    """The dashboard's figures as (report, bucket, value), from one reading of the table.

    Trips are read once into a roll-up by (year, month, hour) holding counts and
    exact sums -- at most 24 rows a month.  Grouping sets over that small
    roll-up give the per-month and per-hour figures in one aggregate.  A final
    global aggregate adds the total (0 for an empty table) and gathers the
    figures, of which there are at most 12 x 2 + 24, whatever the data size.
    """
    keys = ["trip_year", "trip_month", "pickup_hour"]
    summary = reports.summarize(trips, keys, ["total_amount", "passenger_count"])
    sets = summary.groupingSets([["trip_month"], keys], *keys).agg(
        F.grouping_id().alias("_level"),
        F.sum("trip_count").alias("trip_count"),
        reports.mean_of_summary("total_amount").alias("avg_total_amount"),
        reports.mean_of_summary("passenger_count").alias("avg_passenger_count"),
    )

    def figure(name: str, bucket: str | None, value) -> Column:
        b = F.col(bucket) if bucket else F.lit(None).cast("int")
        v = F.col(value) if isinstance(value, str) else value
        return F.struct(F.lit(name).alias("report"), b.alias("bucket"), v.cast("double").alias("value"))

    # grouping_id bits follow (trip_year, trip_month, pickup_hour); 1 = rolled up.
    by_month, by_hour = 0b101, 0b000
    level = F.col("_level")
    per_row = F.when(
        level == by_month,
        F.array(
            figure("monthly_avg_amount", "trip_month", "avg_total_amount"),
            figure("monthly_trip_count", "trip_month", "trip_count"),
        ),
    ).when(
        (level == by_hour) & (F.col("trip_year") == year) & (F.col("trip_month") == month),
        F.array(figure("hourly_avg_passengers", "pickup_hour", "avg_passenger_count")),
    )
    total = F.coalesce(F.sum(F.when(level == by_month, F.col("trip_count"))), F.lit(0))
    gathered = sets.agg(total.alias("_total"), F.flatten(F.collect_list(per_row)).alias("_figures"))
    return gathered.select(
        F.inline(F.concat(F.array(figure("total_records", None, F.col("_total"))), F.col("_figures")))
    )


@dataclass(frozen=True)
class Dashboard:
    """What the dashboard shows: its figures and a quick look at some rows."""

    figures: DataFrame
    preview: DataFrame


def dashboard(trips: DataFrame, year: int = REPORT_YEAR, month: int = REPORT_MONTH, preview_rows: int = 100) -> Dashboard:
    """The dashboard's figures and a preview of the table."""
    return Dashboard(dashboard_figures(trips, year, month), reports.preview(trips, preview_rows))


def run_sql(spark: SparkSession, trips: DataFrame, statement: str, args: dict[str, Any] | None = None) -> DataFrame:
    """Register ``trips`` as ``yellow_taxi_trips`` and run a parameterized statement on it."""
    trips.createOrReplaceTempView(TABLE_NAME)
    return spark.sql(statement, args=args or {})


# Jobs over a lake folder --------------------------------------------------


def table_scan(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The stored table, fixed schema, documented column order, nothing filtered."""
    return LakeFolder(lake_dir).trips(spark)


def total_records(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Trips stored in the table, all years and months."""
    return reports.row_count(LakeFolder(lake_dir).trips(spark))


def monthly_avg_amount(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Question 1: exact mean amount per trip by month, years pooled."""
    return monthly_avg_amount_of(LakeFolder(lake_dir).trips(spark))


def monthly_avg_amount_fast(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Question 1 in plain floating point, as a quicker estimate."""
    return monthly_avg_amount_fast_of(LakeFolder(lake_dir).trips(spark))


def monthly_avg_amount_sql(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Question 1 asked in SQL, January to May 2023."""
    args = {"year": 2023, "first_month": 1, "last_month": 5}
    return run_sql(spark, LakeFolder(lake_dir).trips(spark), MONTHLY_AVG_AMOUNT_STATEMENT, args)


def hourly_avg_passengers(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Question 2: mean passengers per trip by pickup hour in May 2023."""
    return hourly_avg_passengers_of(LakeFolder(lake_dir).trips(spark))


def hourly_avg_passengers_sql(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Question 2 asked in SQL, May 2023."""
    args = {"year": REPORT_YEAR, "month": REPORT_MONTH}
    return run_sql(spark, LakeFolder(lake_dir).trips(spark), HOURLY_AVG_PASSENGERS_STATEMENT, args)


def monthly_trip_count(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Trips per month of the year, years pooled."""
    return monthly_trip_count_of(LakeFolder(lake_dir).trips(spark))


def business_answers(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Both business questions as (question, bucket, value)."""
    return business_answers_of(LakeFolder(lake_dir).trips(spark))


def dashboard_summary(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The dashboard's figures (its preview is :func:`dashboard`'s second part)."""
    return dashboard(LakeFolder(lake_dir).trips(spark)).figures


def report_summary_of(trips: DataFrame) -> DataFrame:
    """The roll-up behind the dashboard: trips and exact means per year, month and hour.

    Coarser figures follow from it exactly, because it is built from counts and
    exact sums (see :func:`dashboard_figures`).
    """
    keys = ["trip_year", "trip_month", "pickup_hour"]
    summary = reports.summarize(trips, keys, ["total_amount", "passenger_count"])
    return summary.select(
        *keys,
        "trip_count",
        mean_from_parts(*[F.col(f"{name}_total_amount") for name in PARTS]).alias("avg_total_amount"),
        mean_from_parts(*[F.col(f"{name}_passenger_count") for name in PARTS]).alias("avg_passenger_count"),
    ).orderBy(*keys)


def report_summary(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Trips and exact means per stored year, month and pickup hour."""
    return report_summary_of(LakeFolder(lake_dir).trips(spark))


def hourly_avg_passengers_by_month(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Trips and mean passengers per stored year, month and pickup hour."""
    trips = LakeFolder(lake_dir).trips(spark)
    return reports.mean_by(
        trips, ["trip_year", "trip_month", "pickup_hour"], "passenger_count", "avg_passenger_count", count_alias="trip_count"
    )


def monthly_avg_amount_by_year(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Trips and mean amount per stored year and month, years kept apart."""
    trips = LakeFolder(lake_dir).trips(spark)
    return reports.mean_by(trips, list(PARTITION_KEYS), "total_amount", "avg_total_amount", count_alias="trip_count")


def monthly_vendor_summary(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Trips, mean amount and mean passengers per stored year, month and vendor."""
    trips = LakeFolder(lake_dir).trips(spark)
    return reports.means_by(
        trips,
        ["trip_year", "trip_month", "vendor_id"],
        [("total_amount", "avg_total_amount"), ("passenger_count", "avg_passenger_count")],
    )


def approx_amount_quantiles_by_month(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amount per stored year and month."""
    trips = LakeFolder(lake_dir).trips(spark)
    return reports.approx_quantiles_by(
        trips,
        list(PARTITION_KEYS),
        "total_amount",
        [(0.5, "p50_total_amount"), (0.9, "p90_total_amount"), (0.99, "p99_total_amount")],
    )


def partition_row_counts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Stored partitions with their trip counts and first and last pickup."""
    trips = LakeFolder(lake_dir).trips(spark)
    return reports.time_ranges_by(trips, list(PARTITION_KEYS), "pickup_datetime", "first_pickup", "last_pickup")


def month_slice(spark: SparkSession, lake_dir: str, year: int = REPORT_YEAR, month: int = REPORT_MONTH) -> DataFrame:
    """Trips of one pickup month, reading only that partition."""
    return month_rows(LakeFolder(lake_dir).trips(spark), year, month)


def preview(spark: SparkSession, lake_dir: str, n: int = 100) -> DataFrame:
    """Up to ``n`` stored trips for a quick look."""
    return reports.preview(LakeFolder(lake_dir).trips(spark), n)


def sql_report(
    spark: SparkSession, lake_dir: str, statement: str = MONTHLY_TRIPS_STATEMENT, args: dict[str, Any] | None = None
) -> DataFrame:
    """A caller's parameterized SQL over the trip table (default: trips and mean amount per month of 2023)."""
    return run_sql(spark, LakeFolder(lake_dir).trips(spark), statement, args if args is not None else {"year": 2023})


# DuckDB cross-checks ------------------------------------------------------
# The same results over the trip_table view, with the half-up mean stated in
# integer cents (exact for amounts of at most two decimals).

_DUCK_MEAN = "CAST((2 * SUM(CAST(ROUND({x} * 100) AS BIGINT)) + COUNT({x})) // (2 * COUNT({x})) AS DOUBLE) / 100"

TOTAL_RECORDS_CHECK_SQL = "SELECT CAST(count(*) AS BIGINT) AS total_records FROM trip_table"

MEAN_AMOUNT_BY_MONTH_CHECK_SQL = f"""
SELECT trip_month, {_DUCK_MEAN.format(x="total_amount")} AS avg_total_amount
FROM trip_table GROUP BY trip_month ORDER BY trip_month
"""

MEAN_AMOUNT_BY_MONTH_2023_CHECK_SQL = f"""
SELECT trip_month, {_DUCK_MEAN.format(x="total_amount")} AS avg_total_amount
FROM trip_table WHERE trip_year = 2023 AND trip_month BETWEEN 1 AND 5 GROUP BY trip_month ORDER BY trip_month
"""

MEAN_PASSENGERS_BY_HOUR_CHECK_SQL = f"""
SELECT pickup_hour, {_DUCK_MEAN.format(x="passenger_count")} AS avg_passenger_count
FROM trip_table WHERE trip_year = 2023 AND trip_month = 5 GROUP BY pickup_hour ORDER BY pickup_hour
"""

TRIPS_BY_MONTH_CHECK_SQL = """
SELECT trip_month, CAST(count(*) AS BIGINT) AS trip_count FROM trip_table GROUP BY trip_month ORDER BY trip_month
"""

BUSINESS_ANSWERS_CHECK_SQL = f"""
SELECT 'q1' AS question, trip_month AS bucket, avg_total_amount AS value FROM ({MEAN_AMOUNT_BY_MONTH_CHECK_SQL})
UNION ALL
SELECT 'q2', pickup_hour, avg_passenger_count FROM ({MEAN_PASSENGERS_BY_HOUR_CHECK_SQL})
ORDER BY question, bucket
"""

DASHBOARD_FIGURES_CHECK_SQL = f"""
SELECT 'total_records' AS report, CAST(NULL AS INTEGER) AS bucket, CAST(count(*) AS DOUBLE) AS value FROM trip_table
UNION ALL SELECT 'monthly_avg_amount', trip_month, avg_total_amount FROM ({MEAN_AMOUNT_BY_MONTH_CHECK_SQL})
UNION ALL SELECT 'hourly_avg_passengers', pickup_hour, avg_passenger_count FROM ({MEAN_PASSENGERS_BY_HOUR_CHECK_SQL})
UNION ALL SELECT 'monthly_trip_count', trip_month, CAST(trip_count AS DOUBLE) FROM ({TRIPS_BY_MONTH_CHECK_SQL})
"""

PASSENGERS_BY_YEAR_MONTH_HOUR_CHECK_SQL = f"""
SELECT trip_year, trip_month, pickup_hour, CAST(count(*) AS BIGINT) AS trip_count,
       {_DUCK_MEAN.format(x="passenger_count")} AS avg_passenger_count
FROM trip_table GROUP BY ALL ORDER BY ALL
"""

AMOUNT_BY_YEAR_MONTH_CHECK_SQL = f"""
SELECT trip_year, trip_month, CAST(count(*) AS BIGINT) AS trip_count,
       {_DUCK_MEAN.format(x="total_amount")} AS avg_total_amount
FROM trip_table GROUP BY ALL ORDER BY ALL
"""

VENDOR_MONTH_SUMMARY_CHECK_SQL = f"""
SELECT trip_year, trip_month, vendor_id, CAST(count(*) AS BIGINT) AS trip_count,
       {_DUCK_MEAN.format(x="total_amount")} AS avg_total_amount,
       {_DUCK_MEAN.format(x="passenger_count")} AS avg_passenger_count
FROM trip_table GROUP BY ALL ORDER BY ALL
"""

REPORT_SUMMARY_CHECK_SQL = f"""
SELECT trip_year, trip_month, pickup_hour, CAST(count(*) AS BIGINT) AS trip_count,
       {_DUCK_MEAN.format(x="total_amount")} AS avg_total_amount,
       {_DUCK_MEAN.format(x="passenger_count")} AS avg_passenger_count
FROM trip_table GROUP BY ALL ORDER BY ALL
"""

PARTITION_RANGES_CHECK_SQL = """
SELECT trip_year, trip_month, CAST(count(*) AS BIGINT) AS trip_count,
       min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
FROM trip_table GROUP BY ALL ORDER BY ALL
"""

TABLE_ROWS_CHECK_SQL = """
SELECT vendor_id, passenger_count, total_amount, pickup_datetime, dropoff_datetime, trip_year, trip_month, pickup_hour
FROM trip_table
"""

MAY_2023_ROWS_CHECK_SQL = TABLE_ROWS_CHECK_SQL + " WHERE trip_year = 2023 AND trip_month = 5"

TRIPS_AND_AMOUNT_BY_MONTH_2023_CHECK_SQL = f"""
SELECT trip_month, CAST(count(*) AS BIGINT) AS trip_count, {_DUCK_MEAN.format(x="total_amount")} AS avg_total_amount
FROM trip_table WHERE trip_year = 2023 GROUP BY trip_month ORDER BY trip_month
"""
