"""Cleaning jobs over raw trips: standardize, check, quarantine, audit, store.

The cleaning job keeps a raw row when its pickup, dropoff, passenger count and
amount are present, both numbers are at least 0 and the pickup lies in the
load period; it then adds the pickup's year, month and hour.  Every other row
is counted by :func:`quality_report` and kept apart by :func:`rejected_trips`.
NULL vendors, zero values, dropoffs before pickups and repeated rows stay.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from farebox.operators import audit, quality
from farebox.operators.conform import conform, first_unreadable, union_batches, with_calendar
from farebox.plans.lake import LakeFolder
from farebox.schema import CLEAN_COLUMNS, DEFAULT_PERIOD, Period
from farebox.sources.lake import read_table, write_partitions
from farebox.sources.storage import new_work_dir

REJECTED_COLUMNS = (
    "vendor_id",
    "passenger_count",
    "total_amount",
    "pickup_datetime",
    "dropoff_datetime",
    "source_file",
    "failed_rules",
)


class UnreadableDateTimeError(ValueError):
    """A strict load met date-time text it cannot read."""


def clean_rows(conformed: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Conformed rows that pass the seven rules, with calendar columns, in table order."""
    kept = quality.keep_valid(conformed, quality.trip_rules(period))
    return with_calendar(kept).select(*CLEAN_COLUMNS)


def clean_batches(batches: Sequence[DataFrame], period: Period = DEFAULT_PERIOD, strict: bool = False) -> DataFrame:
    """Clean raw batches of any column types; ``strict`` fails on unreadable date-time text."""
    if strict:
        bad = first_unreadable(batches)
        if bad is not None:
            raise UnreadableDateTimeError(f"unreadable date-time in column {bad[0]}: {bad[1]!r}")
    return clean_rows(union_batches(conform(b) for b in batches), period)


def rejected_rows(conformed: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Rows breaking at least one rule, with the sorted names of the rules they break."""
    return quality.rejected(conformed, quality.trip_rules(period)).select(*REJECTED_COLUMNS)


def write_quarantine(conformed: DataFrame, path: str, period: Period = DEFAULT_PERIOD) -> int:
    """Write the rejected rows of one load to their own Parquet folder, apart from the table.

    The folder is replaced as a whole, so rerunning the load leaves the same quarantine.
    """
    obs = Observation("quarantined")
    rejected_rows(conformed, period).observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return int(obs.get.get("rows", 0))


# Jobs over a lake folder --------------------------------------------------


def clean_trips(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Clean trips of both raw tables for January to May 2023."""
    return clean_batches(LakeFolder(lake_dir).raw_batches(spark))


def strict_clean_trips(spark: SparkSession, lake_dir: str) -> DataFrame:
    """As :func:`clean_trips`, but fail before producing anything on unreadable date-time text."""
    return clean_batches(LakeFolder(lake_dir).raw_batches(spark), strict=True)


def conform_schema(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The drifted raw trips on the five standard columns, no row dropped."""
    return conform(LakeFolder(lake_dir).drifted(spark))


def drift_scan(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Both raw tables, each read under its own types, conformed, with their source file."""
    return LakeFolder(lake_dir).conformed(spark)


def quality_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Failures of each of the seven rules over every raw row."""
    return quality.quality_report(LakeFolder(lake_dir).conformed(spark, keep=()), quality.trip_rules())


def rejected_trips(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Quarantine the rule-breaking raw rows in their own folder and read it back."""
    target = new_work_dir(spark, "quarantine")
    write_quarantine(LakeFolder(lake_dir).conformed(spark), target)
    return spark.read.parquet(target).select(*REJECTED_COLUMNS)


def file_row_counts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Raw, clean and rejected rows per source file."""
    return audit.file_row_counts(LakeFolder(lake_dir).conformed(spark), quality.trip_rules())


def cross_month_trips(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Raw rows whose pickup month is not the month of the file that carried them."""
    return audit.cross_month_rows(LakeFolder(lake_dir).conformed(spark))


def duplicate_trips_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Exact repeats of raw rows within each source file; tables are never compared."""
    per_table = [audit.repeated_rows_by_file(b) for b in LakeFolder(lake_dir).raw_batches(spark)]
    return (
        union_batches(per_table)
        .groupBy("source_file")
        .agg(*[F.sum(c).alias(c) for c in ("raw_rows", "distinct_rows", "repeated_rows")])
    )


def unreadable_timestamps(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Date-time texts of the drifted files that cannot be read, by file, column and text."""
    found = audit.unreadable_datetimes(LakeFolder(lake_dir).drifted(spark))
    if found is None:
        return spark.createDataFrame([], "source_file string, column_name string, raw_text string, row_count bigint")
    return found


def kept_anomalies_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Clean trips that pass every rule but still look wrong, per check."""
    return quality.anomaly_report(clean_trips(spark, lake_dir))


def partitioned_write(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Write clean trips to a new folder partitioned by pickup year and month; read it back."""
    target = new_work_dir(spark, "trips")
    write_partitions(clean_trips(spark, lake_dir), target, mode="new")
    return read_table(spark, target)


# DuckDB cross-checks ------------------------------------------------------
# The same results stated in DuckDB SQL over the raw tables registered as views
# under their names; the tests compare each job with them.

# Readable date-time text: layout, then a real time of day, then a real date.
_DUCK_WALLCLOCK_TEXT = (
    r"CASE WHEN regexp_matches({c}, '^\s*\d{{4}}-\d{{2}}-\d{{2}}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?\s*$') "
    r"THEN TRY_CAST(regexp_replace(trim({c}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), 'T', ' ') AS TIMESTAMP) END"
)

CONFORMED_TRIPS_CHECK_SQL = f"""
SELECT TRY_CAST(VendorID AS INTEGER) AS vendor_id, TRY_CAST(passenger_count AS DOUBLE) AS passenger_count,
       TRY_CAST(total_amount AS DOUBLE) AS total_amount, tpep_pickup_datetime AS pickup_datetime,
       tpep_dropoff_datetime AS dropoff_datetime, source_file
FROM trip_records
UNION ALL
SELECT TRY_CAST(VendorID AS INTEGER), TRY_CAST(passenger_count AS DOUBLE), TRY_CAST(total_amount AS DOUBLE),
       {_DUCK_WALLCLOCK_TEXT.format(c="tpep_pickup_datetime")}, {_DUCK_WALLCLOCK_TEXT.format(c="tpep_dropoff_datetime")},
       source_file
FROM trip_records_drifted
"""

CONFORMED_DRIFTED_CHECK_SQL = f"""
SELECT TRY_CAST(VendorID AS INTEGER) AS vendor_id, TRY_CAST(passenger_count AS DOUBLE) AS passenger_count,
       TRY_CAST(total_amount AS DOUBLE) AS total_amount,
       {_DUCK_WALLCLOCK_TEXT.format(c="tpep_pickup_datetime")} AS pickup_datetime,
       {_DUCK_WALLCLOCK_TEXT.format(c="tpep_dropoff_datetime")} AS dropoff_datetime
FROM trip_records_drifted
"""

KEEP_CONDITION_CHECK_SQL = """pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL AND passenger_count IS NOT NULL
  AND total_amount IS NOT NULL AND passenger_count >= 0 AND total_amount >= 0
  AND pickup_datetime >= TIMESTAMP '2023-01-01 00:00:00' AND pickup_datetime < TIMESTAMP '2023-06-01 00:00:00'"""

CLEAN_TRIPS_CHECK_SQL = f"""
SELECT vendor_id, passenger_count, total_amount, pickup_datetime, dropoff_datetime,
       CAST(year(pickup_datetime) AS INTEGER) AS trip_year, CAST(month(pickup_datetime) AS INTEGER) AS trip_month,
       CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour
FROM ({CONFORMED_TRIPS_CHECK_SQL}) c
WHERE {KEEP_CONDITION_CHECK_SQL}
"""

_DUCK_RULES = [
    ("pickup_not_null", "pickup_datetime IS NULL"),
    ("dropoff_not_null", "dropoff_datetime IS NULL"),
    ("passenger_count_not_null", "passenger_count IS NULL"),
    ("total_amount_not_null", "total_amount IS NULL"),
    ("passenger_count_non_negative", "coalesce(passenger_count < 0, false)"),
    ("total_amount_non_negative", "coalesce(total_amount < 0, false)"),
    (
        "pickup_in_period",
        "pickup_datetime IS NOT NULL AND NOT (pickup_datetime >= TIMESTAMP '2023-01-01 00:00:00' "
        "AND pickup_datetime < TIMESTAMP '2023-06-01 00:00:00')",
    ),
]

QUALITY_REPORT_CHECK_SQL = "WITH c AS (" + CONFORMED_TRIPS_CHECK_SQL + ")\n" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS rule, CAST(count_if({cond}) AS BIGINT) AS failed_rows FROM c" for name, cond in _DUCK_RULES
)

REJECTED_TRIPS_CHECK_SQL = (
    "SELECT vendor_id, passenger_count, total_amount, pickup_datetime, dropoff_datetime, source_file, failed_rules FROM ("
    "SELECT *, list_sort(list_filter(["
    + ", ".join(f"CASE WHEN {cond} THEN '{name}' END" for name, cond in _DUCK_RULES)
    + "], lambda x: x IS NOT NULL)) AS failed_rules FROM ("
    + CONFORMED_TRIPS_CHECK_SQL
    + ") c) WHERE len(failed_rules) > 0"
)

FILE_ROW_COUNTS_CHECK_SQL = f"""
SELECT source_file, CAST(count(*) AS BIGINT) AS raw_rows, CAST(count_if({KEEP_CONDITION_CHECK_SQL}) AS BIGINT) AS clean_rows,
       CAST(count(*) - count_if({KEEP_CONDITION_CHECK_SQL}) AS BIGINT) AS rejected_rows
FROM ({CONFORMED_TRIPS_CHECK_SQL}) c GROUP BY source_file
"""

CROSS_MONTH_TRIPS_CHECK_SQL = f"""
SELECT source_file, CAST(year(pickup_datetime) AS INTEGER) AS pickup_year,
       CAST(month(pickup_datetime) AS INTEGER) AS pickup_month, CAST(count(*) AS BIGINT) AS trips
FROM ({CONFORMED_TRIPS_CHECK_SQL}) c
WHERE pickup_datetime IS NOT NULL
  AND (year(pickup_datetime) IS DISTINCT FROM TRY_CAST(regexp_extract(source_file, 'year=(\\d{{4}})/month=(\\d{{1,2}})/', 1) AS INTEGER)
    OR month(pickup_datetime) IS DISTINCT FROM TRY_CAST(regexp_extract(source_file, 'year=(\\d{{4}})/month=(\\d{{1,2}})/', 2) AS INTEGER))
GROUP BY ALL
"""

DUPLICATE_TRIPS_CHECK_SQL = """
WITH per_table AS (
  SELECT source_file, sum(n) AS raw_rows, count(*) AS distinct_rows
  FROM (SELECT *, count(*) AS n FROM trip_records GROUP BY ALL) GROUP BY source_file
  UNION ALL
  SELECT source_file, sum(n), count(*)
  FROM (SELECT *, count(*) AS n FROM trip_records_drifted GROUP BY ALL) GROUP BY source_file
)
SELECT source_file, CAST(sum(raw_rows) AS BIGINT) AS raw_rows, CAST(sum(distinct_rows) AS BIGINT) AS distinct_rows,
       CAST(sum(raw_rows) - sum(distinct_rows) AS BIGINT) AS repeated_rows
FROM per_table GROUP BY source_file
"""

UNREADABLE_TIMESTAMPS_CHECK_SQL = f"""
SELECT source_file, column_name, raw_text, CAST(count(*) AS BIGINT) AS row_count FROM (
  SELECT source_file, 'tpep_pickup_datetime' AS column_name, tpep_pickup_datetime AS raw_text,
         {_DUCK_WALLCLOCK_TEXT.format(c="tpep_pickup_datetime")} AS parsed FROM trip_records_drifted
  UNION ALL
  SELECT source_file, 'tpep_dropoff_datetime', tpep_dropoff_datetime,
         {_DUCK_WALLCLOCK_TEXT.format(c="tpep_dropoff_datetime")} FROM trip_records_drifted
) WHERE raw_text IS NOT NULL AND parsed IS NULL
GROUP BY ALL
"""

KEPT_ANOMALIES_CHECK_SQL = f"""
WITH k AS ({CLEAN_TRIPS_CHECK_SQL})
SELECT 'null_vendor' AS anomaly, CAST(count_if(vendor_id IS NULL) AS BIGINT) AS kept_rows FROM k
UNION ALL SELECT 'dropoff_before_pickup', CAST(count_if(dropoff_datetime < pickup_datetime) AS BIGINT) FROM k
UNION ALL SELECT 'zero_passengers', CAST(count_if(passenger_count = 0) AS BIGINT) FROM k
UNION ALL SELECT 'zero_amount', CAST(count_if(total_amount = 0) AS BIGINT) FROM k
"""
