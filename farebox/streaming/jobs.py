"""Streaming jobs over a lake folder, run until every available row is consumed.

Each job runs its query with an available-now trigger and reads the result back.
Output and progress are kept in ``folder``: a later call with the same folder takes
only what has arrived since.  Without one, a call starts afresh in a new folder under
the session's shared checkpoint directory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from farebox.plans.demand import UNUSUAL_HOURS_CHECK_SQL, unusual_hours
from farebox.plans.lake import RAW_TABLES, RESENT_TABLE, LakeFolder
from farebox.plans.resent import RESENT_ROWS_CHECK_SQL
from farebox.plans.trips import CLEAN_TRIPS_CHECK_SQL
from farebox.plans.zones import CONFORMED_WITH_ZONES_CHECK_SQL
from farebox.sources.lake import read_table
from farebox.sources.storage import new_work_dir
from farebox.streaming import trips as st

# Schemas of the streams' output folders, so that a folder without data files still reads.
REJECTED_SCHEMA = (
    "vendor_id int, passenger_count double, total_amount double, pickup_datetime timestamp_ntz, "
    "dropoff_datetime timestamp_ntz, source_file string, failed_rules array<string>"
)
WINDOW_SCHEMA = "window_start timestamp_ntz, window_end timestamp_ntz, trip_count bigint"
CORRECTIONS_SCHEMA = (
    "source_file string, vendor_id int, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, pickup_zone bigint, dropoff_zone bigint, "
    "old_passenger_count double, new_passenger_count double, old_total_amount double, new_total_amount double"
)
INVENTORY_SCHEMA = "path string, size_bytes bigint, year int, month int"


def raw_sources(spark: SparkSession, lake_dir: str, tables: Sequence[str] = RAW_TABLES) -> list[st.FileSource]:
    """File sources of the lake folder's raw tables, each with its own schema."""
    lake = LakeFolder(lake_dir)
    return [st.FileSource(*lake.stream_location(name), spark.read.parquet(lake.path(name)).schema) for name in tables]


def _folders(spark: SparkSession, label: str, folder: str | None) -> tuple[str, str]:
    base = folder.rstrip("/") if folder else new_work_dir(spark, label)
    return f"{base}/out", f"{base}/checkpoint"


def stream_clean_trips(spark: SparkSession, lake_dir: str, folder: str | None = None) -> DataFrame:
    """Stream the raw tables through the cleaning rules into a partitioned folder."""
    out, ckpt = _folders(spark, "stream-clean", folder)
    st.start_clean_trips(st.conformed_stream(spark, raw_sources(spark, lake_dir)), out, ckpt).awaitTermination()
    return read_table(spark, out)


def stream_rejected_trips(spark: SparkSession, lake_dir: str, folder: str | None = None) -> DataFrame:
    """Stream rule-breaking raw rows, with their failed rules, into a quarantine folder."""
    out, ckpt = _folders(spark, "stream-rejected", folder)
    st.start_rejected_trips(st.conformed_stream(spark, raw_sources(spark, lake_dir)), out, ckpt).awaitTermination()
    return spark.read.schema(REJECTED_SCHEMA).parquet(out).select(*st.REJECTED_COLUMNS)


def stream_monthly_trip_count(spark: SparkSession, lake_dir: str, folder: str | None = None) -> DataFrame:
    """Running count of clean trips per pickup year and month."""
    out, ckpt = _folders(spark, "stream-counts", folder)
    agg = st.running_counts(st.conformed_stream(spark, raw_sources(spark, lake_dir)))
    st.start_running_aggregate(agg, out, ckpt).awaitTermination()
    return st.latest_result(spark, out).select("trip_year", "trip_month", "trip_count")


def stream_monthly_avg_amount(spark: SparkSession, lake_dir: str, folder: str | None = None) -> DataFrame:
    """Running trip count and exact mean amount per pickup year and month."""
    out, ckpt = _folders(spark, "stream-amount", folder)
    agg = st.running_means(
        st.conformed_stream(spark, raw_sources(spark, lake_dir)), ["trip_year", "trip_month"], "total_amount", "avg_total_amount"
    )
    st.start_running_aggregate(agg, out, ckpt).awaitTermination()
    return st.latest_result(spark, out).select("trip_year", "trip_month", "trip_count", "avg_total_amount")


def stream_hourly_avg_passengers(spark: SparkSession, lake_dir: str, folder: str | None = None) -> DataFrame:
    """Running trip count and exact mean passengers per pickup year, month and hour."""
    out, ckpt = _folders(spark, "stream-hourly", folder)
    keys = ["trip_year", "trip_month", "pickup_hour"]
    agg = st.running_means(
        st.conformed_stream(spark, raw_sources(spark, lake_dir)), keys, "passenger_count", "avg_passenger_count"
    )
    st.start_running_aggregate(agg, out, ckpt).awaitTermination()
    return st.latest_result(spark, out).select(*keys, "trip_count", "avg_passenger_count")


def stream_quality_report(spark: SparkSession, lake_dir: str, folder: str | None = None) -> DataFrame:
    """Running failure counts of the seven cleaning rules."""
    out, ckpt = _folders(spark, "stream-quality", folder)
    agg = st.running_rule_failures(st.conformed_stream(spark, raw_sources(spark, lake_dir)))
    st.start_running_aggregate(agg, out, ckpt, finish=st.rule_failures_as_rows).awaitTermination()
    return st.latest_result(spark, out).select("rule", "failed_rows")


def stream_windowed_trip_counts(
    spark: SparkSession, lake_dir: str, folder: str | None = None, lateness: str = "2 hours"
) -> DataFrame:
    """Clean trips per hourly pickup window, written once the watermark closes it.

    Files that are present when the job starts are taken together, so none of their
    rows is late, however many files there are.  The lateness limit holds for files that
    arrive before a later run on the same ``folder``.
    """
    out, ckpt = _folders(spark, "stream-windows", folder)
    stream = st.conformed_stream(spark, raw_sources(spark, lake_dir))
    st.start_windowed_counts(stream, out, ckpt, lateness).awaitTermination()
    return spark.read.schema(WINDOW_SCHEMA).parquet(out)


def stream_landing_inventory(spark: SparkSession, lake_dir: str, folder: str | None = None) -> DataFrame:
    """Each landed Parquet file of the listing, recorded once."""
    out, ckpt = _folders(spark, "stream-inventory", folder)
    lake = LakeFolder(lake_dir)
    folder, glob = lake.stream_location("landed_files")
    listing = (
        spark.readStream.schema(spark.read.parquet(lake.path("landed_files")).schema)
        .option("pathGlobFilter", glob)
        .parquet(folder)
    )
    query = (
        st.landed_parquet_stream(listing)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", ckpt)
        .trigger(availableNow=True)
        .start(out)
    )
    query.awaitTermination()
    return spark.read.schema(INVENTORY_SCHEMA).parquet(out)


def stream_demand_alerts(spark: SparkSession, lake_dir: str, folder: str | None = None, width: float = 3.0) -> DataFrame:
    """The hours in which a zone's pickups left their usual range, judged on all trips that have arrived."""
    out, ckpt = _folders(spark, "stream-alerts", folder)
    pickups = st.running_hourly_pickups(st.conformed_stream(spark, raw_sources(spark, lake_dir), keep=["PULocationID"]))
    st.start_running_aggregate(pickups, out, ckpt, finish=lambda counts: unusual_hours(counts, width)).awaitTermination()
    return st.latest_result(spark, out)


def stream_file_corrections(spark: SparkSession, lake_dir: str, folder: str | None = None) -> DataFrame:
    """Old and new values of the trips that the source corrected when it sent their files again."""
    out, ckpt = _folders(spark, "stream-corrections", folder)
    keep = ["source_file", "PULocationID", "DOLocationID"]
    earlier, resent = (st.conformed_stream(spark, raw_sources(spark, lake_dir, [name]), keep=keep) for name in ("trip_records_drifted", RESENT_TABLE))
    st.start_corrected_trips(earlier, resent, out, ckpt).awaitTermination()
    return spark.read.schema(CORRECTIONS_SCHEMA).parquet(out).drop("batch")


# DuckDB cross-checks: once every row is consumed, each stream equals a batch result.

_DUCK_MEAN = "CAST((2 * SUM(CAST(ROUND({x} * 100) AS BIGINT)) + COUNT({x})) // (2 * COUNT({x})) AS DOUBLE) / 100"


def _over_clean(select: str) -> str:
    return f"WITH clean AS ({CLEAN_TRIPS_CHECK_SQL})\n{select}"


STREAM_MONTHLY_TRIP_COUNT_CHECK_SQL = _over_clean(
    "SELECT trip_year, trip_month, CAST(count(*) AS BIGINT) AS trip_count FROM clean GROUP BY ALL"
)

STREAM_MONTHLY_AVG_AMOUNT_CHECK_SQL = _over_clean(
    "SELECT trip_year, trip_month, CAST(count(*) AS BIGINT) AS trip_count, "
    + _DUCK_MEAN.format(x="total_amount")
    + " AS avg_total_amount FROM clean GROUP BY ALL"
)

STREAM_HOURLY_AVG_PASSENGERS_CHECK_SQL = _over_clean(
    "SELECT trip_year, trip_month, pickup_hour, CAST(count(*) AS BIGINT) AS trip_count, "
    + _DUCK_MEAN.format(x="passenger_count")
    + " AS avg_passenger_count FROM clean GROUP BY ALL"
)

STREAM_FILE_CORRECTIONS_CHECK_SQL = f"""
WITH old AS (FROM ({CONFORMED_WITH_ZONES_CHECK_SQL}) WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL AND NOT coalesce(total_amount < 0, false)
             AND source_file IN (SELECT source_file FROM trip_records_drifted)),
new AS (FROM ({RESENT_ROWS_CHECK_SQL}) WHERE NOT coalesce(total_amount < 0, false))
SELECT DISTINCT old.source_file, old.vendor_id, old.pickup_datetime, old.dropoff_datetime, pickup_zone, dropoff_zone,
       old.passenger_count AS old_passenger_count, new.passenger_count AS new_passenger_count,
       old.total_amount AS old_total_amount, new.total_amount AS new_total_amount
FROM old JOIN new ON old.source_file = new.source_file AND old.vendor_id IS NOT DISTINCT FROM new.vendor_id
 AND old.pickup_datetime = new.pickup_datetime AND old.dropoff_datetime = new.dropoff_datetime
 AND pickup_zone = PULocationID AND dropoff_zone = DOLocationID
WHERE old.passenger_count IS DISTINCT FROM new.passenger_count OR old.total_amount IS DISTINCT FROM new.total_amount
"""

STREAM_DEMAND_ALERTS_CHECK_SQL = UNUSUAL_HOURS_CHECK_SQL
