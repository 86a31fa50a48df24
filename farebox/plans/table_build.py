"""Building and reloading the partitioned trip table.

Rows are placed by pickup time, whichever file carried them, so a file of one
month may hold stray trips of the month before.  Reloads therefore always read
every landed file of the year and narrow only the period of rows they keep;
the write then replaces exactly the (trip_year, trip_month) partitions that
receive rows and leaves all others as they were.  Dynamic overwrite makes a
rerun -- also after a stopped run, whose uncommitted files are discarded --
leave the same table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.plans import answers
from farebox.plans.answers import DASHBOARD_FIGURES_CHECK_SQL
from farebox.plans.trips import CONFORMED_TRIPS_CHECK_SQL, KEEP_CONDITION_CHECK_SQL, clean_batches
from farebox.schema import DEFAULT_PERIOD, Period
from farebox.sources import landing
from farebox.sources.lake import landed_batches, read_table, write_partitions


@dataclass(frozen=True)
class LoadResult:
    """Rows written by a load, and the stored table read back.

    ``table`` is lazy and lists the table's files when created; act on it
    before loading the same table again.
    """

    rows_written: int
    table: DataFrame


def year_of(period: Period) -> int:
    """The year of a load period.  Loads replace whole months, so the period must consist of such."""
    if period.start.day != 1 or period.end.day != 1:
        raise ValueError(f"period [{period.start}, {period.end}) does not consist of whole months")
    last_day = period.end - dt.timedelta(days=1)
    if last_day.year != period.start.year:
        raise ValueError(f"period [{period.start}, {period.end}) spans more than one year")
    return period.start.year


def _complete_files(listing: DataFrame, year: int) -> DataFrame:
    """The year's landed Parquet files; an error if there is none or if one is empty.

    An empty file is a failed download.  Its month would lose its rows, because stray rows
    in the files of other months replace what is stored.
    """
    inventory = landing.require_files(landing.parquet_inventory(listing, year), year)
    empty = inventory.where(F.col("size_bytes") == 0).first()
    if empty:
        raise ValueError(f"landed file {empty['path']} is empty; fetch it again before loading")
    return inventory


def landed_rows(raw_batches: Sequence[DataFrame], inventory: DataFrame, source: str = "source_file") -> list[DataFrame]:
    """Raw batches restricted to rows of the files in ``inventory``.

    The list of files is broadcast, so that the rows of a large file are not gathered in one task.
    """
    files = F.broadcast(inventory.select(F.col("path").alias(source)).distinct())
    return [b.join(files, source, "left_semi") for b in raw_batches]


def merge_into_table(new_rows: DataFrame, table_path: str) -> int:
    """Replace every partition of the table that receives rows; keep the others."""
    return write_partitions(new_rows, table_path, mode="dynamic")


def load_landed_batches(
    spark: SparkSession,
    raw_batches: Sequence[DataFrame],
    listing: DataFrame,
    table_path: str,
    period: Period = DEFAULT_PERIOD,
    strict: bool = False,
) -> LoadResult:
    """Clean the rows of every landed Parquet file of the period's year and store the period.

    ``raw_batches`` hold raw rows (one frame per physical schema) with the
    landing path of their file in ``source_file``; ``listing`` lists the
    landing zone.  Fails when no Parquet file of the year has landed or one is empty, and with
    ``strict`` on unreadable date-time text, before anything is written.
    """
    year = year_of(period)
    inventory = _complete_files(listing, year)
    new_rows = clean_batches(landed_rows(raw_batches, inventory), period, strict=strict)
    written = merge_into_table(new_rows, table_path)
    return LoadResult(written, read_table(spark, table_path))


def load_landing_zone(
    spark: SparkSession, landing_root: str, table_path: str, period: Period = DEFAULT_PERIOD, strict: bool = False
) -> LoadResult:
    """The same load reading the landed files themselves, grouped by column types."""
    year = year_of(period)
    inventory = _complete_files(landing.list_landing(spark, landing_root), year)
    paths = [r["path"] for r in inventory.select("path").collect()]  # the file list is metadata
    new_rows = clean_batches(landed_batches(spark, landing_root, paths), period, strict=strict)
    written = merge_into_table(new_rows, table_path)
    return LoadResult(written, read_table(spark, table_path))


def load_arrived_files(
    spark: SparkSession, landing_root: str, table_path: str, arrived: Sequence[str], period: Period = DEFAULT_PERIOD
) -> int:
    """Bring the table up to date after the files ``arrived`` (paths under the landing root, all of one year).

    Rewrites the months that rows of these files fall into, from all complete files of the year, but only
    months whose own file has landed.  Stray rows of other months wait for the file of their month, so an
    early stray never replaces a stored month.  Empty files count as not landed.
    """
    year = year_of(period)
    inventory = landing.parquet_inventory(landing.list_landing(spark, landing_root), year).where("size_bytes > 0").collect()
    paths = [r["path"] for r in inventory]
    new = sorted(set(arrived) & set(paths))
    if not new:
        return 0
    touched = clean_batches(landed_batches(spark, landing_root, new), period).select("trip_month").distinct().collect()
    months = sorted({r["trip_month"] for r in touched} & {r["month"] for r in inventory})
    if not months:
        return 0
    rows = clean_batches(landed_batches(spark, landing_root, paths), period)
    return merge_into_table(rows.where(F.col("trip_month").isin(months)), table_path)


def refresh_month(
    spark: SparkSession,
    raw_batches: Sequence[DataFrame],
    listing: DataFrame,
    landing_root: str,
    table_path: str,
    months: Sequence[str],
    period: Period = DEFAULT_PERIOD,
    base_url: str = landing.DEFAULT_SOURCE_URL,
) -> DataFrame:
    """Land missing files, reload the period into the table, and recompute the dashboard.

    The figures are read from the table as written.
    """
    year = year_of(period)
    report = landing.land_months(landing.manifest_for_months(spark, year, months, base_url), listing, landing_root)
    arrived = report.where(F.col("action") == "landed").select(
        F.col("relative_path").alias("path"),
        F.lit(None).cast("bigint").alias("size_bytes"),
        F.lit(None).cast("timestamp_ntz").alias("modified_at"),
    )
    result = load_landed_batches(spark, raw_batches, listing.unionByName(arrived), table_path, period)
    return answers.dashboard_figures(result.table)


def refresh_landing_zone(
    spark: SparkSession,
    landing_root: str,
    table_path: str,
    months: Sequence[str],
    period: Period = DEFAULT_PERIOD,
    base_url: str = landing.DEFAULT_SOURCE_URL,
) -> DataFrame:
    """:func:`refresh_month` over real files: land, list again, reload, report."""
    year = year_of(period)
    landing.land_months(
        landing.manifest_for_months(spark, year, months, base_url), landing.list_landing(spark, landing_root), landing_root
    )
    result = load_landing_zone(spark, landing_root, table_path, period)
    return answers.dashboard_figures(result.table)


# DuckDB cross-checks ------------------------------------------------------
# The stored table after each load, stated in DuckDB SQL over the lake folder's
# tables registered as views under their names.

_TABLE_COLUMNS = "vendor_id, passenger_count, total_amount, pickup_datetime, dropoff_datetime, trip_year, trip_month, pickup_hour"


def _new_rows(where: str) -> str:
    return f"""
  SELECT vendor_id, passenger_count, total_amount, pickup_datetime, dropoff_datetime,
         CAST(year(pickup_datetime) AS INTEGER) AS trip_year, CAST(month(pickup_datetime) AS INTEGER) AS trip_month,
         CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour
  FROM ({CONFORMED_TRIPS_CHECK_SQL}) c
  WHERE {KEEP_CONDITION_CHECK_SQL} AND {where}
"""


def _merged(new_rows_where: str) -> str:
    return f"""
WITH new_rows AS ({_new_rows(new_rows_where)}),
merged AS (
  SELECT {_TABLE_COLUMNS} FROM new_rows
  UNION ALL
  SELECT {_TABLE_COLUMNS} FROM trip_table t
  WHERE NOT EXISTS (SELECT 1 FROM new_rows n WHERE n.trip_year = t.trip_year AND n.trip_month = t.trip_month)
)
"""


_LANDED_2023 = r"source_file IN (SELECT path FROM landed_files WHERE regexp_matches(path, '^year=2023/month=\d{2}/[^/]+\.parquet$'))"

LANDED_TRIPS_CHECK_SQL = _new_rows(_LANDED_2023)

BUILD_TRIP_TABLE_CHECK_SQL = _merged(_LANDED_2023) + f"SELECT {_TABLE_COLUMNS} FROM merged"

REBUILD_TRIP_MONTHS_CHECK_SQL = (
    _merged(_LANDED_2023 + " AND pickup_datetime >= TIMESTAMP '2023-05-01 00:00:00'")
    + f"SELECT {_TABLE_COLUMNS} FROM merged"
)

PARTITION_OVERWRITE_CHECK_SQL = _merged("TRUE") + f"SELECT {_TABLE_COLUMNS} FROM merged"

MONTHLY_REFRESH_CHECK_SQL = _merged(_LANDED_2023) + DASHBOARD_FIGURES_CHECK_SQL.replace("FROM trip_table", "FROM merged")
