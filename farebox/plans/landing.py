"""Landing-zone jobs over a lake folder's listing of landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.plans.lake import LakeFolder
from farebox.schema import DEFAULT_PERIOD, Period
from farebox.sources import landing
from farebox.sources.storage import new_work_dir

LOAD_YEAR = 2023
LOAD_MONTHS = ("01", "02", "03", "04", "05")


def land_monthly_files(
    spark: SparkSession,
    lake_dir: str,
    landing_root: str | None = None,
    base_url: str = landing.DEFAULT_SOURCE_URL,
    year: int = LOAD_YEAR,
    months: tuple[str, ...] = LOAD_MONTHS,
) -> DataFrame:
    """Land the requested months found neither in the listing nor in ``landing_root``; report the action per month.

    Give ``landing_root`` to keep the files; a rerun then skips what has landed there.  Without it
    they go to a new folder under the session's checkpoint folder.
    """
    listing = LakeFolder(lake_dir).listing(spark)
    if landing_root:
        listing = listing.unionByName(landing.list_landing(spark, landing_root))
    root = landing_root or new_work_dir(spark, "landing")
    return landing.land_months(landing.manifest_for_months(spark, year, months, base_url), listing, root)


def pending_files(
    spark: SparkSession, lake_dir: str, period: Period = DEFAULT_PERIOD, base_url: str = landing.DEFAULT_SOURCE_URL
) -> DataFrame:
    """Source files of the period that have not landed yet."""
    return landing.pending(landing.manifest(spark, period, base_url), LakeFolder(lake_dir).listing(spark))


def landing_inventory(spark: SparkSession, lake_dir: str, year: int = LOAD_YEAR) -> DataFrame:
    """Landed Parquet files of one year; an error when there is none."""
    inventory = landing.parquet_inventory(LakeFolder(lake_dir).listing(spark), year)
    return landing.require_files(inventory, year)


def interrupted_downloads(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Partial and empty downloads left in the landing zone."""
    return landing.interrupted_downloads(LakeFolder(lake_dir).listing(spark))


# DuckDB cross-checks over the landed_files view ---------------------------

PENDING_FILES_CHECK_SQL = """
WITH m AS (
  SELECT 2023 AS year, CAST(month AS INTEGER) AS month,
         printf('yellow_tripdata_2023-%02d.parquet', month) AS file_name
  FROM range(1, 6) t(month)
)
SELECT year, month, file_name, 'https://d37ci6vzurychx.cloudfront.net/trip-data/' || file_name AS url,
       printf('year=%04d/month=%02d/', year, month) || file_name AS relative_path
FROM m WHERE printf('year=%04d/month=%02d/', year, month) || file_name NOT IN (SELECT path FROM landed_files)
"""

LAND_MONTHLY_FILES_CHECK_SQL = """
WITH m AS (
  SELECT 2023 AS year, CAST(month AS INTEGER) AS month,
         printf('year=2023/month=%02d/yellow_tripdata_2023-%02d.parquet', month, month) AS relative_path,
         printf('https://d37ci6vzurychx.cloudfront.net/trip-data/yellow_tripdata_2023-%02d.parquet', month) AS url
  FROM range(1, 6) t(month)
)
SELECT year, month, relative_path, url,
       CASE WHEN relative_path IN (SELECT path FROM landed_files) THEN 'skipped' ELSE 'landed' END AS action
FROM m ORDER BY relative_path
"""

LANDING_INVENTORY_CHECK_SQL = """
SELECT path, size_bytes,
       CAST(regexp_extract(path, '^year=(\\d{4})/month=(\\d{2})/[^/]+\\.parquet$', 1) AS INTEGER) AS year,
       CAST(regexp_extract(path, '^year=(\\d{4})/month=(\\d{2})/[^/]+\\.parquet$', 2) AS INTEGER) AS month
FROM landed_files
WHERE regexp_matches(path, '^year=2023/month=\\d{2}/[^/]+\\.parquet$')
ORDER BY path
"""

ALL_YEARS_INVENTORY_CHECK_SQL = """
SELECT DISTINCT path, size_bytes,
       CAST(regexp_extract(path, '^year=(\\d{4})/month=(\\d{2})/[^/]+\\.parquet$', 1) AS INTEGER) AS year,
       CAST(regexp_extract(path, '^year=(\\d{4})/month=(\\d{2})/[^/]+\\.parquet$', 2) AS INTEGER) AS month
FROM landed_files
WHERE regexp_matches(path, '^year=\\d{4}/month=\\d{2}/[^/]+\\.parquet$')
"""

INTERRUPTED_DOWNLOADS_CHECK_SQL = """
WITH l AS (
  SELECT path, size_bytes,
         CASE WHEN suffix(path, '.part') THEN 'partial' ELSE 'empty' END AS reason,
         CASE WHEN suffix(path, '.part') THEN left(path, length(path) - 5) ELSE path END AS target_path
  FROM landed_files
  WHERE suffix(path, '.part') OR (suffix(path, '.parquet') AND size_bytes = 0)
)
SELECT path, size_bytes, reason, target_path,
       EXISTS (SELECT 1 FROM landed_files f WHERE f.path = l.target_path AND f.size_bytes > 0) AS target_landed
FROM l
"""
