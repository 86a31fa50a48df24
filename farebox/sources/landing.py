"""The landing zone: which monthly files exist, which are missing, and landing them.

A listing of the landing zone is a DataFrame ``(path, size_bytes, modified_at)``
with paths relative to the landing root, as :func:`list_landing` reads it from
storage.  Every decision here -- pending months, the year's Parquet inventory,
left-over partial downloads -- is a join or filter over such a listing.
Copies run on the executors, one task per file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.schema import Period
from farebox.sources.storage import arrow_filesystem, as_uri

# Public download location of the monthly yellow-taxi trip files.
DEFAULT_SOURCE_URL = "https://d37ci6vzurychx.cloudfront.net/trip-data"

# Monthly file name and its landing folder; %04d year, %02d month.
FILE_NAME_FORMAT = "yellow_tripdata_%04d-%02d.parquet"
LANDING_PATH_FORMAT = "year=%04d/month=%02d/%s"

# A landed Parquet file of one month: year=YYYY/month=MM/NAME.parquet.
LANDED_PARQUET_PATTERN = r"^year=(\d{4})/month=(\d{2})/[^/]+\.parquet$"

LISTING_SCHEMA = "path string, size_bytes bigint, modified_at timestamp_ntz"
LANDING_REPORT_SCHEMA = "year int, month int, relative_path string, url string, action string"


def _manifest_from_months(spark: SparkSession, month_starts, base_url: str) -> DataFrame:
    y, m = F.year("month_start"), F.month("month_start")
    file_name = F.format_string(FILE_NAME_FORMAT, y, m)
    return (
        spark.range(1)
        .select(F.explode(month_starts).alias("month_start"))
        .select(
            y.alias("year"),
            m.alias("month"),
            file_name.alias("file_name"),
            F.concat(F.lit(base_url.rstrip("/") + "/"), file_name).alias("url"),
            F.format_string(LANDING_PATH_FORMAT, y, m, file_name).alias("relative_path"),
        )
    )


def manifest(spark: SparkSession, period: Period, base_url: str = DEFAULT_SOURCE_URL) -> DataFrame:
    """One row per month the period touches: year, month, file_name, url, relative_path."""
    starts = F.array(*[F.make_date(F.lit(y), F.lit(m), F.lit(1)) for y, m in period.year_months()])
    return _manifest_from_months(spark, starts, base_url)


def manifest_for_months(
    spark: SparkSession, year: int, months: Sequence[int | str], base_url: str = DEFAULT_SOURCE_URL
) -> DataFrame:
    """Manifest of the given months of one year; repeated months appear once."""
    wanted = sorted({int(m) for m in months})
    starts = F.array(*[F.make_date(F.lit(year), F.lit(m), F.lit(1)) for m in wanted])
    return _manifest_from_months(spark, starts, base_url)


def _list_tree(fs, base: str, folder: str) -> list[tuple[str, int, int]]:
    """(relative path, size, mtime in microseconds) of every file under ``base/folder``."""
    import pyarrow.fs as pafs

    selector = pafs.FileSelector(f"{base}/{folder}", recursive=True, allow_not_found=True)
    return [
        (info.path[len(base) + 1 :], info.size, info.mtime_ns // 1000)
        for info in fs.get_file_info(selector)
        if info.type == pafs.FileType.File
    ]


def _list_folders(root_uri: str):
    """mapInPandas body: list every file under each given folder of the landing root."""

    def run(batches):
        import pandas as pd

        fs, base = arrow_filesystem(root_uri)
        base = base.rstrip("/")
        for batch in batches:
            rows = [row for folder in batch["folder"] for row in _list_tree(fs, base, folder)]
            yield pd.DataFrame(rows, columns=["path", "size_bytes", "modified_us"])

    return run


def parallel_listing_threshold(spark: SparkSession) -> int:
    """Spark's own rule for listing paths in a job rather than on the driver."""
    return int(spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.threshold", "32"))


def list_landing(spark: SparkSession, root: str) -> DataFrame:
    """Listing of every file under ``root`` -- empty and hidden ones included; empty if it is missing.

    Spark's own file sources skip empty files, which here must count as landed,
    so storage is listed directly.  The root's first level is listed on the
    driver.  Below Spark's parallel-discovery threshold the folders under it
    are listed there too; above it each top-level folder (``year=YYYY``) is
    listed by its own task on the executors.  File contents are never read.
    """
    import pyarrow.fs as pafs

    root_uri = as_uri(root)
    fs, base = arrow_filesystem(root_uri)
    base = base.rstrip("/")
    top = fs.get_file_info(pafs.FileSelector(base, recursive=False, allow_not_found=True))
    files = [(i.path[len(base) + 1 :], i.size, i.mtime_ns // 1000) for i in top if i.type == pafs.FileType.File]
    folders = sorted(i.path[len(base) + 1 :] for i in top if i.type == pafs.FileType.Directory)
    schema = "path string, size_bytes bigint, modified_us bigint"
    if len(folders) < parallel_listing_threshold(spark):
        files += [row for folder in folders for row in _list_tree(fs, base, folder)]
        listed = spark.createDataFrame(files, schema)
    else:
        tasks = spark.createDataFrame([(f,) for f in folders], "folder string").repartition(len(folders))
        listed = spark.createDataFrame(files, schema).unionByName(tasks.mapInPandas(_list_folders(root_uri), schema))
    return listed.select(
        "path",
        "size_bytes",
        F.to_timestamp_ntz(F.from_unixtime(F.col("modified_us") / 1_000_000, "yyyy-MM-dd HH:mm:ss")).alias("modified_at"),
    )


def pending(manifest_df: DataFrame, listing: DataFrame) -> DataFrame:
    """Manifest rows whose landing path is absent from the listing (exact, case-sensitive).

    A file of 0 bytes counts as present; ``.part``, ``.crc`` and other names in
    the same folder never do.
    """
    present = listing.select(F.col("path").alias("relative_path"))
    return manifest_df.join(present, "relative_path", "left_anti").select(*manifest_df.columns)


def parquet_inventory(listing: DataFrame, year: int) -> DataFrame:
    """Landed Parquet files of ``year``: path, size_bytes, year, month, ordered by path."""
    return (
        listing.where(F.col("path").rlike(LANDED_PARQUET_PATTERN))
        .select(
            "path",
            "size_bytes",
            F.regexp_extract("path", LANDED_PARQUET_PATTERN, 1).cast("int").alias("year"),
            F.regexp_extract("path", LANDED_PARQUET_PATTERN, 2).cast("int").alias("month"),
        )
        .where(F.col("year") == year)
        .orderBy("path")
    )


def require_files(inventory: DataFrame, year: int) -> DataFrame:
    """``inventory`` unchanged, or FileNotFoundError when it lists no file."""
    if not inventory.take(1):
        raise FileNotFoundError(f"no Parquet file has landed under year={year}/")
    return inventory


def interrupted_downloads(listing: DataFrame) -> DataFrame:
    """Partial downloads (``.part``) and empty Parquet files, with the file they were meant to be.

    ``target_landed`` tells whether a non-empty file exists under the final name.
    """
    partial = F.col("path").endswith(".part")
    empty = F.col("path").endswith(".parquet") & (F.col("size_bytes") == 0)
    leftovers = listing.where(partial | empty).select(
        "path",
        "size_bytes",
        F.when(partial, F.lit("partial")).otherwise(F.lit("empty")).alias("reason"),
        F.when(partial, F.expr("left(path, length(path) - 5)")).otherwise(F.col("path")).alias("target_path"),
    )
    complete = listing.where(F.col("size_bytes") > 0).select(F.col("path").alias("target_path")).distinct()
    complete = complete.withColumn("target_landed", F.lit(True))
    return leftovers.join(complete, "target_path", "left").select(
        "path", "size_bytes", "reason", "target_path", F.coalesce("target_landed", F.lit(False)).alias("target_landed")
    )


def copy_response(source, target, chunk_bytes: int) -> int:
    """Copy an open URL to an open file; an error if the connection ended before the promised length."""
    written = 0
    while chunk := source.read(chunk_bytes):
        target.write(chunk)
        written += len(chunk)
    promised = source.headers.get("Content-Length")
    if promised is not None and int(promised) != written:
        raise OSError(f"the download ended after {written} of {promised} bytes")
    return written


def _copy_partition(root: str, chunk_bytes: int):
    """mapInPandas body: copy each file's bytes to a hidden attempt-unique name, then rename."""

    def run(batches):
        import os
        import urllib.request
        import uuid

        import pandas as pd
        import pyarrow.fs as pafs

        fs, base = arrow_filesystem(root)
        for batch in batches:
            sizes = []
            for url, rel in zip(batch["url"], batch["relative_path"]):
                final = f"{base.rstrip('/')}/{rel}"
                folder, name = os.path.split(final)
                staging = f"{folder}/.{name}.{uuid.uuid4().hex}.part"
                fs.create_dir(folder, recursive=True)
                try:
                    with urllib.request.urlopen(url, timeout=120) as src, fs.open_output_stream(staging) as dst:
                        written = copy_response(src, dst, chunk_bytes)
                    fs.move(staging, final)
                except BaseException:
                    if fs.get_file_info(staging).type != pafs.FileType.NotFound:
                        fs.delete_file(staging)
                    raise
                sizes.append(written)
            yield pd.DataFrame({"relative_path": batch["relative_path"], "size_bytes": sizes})

    return run


def land(pending_df: DataFrame, root: str, chunk_bytes: int = 1 << 20) -> list[tuple[str, int]]:
    """Copy every pending file from its ``url`` to ``root/relative_path``; return (path, bytes).

    Bytes are copied unchanged, first under a hidden name unique to the task
    attempt and then renamed, so a stopped or retried copy never leaves a
    partial file under the final name.  Any failed copy fails the job.
    """
    todo = pending_df.select("url", "relative_path")
    n = todo.count()
    if n == 0:
        return []
    # Dealt out in turn from one partition, every file gets its own task.
    copied = todo.coalesce(1).repartition(n).mapInPandas(
        _copy_partition(root, chunk_bytes), "relative_path string, size_bytes bigint"
    )
    return [(r["relative_path"], r["size_bytes"]) for r in copied.collect()]


def land_months(manifest_df: DataFrame, listing: DataFrame, root: str) -> DataFrame:
    """Land the manifest's missing files and report year, month, relative_path, url, action.

    ``action`` is ``skipped`` for files already in the listing and ``landed``
    for files copied by this call.  The decision is taken once, before any
    copy, from one row per requested month.
    """
    spark = manifest_df.sparkSession
    present = listing.select(F.col("path").alias("relative_path")).distinct().withColumn("_present", F.lit(True))
    decided = (
        manifest_df.join(present, "relative_path", "left")
        .select(
            "year",
            "month",
            "relative_path",
            "url",
            F.when(F.col("_present"), F.lit("skipped")).otherwise(F.lit("landed")).alias("action"),
        )
        .orderBy("relative_path")
        .collect()
    )
    report = spark.createDataFrame(decided, LANDING_REPORT_SCHEMA)
    land(report.where(F.col("action") == "landed"), root)
    return report
