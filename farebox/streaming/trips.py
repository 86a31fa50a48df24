"""Streaming trips: clean and report on raw files as they land.

Raw files are read with Spark's file stream source, one source per physical
schema so that each file keeps its own column types, and conformed as in the
batch job.  Progress lives in a checkpoint folder: a restarted query resumes
after the last committed batch, and the file sink's commit log makes every
input row appear exactly once in the output.  Running aggregates keep their
sums and counts in the state store and write their (small) result anew on every
batch, which makes a replayed batch harmless.  Each result has its own folder,
and :func:`latest_result` reads the newest complete one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from urllib.parse import urlparse

from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from farebox.functions.means import PARTS, exact_parts, mean_from_parts
from farebox.operators import quality
from farebox.operators.audit import dealt_out
from farebox.operators.conform import conform, union_batches
from farebox.plans.demand import hour_of_period
from farebox.plans.table_build import load_arrived_files
from farebox.plans.trips import REJECTED_COLUMNS, clean_rows
from farebox.schema import DEFAULT_PERIOD, PARTITION_KEYS, Period
from farebox.sources.landing import LANDED_PARQUET_PATTERN
from farebox.sources.lake import relative_path_pattern
from farebox.sources.storage import arrow_filesystem, as_uri


# Fixed schema of Spark's binary-file source; the content column is never selected.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


@dataclass(frozen=True)
class FileSource:
    """Files of one physical schema: a folder, a file-name glob and their schema."""

    folder: str
    glob: str
    schema: T.StructType


def raw_stream(spark: SparkSession, source: FileSource, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of one source's raw trips, under the source's own schema."""
    reader = spark.readStream.schema(source.schema).option("pathGlobFilter", source.glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source.folder)


def conformed_stream(
    spark: SparkSession,
    sources: Sequence[FileSource],
    max_files_per_trigger: int | None = None,
    keep: Sequence[str] = ("source_file",),
) -> DataFrame:
    """Every raw row of every source on the standard columns, with its source file or other columns to ``keep``."""
    return union_batches(conform(raw_stream(spark, s, max_files_per_trigger), keep=keep) for s in sources)


def _run(
    writer, checkpoint: str, target: str | None = None, available_now: bool = True, interval: str = "10 seconds"
) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start(target) if target else writer.start()


def start_clean_trips(
    stream: DataFrame, target: str, checkpoint: str, period: Period = DEFAULT_PERIOD, available_now: bool = True
) -> StreamingQuery:
    """Append clean trips to a folder partitioned by trip_year, then trip_month."""
    writer = clean_rows(stream, period).writeStream.format("parquet").partitionBy(*PARTITION_KEYS).outputMode("append")
    return _run(writer, checkpoint, target, available_now)


def start_rejected_trips(
    stream: DataFrame, target: str, checkpoint: str, period: Period = DEFAULT_PERIOD, available_now: bool = True
) -> StreamingQuery:
    """Append rule-breaking rows, with their failed rules, to a quarantine folder."""
    rows = quality.rejected(stream, quality.trip_rules(period)).select(*REJECTED_COLUMNS)
    writer = rows.writeStream.format("parquet").outputMode("append")
    return _run(writer, checkpoint, target, available_now)


def _write_results(target: str, finish=None):
    """foreachBatch body writing each complete result to its own folder; two of those it wrote are kept."""
    results: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        out = finish(batch) if finish else batch
        out.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")
        results.append(f"{target}/batch={batch_id}")
        if len(results) > 2:
            files, oldest = arrow_filesystem(results.pop(0))
            files.delete_dir(oldest)

    return write


def latest_result(spark: SparkSession, target: str) -> DataFrame:
    """The newest complete result of a running aggregate; one that is being written is not seen."""
    files, inside = arrow_filesystem(target)
    found = files.get_file_info(FileSelector(inside, recursive=True))
    complete = [int(x.path.split("/")[-2].removeprefix("batch=")) for x in found if x.base_name == "_SUCCESS"]
    if not complete:
        raise FileNotFoundError(f"no complete result in {target}")
    return spark.read.parquet(f"{target}/batch={max(complete)}")


def start_running_aggregate(
    aggregated: DataFrame, target: str, checkpoint: str, finish=None, available_now: bool = True
) -> StreamingQuery:
    """Keep ``aggregated`` up to date in ``target`` (complete output; read it with :func:`latest_result`)."""
    writer = aggregated.writeStream.outputMode("complete").foreachBatch(_write_results(target, finish))
    return _run(writer, checkpoint, None, available_now)


def running_counts(stream: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Clean trips per pickup year and month, kept in streaming state."""
    return clean_rows(stream, period).groupBy(*PARTITION_KEYS).agg(F.count(F.lit(1)).alias("trip_count"))


def running_means(stream: DataFrame, keys: Sequence[str], measure: str, alias: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Running trip count and exact mean of ``measure``; the state holds exact sums."""
    parts = [part.alias(f"_{name}") for name, part in zip(PARTS, exact_parts(measure))]
    grouped = clean_rows(stream, period).groupBy(*keys).agg(F.count(F.lit(1)).alias("trip_count"), *parts)
    return grouped.select(*keys, "trip_count", mean_from_parts(*[F.col(f"_{name}") for name in PARTS]).alias(alias))


def running_rule_failures(stream: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """One running row of failure counts, one column per rule."""
    return quality.count_failures(stream, quality.trip_rules(period))


def rule_failures_as_rows(counts: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Failure counts as (rule, failed_rows) rows, in rule order."""
    return quality.unpivot_counts(counts, quality.rule_names(quality.trip_rules(period)), "rule", "failed_rows")


def event_time(ts: str) -> Column:
    """A zoneless wall-clock time as an instant, reading it as UTC (watermarks need instants)."""
    return F.timestamp_seconds(F.unix_timestamp(F.col(ts)))


def windowed_counts(
    stream: DataFrame, lateness: str = "2 hours", period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Clean trips per hourly pickup window, emitted once the watermark closes the window.

    The watermark is the latest pickup seen minus ``lateness``; it moves between
    micro-batches.  A window is written once the watermark passes its end, and a
    row whose pickup is older than the watermark in force for its batch is
    dropped instead of reopening a written window.
    """
    clean = clean_rows(stream, period).withColumn("_event_time", event_time("pickup_datetime"))
    hour_start = F.expr(
        "make_timestamp_ntz(year(pickup_datetime), month(pickup_datetime), day(pickup_datetime), hour(pickup_datetime), 0, 0)"
    )
    return (
        clean.withWatermark("_event_time", lateness)
        .groupBy(F.window("_event_time", "1 hour"), hour_start.alias("window_start"))
        .agg(F.count(F.lit(1)).alias("trip_count"))
        .select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "trip_count")
    )


def start_windowed_counts(
    stream: DataFrame, target: str, checkpoint: str, lateness: str = "2 hours", available_now: bool = True
) -> StreamingQuery:
    """Append closed hourly windows with their trip counts to a Parquet folder."""
    writer = windowed_counts(stream, lateness).writeStream.format("parquet").outputMode("append")
    return _run(writer, checkpoint, target, available_now)


def landed_parquet_stream(listing_stream: DataFrame) -> DataFrame:
    """Each landed Parquet file of any year once: path, size_bytes, year, month.

    Repeated listings of a path are dropped by keyed state kept in the checkpoint.
    """
    return (
        listing_stream.where(F.col("path").rlike(LANDED_PARQUET_PATTERN))
        .dropDuplicates(["path"])
        .select(
            "path",
            "size_bytes",
            F.regexp_extract("path", LANDED_PARQUET_PATTERN, 1).cast("int").alias("year"),
            F.regexp_extract("path", LANDED_PARQUET_PATTERN, 2).cast("int").alias("month"),
        )
    )


def landing_file_stream(spark: SparkSession, landing_root: str) -> DataFrame:
    """Files appearing under a landing root, as a listing stream (contents never read)."""
    return (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .load(landing_root)
        .select(
            F.regexp_extract("path", relative_path_pattern(urlparse(as_uri(landing_root)).path.rstrip("/")), 1).alias(
                "path"
            ),
            F.col("length").alias("size_bytes"),
            F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        )
    )


def start_landing_zone_loads(
    spark: SparkSession,
    landing_root: str,
    table_path: str,
    checkpoint: str,
    period_of_year=lambda year: Period.months(year, 1, 12),
    available_now: bool = True,
    interval: str = "10 minutes",
) -> StreamingQuery:
    """Keep the partitioned table current as Parquet files land, whatever their column types.

    Each micro-batch holds newly seen landed files.  The months that their rows
    fall into are rewritten from all landed files of the year (stray rows of one
    month sit in other months' files), once the month's own file has landed; see
    :func:`load_arrived_files`.  A replayed batch rewrites the same partitions
    with the same rows, so restarts neither lose nor repeat trips.
    ``period_of_year`` gives the load period of a year, or None to leave the
    year alone; ``interval`` is the time between micro-batches.

    A file that is fetched again under its old name is not seen as new; run
    ``load_landing_zone`` after replacing files.
    """
    def load(batch: DataFrame, _batch_id: int) -> None:
        arrived = batch.select("year", "path").collect()
        for year in sorted({r["year"] for r in arrived}):
            period = period_of_year(year)
            if period is not None:
                load_arrived_files(spark, landing_root, table_path, [r["path"] for r in arrived if r["year"] == year], period)

    files = landed_parquet_stream(landing_file_stream(spark, landing_root))
    writer = files.writeStream.foreachBatch(load)
    return _run(writer, checkpoint, None, available_now, interval)


def running_hourly_pickups(stream: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Clean trips per pickup zone and hour of the period; the state holds the history of every zone.

    ``stream`` holds conformed rows with their PULocationID.
    """
    clean = quality.keep_valid(stream, quality.trip_rules(period))
    return clean.groupBy(F.col("PULocationID").alias("pickup_zone"), hour_of_period(period).alias("hour")).agg(F.count("*").alias("trips"))


CORRECTION_KEYS = ("source_file", "vendor_id", "pickup_datetime", "dropoff_datetime", "pickup_zone", "dropoff_zone")
CORRECTED = ("passenger_count", "total_amount")


def _versions(stream: DataFrame, resent: bool) -> DataFrame:
    rows = stream.withColumnsRenamed({"PULocationID": "pickup_zone", "DOLocationID": "dropoff_zone"})
    rows = rows.where("pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL AND NOT coalesce(total_amount < 0, false)")
    return rows.select(*CORRECTION_KEYS, *CORRECTED, F.lit(resent).alias("resent"))


def corrected_trips(versions: DataFrame) -> DataFrame:
    """Pairs of an earlier and a re-sent version of one trip whose passengers or amount differ, each once.

    ``versions`` holds the trips of both sides, told apart by ``resent``, with the ``batch`` that brought them.  The
    ``batch`` of a pair is the one that completed it: the later of those in which its two versions first arrived.
    """
    n_rows = versions.count()

    def side(resent: bool, prefix: str) -> DataFrame:
        rows = versions.where(F.col("resent") == resent).select(F.struct(*CORRECTION_KEYS).alias("trip"), *CORRECTED, "batch")
        different = dealt_out(rows, ["trip"], n_rows).groupBy("trip", *CORRECTED).agg(F.min("batch").alias("batch"))
        return different.withColumnsRenamed({x: prefix + x for x in (*CORRECTED, "batch")})

    pairs = side(False, "old_").join(side(True, "new_"), "trip")  # NULLs within a trip are equal
    changed = [~F.col(f"old_{x}").eqNullSafe(F.col(f"new_{x}")) for x in CORRECTED]
    values = [f"{side}_{x}" for x in CORRECTED for side in ("old", "new")]
    return pairs.where(reduce(or_, changed)).select("trip.*", *values, F.greatest("old_batch", "new_batch").alias("batch"))


def start_corrected_trips(earlier: DataFrame, resent: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write each corrected trip once to a Parquet folder, also across restarts, in a folder for each batch.

    The streams hold conformed rows with source_file, PULocationID and DOLocationID.  The trips of both are kept as
    files beside the checkpoint's own, because a counterpart may arrive at any time: a file can be sent again months
    later.  A batch is compared with the kept trips of its files only, and a replayed batch replaces its own folders.
    """
    spark, kept = earlier.sparkSession, f"{checkpoint}/versions"
    stream = _versions(earlier, False).unionByName(_versions(resent, True))
    schema = T.StructType([*stream.schema.fields, T.StructField("batch", T.LongType())])

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{kept}/batch={batch_id}")
        versions = spark.read.schema(schema).parquet(kept).where(F.col("batch") <= batch_id)
        files = versions.where(F.col("batch") == batch_id).select(F.col("source_file").alias("file")).distinct()
        versions = versions.join(F.broadcast(files), F.col("source_file").eqNullSafe(F.col("file")), "left_semi")
        pairs = corrected_trips(versions).where(F.col("batch") == batch_id).drop("batch")
        pairs.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    return _run(stream.writeStream.foreachBatch(write), checkpoint, None, available_now)
