"""The partitioned trip table and drift-tolerant reads of landed files."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from operator import and_
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.operators.conform import MissingColumnError, conform, union_batches
from farebox.schema import CLEAN_COLUMNS, PARTITION_KEYS, TABLE_SCHEMA, TRIP_COLUMNS, ColumnSpec
from farebox.sources.storage import arrow_filesystem, as_uri


#: Shuffle partitions that rows are dealt into for a write, at most.  With more than this many Spark sorts all rows
#: that a task reads before it sends them (``spark.shuffle.sort.bypassMergeThreshold``); until then it holds none.
DEALT = 200


def read_table(
    spark: SparkSession, path: str, schema: T.StructType = TABLE_SCHEMA, columns: Sequence[str] = CLEAN_COLUMNS
) -> DataFrame:
    """The stored table with its fixed schema, columns in the documented order.

    Partition values come from the ``trip_year=/trip_month=`` folder names, so
    filters on them prune folders before any file is opened.
    """
    return spark.read.schema(schema).parquet(path).select(*columns)


def write_partitions(
    df: DataFrame, path: str, keys: Sequence[str] = PARTITION_KEYS, mode: str = "dynamic"
) -> int:
    """Write ``df`` partitioned by ``keys`` and return the number of rows written.

    ``mode`` is ``dynamic`` (replace exactly the partitions that receive rows,
    keep the rest), ``append`` or ``new`` (fail if the folder exists).  A
    ``rebalance`` on the keys gathers each partition's rows into few files while
    adaptive execution still splits a partition that holds a large share of the
    data.  The row count is observed during the write, without a second scan.
    """
    dealt = min(DEALT, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    observation = Observation("rows_written")
    observed = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    writer = observed.hint("rebalance", dealt, *keys).write.partitionBy(*keys)
    if mode == "dynamic":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    elif mode == "append":
        writer = writer.mode("append")
    elif mode == "new":
        writer = writer.mode("errorifexists")
    else:
        raise ValueError(f"unknown write mode {mode!r}")
    writer.parquet(path)
    return int(_observed(observation).get("rows", 0))


def _observed(observation: Observation) -> dict[str, int]:
    """The observed counts; none if Spark found that there are no rows and left the observation out of the plan."""
    try:
        return observation.get
    except Py4JJavaError as error:
        if error.java_exception.getClass().getName() != "java.lang.AssertionError":
            raise
        return {}


def replace_partitions(df: DataFrame, path: str, partitions: Sequence[dict[str, int]]) -> int:
    """Replace the given partitions (values by key) of a table by the rows of ``df``, all of which lie in them.

    A partition without rows is left empty; Spark's dynamic overwrite alone would keep its old rows.
    Returns the number of rows written.
    """
    if not partitions:
        return 0
    keys, observation = list(partitions[0]), Observation("rows_by_partition")
    inside = [reduce(and_, [F.col(key) == value for key, value in x.items()]) for x in partitions]
    rows = df.observe(observation, *[F.count_if(x).alias(f"n{i}") for i, x in enumerate(inside)])
    written = write_partitions(rows, path, keys)
    nothing = df.drop(*keys).limit(0)
    for i, values in enumerate(partitions):
        if not _observed(observation).get(f"n{i}"):
            folder = "/".join(f"{key}={value}" for key, value in values.items())
            nothing.write.mode("overwrite").parquet(f"{path}/{folder}")
    return written


def _signature(uri: str, specs: list[tuple[str, str]]) -> str:
    """Names and Arrow types of a file's required columns, read from its footer."""
    import pyarrow.parquet as pq

    fs, fpath = arrow_filesystem(uri)
    schema = pq.read_schema(fpath, filesystem=fs)
    parts = []
    for source, _kind in specs:
        names = [n for n in schema.names if n == source] or [n for n in schema.names if n.lower() == source.lower()]
        parts.append(f"{names[0]}:{schema.field(names[0]).type}" if len(names) == 1 else f"{source}:MISSING")
    return "|".join(parts)


def _schema_signatures(specs: list[tuple[str, str]]):
    """mapInPandas body: the signature of each file in the batch."""

    def run(batches):
        import pandas as pd

        for batch in batches:
            yield pd.DataFrame({"uri": batch["uri"], "signature": [_signature(u, specs) for u in batch["uri"]]})

    return run


def group_by_schema(
    spark: SparkSession, uris: Sequence[str], columns: Sequence[ColumnSpec] = TRIP_COLUMNS
) -> dict[str, list[str]]:
    """Group files by the names and types of their required columns.

    Below Spark's parallel-discovery threshold the footers are read on the
    driver; above it they are read on the executors, one task per slice of the
    file list, and only (file, signature) pairs come back.  A file missing a
    required column raises :class:`MissingColumnError` naming it.
    """
    specs = [(c.source, c.kind) for c in columns]
    threshold = int(spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.threshold", "32"))
    if len(uris) < threshold:
        pairs = [(u, _signature(u, specs)) for u in uris]
    else:
        files = spark.createDataFrame([(u,) for u in uris], "uri string")
        files = files.repartition(max(1, min(len(uris), spark.sparkContext.defaultParallelism)))
        rows = files.mapInPandas(_schema_signatures(specs), "uri string, signature string").collect()
        pairs = [(r["uri"], r["signature"]) for r in rows]
    groups: dict[str, list[str]] = defaultdict(list)
    for uri, signature in pairs:
        if ":MISSING" in signature:
            missing = [p.split(":")[0] for p in signature.split("|") if p.endswith(":MISSING")]
            raise MissingColumnError(f"{uri} lacks required column(s) {missing}")
        groups[signature].append(uri)
    return {sig: sorted(paths) for sig, paths in groups.items()}


def landed_batches(
    spark: SparkSession,
    root: str,
    relative_paths: Sequence[str],
    columns: Sequence[ColumnSpec] = TRIP_COLUMNS,
    source: str = "source_file",
) -> list[DataFrame]:
    """Raw landed files as batches: one scan per group of files sharing column types.

    Each batch keeps its files' own types and gets ``source`` holding each
    row's path relative to ``root``.
    """
    if not relative_paths:
        raise FileNotFoundError(f"no files to read under {root}")
    root_uri = as_uri(root.rstrip("/"))
    uris = [f"{root_uri}/{p}" for p in relative_paths]
    root_path = urlparse(root_uri).path.rstrip("/")
    relative = F.regexp_extract(F.col("_metadata.file_path"), relative_path_pattern(root_path), 1)
    return [spark.read.parquet(*paths).withColumn(source, relative) for paths in group_by_schema(spark, uris, columns).values()]


def scan_landed(
    spark: SparkSession,
    root: str,
    relative_paths: Sequence[str],
    columns: Sequence[ColumnSpec] = TRIP_COLUMNS,
    source: str = "source_file",
) -> DataFrame:
    """Read landed files, each under its own column types, as one conformed set.

    Each scan of :func:`landed_batches` is conformed on its own and the scans
    are combined by name.
    """
    batches = landed_batches(spark, root, relative_paths, columns, source)
    return union_batches(conform(b, columns, keep=[source]) for b in batches)


def relative_path_pattern(root_path: str) -> str:
    """Regex capturing a file URI's path below ``root_path`` (any scheme and authority)."""
    return "^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/]*)?" + _regex_quote(root_path) + "/(.*)$"


def _regex_quote(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch not in "/_-" else ch for ch in text)
