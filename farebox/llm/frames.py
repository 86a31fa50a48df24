"""Helpers shared by the corpus operators: reading, intermediate tables and row identity."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.sources.storage import new_work_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` stored as Parquet in the shared work folder and read back.

    This cuts the lineage: executors lost later cost a read, not a recomputation.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def _set(spark: SparkSession, **settings: int) -> Iterator[None]:
    """The session's own settings come back afterwards."""
    names = {"arrow": "spark.sql.execution.arrow.maxRecordsPerBatch", "parquet": "spark.sql.parquet.columnarReaderBatchSize"}
    before = {names[x]: spark.conf.get(names[x]) for x in settings}
    for x, value in settings.items():
        spark.conf.set(names[x], str(value))
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def large_rows(spark: SparkSession) -> AbstractContextManager[None]:
    """For jobs run within it on stored rows of megabytes: only two of them are decoded and sent to Python together."""
    return _set(spark, arrow=2, parquet=2)


def whole_texts(spark: SparkSession) -> AbstractContextManager[None]:
    """For jobs run within it that send whole texts to Python: a few hundred of them together."""
    return _set(spark, arrow=250, parquet=250)


def text_digest(text: Column) -> Column:
    """With doc_id it identifies a row; rows equal in both are interchangeable."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def same_document(left: DataFrame, right: DataFrame) -> Column:
    """Join condition on doc_id (NULL matches NULL) and digest."""
    return left["doc_id"].eqNullSafe(right["doc_id"]) & (left["digest"] == right["digest"])


#: Rows of a few short columns that are broadcast at most (tens of MB).
BROADCAST_ROWS = 500_000


def sized(df: DataFrame) -> DataFrame:
    """``df``, marked for broadcast joins if it is proven small; else Spark shuffles both sides."""
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df
