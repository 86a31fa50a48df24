"""Where a lake folder keeps its tables.

A lake folder holds one Parquet dataset per table name: the raw trips in base
column types (``trip_records``), raw trips whose types drifted
(``trip_records_drifted``), files that the source sent again
(``trip_records_resent``), the stored trip table (``trip_table``) and the
listing of the landing zone (``landed_files``).  Raw rows carry the landing
path of the file they came from in ``source_file``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from farebox.operators.conform import conform, union_batches
from farebox.sources.lake import read_table
from farebox.sources.storage import arrow_filesystem

RAW_TABLES = ("trip_records", "trip_records_drifted")
RESENT_TABLE = "trip_records_resent"


@dataclass(frozen=True)
class LakeFolder:
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def stream_location(self, name: str) -> tuple[str, str]:
        """(folder, file-name glob) of a table for Spark's file stream source.

        A table stored as one file is picked out of the lake folder by name; a
        table stored as a folder of part files is streamed from that folder.
        """
        import pyarrow.fs as pafs

        fs, inner = arrow_filesystem(self.path(name))
        if fs.get_file_info(inner).type == pafs.FileType.Directory:
            return self.path(name), "*.parquet"
        return self.root, f"{name}.parquet"

    def raw_batches(self, spark: SparkSession) -> list[DataFrame]:
        """Raw trips, one DataFrame per physical schema, each read under its own types."""
        return [spark.read.parquet(self.path(name)) for name in RAW_TABLES]

    def drifted(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path("trip_records_drifted"))

    def resent(self, spark: SparkSession) -> DataFrame:
        """Rows of the files that the source sent again, as delivered."""
        return spark.read.parquet(self.path(RESENT_TABLE))

    def conformed(self, spark: SparkSession, keep: tuple[str, ...] = ("source_file",)) -> DataFrame:
        """Every raw row on the five standard columns (plus ``keep``), nothing dropped."""
        return union_batches(conform(b, keep=keep) for b in self.raw_batches(spark))

    def trips(self, spark: SparkSession) -> DataFrame:
        """The stored trip table in its documented column order."""
        return read_table(spark, self.path("trip_table"))

    def listing(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path("landed_files")).select("path", "size_bytes", "modified_at")
