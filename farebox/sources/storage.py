"""Shared working folders for jobs that write intermediate or output data.

Jobs that need a folder of their own (stream checkpoints, a quarantine, a
scratch copy) take it under ``spark.checkpoint.dir``, which a cluster points at
storage every executor can reach.  Only a local-mode session without that
setting gets a fresh temporary folder, set as its checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid
from urllib.parse import urlparse

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, which all executors share."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at storage shared by all executors")
    folder = tempfile.mkdtemp(prefix="farebox-")
    sc.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A folder path unique to this call, under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/farebox/{label}-{uuid.uuid4().hex[:12]}"


# Hadoop scheme names that pyarrow knows under another name.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3", "gs": "gs", "abfss": "abfss", "hdfs": "hdfs", "file": "file"}


def as_uri(path: str) -> str:
    """``path`` as a URI; bare paths are local files."""
    return path if urlparse(path).scheme else "file://" + path


def arrow_filesystem(path: str):
    """(pyarrow file system, path inside it) for a Spark/Hadoop path or URI."""
    import pyarrow.fs as pafs

    uri = as_uri(path)
    scheme = urlparse(uri).scheme
    arrow_scheme = _ARROW_SCHEMES.get(scheme, scheme)
    if arrow_scheme != scheme:
        uri = arrow_scheme + uri[len(scheme) :]
    if scheme == "file" and uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:") :]
    return pafs.FileSystem.from_uri(uri)
