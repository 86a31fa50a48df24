"""The corpus pipeline: raw documents in, packed training sequences out.

Each stage takes (spark, docs, folder), where docs is what the stage before kept and
folder holds the further tables.  All but the last return rows in the columns of docs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import decontamination, packing, quality_classifier, secret_scan, simhash
from farebox.llm.frames import read_table, written

#: Documents scored less likely than this to be good are dropped.
GOOD_SCORE = 0.3


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the documents that a classifier trained on the labels finds good."""
    model = quality_classifier.fit(docs, read_table(spark, folder, "labels"), "quality")
    return docs.where(quality_classifier.score(F.col("text"), model) >= GOOD_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs, shingle_words=4, max_bits=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that contain benchmark items."""
    return decontamination.without_contaminated(docs, read_table(spark, folder, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces secrets in the texts; every document stays."""
    masked = secret_scan.redact(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts and places the documents' token ids into training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=1)


STAGES = [
    ("drop_low_quality", drop_low_quality),
    ("drop_near_duplicates", drop_near_duplicates),
    ("drop_benchmark_leaks", drop_benchmark_leaks),
    ("mask_secrets", mask_secrets),
    ("pack", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents in ``folder``; each result is stored and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name)
    return docs
