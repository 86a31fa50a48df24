"""The corpus jobs: each takes the session and a folder of tables and returns its full result."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import (
    class_model,
    collocations,
    decontamination,
    packing,
    personal_data,
    quality_classifier,
    quality_rules,
    repeats,
    secret_scan,
    simhash,
    token_files,
    vector_codes,
    vector_search,
)
from farebox.llm.frames import read_table
from farebox.sources.storage import new_work_dir

#: Documents scored at least this likely to be good are predicted good.
GOOD_SCORE = 0.3
#: Documents in this fold (of FOLDS, by crc32 of doc_id) are never learned from.
HELD_OUT_FOLD, FOLDS = 0, 5


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-identical documents: 4-word shingles, at most 4 differing fingerprint bits."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), shingle_words=4, max_bits=4)


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences of at most 2048 tokens without padding."""
    pieces = packing.pack_documents(read_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), end_id=1)
    columns = ("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
    return pieces.select(*columns)


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as compressed token files, read them back and digest what they hold."""
    files = new_work_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"), files, end_id=2)
    ids = token_files.read_token_files(spark, files)
    n_tokens = (F.octet_length("ids") / 4).cast("long")
    return ids.select("doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality with a classifier trained on the labels of four folds in five."""
    documents = read_table(spark, folder, "documents")
    held_out = quality_classifier.fold(F.col("doc_id"), FOLDS) == HELD_OUT_FOLD
    model = quality_classifier.fit(documents, read_table(spark, folder, "labels").where(~held_out), "quality")
    scored = documents.select("doc_id", held_out.alias("held_out"), quality_classifier.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """List the documents that contain benchmark items, with each item and how much of it matches."""
    found = decontamination.contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "item_id", "n_words", "n_equal")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measure every document and judge it by the cascade of quality rules."""
    return quality_rules.judge(read_table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Find the secrets of every document, with counts by kind and digests of the spans."""
    found = secret_scan.scan(read_table(spark, folder, "documents"))
    return _span_digests(found.withColumnRenamed("secrets", "spans"), secret_scan.BASE)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Find personal data in every document, with counts by kind and digests of the spans."""
    return _span_digests(personal_data.find(read_table(spark, folder, "documents")), personal_data.BASE)


def _span_digests(found: DataFrame, base: Sequence[str]) -> DataFrame:
    """Counts of the ``base`` kinds, a hash of their spans, and all spans as text."""
    counts = [F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in base]
    own = _listed(F.filter("spans", lambda x: x["kind"].isin(*base)))
    return found.select("doc_id", *counts, F.sha2(own, 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def _listed(spans: Column) -> Column:
    """kind:start:end of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every string of 400 bytes that occurs twice in the corpus, and digest what is left."""
    rows = repeats.remove_repeats(read_table(spark, folder, "documents"), length=400)
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    n_spans = F.size("removed").cast("long")
    return rows.select("doc_id", "n_bytes", n_removed.alias("n_removed"), n_spans.alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a class-based language model trained on six folds in seven."""
    documents = read_table(spark, folder, "documents")
    held_out = quality_classifier.fold(F.col("doc_id"), 7) == 2
    model, scored = class_model.train_and_score(documents.withColumn("held_out", held_out), F.col("held_out"), ["doc_id", "held_out"])
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score")


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Compress all embeddings to codes of four bytes, with their errors and a digest of the codebooks."""
    coded, books = vector_codes.compress(read_table(spark, folder, "embeddings"))
    return coded.select("vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth embedding, find the five others that point most nearly the same way."""
    embeddings = read_table(spark, folder, "embeddings")
    return vector_search.search(vector_search.build(embeddings, k=5), embeddings.where("vec_id % 50 = 0"), k=5)


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the phrases of two and three words that belong together, in each language of the documents."""
    return collocations.mine(read_table(spark, folder, "documents"))
