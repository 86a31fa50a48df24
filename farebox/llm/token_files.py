"""A corpus as compressed binary files of token ids.

A folder of token files holds, per partition, one file of rANS blocks in ascending
doc_id order, and a Parquet index with a row for each block.  Blocks share one frequency
table but can be read alone, so a training job can fetch any of them in any order.
A file counts only once the index names it: what a failed task attempt left is ignored.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.frames import written
from farebox.llm.rans import Coder, frequency_table
from farebox.llm.tokens import encoder
from farebox.sources.storage import arrow_filesystem

#: A block is closed when it holds this many ids; documents are never split.
BLOCK_IDS = 1 << 20

_INDEX = (
    "part int, path string, at long, size long, first_id long, n_ids long, "
    "doc_ids array<long>, lengths array<long>"
)


def token_table(documents: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """(doc_id, ids) of every document: little-endian 16-bit ids, or 32-bit ones for large vocabularies."""

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = _id_type(tokenizer, end_id)
        end = np.array([end_id], kind).tobytes()
        for batch in batches:
            for at in range(0, len(batch), 1_000):
                part = batch.slice(at, 1_000)
                packed = [x.astype(kind).tobytes() + end for x in encoder(tokenizer).encode(part.column(1).to_pylist())]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(packed, pa.binary())], ["doc_id", "ids"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(per_task, "doc_id long, ids binary")


def _id_type(tokenizer: str, end_id: int) -> str:
    return "<u2" if _symbols(tokenizer, end_id) <= 1 << 16 else "<u4"


def _symbols(tokenizer: str, end_id: int) -> int:
    return max(encoder(tokenizer).vocabulary_size, end_id + 1)


def _id_counts(tokens: DataFrame, kind: str, symbols: int) -> np.ndarray:
    """How often each id occurs; the driver gets one number for each id of the vocabulary."""

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(symbols, np.int64)
        for batch in batches:
            for at in range(0, len(batch), 1_000):
                ids = b"".join(batch.column(0).slice(at, 1_000).to_pylist())
                counts += np.bincount(np.frombuffer(ids, kind), minlength=symbols)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["id", "n"])

    counts = np.zeros(symbols, np.int64)
    for id_, n in tokens.select("ids").mapInArrow(per_task, "id long, n long").groupBy("id").agg(F.sum("n")).collect():
        counts[id_] = n
    return counts


def write_token_files(documents: DataFrame, tokenizer: str, folder: str, end_id: int) -> None:
    """Writes all ``documents`` (doc_id, text) into the new ``folder``, each ending with ``end_id``.

    A NULL text is empty and a NULL doc_id comes first; repeated rows are written as often as they occur.
    """
    kind, symbols = _id_type(tokenizer, end_id), _symbols(tokenizer, end_id)
    tokens = written(token_table(documents, tokenizer, end_id), "token-ids")
    table = frequency_table(_id_counts(tokens, kind, symbols))

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, coder = TaskContext.get().partitionId(), Coder(table)
        files, inside = arrow_filesystem(folder)
        name = f"part-{part:05d}-{uuid.uuid4().hex[:12]}.rans"
        files.create_dir(inside, recursive=True)
        at = first = 0
        with files.open_output_stream(f"{inside}/{name}") as out:
            for doc_ids, texts in _blocks(batches, kind):
                lengths, ids = [len(x) for x in texts], np.concatenate(texts)
                block = coder.encode(ids)
                out.write(block)
                row = [part, f"{folder}/{name}", at, len(block), first, len(ids), doc_ids, lengths]
                yield pa.RecordBatch.from_pylist([dict(zip(_schema().names, row))], _schema())
                at, first = at + len(block), first + len(ids)

    ordered = tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(per_task, _INDEX).write.parquet(f"{folder}/index")
    spark = documents.sparkSession
    spark.createDataFrame([(table.astype("<u4").tobytes(),)], "frequencies binary").write.parquet(f"{folder}/table")


def _schema() -> pa.Schema:
    kinds = {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "array<long>": pa.list_(pa.int64())}
    return pa.schema([(x.split()[0], kinds[x.split()[1]]) for x in _INDEX.split(", ")])


def _blocks(batches: Iterator[pa.RecordBatch], kind: str) -> Iterator[tuple[list, list[np.ndarray]]]:
    doc_ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
            doc_ids.append(doc_id)
            texts.append(np.frombuffer(ids.as_buffer(), kind))
            size += len(texts[-1])
            if size >= BLOCK_IDS:
                yield doc_ids, texts
                doc_ids, texts, size = [], [], 0
    if texts:
        yield doc_ids, texts


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, ids) of every document: ``start`` counts the ids of all documents before it,
    ``ids`` are little-endian unsigned 32-bit integers.  Blocks are decoded in parallel."""
    index = spark.read.parquet(f"{folder}/index")
    table = np.frombuffer(spark.read.parquet(f"{folder}/table").first()[0], "<u4")
    sizes = dict(index.groupBy("part").agg(F.sum("n_ids")).collect())  # one number for each file
    before = dict(zip(sorted(sizes), accumulate([0, *(sizes[x] for x in sorted(sizes))])))

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(table)
        for batch in batches:
            for block in batch.to_pylist():
                files, inside = arrow_filesystem(block["path"])
                with files.open_input_file(inside) as source:
                    ids = coder.decode(source.read_at(block["size"], block["at"])).astype("<u4")
                ends = np.cumsum(block["lengths"])
                starts = ends - block["lengths"]
                texts = [ids[a:b].tobytes() for a, b in zip(starts.tolist(), ends.tolist())]
                columns = [
                    pa.array(block["doc_ids"], pa.int64()),
                    pa.array(starts + before[block["part"]] + block["first_id"]),
                    pa.array(texts, pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids"])

    return index.repartition(F.col("part"), F.col("at")).mapInArrow(per_task, "doc_id long, start long, ids binary")
