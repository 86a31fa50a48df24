"""Packing token sequences for training by vector bin packing.

A training sequence has several limits at once: its tokens, the segments that share it
(each needs an attention boundary) and the tokens that bear loss.  The dot-product
heuristic fills one sequence at a time with the example whose demands best match what
is left of all limits, so short, long and loss-heavy examples mix.  An example that
exceeds what is left is cut, so sequences end exactly full.  What cannot fill a
sequence is cut at powers of two, which training batches need not pad.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.tokens import encoder

#: Examples among which a task chooses the next one.
POOL = 2_048

PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, loss_tokens long"
)


@dataclass(frozen=True)
class Limits:
    """What one sequence holds at most."""

    tokens: int = 2_048
    segments: int = 64
    loss_tokens: int = 2_048


class Pool:
    """Pieces waiting for a sequence: rows of (example, start, end, first loss-bearing position)."""

    def __init__(self, limits: Limits):
        self.limits = limits
        self.waiting = np.empty((0, 4), np.int64)

    def add(self, pieces: list[tuple[int, int, int, int]]) -> None:
        if pieces:
            self.waiting = np.concatenate([self.waiting, np.array(pieces, np.int64)])

    def next_sequence(self) -> list[tuple[int, int, int, int]]:
        """Takes the pieces of one sequence out of the pool."""
        limits, chosen = self.limits, []
        tokens, segments, loss = limits.tokens, limits.segments, limits.loss_tokens
        while len(self.waiting) and tokens and segments and loss:
            example, start, end, loss_from = self.waiting.T
            lengths, bearing = end - start, end - np.maximum(start, np.minimum(loss_from, end))
            match = lengths * (tokens / limits.tokens**2) + segments / limits.segments**2
            match += bearing * (loss / limits.loss_tokens**2)
            fits = (lengths <= tokens) & (bearing <= loss)
            best = int(np.argmax(np.where(fits, match, -1.0) if fits.any() else match))
            example, start, end, loss_from = self.waiting[best].tolist()
            stop = min(end, start + tokens, max(start, loss_from) + loss)
            self._replace(best, (example, stop, end, loss_from))
            chosen.append((example, start, stop, loss_from))
            tokens, segments, loss = tokens - (stop - start), segments - 1, loss - max(0, stop - max(start, loss_from))
        used = limits.tokens - tokens
        self._give_back(chosen, used - (1 << used.bit_length() - 1) if tokens and used else 0)
        return chosen

    def _replace(self, at: int, rest: tuple[int, int, int, int]) -> None:
        """What is left of a cut piece takes its place; a used-up piece goes."""
        if rest[1] < rest[2]:
            self.waiting[at] = rest
        else:
            self.waiting[at] = self.waiting[-1]
            self.waiting = self.waiting[:-1]

    def _give_back(self, chosen: list[tuple[int, int, int, int]], surplus: int) -> None:
        while surplus:
            example, start, end, loss_from = chosen.pop()
            cut = max(start, end - surplus)
            surplus -= end - cut
            self.add([(example, cut, end, loss_from)])
            if cut > start:
                chosen.append((example, start, cut, loss_from))


def pack(examples: Iterator[tuple[int | None, np.ndarray, int]], limits: Limits, first_sequence: int = 0) -> Iterator[tuple]:
    """Rows of PIECES for examples of (doc_id, ids, first loss-bearing position).

    Holds at most POOL examples beside those that wait for their last piece.
    """
    pool, held, sequence = Pool(limits), {}, first_sequence

    def placed(pieces: list[tuple[int, int, int, int]]) -> Iterator[tuple]:
        offset = 0
        for number, start, end, loss_from in pieces:
            doc_id, ids, left = held[number]
            bearing = max(0, end - max(start, loss_from))
            yield doc_id, start, end - start, ids[start:end].tobytes(), len(ids), sequence, offset, bearing
            offset += end - start
            held[number] = (doc_id, ids, left - (end - start))
            if left == end - start:
                del held[number]

    for number, (doc_id, ids, loss_from) in enumerate(examples):
        held[number] = (doc_id, ids, len(ids))
        pool.add([(number, 0, len(ids), loss_from)])
        while len(pool.waiting) >= POOL:
            yield from placed(pool.next_sequence())
            sequence += 1
    while len(pool.waiting):
        yield from placed(pool.next_sequence())
        sequence += 1


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int = 1, limits: Limits = Limits()) -> DataFrame:
    """Pieces of all ``documents`` (doc_id, text), each with its place in a sequence.

    Every document is its ids and then ``end_id``, all of them bearing loss.  Each id lies
    in exactly one piece; ``ids`` holds a piece's ids as little-endian unsigned 32-bit
    integers.  Each task packs its own documents, so nothing is shuffled.  A NULL text is
    empty and still has its end id; a NULL doc_id is kept; repeated rows are packed
    as often as they occur.
    """

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def examples():
            for batch in batches:
                for at in range(0, len(batch), 1_000):
                    part = batch.slice(at, 1_000)
                    encoded = encoder(tokenizer).encode(part.column(1).to_pylist())
                    for doc_id, ids in zip(part.column(0).to_pylist(), encoded):
                        yield doc_id, np.append(ids, np.uint32(end_id)), 0

        rows, names = [], [x.split()[0] for x in PIECES.split(", ")]
        kinds = [pa.binary() if x.endswith(" binary") else pa.int64() for x in PIECES.split(", ")]
        for row in pack(examples(), limits, TaskContext.get().partitionId() << 33):
            rows.append(row)
            if len(rows) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names)

    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(per_task, PIECES)
