"""Long byte strings that repeat anywhere in a corpus, found by merging Burrows-Wheeler transforms.

A string of ``length`` bytes that starts at two places has the same smallest hash of short
grams in both.  So the starts are grouped by that minimum into segments, and only segments
that share a minimum can hold equal strings.  Those meet in one task:

- Segments are gathered into shards of bounded size.  Each shard sorts its starts by the
  bytes that follow and keeps its Burrows-Wheeler transform: for every start in this order,
  the symbol before it.  A symbol is a block of BLOCK bytes, known by its hash, so a few
  symbols span the whole length.
- The shards are merged by refining an interleave, the sequence that says which shard the
  next start comes from.  A round sorts it, stably, by the symbols before the starts; after
  as many rounds as the length has blocks it is in order.  No text is compared or sorted again.
- Wherever neighbours in the merged order come to differ, their common prefix ends.  The
  intervals left over are the starts that share all ``length`` bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.frames import text_digest, written

GRAM = 16
BLOCK = 100
#: Bytes of text in a shard, and in shards merged at once unless one minimum holds more.
SHARD, MERGED = 1 << 18, 1 << 23
#: Beyond this many bytes under one minimum, its strings are counted by Spark instead.
CROWD = 1 << 25
#: Bytes of a text looked at in one go.
STRETCH = 1 << 19

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _gram_hashes(text: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the GRAM bytes from each position."""
    words = text.astype(np.uint64)
    for width in (1, 2, 4):
        words = words[:-width] << np.uint64(8 * width) | words[width:]
    mixed = (words[: len(words) - 8] * _MIX) ^ (words[8:] + (words[: len(words) - 8] >> np.uint64(29)))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return (mixed ^ (mixed >> np.uint64(32))) * _MIX


def segments(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of ``length`` bytes, in runs with the same smallest gram: (minimum, first start, starts).

    The starts of one run always hold different strings.
    """
    found = []
    for at in range(0, len(text) - length + 1, STRETCH):
        part = np.frombuffer(text, np.uint8)[at : at + STRETCH + length - 1]
        # The position in the low bits picks the leftmost of equal grams.
        hashes = _gram_hashes(part)
        low = np.uint64((1 << 20) - 1)
        smallest = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
        span, width = length - GRAM + 1, 1
        while 2 * width <= span:
            smallest = np.minimum(smallest[:-width], smallest[width:])
            width *= 2
        if span > width:
            smallest = np.minimum(smallest[: width - span], smallest[span - width :])
        first = np.flatnonzero(np.append(True, smallest[1:] != smallest[:-1]))
        found.append((smallest[first] >> np.uint64(20), first + at, np.diff(first, append=len(smallest))))
    if not found:
        return tuple(np.empty(0, np.int64) for _ in range(3))
    return tuple(np.concatenate(x).astype(np.int64) for x in zip(*found))


def _segment_rows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "digest", "minimum", "content", "first", "starts"]
    for batch in batches:
        for at in range(0, len(batch), 500):
            part, rows = batch.slice(at, 500), []
            for number, text in enumerate(part.column(2)):
                text = text.as_py()
                minimum, first, starts = segments(text, length)
                ends = (first + starts + length - 1).tolist()
                content = [xxhash.xxh3_64_intdigest(text[a:b]) for a, b in zip(first.tolist(), ends)]
                rows.append((np.full(len(first), number), minimum, np.array(content, np.uint64).view(np.int64), first, starts))
            owner, *columns = (np.concatenate(x) for x in zip(*rows))
            keys = part.select([0, 1]).take(pa.array(owner))
            yield pa.RecordBatch.from_arrays([*keys.columns, *map(pa.array, columns)], names)


def _stable_order(symbols: np.ndarray) -> np.ndarray:
    """Stable argsort of 32-bit symbols in two radix passes."""
    order = np.argsort((symbols & np.uint32(0xFFFF)).astype(np.uint16), kind="stable")
    high = (symbols >> np.uint32(16)).astype(np.uint16)
    return order[np.argsort(high[order], kind="stable")]


def _block_hashes(text: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the BLOCK bytes from each position, doubling the width hashed so far."""
    ring = text.astype(np.uint64) + np.uint64(1)
    width, left, start, power = 1, BLOCK, 0, int(_MIX)
    total = np.zeros(len(text) - BLOCK + 1, np.uint64)
    while left:
        if left & 1:
            total *= _MIX
            total += ring[start : start + len(total)]
            start += width
        left >>= 1
        if left:
            ring = ring[:-width] * np.uint64(power) + ring[width:]
            power, width = (power * power + 2) % (1 << 64), width * 2
    total ^= total >> np.uint64(32)
    return total * np.uint64(0xBF58476D1CE4E5B9)


class Shard:
    """The starts of ``length`` bytes in some texts, sorted, with their transform.

    ``before[r]`` holds the symbols before the strings of r blocks, in the order of those strings.
    """

    def __init__(self, texts: list[bytes], length: int):
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.starts = sizes - length + 1
        first = np.cumsum(sizes) - sizes
        places = np.repeat(first - np.cumsum(self.starts) + self.starts, self.starts) + np.arange(self.starts.sum())
        hashes = _block_hashes(np.frombuffer(b"".join(texts), np.uint8))
        self.order, self.before = np.arange(len(places)), []
        whole = np.zeros(len(places), np.uint64)
        for at in range(length - BLOCK, -1, -BLOCK):
            block = hashes[places + at]
            whole = whole * _MIX + block
            self.before.append((block >> np.uint64(32)).astype(np.uint32)[self.order])
            self.order = self.order[_stable_order(self.before[-1])]
        #: A hash of each whole string, in the final order.
        self.whole = whole[self.order]


def merge(shards: list[Shard]) -> tuple[np.ndarray, np.ndarray]:
    """For the starts of all shards, one shard after the other and each in its order: their place
    in the merged order; and for each place the number of its interval of equal strings."""
    source = np.repeat(np.arange(len(shards), dtype=np.uint16), [len(x.order) for x in shards])
    interval, before = np.zeros(len(source), np.int64), np.empty(len(source), np.uint32)
    for symbols in zip(*(x.before for x in shards)):
        before[np.argsort(source, kind="stable")] = np.concatenate(symbols)
        order = _stable_order(before)
        source, interval, sorted_ = source[order], interval[order], before[order]
        interval = np.append(0, np.cumsum((sorted_[1:] != sorted_[:-1]) | (interval[1:] != interval[:-1])))
    return np.argsort(source, kind="stable"), interval


def repeated_starts(texts: list[bytes], copies: np.ndarray, length: int) -> list[np.ndarray]:
    """For each text, which of its starts hold a string of ``length`` bytes found at another start.

    ``copies`` says how often each text occurs.  ``length`` is a multiple of BLOCK.
    """
    groups, size = [[]], 0
    for text in texts:
        if size >= SHARD:
            groups.append([])
            size = 0
        groups[-1].append(text)
        size += len(text)
    shards = [Shard(group, length) for group in groups]
    places, interval = merge(shards)
    offsets = np.cumsum([0, *(len(x.order) for x in shards)])
    owners = np.empty(len(places), np.int64)  # by merged place, the start in the order of the texts
    owners[places] = np.concatenate([x.order + offset for x, offset in zip(shards, offsets)])
    # The symbols are short hashes, so a hash of the whole strings confirms that neighbours are equal.
    whole = np.empty(len(places), np.uint64)
    whole[places] = np.concatenate([x.whole for x in shards])
    interval = np.append(0, np.cumsum((interval[1:] != interval[:-1]) | (whole[1:] != whole[:-1])))
    starts = np.concatenate([x.starts for x in shards])
    repeated = np.empty(len(places), bool)
    repeated[owners] = np.bincount(interval, np.repeat(copies, starts)[owners])[interval] > 1
    return np.split(repeated, np.cumsum(starts)[:-1])


def _runs(flags: np.ndarray) -> np.ndarray:
    """(from, to) of the runs of true values."""
    return np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8))).reshape(-1, 2)


def _covered(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Rows (minimum, content, from, to): runs of repeated starts within each segment.

    The input is sorted by minimum.  Segments of a crowded minimum are passed on with from = -1.
    """

    def rows(columns: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["minimum", "content", "from", "to"])

    def merged(held: list[dict]) -> pa.RecordBatch:
        flags = repeated_starts([x["text"] for x in held], np.array([x["copies"] for x in held]), length)
        runs = [(x["minimum"], x["content"], a, b) for x, own in zip(held, flags) for a, b in _runs(own).tolist()]
        return rows(list(zip(*runs)) if runs else [[]] * 4)

    held, size, own, last = [], 0, 0, None
    for row in chain((x for batch in batches for x in batch.to_pylist()), [None]):
        new = row is None or last is None or row["minimum"] != last["minimum"]
        if held and (row is None or new and size >= MERGED):
            yield merged(held)
            held, size = [], 0
        if row is None:
            return
        if not new and row["content"] == last["content"]:
            continue  # the same segment, read from a repeated row
        own = len(row["text"]) + (0 if new else own)
        last = {x: row[x] for x in ("minimum", "content")}
        held.append(row)
        size += len(row["text"])
        if own > CROWD:
            crowded = [x for x in held if x["minimum"] == row["minimum"]]
            unknown = [-1] * len(crowded)
            yield rows([[x["minimum"] for x in crowded], [x["content"] for x in crowded], unknown, unknown])
            held = held[: len(held) - len(crowded)]
            size = sum(len(x["text"]) for x in held)


def _counted(texts: DataFrame, length: int) -> DataFrame:
    """The rows of _covered for crowded segments: every start is a row, and Spark counts equal strings."""

    def starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                text, n = row["text"], len(row["text"]) - length + 1
                strings = [xxhash.xxh3_128_digest(text[i : i + length]) for i in range(n)]
                same = [pa.array([row[x]] * n, pa.int64()) for x in ("minimum", "content", "copies")]
                columns = [pa.array(strings, pa.binary()), *same, pa.array(range(n), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["string", "minimum", "content", "copies", "from"])

    rows = texts.mapInArrow(starts, "string binary, minimum long, content long, copies long, from long")
    repeated = rows.groupBy("string").agg(F.sum("copies").alias("n")).where("n > 1").select("string")
    return rows.join(repeated, "string", "left_semi").select("minimum", "content", "from", (F.col("from") + 1).alias("to"))


def _segment_texts(documents: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """(minimum, content, copies, text) of the ``wanted`` segments, each read from one document that has it."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 100):
                rows = batch.slice(at, 100).to_pylist()
                found = [
                    (x["minimum"], x["content"], x["copies"], row["text"][x["first"] : x["first"] + x["starts"] + length - 1])
                    for row in rows
                    for x in row["segments"]
                ]
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
                columns = [pa.array(x, kind) for x, kind in zip(zip(*found), kinds)]
                yield pa.RecordBatch.from_arrays(columns, ["minimum", "content", "copies", "text"])

    segment = F.struct("minimum", "content", "copies", "example.first", "example.starts")
    by_document = wanted.groupBy("example.doc_id", "example.digest").agg(F.collect_list(segment).alias("segments"))
    texts = documents.join(by_document, ["doc_id", "digest"]).select("text", "segments")
    return texts.mapInArrow(cut, "minimum long, content long, copies long, text binary")


def remove_repeats(documents: DataFrame, length: int = 400) -> DataFrame:
    """(doc_id, n_bytes, removed, kept) for every row of ``documents`` (doc_id, text).

    A byte is removed if it lies in a string of ``length`` bytes that also starts anywhere else,
    in any row, overlaps included.  Texts are UTF-8; strings never cross texts.  ``removed`` lists
    the longest runs of removed bytes as (start, end), ``kept`` is the rest.  NULL texts are empty,
    and a repeated row counts as a copy.  ``length`` is a multiple of BLOCK.
    """
    if length % BLOCK:
        raise ValueError(f"length must be a multiple of {BLOCK}")
    rows = documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("doc_id"),
        text_digest(F.col("text")).alias("digest"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    )
    found = written(
        rows.where(F.length("text") >= length).mapInArrow(
            lambda x: _segment_rows(x, length),
            "doc_id long, digest long, minimum long, content long, first long, starts long",
        ),
        "segments",
    )
    example = F.first(F.struct("doc_id", "digest", "first", "starts")).alias("example")
    distinct = found.groupBy("minimum", "content").agg(F.count("*").alias("copies"), example)
    shared = found.groupBy("minimum").agg(F.count("*").alias("n")).where("n > 1").select("minimum")
    texts = _segment_texts(rows, written(distinct.join(shared, "minimum", "left_semi"), "shared-segments"), length)

    together = texts.repartition("minimum").sortWithinPartitions("minimum", "content")
    runs = written(
        together.mapInArrow(lambda x: _covered(x, length), "minimum long, content long, from long, to long"), "repeated-runs"
    )
    crowded = runs.where("from < 0").select("minimum").distinct()
    if not crowded.isEmpty():
        more = _counted(texts.dropDuplicates(["minimum", "content"]).join(crowded, "minimum", "left_semi"), length)
        runs = runs.join(crowded, "minimum", "left_anti").union(more)

    span = F.struct((F.col("first") + F.col("from")).alias("start"), (F.col("first") + F.col("to") + length - 1).alias("end"))
    spans = found.join(runs, ["minimum", "content"]).groupBy("doc_id", "digest").agg(F.collect_set(span).alias("spans"))
    return rows.join(spans, ["doc_id", "digest"], "left").select("doc_id", "text", "spans").mapInArrow(
        _cut_out, "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"
    )


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        for at in range(0, len(batch), 500):
            rows = batch.slice(at, 500).to_pylist()
            removed, kept = [], []
            for row in rows:
                runs: list[dict] = []
                for span in sorted(row["spans"] or [], key=lambda x: x["start"]):
                    if runs and span["start"] <= runs[-1]["end"]:
                        runs[-1]["end"] = max(runs[-1]["end"], span["end"])
                    else:
                        runs.append(span)
                edges = [0, *(x[side] for x in runs for side in ("start", "end")), len(row["text"])]
                removed.append(runs)
                kept.append(b"".join(row["text"][a:b] for a, b in zip(edges[::2], edges[1::2])))
            doc_ids = pa.array([None if x["doc_id"] == -(2**63) else x["doc_id"] for x in rows], pa.int64())
            sizes = pa.array([len(x["text"]) for x in rows], pa.int64())
            columns = [doc_ids, sizes, pa.array(removed, kind), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "removed", "kept"])
