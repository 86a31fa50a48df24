"""Near-duplicate documents by SimHash fingerprints and Golay-code fuzzy hashing.

A fingerprint has 64 bits, and documents link when few of them differ.  To find
the links without comparing all pairs, each fingerprint gets keys that two
close fingerprints must share:

- The bits are cut into one more block than may differ, so at least one block
  is equal in both.  Each block in turn is taken as the exact part of a key.
- The bits beside that block are cut into two segments of 23.  One of them
  holds at most half of the differing bits, that is two.  Every 23-bit word
  lies within 3 bits of one codeword of the perfect Golay code, so the word
  between two segments that differ in two bits does too, and both segments lie
  within 4 bits of that codeword.  The indices of all codewords within 4 bits
  (one or six) complete the keys.

Fingerprints that share a key are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.components import connected_components
from farebox.llm.frames import same_document, text_digest, written

#: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 generates the (23, 12) Golay code.
GOLAY_POLYNOMIAL = 0b110001110101
#: Fingerprints under one key that a task compares directly; more are linked by their neighbourhoods.
CROWD = 16_384


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of the word shingles, repeats included; 0 for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    size = min(shingle_words, len(words))
    starts, stops = (ends - lengths)[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), 65_536):
        hashes = [xxhash.xxh64_intdigest(joined[i:j], 42) for i, j in zip(starts[at : at + 65_536], stops[at : at + 65_536])]
        octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """(doc_id, digest, bits) for every row; ``bits`` is the fingerprint as a signed long."""

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(x.as_py(), shingle_words) for x in batch.column(2)]
            columns = [batch.column(0), batch.column(1), pa.array(bits, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "digest", "bits"])

    rows = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text_digest(F.col("text")).alias("digest"),
        F.col("text").cast("binary").alias("text"),
    )
    return rows.mapInArrow(per_batch, "doc_id long, digest long, bits long")


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words modulo the generator polynomial."""
    left = words.copy()
    for bit in range(22, 10, -1):
        left ^= ((left >> bit) & 1) * (GOLAY_POLYNOMIAL << (bit - 11))
    return left


@cache
def _error_patterns() -> np.ndarray:
    """By syndrome, the patterns of up to 4 bits that lead to a codeword; -1 fills rows with fewer than six."""
    table, found = np.full((2048, 6), -1, np.int64), np.zeros(2048, np.int64)
    for weight in range(5):
        patterns = np.array([sum(1 << b for b in bits) for bits in combinations(range(23), weight)], np.int64)
        for pattern, syndrome in zip(patterns.tolist(), _syndrome(patterns).tolist()):
            table[syndrome, found[syndrome]] = pattern
            found[syndrome] += 1
    return table


def codeword_indices(words: np.ndarray) -> np.ndarray:
    """(n, 6) 12-bit indices of the codewords within 4 bits of each 23-bit word, or -1."""
    patterns = _error_patterns()[_syndrome(words)]
    return np.where(patterns < 0, -1, (words[:, None] ^ patterns) >> 11)


def fuzzy_keys(bits: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys and, for each, the position of its fingerprint in ``bits`` (unsigned 64-bit)."""
    edges = np.linspace(0, 64, max_bits + 2).round().astype(int)
    keys, owners = [], []
    for choice, (low, high) in enumerate(zip(edges[:-1], edges[1:])):
        width = np.uint64(high - low)
        block = (bits >> np.uint64(low)) & np.uint64((1 << int(width)) - 1)
        rest = bits & np.uint64((1 << int(low)) - 1)
        if high < 64:
            rest |= (bits >> np.uint64(high)) << np.uint64(low)
        for half in range(2):
            segment = ((rest >> np.uint64(23 * half)) & np.uint64((1 << 23) - 1)).astype(np.int64)
            indices = codeword_indices(segment)
            at, column = np.nonzero(indices >= 0)
            exact = block.astype(np.int64)[at] & ((1 << 40) - 1)
            keys.append((((exact << 12) | indices[at, column]) << 4) | (2 * choice + half))
            owners.append(at)
    return np.concatenate(keys), np.concatenate(owners)


def _keyed(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bits = batch.column(0).to_numpy(zero_copy_only=False)
        keys, owners = fuzzy_keys(bits.view(np.uint64), max_bits)
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(bits[owners])], ["key", "bits"])


def link_group(bits: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Positions (member, first member) that connect all fingerprints linked within the group."""
    links, left = [], np.arange(len(bits))
    while len(left) > 1:
        first, frontier, left = left[0], left[:1], left[1:]
        while len(frontier) and len(left):
            near = np.zeros(len(left), bool)
            for at in range(0, len(frontier), 256):
                apart = np.bitwise_count(bits[frontier[at : at + 256], None] ^ bits[left][None, :])
                near |= (apart <= max_bits).any(axis=0)
            frontier, left = left[near], left[~near]
            links += [(int(member), int(first)) for member in frontier]
    return links


def _linked(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links among fingerprints that share a key; the input is sorted by key.

    Holds one group at a time.  A group beyond CROWD is passed on as it is.
    """

    def rows(a: np.ndarray, b: np.ndarray, crowded: bool) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(np.full(len(a), crowded))], ["a", "b", "crowded"])

    keys, bits, crowd = np.empty(0, np.int64), np.empty(0, np.int64), None
    for batch in chain(batches, [None]):
        if batch is not None:
            keys = np.concatenate([keys, batch.column(0).to_numpy(zero_copy_only=False)])
            bits = np.concatenate([bits, batch.column(1).to_numpy(zero_copy_only=False)])
        if not len(keys):
            continue
        if crowd is not None and (more := int(np.searchsorted(keys, crowd, "right"))):
            yield rows(bits[:more], bits[:more], True)
            keys, bits = keys[more:], bits[more:]
            if not len(keys):
                continue
        whole = int(np.searchsorted(keys, keys[-1])) if batch is not None else len(keys)
        starts = np.flatnonzero(np.diff(keys[:whole], prepend=keys[0] - 1))
        sizes = np.diff(starts, append=whole)
        pairs = starts[sizes == 2]
        pairs = pairs[np.bitwise_count((bits[pairs] ^ bits[pairs + 1]).view(np.uint64)) <= max_bits]
        a, b = [bits[pairs]], [bits[pairs + 1]]
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            group = bits[start : start + size]
            if links := link_group(group.view(np.uint64), max_bits):
                members, firsts = np.array(links).T
                a.append(group[members])
                b.append(group[firsts])
        yield rows(np.concatenate(a), np.concatenate(b), False)
        keys, bits = keys[whole:], bits[whole:]
        if len(keys) > CROWD:
            crowd = keys[0]
            yield rows(bits, bits, True)
            keys, bits = keys[:0], bits[:0]


def _neighbourhood_links(crowded: DataFrame, max_bits: int) -> DataFrame:
    """Links of crowded fingerprints without comparing them: two of them differ in at most
    ``max_bits`` exactly if some 64-bit point lies within half of that from both."""
    masks = [sum(1 << b for b in bits) for weight in range(max_bits // 2 + 1) for bits in combinations(range(64), weight)]
    flips = np.array(masks, np.uint64).view(np.int64)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column(0).to_numpy(zero_copy_only=False)
            for at in range(0, len(bits), 256):
                own = bits[at : at + 256]
                points = (own[:, None] ^ flips).ravel()
                yield pa.RecordBatch.from_arrays([pa.array(points), pa.array(np.repeat(own, len(flips)))], ["point", "a"])

    near = crowded.select("a").distinct().mapInArrow(spread, "point long, a long")
    shared = near.groupBy("point").agg(F.min("a").alias("b"), F.count("*").alias("n")).where("n > 1")
    return near.join(shared, "point").where("a != b").select("a", "b").distinct()


def fingerprint_links(distinct_bits: DataFrame, max_bits: int = 4) -> DataFrame:
    """(a, b): links that connect every two fingerprints with at most ``max_bits`` differing bits.

    Not every close pair is listed, but close pairs are always connected.
    """
    if max_bits not in (0, 2, 4):
        raise ValueError("max_bits must be 0, 2 or 4")
    keyed = distinct_bits.select("bits").mapInArrow(lambda rows: _keyed(rows, max_bits), "key long, bits long")
    grouped = keyed.repartition("key").sortWithinPartitions("key")
    found = written(grouped.mapInArrow(lambda rows: _linked(rows, max_bits), "a long, b long, crowded boolean"), "links")
    links = found.where("not crowded").select("a", "b")
    crowded = found.where("crowded")
    return links if crowded.isEmpty() else links.union(_neighbourhood_links(crowded, max_bits))


def _grouped(documents: DataFrame, shingle_words: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """Rows (doc_id, digest, bits) of the documents, and (bits, root, first_id) of the fingerprints."""
    rows = written(fingerprints(documents, shingle_words), "fingerprints")
    groups = written(rows.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "fingerprint-groups")
    roots = connected_components(fingerprint_links(groups, max_bits)).withColumnRenamed("node", "bits")
    return rows, groups.join(roots, "bits", "left").withColumn("root", F.coalesce("root", "bits"))


def near_duplicates(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``documents`` (doc_id, text).

    ``fingerprint`` is 16 hex digits; ``component_id`` is the smallest doc_id that can be
    reached over links of at most ``max_bits`` differing bits.  NULL, empty and blank texts
    have fingerprint zero and link like any other.  component_id is NULL only where no row
    of the component has a doc_id.  Repeated rows and further columns are allowed; only
    doc_id and text are read.
    """
    rows, groups = _grouped(documents, shingle_words, max_bits)
    smallest = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    component = groups.join(smallest, "root").select("bits", "component_id")
    return rows.join(component, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``documents`` with one row of each near-duplicate group: the one with the smallest doc_id.

    All columns are kept.  Rows without a doc_id stay only if nothing in their group has one.
    """
    rows, groups = _grouped(documents, shingle_words, max_bits)
    ranked = rows.join(groups.select("bits", "root"), "bits").groupBy("root")
    first = ranked.agg(F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "digest")).alias("first"))
    kept = first.select("first.doc_id", "first.digest")
    own = documents.select(F.struct("*").alias("document"), "doc_id", text_digest(F.col("text")).alias("digest"))
    return own.join(kept, same_document(own, kept), "left_semi").dropDuplicates(["doc_id", "digest"]).select("document.*")
