"""Word sequences that belong together, found by counting candidates with tries.

A phrase can only be frequent if its parts are.  So candidates grow level by level: hashes of
words, pairs and triples are counted, each level only where both shorter parts may be
frequent.  Equal hashes can let in a rare phrase but never lose a frequent one.  The candidates
of some texts go into a double-array trie, which is walked from all places of these texts at once
to count each phrase exactly, and the counts of all texts are added up.  So every text is walked
once, however many candidates there are in all.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Collection, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm import word_trie
from farebox.llm.frames import large_rows, sized, whole_texts, written

#: Words that are stored and worked on together.
TOKENS = 400_000
#: Phrases in a trie; if texts that are worked on together hold more, they take further tries.
PHRASES = 500_000
#: Size of the filters that tell which hashes may be frequent, as a power of two.
FILTER_BITS = 27
#: Ranges into which hashes are dealt to be counted, as a power of two.
RANGE_BITS = 9
#: Hashes that a task counts together before it sends them.
HASHES = 4_000_000
#: Multiplies the hash of a phrase before the next word is added.
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Lower case for A-Z, a full stop for what ends a piece, and a space for tabs.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz......... ")


def _numbered(documents: DataFrame) -> DataFrame:
    """(lang, words, hashes, codes, n_words): the texts of many documents as numbers into their own list of words.

    The number 0 ends a piece.  The hashes are those of the words and differ between languages.
    """

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, codes, n = {}, defaultdict(list), 0

        def rows() -> pa.RecordBatch:
            own = [np.concatenate(x) for x in codes.values()]
            columns = [
                pa.array(list(codes), pa.string()),
                pa.array([list(numbers[lang]) for lang in codes], pa.list_(pa.binary())),
                pa.array([_hashes(lang, numbers[lang]).tobytes() for lang in codes], pa.binary()),
                pa.array([x.astype(np.int32).tobytes() for x in own], pa.binary()),
                pa.array([np.count_nonzero(x) for x in own], pa.int64()),
            ]
            return pa.RecordBatch.from_arrays(columns, ["lang", "words", "hashes", "codes", "n_words"])

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if lang not in numbers:
                    numbers[lang] = defaultdict(count(1).__next__, {b".": 0})
                words = (text.as_py().translate(_PLAIN).replace(b".", b" . ") + b" .").split()
                codes[lang].append(np.fromiter(map(numbers[lang].__getitem__, words), np.int64, len(words)))
                n += len(words)
                if n >= TOKENS:
                    yield rows()
                    numbers, codes, n = {}, defaultdict(list), 0
        if n:
            yield rows()

    rows = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    with whole_texts(documents.sparkSession):
        return written(rows.mapInArrow(per_task, "lang string, words array<binary>, hashes binary, codes binary, n_words long"), "numbered-texts")


def _hashes(lang: str, words: Collection[bytes]) -> np.ndarray:
    seed = zlib.crc32(lang.encode())
    return np.fromiter((xxhash.xxh3_64_intdigest(x, seed) for x in words), np.uint64, len(words))


def _levels(hashes: bytes, codes: bytes, filters: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For 1, 2 and more words: the places where a phrase of so many words may be frequent, and the hashes there.

    It may be where both of its parts that are a word shorter pass their filter.
    """
    words, codes = np.frombuffer(hashes, np.uint64), np.frombuffer(codes, np.int32)
    places = np.flatnonzero(codes)
    hashes = words[codes[places]]
    yield places, hashes
    for length, known in enumerate(filters, 2):
        passes = _in_filter(words, known)[codes[places]] if length == 2 else _in_filter(hashes, known)
        places, hashes = places[passes], hashes[passes]
        both = np.flatnonzero(np.diff(places) == 1)
        places, hashes = places[both], hashes[both] * _FACTOR + words[codes[places[both] + length - 1]]
        yield places, hashes


def _in_filter(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    bit = hashes >> np.uint64(64 - FILTER_BITS)
    return (known[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _filter(texts: DataFrame, filters: list[np.ndarray], least: int) -> np.ndarray:
    """The filter of the next level: a bit for every hash that occurs ``least`` times.

    The hashes are dealt into ranges by their first bits, and each task sends those of a range packed
    in one row: the next 32 bits of each hash, and its count up to ``least``.  A range is also a
    stretch of the filter.
    """
    sent = texts.sparkSession.sparkContext.broadcast(filters)
    kind = np.min_scalar_type(least)

    def packed(hashes: list[np.ndarray]) -> pa.RecordBatch:
        found, n = np.unique(np.concatenate(hashes) >> np.uint64(32 - RANGE_BITS), return_counts=True)
        ranges, first = np.unique(found >> np.uint64(32), return_index=True)
        columns = [[x.tobytes() for x in np.split(column, first[1:])] for column in (found.astype(np.uint32), np.minimum(n, least).astype(kind))]
        return pa.RecordBatch.from_arrays([pa.array(ranges.astype(np.int64)), *(pa.array(x, pa.binary()) for x in columns)], ["range", "hashes", "n"])

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n = [], 0
        for batch in batches:
            for words, codes in zip(*batch.columns):
                *_, (_, hashes) = _levels(words.as_py(), codes.as_py(), sent.value)
                waiting.append(hashes)
                n += len(hashes)
                if n >= HASHES:
                    yield packed(waiting)
                    waiting, n = [], 0
        if n:
            yield packed(waiting)

    def marked(rows: pa.Table) -> pa.Table:
        hashes, n = (np.frombuffer(b"".join(rows[name].to_pylist()), x) for name, x in (("hashes", np.uint32), ("n", kind)))
        found, number = np.unique(hashes, return_inverse=True)
        frequent = found[np.bincount(number, weights=n) >= least]
        bits = np.zeros(1 << FILTER_BITS - RANGE_BITS, np.uint8)
        bits[frequent >> np.uint32(32 + RANGE_BITS - FILTER_BITS)] = 1
        return pa.table([rows["range"].slice(0, 1), pa.array([np.packbits(bits, bitorder="little").tobytes()])], ["range", "bits"])

    rows = texts.select("hashes", "codes").mapInArrow(per_task, "range long, hashes binary, n binary")
    with large_rows(texts.sparkSession):
        found = rows.groupBy("range").applyInArrow(marked, "range long, bits binary").toArrow()
    known = np.zeros((1 << RANGE_BITS, 1 << FILTER_BITS - RANGE_BITS - 3), np.uint8)
    for number, bits in zip(found["range"].to_pylist(), found["bits"].to_pylist()):
        known[number] = np.frombuffer(bits, np.uint8)
    return known.ravel()


def _candidates(words: pa.Array, hashes: bytes, codes: bytes, filters: list[np.ndarray]) -> pa.Array:
    """The different phrases of some texts that may be frequent."""
    levels, codes = _levels(hashes, codes, filters[:-1]), np.frombuffer(codes, np.int32)
    next(levels)
    own = np.flatnonzero(_in_filter(np.frombuffer(hashes, np.uint64), filters[0]))
    found = [words.take(pa.array(own[own > 0]))]
    for length, ((places, hashes), known) in enumerate(zip(levels, filters[1:]), 2):
        passes = _in_filter(hashes, known)
        order = np.argsort(hashes[passes])
        places, hashes = places[passes][order], hashes[passes][order]
        # One place for each hash, and every other whose words differ from the place before it in spite of its hash.
        new = np.diff(hashes, prepend=~hashes[:1]) != 0
        for i in range(length):
            new |= np.diff(codes[places + i], prepend=-1) != 0
        found.append(pc.binary_join_element_wise(*[words.take(pa.array(codes[places[new] + i])) for i in range(length)], b" "))
    return pc.unique(pa.concat_arrays(found))


def _counted(texts: DataFrame, filters: list[np.ndarray]) -> DataFrame:
    """(lang, phrase, a): how often each phrase occurs that may be frequent."""
    sent = texts.sparkSession.sparkContext.broadcast(filters)

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, words, hashes, codes in zip(*batch.columns):
                phrases = _candidates(words.values, hashes.as_py(), codes.as_py(), sent.value)
                for start in range(0, len(phrases), PHRASES):
                    own = phrases.slice(start, PHRASES)
                    groups = pa.repeat(lang, len(own))
                    a = word_trie.build(groups, own).counts(lang.as_py(), words.values, np.frombuffer(codes.as_py(), np.int32))
                    yield pa.RecordBatch.from_arrays([groups, own, pa.array(a)], ["lang", "phrase", "a"])

    found = texts.select("lang", "words", "hashes", "codes").mapInArrow(per_task, "lang string, phrase binary, a long")
    return found.groupBy("lang", "phrase").agg(F.sum("a").alias("a"))


def _joined(words: Column) -> Column:
    return F.array_join(words, " ")


def _scored(frequent: DataFrame) -> DataFrame:
    """(lang, phrase, words, a, l, r, score) of the phrases of two and more words, by their lowest-scoring cut."""
    parts = sized(frequent.select("lang", "phrase", "a"))
    cut = F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")
    cuts = frequent.where(F.size("words") > 1).select("lang", "phrase", "words", "a", cut)
    cuts = cuts.withColumn("left", _joined(F.slice("words", F.lit(1), F.col("k"))))
    cuts = cuts.withColumn("right", _joined(F.slice("words", F.col("k") + 1, F.size("words"))))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.select("lang", F.col("phrase").alias(side), F.col("a").alias(count)), ["lang", side])
    a, l, r = (F.col(x).cast("decimal(16,0)") for x in "alr")
    score = F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), l * r)
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("lang", "phrase").agg(F.first("words").alias("words"), F.first("a").alias("a"), lowest).select("lang", "phrase", "words", "a", "cut.l", "cut.r", "cut.score")


def _covered(scored: DataFrame, longest: int) -> DataFrame:
    """(lang, phrase, most): how often the most frequent longer phrase occurs that holds a phrase."""
    inner = [
        F.when(F.size("words") >= max(length + 1, at + length - 1), _joined(F.slice("words", at, length)))
        for length in range(2, longest)
        for at in range(1, longest - length + 2)
    ]
    held = scored.select("lang", F.explode(F.array_compact(F.array(*inner))).alias("phrase"), "a")
    return held.groupBy("lang", "phrase").agg(F.max("a").alias("most"))


def mine(documents: DataFrame, longest: int = 3, least: int = 10, top: int = 2_000, cover: int = 50) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language, from ``documents`` (lang, text).

    Upper case A-Z counts as lower case.  Phrases have 2 to ``longest`` words and do not reach across
    ``.,;:!?`` or line ends.  a is the count of a phrase and must be ``least`` or more, n that of all words of
    the language.  A phrase is cut in two where its score, a million times a * a / (l * r) for the counts l and r of
    its parts, is lowest.  It is left out if a longer phrase that holds it occurs ``cover`` percent as often.

    NULL texts are empty, NULL languages are "und".  Repeated rows count each; empty tables give no rows.
    """
    texts, filters = _numbered(documents), []
    for _ in range(longest):
        filters.append(_filter(texts, filters, least))
    phrase = F.col("phrase").cast("string")
    counted = _counted(texts, filters).where(F.col("a") >= least)
    with large_rows(documents.sparkSession):
        frequent = written(counted.select("lang", phrase.alias("phrase"), F.split(phrase, " ").alias("words"), "a"), "frequent-phrases")
    scored = written(_scored(frequent), "scored-phrases")
    if longest > 2:
        scored = scored.join(_covered(scored, longest), ["lang", "phrase"], "left")
        scored = scored.where(F.coalesce(100 * F.col("most") < cover * F.col("a"), F.lit(True)))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    n_words = texts.groupBy("lang").agg(F.sum("n_words").alias("n"))
    return ranked.join(n_words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", F.col("score").cast("long").alias("score"))
