"""A class-based bigram language model: p(word | before) = p(class | class before) * p(word | class).

Exchange clustering makes the classes: each unit in turn moves to the class that most
raises the likelihood of the class bigrams.  Its units are the FREQUENT most frequent words,
and all others by their last characters.  Then every other word that occurs LEAST times joins
the class under which its own neighbours are likeliest; this runs in Spark, so the clustered
words grow with the corpus.  Only rarer and unseen words keep the class of their ending.
Counts cover the whole training corpus.

Texts are stored in slices of many texts, as numbers into the slice's own list of words.  What is
known of words is merged and looked up once for each word of a slice, in ranges of words.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.frames import large_rows, whole_texts, written

CLASSES = 48
FREQUENT, ENDINGS = 1_000, 256
SWEEPS = 8
#: Words that occur so often get a class by their own neighbours.
LEAST = 3
#: Tokens in a slice of texts, and training tokens for each range of words.
SLICE, RANGE = 400_000, 1_000_000
#: Texts whose classes are worked on together.
TEXTS = 500
#: The token that ends a text.  No word is empty.
END = b""


@dataclass(frozen=True)
class Model:
    """Bounded in size; the words are in a table of their own."""

    #: Classes of the endings, for words without one of their own.
    endings: np.ndarray
    #: The class of the end token, after which every text begins.
    end: int
    #: log10 of p(class | class before) and of the smoothed number of tokens of each class.
    transitions: np.ndarray
    sizes: np.ndarray
    n_tokens: int
    n_distinct: int
    #: Ranges into which the table of words is dealt.
    ranges: int


def ending(word: bytes) -> int:
    return zlib.crc32(word[-3:]) % ENDINGS


def tokens(text: bytes | None) -> list[bytes]:
    return [*(text or b"").lower().split(), END]


def _numbered(texts: DataFrame) -> DataFrame:
    """(slice, kept, words, codes) for texts of (kept, text); the end token has the number 0."""

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = count(TaskContext.get().partitionId() << 33)
        words, codes, kept, n = defaultdict(count(1).__next__, {END: 0}), [], [], 0

        def row() -> pa.RecordBatch:
            own = pa.concat_arrays(kept)
            columns = [pa.array([next(number)]), pa.ListArray.from_arrays([0, len(own)], own), pa.array([list(words)], pa.list_(pa.binary()))]
            return pa.RecordBatch.from_arrays([*columns, pa.array([np.concatenate(codes).tobytes()])], ["slice", "kept", "words", "codes"])

        for batch in batches:
            begin = 0
            for at, text in enumerate(batch.column(1), 1):
                own = tokens(text.as_py())
                codes.append(np.fromiter(map(words.__getitem__, own), np.int32, len(own)))
                n += len(own)
                if n >= SLICE or at == len(batch):
                    kept.append(batch.column(0).slice(begin, at - begin))
                    begin = at
                if n >= SLICE:
                    yield row()
                    words, codes, kept, n = defaultdict(count(1).__next__, {END: 0}), [], [], 0
        if n:
            yield row()

    kind = texts.schema["kept"].dataType.simpleString()
    with whole_texts(texts.sparkSession):
        return written(texts.mapInArrow(per_task, f"slice long, kept array<{kind}>, words array<binary>, codes binary"), "numbered-texts")


def _codes(codes: pa.Scalar) -> np.ndarray:
    return np.frombuffer(codes.as_py(), np.int32)


def _dealt(words: pa.Array, ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts ``words`` by range, and where each range begins and ends in it."""
    own = np.fromiter((zlib.crc32(x) % ranges for x in words.to_pylist()), np.int64, len(words))
    order = np.argsort(own, kind="stable")
    return order, np.searchsorted(own[order], np.arange(ranges + 1))


def _lists(bounds: np.ndarray, values: pa.Array | np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values if isinstance(values, pa.Array) else pa.array(values))


def _flat(column: pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks().flatten()


def _word_counts(texts: DataFrame, ranges: int) -> DataFrame:
    """(word, n) over all texts, with the end token."""

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, codes in zip(*batch.columns):
                order, bounds = _dealt(words.values, ranges)
                n = np.bincount(_codes(codes), minlength=len(order))
                columns = [pa.array(range(ranges), pa.int32()), _lists(bounds, words.values.take(pa.array(order))), _lists(bounds, n[order])]
                yield pa.RecordBatch.from_arrays(columns, ["range", "words", "n"])

    def added(table: pa.Table) -> pa.Table:
        found = pa.table([_flat(table["words"]), _flat(table["n"])], ["word", "n"]).group_by("word").aggregate([("n", "sum")])
        return found.select(["word", "n_sum"]).rename_columns(["word", "n"])

    packed = texts.select("words", "codes").mapInArrow(per_task, "range int, words array<binary>, n array<long>")
    with large_rows(texts.sparkSession):
        return written(packed.groupBy("range").applyInArrow(added, "word binary, n long"), "word-counts")


def _added(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("pair").agg(F.sum("n").alias("n"))


def _matrix(pairs: DataFrame, n: int) -> np.ndarray:
    """A matrix of ``n`` by ``n`` counts from rows of (pair, n)."""
    found, counts = pairs.toArrow(), np.zeros(n * n)
    counts[found["pair"].to_numpy()] = found["n"].to_numpy()
    return counts.reshape(n, n)


def _pair_counts(texts: Iterator[np.ndarray], end: int, n: int) -> Iterator[pa.RecordBatch]:
    """(pair, n): how often each of ``n`` numbers follows each other in rows of texts; every text begins after ``end``."""
    counts = np.zeros(n * n, np.int64)
    for own in texts:
        counts += np.bincount(np.append(end, own[:-1]) * n + own, minlength=n * n)
    found = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["pair", "n"])


def _units(words: pa.Array, frequent: dict[bytes, int]) -> np.ndarray:
    return np.array([frequent[x] if x in frequent else FREQUENT + ending(x) for x in words.to_pylist()], np.int64)


def _unit_bigrams(texts: DataFrame, frequent: dict[bytes, int]) -> np.ndarray:
    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (_units(words.values, frequent)[_codes(codes)] for batch in batches for words, codes in zip(*batch.columns))
        yield from _pair_counts(texts, 0, FREQUENT + ENDINGS)

    with large_rows(texts.sparkSession):
        pairs = written(_added(texts.select("words", "codes").mapInArrow(per_task, "pair long, n long")), "unit-bigrams")
    return _matrix(pairs, FREQUENT + ENDINGS)


def _joined_words(texts: DataFrame, frequent: dict[bytes, int], classes: np.ndarray, worth: np.ndarray, ranges: int) -> DataFrame:
    """(range, word, n, class) for all words but the frequent ones.

    Those that occur LEAST times get the class under which they and their neighbours are likeliest: ``worth``
    says what a class (second axis) gains from each class before it and, from CLASSES on, after it.
    """
    sides = 2 * CLASSES

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, codes in zip(*batch.columns):
                codes, units = _codes(codes), _units(words.values, frequent)
                order, bounds = _dealt(words.values, ranges)
                place = np.empty(len(order), np.int64)
                place[order] = np.arange(len(order))
                own, at = classes[units][codes], np.flatnonzero(units[codes] >= FREQUENT)
                # The end token is frequent, so a token follows each of these.
                before, after = np.where(at > 0, own[at - 1], classes[0]), own[at + 1]
                number = place[codes[at]] * sides
                pairs, n = np.unique(np.append(number + before, number + CLASSES + after), return_counts=True)
                word, first = np.unique(pairs // sides, return_index=True)
                of_words, of_pairs = np.searchsorted(word, bounds), np.searchsorted(pairs, bounds * sides)
                columns = [
                    pa.array(range(ranges), pa.int32()),
                    _lists(of_words, words.values.take(pa.array(order[word]))),
                    _lists(of_words, np.diff(np.append(first, len(pairs))).astype(np.int32)),
                    _lists(of_pairs, (pairs % sides).astype(np.int8)),
                    _lists(of_pairs, n.astype(np.int32)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["range", "words", "sizes", "beside", "n"])

    def joined(table: pa.Table) -> pa.Table:
        words = _flat(table["words"]).dictionary_encode()
        number = np.repeat(words.indices.to_numpy().astype(np.int64), _flat(table["sizes"]))
        total = np.bincount(number * sides + _flat(table["beside"]).to_numpy(), _flat(table["n"]).to_numpy(), len(words.dictionary) * sides)
        total = total.reshape(-1, sides)
        n = total.sum(axis=1).astype(np.int64) // 2  # each token has one neighbour on either side
        by_ending = classes[_units(words.dictionary, {})]
        class_ = np.where(n >= LEAST, (total @ worth).argmax(axis=1), by_ending)
        return pa.table([pa.repeat(table["range"][0], len(n)), words.dictionary, pa.array(n), pa.array(class_)], ["range", "word", "n", "class"])

    packed = texts.select("words", "codes").mapInArrow(
        per_task, "range int, words array<binary>, sizes array<int>, beside array<byte>, n array<int>"
    )
    with large_rows(texts.sparkSession):
        return written(packed.groupBy("range").applyInArrow(joined, "range int, word binary, n long, class long"), "joined-words")


def _classed(texts: DataFrame, words: DataFrame, endings: np.ndarray, ranges: int) -> DataFrame:
    """(kept, classes, n_known, counted) for each text of the slices: the classes of its tokens, one byte each, how many of them
    the table ``words`` holds, and the sum of the log10 of their counts there plus one."""

    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, own in zip(*batch.columns):
                order, bounds = _dealt(own.values, ranges)
                columns = [pa.array(range(ranges), pa.int32()), pa.repeat(number, ranges), _lists(bounds, order.astype(np.int32)), _lists(bounds, own.values.take(pa.array(order)))]
                yield pa.RecordBatch.from_arrays(columns, ["range", "slice", "places", "words"])

    def looked_up(asked: pa.Table, known: pa.Table) -> pa.Table:
        own = _flat(asked["words"])
        place = pc.index_in(own, known["word"].combine_chunks())
        n, class_ = (pc.fill_null(known[x].combine_chunks().take(place), -1).to_numpy(zero_copy_only=False).copy() for x in ("n", "class"))
        new = np.flatnonzero(class_ < 0)
        class_[new] = endings[[ending(x) for x in own.take(pa.array(new)).to_pylist()]] if len(new) else 0
        n[new] = 0
        bounds = np.append(0, np.cumsum(pc.list_value_length(asked["words"])))
        return pa.table([asked["slice"], asked["places"], _lists(bounds, n), _lists(bounds, class_.astype(np.int8))], ["slice", "places", "n", "class"])

    def finished(rows: pa.Table, found: pa.Table) -> pa.Table:
        places = _flat(found["places"]).to_numpy()
        n, class_ = np.zeros(len(places), np.int64), np.zeros(len(places), np.int64)
        n[places], class_[places] = _flat(found["n"]), _flat(found["class"])
        codes = _codes(rows["codes"][0])
        ends = np.flatnonzero(codes == 0) + 1
        starts = np.append(0, ends[:-1])
        classes = pa.py_buffer(class_.astype(np.int8)[codes].tobytes())
        classes = pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(np.append(0, ends).astype(np.int32).tobytes()), classes])
        n_known, counted = (np.add.reduceat(x[codes], starts) for x in ((n > 0).astype(np.int64), np.log10(n + 1)))
        return pa.table([_flat(rows["kept"]), classes, pa.array(n_known), pa.array(counted)], ["kept", "classes", "n_known", "counted"])

    asked = texts.select("slice", "words").mapInArrow(wanted, "range int, slice long, places array<int>, words array<binary>")
    with large_rows(texts.sparkSession):
        asked = written(asked, "asked-words")
    found = asked.groupBy("range").cogroup(words.select("range", "word", "n", "class").groupBy("range"))
    found = found.applyInArrow(_of_asked(looked_up), "slice long, places array<int>, n array<long>, class array<byte>")
    schema = f"kept {texts.schema['kept'].dataType.elementType.simpleString()}, classes binary, n_known long, counted double"
    return texts.select("slice", "kept", "codes").groupBy("slice").cogroup(found.groupBy("slice")).applyInArrow(finished, schema)


def _of_asked(function: Callable[[pa.Table, pa.Table], pa.Table]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Answers nothing where nothing is asked."""

    def called(asked: pa.Table, known: pa.Table) -> pa.Table:
        empty = pa.schema({"slice": pa.int64(), "places": pa.list_(pa.int32()), "n": pa.list_(pa.int64()), "class": pa.list_(pa.int8())})
        return function(asked, known) if len(asked) else empty.empty_table()

    return called


def exchange(bigrams: np.ndarray, n_classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """The class of each unit, by exchange clustering of a matrix of bigram counts."""

    def worth(counts: np.ndarray) -> np.ndarray:
        return counts * np.log(np.maximum(counts, 1))

    n = len(bigrams)
    by_count = np.argsort(-bigrams.sum(axis=0), kind="stable")
    classes = np.empty(n, np.int64)
    classes[by_count] = np.arange(n) % n_classes
    member = np.eye(n_classes)[classes]
    between = member.T @ bigrams @ member
    before, after = member.T @ bigrams, bigrams @ member  # (class, unit) and (unit, class)
    totals = bigrams.sum(axis=0)
    each = np.arange(n_classes)
    for _ in range(sweeps):
        moved = 0
        for unit in by_count:
            if not totals[unit]:
                continue
            own, self_ = classes[unit], bigrams[unit, unit]
            left, right = before[:, unit].copy(), after[unit].copy()
            left[own] -= self_
            right[own] -= self_
            between[:, own] -= left
            between[own] -= right
            between[own, own] -= self_
            size = between.sum(axis=0)
            gain = (worth(between + left[:, None]) - worth(between)).sum(axis=0)
            gain += (worth(between + right) - worth(between)).sum(axis=1)
            diagonal = between[each, each]
            gain += worth(diagonal + left + right + self_) + worth(diagonal) - worth(diagonal + left) - worth(diagonal + right)
            gain -= 2 * (worth(size + totals[unit]) - worth(size))
            best = int(np.argmax(gain))
            between[:, best] += left
            between[best] += right
            between[best, best] += self_
            if best != own:
                classes[unit], moved = best, moved + 1
                before[own] -= bigrams[unit]
                before[best] += bigrams[unit]
                after[:, own] -= bigrams[:, unit]
                after[:, best] += bigrams[:, unit]
        if not moved:
            break
    return classes


def _log_transitions(between: np.ndarray) -> np.ndarray:
    share = (between.sum(axis=0) + 1) / (between.sum() + CLASSES)
    return np.log10((between + CLASSES * share) / (between.sum(axis=1, keepdims=True) + CLASSES))


def _rows(documents: DataFrame, keep: list[str]) -> DataFrame:
    return documents.select(F.struct(*keep).alias("kept"), F.col("text").cast("binary").alias("text"))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, TEXTS) for batch in batches for at in range(0, len(batch), TEXTS))


def _bytes(classes: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(classes.to_pylist()), np.int8).astype(np.int64)


def _trained(texts: DataFrame) -> tuple[Model, DataFrame, DataFrame]:
    """The model of numbered ``texts``, the table of their words, and the texts as classes."""
    ranges = 8 + texts.agg(F.coalesce(F.sum(F.length("codes")), F.lit(0))).first()[0] // (4 * RANGE)
    counts = _word_counts(texts, ranges)
    n_tokens, n_distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # The end token comes first, so that its number is 0.
    top = counts.orderBy(F.col("word") != F.lit(END), F.desc("n"), "word").limit(FREQUENT).collect()
    frequent = {END: 0} | {bytes(x.word): number for number, x in enumerate(top)}

    bigrams = _unit_bigrams(texts, frequent)
    classes = exchange(bigrams)
    member = np.eye(CLASSES)[classes]
    between = member.T @ bigrams @ member
    likely = _log_transitions(between)
    worth = np.concatenate([likely - np.log10(between.sum(axis=0) + 1), likely.T])
    joined = _joined_words(texts, frequent, classes, worth, ranges)
    own = [(zlib.crc32(x.word) % ranges, x.word, x.n, int(classes[number])) for number, x in enumerate(top)]
    words = written(joined.union(texts.sparkSession.createDataFrame(own, joined.schema)), "word-classes")

    end, endings = int(classes[0]), classes[FREQUENT:]
    classed = written(_classed(texts, words, endings, ranges), "classed-texts")
    pairs = classed.select("classes").mapInArrow(lambda batches: _pair_counts((_bytes(x.column(0)) for x in _parts(batches)), end, CLASSES), "pair long, n long")
    between, sizes = _matrix(_added(pairs), CLASSES), np.ones(CLASSES)
    for number, n in words.groupBy("class").agg(F.sum(F.col("n") + 1)).collect():
        sizes[number] += n
    return Model(endings, end, _log_transitions(between), np.log10(sizes), n_tokens, n_distinct, ranges), words, classed


def _scored(classed: DataFrame, model: Model) -> DataFrame:
    evidence = np.log10(model.n_tokens + model.n_distinct + 1)

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            own, n_tokens = _bytes(batch.column(1)), pc.binary_length(batch.column(1)).to_numpy().astype(np.int64)
            fit = model.transitions[np.append(model.end, own[:-1]), own] - model.sizes[own]
            counted = batch.column(3).to_numpy()
            scores = pa.array(counted - n_tokens * evidence), pa.array(counted + np.add.reduceat(fit, np.cumsum(n_tokens) - n_tokens))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_tokens), batch.column(2), *scores], ["kept", "n_tokens", "n_known", "base_score", "score"])

    kind = classed.schema["kept"].dataType.simpleString()
    rows = classed.mapInArrow(per_task, f"kept {kind}, n_tokens long, n_known long, base_score double, score double")
    return rows.select("kept.*", "n_tokens", "n_known", "base_score", "score")


def train(texts: DataFrame) -> tuple[Model, DataFrame]:
    """The model of all ``texts`` (one column) and the table of all their words: (range, word, n, class)."""
    text = F.col(texts.columns[0])
    return _trained(_numbered(texts.select(F.lit(0).alias("kept"), text.cast("binary").alias("text"))))[:2]


def score(documents: DataFrame, model: Model, words: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of all ``documents`` (with a text) and, for the whole texts:
    n_tokens; n_known, the tokens that the training texts hold; base_score, the log10 probability
    under add-one smoothed word counts; and score, that under the class model.

    NULL and empty texts consist of the end token.
    """
    return _scored(_classed(_numbered(_rows(documents, keep)), words, model.endings, model.ranges), model)


def train_and_score(documents: DataFrame, held_out: Column, keep: list[str]) -> tuple[Model, DataFrame]:
    """Trains on the documents that are not ``held_out`` and scores all, as :func:`score` does, reading each text once."""
    model, words, classed = _trained(_numbered(_rows(documents.where(~held_out), keep)))
    others = _classed(_numbered(_rows(documents.where(held_out), keep)), words, model.endings, model.ranges)
    return model, _scored(classed.union(others), model)
