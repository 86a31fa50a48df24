"""Short codes for vectors: each part of a vector is replaced by the number of its nearest codebook entry.

All arithmetic is in whole numbers, so a result does not depend on the machine or on the order
of rows.  The nearest entry is found in the sequency domain: the Walsh-Hadamard transform
multiplies every squared distance by the padded length and gathers most of it in the
coefficients with few sign changes.  Squared differences are added up in this order, and an
entry is given up as soon as its sum passes the distance of an entry already measured.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.frames import sized, written

#: Components count in steps of 1 / SCALE.
SCALE = 1024
PARTS, ENTRIES, ROUNDS = 4, 256, 4
#: Coefficients that are added up before entries are given up again.
STEP = 4
#: Vectors whose parts are compared with all entries at once.
SLICE = 2_000


def transformed(rows: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of whole-number rows, padded with zeros to a power of two, in sequency order."""
    n = 1 << max(rows.shape[1] - 1, 0).bit_length()
    return _hadamard(np.pad(rows, ((0, 0), (0, n - rows.shape[1]))))[:, _by_sign_changes(n)]


def _hadamard(rows: np.ndarray) -> np.ndarray:
    n, half = rows.shape[1], 1
    while half < n:
        pairs = rows.reshape(len(rows), -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([a + b, a - b], axis=2).reshape(len(rows), n)
        half *= 2
    return rows


def _by_sign_changes(n: int) -> np.ndarray:
    signs = _hadamard(np.eye(n, dtype=np.int64))
    return np.argsort((np.diff(signs, axis=1) != 0).sum(axis=1))


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number of the nearest entry, squared distance) of each part, exactly; the first of equally near ones counts."""
    kind = np.result_type(parts, entries)
    left, right = transformed(parts.astype(kind)), transformed(entries.astype(kind))
    n = right.shape[1]
    sums = np.zeros((len(left), len(right)), left.dtype)
    for at in range(min(STEP, n)):
        sums += (left[:, at, None] - right[:, at]) ** 2
    # The entry that looks best so far sets the distance that the others must not pass.
    limit = ((left - right[sums.argmin(axis=1)]) ** 2).sum(axis=1)
    part, entry = np.nonzero(sums <= limit[:, None])
    total = sums[part, entry]
    for at in range(STEP, n, STEP):
        total = total + ((left[part, at : at + STEP] - right[entry, at : at + STEP]) ** 2).sum(axis=1)
        stays = total <= limit[part]
        part, entry, total = part[stays], entry[stays], total[stays]
    # What is left is sorted by part, then by entry, and holds the nearest entries of every part.
    least = np.minimum.reduceat(total, np.flatnonzero(np.diff(part, prepend=-1)))
    best = np.flatnonzero(total == least[part])
    best = best[np.flatnonzero(np.diff(part[best], prepend=-1))]
    return entry[best], least // n


@dataclass(frozen=True)
class Codebooks:
    """The entries of each part position: (position, entry, component)."""

    entries: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all components as decimal numbers, by part, entry and place."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _exact(values: np.ndarray) -> np.ndarray:
    """Whole numbers in 64 bits if every sum of the search fits there, else as Python's unbounded ones."""
    small = not values.size or float(np.abs(values.astype(float)).max()) * 4 * values.shape[-1] < 2**30
    return values.astype(np.int64 if small else object)


def _parts(column: pa.Array) -> np.ndarray:
    """(row, position, component) of a column of whole-number vectors of one length."""
    return _exact(column.flatten().to_numpy().reshape(len(column), PARTS, -1))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), SLICE):
            yield batch.slice(at, SLICE)


def usable(vectors: DataFrame, vector: str) -> DataFrame:
    """The rows whose ``vector`` is neither NULL nor empty and holds finite numbers only."""
    x = F.col(vector).cast("array<double>")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return vectors.where((F.size(x) > 0) & ~F.coalesce(bad, F.lit(True)))


def _whole(vectors: DataFrame, vector_id: str, vector: str, label: str) -> DataFrame:
    steps = F.transform(F.col(vector).cast("array<double>"), lambda v: F.floor(v * SCALE))
    rows = usable(vectors, vector).select(F.col(vector_id).alias("vec_id"), F.col(label).alias("label"), steps.alias("steps"))
    return written(rows, "whole-vectors")


def _first_codebooks(rows: DataFrame) -> Codebooks:
    first = rows.orderBy(F.asc_nulls_last("vec_id"), "steps").limit(ENTRIES).select("steps").toArrow()["steps"].combine_chunks()
    return Codebooks(_parts(first).swapaxes(0, 1))


def _moved(rows: DataFrame, books: Codebooks) -> Codebooks:
    """Each entry replaced by the mean, rounded down, of the parts that are nearest to it; entries without parts stay."""
    sent = rows.sparkSession.sparkContext.broadcast(books.entries)
    n_entries, width = books.entries.shape[1:]

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((PARTS * n_entries, width + 1), object)
        for batch in _slices(batches):
            parts = _parts(batch.column(0))
            for position, entries in enumerate(sent.value):
                own = parts[:, position]
                number, _ = nearest_entries(own, entries)
                used, inverse = np.unique(number, return_inverse=True)
                found = np.zeros((len(used), width + 1), own.dtype)
                np.add.at(found, inverse, np.column_stack([own, np.ones(len(own), own.dtype)]))
                sums[position * n_entries + used] += found
        used = np.flatnonzero(sums[:, -1])
        places = (used[:, None] * (width + 1) + np.arange(width + 1)).ravel()
        total = pa.array([int(x) for x in sums[used].ravel()], pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(places, pa.int64()), total], ["place", "total"])

    found = rows.select("steps").mapInArrow(per_task, "place long, total long").groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)")))
    totals = {place: int(total) for place, total in found.collect()}
    entries = books.entries.reshape(-1, width).astype(object)
    for number in range(len(entries)):
        if count := totals.get(number * (width + 1) + width):
            entries[number] = [totals[number * (width + 1) + place] // count for place in range(width)]
    return Codebooks(_exact(entries.reshape(books.entries.shape)))


def _coded(rows: DataFrame, books: Codebooks) -> DataFrame:
    """(vec_id, label, code, error) of every row."""
    sent = rows.sparkSession.sparkContext.broadcast(books.entries)

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            parts = _parts(batch.column(2))
            found = [nearest_entries(parts[:, i], x) for i, x in enumerate(sent.value)]
            code = np.stack([number for number, _ in found], axis=1).astype(np.uint8)
            error = sum(distance for _, distance in found)
            columns = [pa.array([x.tobytes().hex() for x in code], pa.string()), pa.array(error.tolist(), pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *columns], ["vec_id", "label", "code", "error"])

    kinds = {x.name: x.dataType.simpleString() for x in rows.schema}
    return rows.mapInArrow(per_task, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long")


def compress(vectors: DataFrame, vector_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> tuple[DataFrame, Codebooks]:
    """(vec_id, label, code, error, label_error) for the usable rows of ``vectors``, and the codebooks.

    A vector is cut into PARTS equal parts; its code has two hex digits for each.  The codebooks
    start as the parts of the ENTRIES smallest ids and move ROUNDS times to the means of the parts nearest to them.
    error is the squared distance between a vector and its code in steps of 1 / SCALE, and
    label_error its sum over the rows with the same label, NULL labels together.

    Rows without a usable vector are left out.  Repeated rows count each.  With fewer than ENTRIES
    vectors the codebooks are as short; without any they and the result are empty.  Vectors of different
    lengths, or of one that PARTS does not divide, are an error, as is an error sum beyond 64 bits.
    """
    rows = _whole(vectors, vector_id, vector, label)
    shortest, longest = rows.agg(F.min(F.size("steps")), F.max(F.size("steps"))).first()
    if shortest != longest or (longest or 0) % PARTS:
        raise ValueError(f"vectors must have one length that {PARTS} divides; found {shortest} to {longest}")
    books = _first_codebooks(rows) if longest else Codebooks(np.zeros((PARTS, 0, 0), np.int64))
    for _ in range(ROUNDS if longest else 0):
        books = _moved(rows, books)
    coded = written(_coded(rows, books), "vector-codes")
    by_label = sized(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")))
    joined = coded.join(by_label, F.col("label").eqNullSafe(F.col("of")))
    return joined.select("vec_id", "label", "code", "error", "label_error"), books
