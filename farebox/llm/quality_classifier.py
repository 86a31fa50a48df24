"""A text quality classifier on supervised subword embeddings.

Every word, pair of neighbouring words and character n-gram of a text is hashed to one of
BUCKETS learned vectors.  A text is the mean of its vectors, and a softmax layer turns
that into class probabilities.  Vectors and layer are trained together by stochastic
gradient descent in numpy.  Because the text is a plain mean, the trained model reduces
to one number for each bucket, so scoring a corpus costs a lookup for each word.
"""

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 18
DIMENSIONS = 16
CHARACTERS = (3, 4)
#: Labelled documents that the model is fitted on, at most; training fits in one task.
TRAINING_DOCUMENTS = 6_000
EPOCHS = 6
RATE = 0.5
#: Distinct words whose features a process remembers before it starts afresh.
REMEMBERED = 400_000


def word_buckets(word: bytes) -> list[int]:
    """Buckets of a word and of its character n-grams (over bytes, with word boundaries)."""
    marked = b"<" + word + b">"
    grams = [marked[i : i + n] for n in CHARACTERS for i in range(len(marked) - n + 1)]
    return [zlib.crc32(x) % BUCKETS for x in (word, *grams)]


def word_pairs(words: list[bytes]) -> np.ndarray:
    """Buckets of neighbouring words."""
    hashes = np.fromiter(map(zlib.crc32, words), np.int64, len(words))
    return (hashes[:-1] * 31 + hashes[1:] * 17 + 7) % BUCKETS


def train(texts: list[bytes], labels: list[int]) -> tuple[np.ndarray, float]:
    """Log-odds of class 1 for each bucket, to be averaged over a text, and a constant."""
    examples, known = [], {}
    for text in texts:
        words = text.lower().split()
        known |= {x: np.array(word_buckets(x), np.int64) for x in set(words).difference(known)}
        buckets = np.concatenate([*map(known.__getitem__, words), word_pairs(words)])
        found, counts = np.unique(buckets, return_counts=True)
        examples.append((found.astype(np.int32), (counts / max(1, len(buckets))).astype(np.float32)))
    rng = np.random.default_rng(0)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer, constant = np.zeros((2, DIMENSIONS), np.float32), np.zeros(2, np.float32)
    steps, step = EPOCHS * len(examples), 0
    for _ in range(EPOCHS):
        for at in rng.permutation(len(examples)):
            found, shares = examples[at]
            mean = shares @ vectors[found]
            scores = layer @ mean + constant
            error = np.exp(scores - scores.max())
            error /= error.sum()
            error[labels[at]] -= 1
            rate = RATE * (1 - step / steps)
            to_vectors = layer.T @ error
            layer -= rate * np.outer(error, mean)
            constant -= rate * error
            vectors[found] -= (rate * len(found) ** 0.5) * np.outer(shares, to_vectors)
            step += 1
    return vectors @ (layer[1] - layer[0]), float(constant[1] - constant[0])


class _WordWeights(dict):
    """By word the sum of its weights and, as the imaginary part, how many there are."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights

    def __missing__(self, word: bytes) -> complex:
        if len(self) >= REMEMBERED:
            self.clear()
        buckets = word_buckets(word)
        self[word] = found = complex(self.weights[buckets].sum(), len(buckets))
        return found


class Scorer:
    """Scores texts with a trained model; remembers what the words met so far add."""

    def __init__(self, weights: np.ndarray, constant: float):
        self.weights, self.constant = weights.astype(np.float64), constant
        self.words = _WordWeights(self.weights)

    def score(self, text: bytes | None) -> float:
        words = (text or b"").lower().split()
        pairs = word_pairs(words)
        total = sum(map(self.words.__getitem__, words), complex(self.weights[pairs].sum(), len(pairs)))
        return 1 / (1 + np.exp(-(total.real / max(1, total.imag) + self.constant)))


def fold(doc_id: Column, folds: int) -> Column:
    """crc32 of the doc_id as text, modulo ``folds``; NULL counts as the empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def fit(documents: DataFrame, labels: DataFrame, label: str) -> tuple[np.ndarray, float]:
    """Trains on the labelled rows with ``label`` 0 or 1: TRAINING_DOCUMENTS of them at most, chosen
    by a hash of their doc_id.  Of several texts with one doc_id the smallest counts.  Without any, every text scores one half.

    One task trains; the driver gets one number for each bucket.
    """
    known = labels.where(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    examples = documents.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(chosen), "doc_id")
    # One text for each chosen doc_id, however many rows repeat it.
    examples = examples.groupBy("doc_id").agg(F.min("text").alias("text"), F.max("label").alias("label"))

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, marks = [], []
        for batch in batches:
            texts += [x or b"" for x in batch.column(0).to_pylist()]
            marks += batch.column(1).to_pylist()
        if texts:
            weights, constant = train(texts, marks)
            model = weights.astype("<f4").tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([model], pa.binary()), pa.array([constant])], ["weights", "constant"])

    rows = examples.select("text", "label").repartition(1).sortWithinPartitions("text")
    model = rows.mapInArrow(per_task, "weights binary, constant double").first()
    return (np.frombuffer(model[0], "<f4"), model[1]) if model else (np.zeros(BUCKETS, np.float32), 0.0)


@lru_cache(1)
def _scorer(weights: bytes, constant: float) -> Scorer:
    """Kept by a process, so later tasks find its memory of words filled."""
    return Scorer(np.frombuffer(weights, "<f4"), constant)


def score(text: Column, model: tuple[np.ndarray, float]) -> Column:
    """Probability of class 1 for whole texts.  NULL, empty and blank texts get the model's constant."""
    weights, constant = model[0].astype("<f4").tobytes(), model[1]

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([_scorer(weights, constant).score(x) for x in texts], dtype="float64")

    return scored(text.cast("binary"))
