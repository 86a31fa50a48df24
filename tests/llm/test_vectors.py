"""Vector codes and graph search against brute force, on vectors made up for the tests."""

import hashlib
import math

import numpy as np
import pytest

from farebox.llm import vector_codes, vector_search

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain_codes(rows):
    """The codes by plain distances in Python's whole numbers: {vec_id: (code, error)} and the digest."""
    kept = sorted((i, [math.floor(1024 * x) for x in v]) for i, v, *_ in rows if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // 4
    parts = [[tuple(v[p * width : (p + 1) * width]) for _, v in kept] for p in range(4)]
    books = [list(own[:256]) for own in parts]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), i) for i, entry in enumerate(book))

    for _ in range(4):
        for own, book in zip(parts, books):
            found = {}
            for part in own:
                found.setdefault(nearest(part, book)[1], []).append(part)
            for i, members in found.items():
                book[i] = tuple(sum(x) // len(members) for x in zip(*members))
    result = {}
    for at, (vec_id, _) in enumerate(kept):
        near = [nearest(own[at], book) for own, book in zip(parts, books)]
        result[vec_id] = ("".join(f"{i:02x}" for _, i in near), sum(d for d, _ in near))
    numbers = ",".join(str(x) for book in books for entry in book for x in entry)
    return result, hashlib.sha256(numbers.encode()).hexdigest()


@pytest.fixture(scope="module")
def vector_rows():
    """Clusters, copies and ties, with rows that hold no usable vector between them."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 20))
    vectors = (centres[rng.integers(0, 12, 420)] + rng.normal(size=(420, 20)) * 0.3).round(2)
    vectors[100:140] = vectors[0]
    rows = [(i * 3, [float(np.float32(x)) for x in v], i % 5 or None, "x") for i, v in enumerate(vectors)]
    return rows + [(1, None, 1, "x"), (4, [0.5, None] * 10, 2, "x"), (7, [math.nan] * 20, 3, "x"), (10, [math.inf] * 20, 3, "x"), (13, [], 3, "x")]


def test_codes_equal_plain_distances(spark, vector_rows):
    coded, books = vector_codes.compress(spark.createDataFrame(vector_rows, SCHEMA).repartition(5))
    expected, digest = plain_codes(vector_rows)
    rows = coded.collect()
    assert {x.vec_id: (x.code, x.error) for x in rows} == expected
    assert books.digest() == digest
    by_label = {}
    for x in rows:
        by_label[x.label] = by_label.get(x.label, 0) + x.error
    assert all(x.label_error == by_label[x.label] for x in rows)


def test_large_components_stay_exact(spark):
    rows = [(i, [float(x) for x in (2e3 * i, 3, -7e5, i % 7, 2, i, 9, -1)], 0, "") for i in range(300)]
    coded, _ = vector_codes.compress(spark.createDataFrame(rows, SCHEMA))
    assert {x.vec_id: (x.code, x.error) for x in coded.collect()} == plain_codes(rows)[0]


def test_tables_without_vectors_have_no_codes(spark):
    coded, books = vector_codes.compress(spark.createDataFrame([(1, None, 1, "")], SCHEMA))
    assert coded.collect() == [] and books.digest() == hashlib.sha256(b"").hexdigest()


def test_transform_keeps_scaled_distances():
    rows = np.random.default_rng(1).integers(-50, 50, (6, 11))
    changed = vector_codes.transformed(rows)
    assert changed.shape == (6, 16)
    assert ((changed[0] - changed[1]) ** 2).sum() == 16 * ((rows[0] - rows[1]) ** 2).sum()


def plain_nearest(rows, queries, k):
    """{query_id: the k nearest (vec_id, cosine)} by comparing all vectors."""
    kept = [(i, np.array(v, float)) for i, v, *_ in rows if v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    ids, matrix = np.array([i for i, _ in kept]), np.stack([v for _, v in kept])
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    result = {}
    for query_id, vector in zip(ids, matrix):
        if query_id in queries:
            cosine = (matrix @ vector).round(12)
            order = [i for i in np.lexsort([ids, -cosine]) if ids[i] != query_id][:k]
            result[int(query_id)] = [(int(ids[i]), cosine[i]) for i in order]
    return result


def found_nearest(frame, queries, k):
    rows = vector_search.search(vector_search.build(frame, k), queries, k).orderBy("query_id", "rank").collect()
    result = {}
    for x in rows:
        result.setdefault(x.query_id, []).append((x.vec_id, x.score))
        assert x.rank == len(result[x.query_id])
    return result


def test_small_tables_are_searched_whole(spark, vector_rows):
    rows = vector_rows[95:160] + vector_rows[-5:] + [(5000, [0.0] * 20, 1, "x"), (None, [1.0] * 20, 1, "x")]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found, expected = found_nearest(frame, frame, 5), plain_nearest([x for x in rows if x[0]], {x[0] for x in rows}, 5)
    assert {q: [i for i, _ in x] for q, x in found.items()} == {q: [i for i, _ in x] for q, x in expected.items()}
    assert all(abs(a[1] - b[1]) < 1e-9 for q in found for a, b in zip(found[q], expected[q]))


def test_few_and_no_candidates(spark):
    frame = spark.createDataFrame([(1, [1.0, 2.0], 0, ""), (2, [1.0, 2.0], 0, ""), (2, [1.0, 2.0], 0, ""), (3, [-1.0, 0.0], 0, "")], SCHEMA)
    assert {q: [i for i, _ in x] for q, x in found_nearest(frame, frame, 5).items()} == {1: [2, 3], 2: [1, 3], 3: [1, 2]}
    assert found_nearest(frame.where("vec_id > 9"), frame, 5) == {}


def test_graph_search_finds_nearly_all(spark, monkeypatch):
    """Three shards with a crowd of near copies in them."""
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 1_000)
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3_000, 24))
    vectors[::3] = vectors[0] + rng.normal(size=(1_000, 24)) * 0.01
    rows = [(i, v.tolist(), 0, "") for i, v in enumerate(vectors)]
    frame = spark.createDataFrame(rows, SCHEMA)
    found = found_nearest(frame, frame.where("vec_id % 50 = 0"), 5)
    expected = plain_nearest([(i, np.float32(v).tolist()) for i, v, *_ in rows], set(range(0, 3_000, 50)), 5)
    assert found.keys() == expected.keys()
    hits = [len({i for i, _ in found[q]} & {i for i, _ in expected[q]}) / 5 for q in expected]
    assert np.mean(hits) >= 0.95
