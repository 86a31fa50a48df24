"""Near duplicates and repeated strings against brute force."""

import random

import numpy as np
import pytest

from farebox.llm import repeats, simhash
from farebox.llm.components import connected_components


def components(n, pairs):
    root = list(range(n))
    for _ in range(n):
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 200 + i) for i in range(60)] + [(5, 5), (None, 3)]
    random.Random(1).shuffle(edges)
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {**{i: 0 for i in range(1, 61)}, **{200 + i: 100 for i in range(60)}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_codewords_are_shared_within_two_bits():
    words = np.random.default_rng(2).integers(0, 1 << 23, 500)
    own = simhash.codeword_indices(words)
    for flip in (1, 1 << 22, 3, (1 << 9) | (1 << 17)):
        other = simhash.codeword_indices(words ^ flip)
        assert all(set(a[a >= 0]) & set(b[b >= 0]) for a, b in zip(own, other))


@pytest.mark.parametrize("crowd", [simhash.CROWD, 4])
def test_links_connect_all_close_fingerprints(spark, monkeypatch, crowd):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(40)]
    bits = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for c in centres for _ in range(12)}
    bits = sorted(bits | {0, 1, (1 << 64) - 1})
    signed = [x - (1 << 64) if x >> 63 else x for x in bits]
    df = spark.createDataFrame([(x,) for x in signed], "bits long").coalesce(1)
    if crowd != simhash.CROWD:  # the way for crowded groups, called directly
        links = simhash._neighbourhood_links(df.withColumnRenamed("bits", "a"), 4)
    else:
        links = simhash.fingerprint_links(df, 4)
    number = {x: i for i, x in enumerate(signed)}
    got = components(len(bits), [(number[a], number[b]) for a, b in links.collect()])
    close = [(i, j) for i in range(len(bits)) for j in range(i) if (bits[i] ^ bits[j]).bit_count() <= 4]
    assert got == components(len(bits), close)


def test_near_duplicates_of_odd_documents(odd_documents):
    got = {(r.doc_id, r.fingerprint): r.component_id for r in simhash.near_duplicates(odd_documents).collect()}
    assert got[2, "0" * 16] == got[3, "0" * 16] == got[4, "0" * 16] == 2
    by_id = {doc_id: component for (doc_id, _), component in got.items()}
    assert by_id[5] == by_id[6] == 5 and by_id[None] is None
    kept = simhash.keep_one_per_group(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted((r.doc_id or 0, (r.text or "")[:5]) for r in kept.collect()) == [
        (0, "A tex"), (1, "The c"), (2, ""), (5, "word0"), (7, "Größe"), (7, "the s"),
    ]
    assert simhash.keep_one_per_group(odd_documents.limit(0)).count() == 0


def brute_force_repeats(texts, length):
    strings = [t[i : i + length] for t in texts for i in range(len(t) - length + 1)]
    seen, twice = set(), set()
    for x in strings:
        (twice if x in seen else seen).add(x)
    out = []
    for t in texts:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            if t[i : i + length] in twice:
                gone[i : i + length] = True
        out.append(bytes(np.frombuffer(t, np.uint8)[~gone]))
    return out


@pytest.mark.parametrize("crowd", [repeats.CROWD, 3_000])
def test_repeats_against_brute_force(spark, monkeypatch, crowd):
    rng = random.Random(4)
    parts = ["".join(rng.choice("abcde é") for _ in range(rng.choice([90, 250, 450]))) for _ in range(12)]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 6))) for _ in range(60)] + ["a" * 900, "ab" * 300, "", "a" * 200]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    if crowd != repeats.CROWD:  # the way for crowded segments, called directly on all of them
        monkeypatch.setattr(repeats, "_covered", all_crowded)
    got = {r.doc_id: bytes(r.kept) for r in repeats.remove_repeats(rows, 200).collect()}
    assert [got[i] for i in range(len(texts))] == brute_force_repeats([t.encode() for t in texts], 200)


def all_crowded(batches, length):
    import pyarrow as pa

    for batch in batches:
        unknown = pa.array([-1] * len(batch), pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), unknown, unknown], ["minimum", "content", "from", "to"])


def test_repeats_of_odd_documents(odd_documents):
    rows = repeats.remove_repeats(odd_documents).collect()
    assert len(rows) == 10 and {r.n_bytes for r in rows if r.doc_id in (2, 3)} == {0}
    # The words of the long text recur within it, also with the space that follows them.
    assert {bytes(r.kept) for r in rows if r.doc_id in (5, 6)} == {b"", b"end"}
    assert repeats.remove_repeats(odd_documents.limit(0)).count() == 0
