"""Phrases found by tries against plain counting."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa

from farebox.llm import collocations, queries, word_trie


def plain_collocations(rows, least=10, top=2_000):
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda x: x[0].lower(), text or "")
        own = counts.setdefault(lang, Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            own.update(tuple(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    result = []
    for lang, own in counts.items():
        longer = [x for x in own if len(x) == 3 and own[x] >= least]
        most = Counter()
        for x in longer:
            for part in (x[:2], x[1:]):
                most[part] = max(most[part], own[x])
        found = []
        for x, a in own.items():
            if len(x) > 1 and a >= least and not (len(x) == 2 and most[x] and 100 * most[x] >= 50 * a):
                score, _, l, r = min((1_000_000 * a * a // (own[x[:k]] * own[x[k:]]), k, own[x[:k]], own[x[k:]]) for k in range(1, len(x)))
                found.append((-score, -a, " ".join(x).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(result)


def test_phrases_equal_plain_counts(spark, monkeypatch):
    """Made-up texts in three languages, with copies, NULLs, blanks and words of punctuation's neighbours."""
    monkeypatch.setattr(collocations, "TOKENS", 5_000)
    monkeypatch.setattr(collocations, "PHRASES", 300)
    rng = np.random.default_rng(2)
    vocabulary = ["New", "York", "city", "of", "the", "Größe", " x", "a b", "漢字", "I", "#1", *(f"w{i}" for i in range(60))]
    ends = [" ", " ", " ", " ", "  ", "\t", ". ", ",", "\n", "?! "]
    rows = []
    for i in range(600):
        size = int(rng.integers(1, 120))
        words, gaps = rng.zipf(1.4, size) % len(vocabulary), rng.integers(0, len(ends), size)
        rows.append((["en", "de", None][i % 3], "".join(vocabulary[w] + ends[g] for w, g in zip(words, gaps))))
    rows += [("en", "the end of the line")] * 40 + [("en", None), ("xx", ""), ("yy", " . \t"), (None, None), ("en", "Of The " * 9_000)]
    frame = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 as n", "'q' as phrase").repartition(4)
    found = sorted(map(tuple, collocations.mine(frame).collect()))
    assert found == plain_collocations(rows) and len(found) > 300
    assert sorted(map(tuple, collocations.mine(frame, top=3).collect())) == plain_collocations(rows, top=3)


def test_more_phrases_take_no_further_reads_of_the_texts(spark, monkeypatch):
    frame = spark.createDataFrame([("en", f"w{i} x{i} y{i}") for i in range(40)] * 10, "lang string, text string")
    reads, plain = [], type(frame).mapInArrow
    monkeypatch.setattr(type(frame), "mapInArrow", lambda self, *a, **b: reads.append(1) or plain(self, *a, **b))
    found = {}
    for phrases in (1_000, 50):
        monkeypatch.setattr(collocations, "PHRASES", phrases)
        reads.clear()
        found[phrases] = sorted(map(tuple, collocations.mine(frame).collect())), len(reads)
    assert found[1_000] == found[50] and len(found[50][0]) == 40


def test_the_query_equals_plain_counts(spark, lake_dir):
    rows = spark.read.parquet(f"{lake_dir}/documents.parquet").select("lang", "text").collect()
    found = queries.document_collocations(spark, lake_dir)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows)


def test_tables_without_words_have_no_phrases(spark):
    frame = spark.createDataFrame([("en", None)], "lang string, text string")
    assert collocations.mine(frame).collect() == [] and collocations.mine(frame.limit(0)).collect() == []


def test_trie_counts_overlapping_phrases():
    trie = word_trie.build(pa.array(["a", "a", "b", "a"]), pa.array([b"x", b"x x", b"x x x", b"y x"]))
    words, codes = pa.array([b"x", b"y", b"z"]), np.array([0, 0, 0, 2, 1, 0])
    assert trie.counts("a", words, codes).tolist() == [4, 2, 0, 1]
    assert trie.counts("b", words, codes).tolist() == [0, 0, 1, 0]
    assert trie.counts("c", words, codes).tolist() == [0, 0, 0, 0]
