"""The corpus jobs against plain versions of what they measure, over all documents."""

import hashlib
import re
import time
import zlib
from collections import Counter
from math import log10

import pytest

from farebox.llm import decontamination, personal_data, queries, secret_scan

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    if not (data_root / request.param).is_dir():
        pytest.skip(f"no {request.param} tables")
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def texts(spark, folder):
    """(doc_id, text) of every row, NULL texts as empty ones."""
    return [(x.doc_id, x.text or "") for x in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]


def plain_measures(text):
    words = WORD.findall(text)
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def test_quality_measures(spark, folder, texts):
    found = queries.quality_verdicts(spark, folder)
    assert found.columns == ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    rows = found.collect()
    assert Counter(tuple(x)[:7] for x in rows) == Counter((doc_id, *plain_measures(text)) for doc_id, text in texts)
    assert not any(x.base_failed and x.kept for x in rows) and any(x.kept for x in rows)
    assert Counter(rows) == Counter(queries.quality_verdicts(spark, folder).collect())


def digest(spans):
    """SHA-256 of kind:start:end, by start and then by the order of the kinds."""
    return hashlib.sha256(",".join(f"{kind}:{a}:{b}" for a, _, kind, b in sorted(spans)).encode()).hexdigest()


def plain_secrets(text):
    found = []
    assign = r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found += [(x.start(), 0, "assign", x.end()) for x in re.finditer(assign, text) if len(x[1]) >= 6]
    found += [(x.start(), 1, "access", x.end()) for x in re.finditer("AKIA[A-Z0-9]+", text) if len(x[0]) >= 20]
    return found + [(x.start(), 2, "hex", x.end()) for x in re.finditer("[0-9a-f]+", text) if len(x[0]) >= 24]


def luhn(digits):
    return sum(sum(divmod(int(x) * (1 + i % 2), 10)) for i, x in enumerate(reversed(digits))) % 10 == 0


def plain_personal(text):
    found = [(x.start(), 0, "email", x.end()) for x in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(x.start(), 1, "ip", x.end()) for x in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, x[0].split("."))) <= 255]
    for x in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", x[0])
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((x.start(), 2, "card", x.end()))
    phones = re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
    return found + [(x.start(), 3, "phone", x.end()) for x in phones if 9 <= len(re.sub("[^0-9]", "", x[0])) <= 15]


@pytest.mark.parametrize(
    "job, plain, kinds",
    [
        (queries.document_secrets, plain_secrets, ("assign", "access", "hex")),
        (queries.document_personal_data, plain_personal, ("email", "ip", "card", "phone")),
    ],
    ids=["secrets", "personal data"],
)
def test_base_spans(spark, folder, texts, job, plain, kinds):
    expected = Counter()
    for doc_id, text in texts:
        spans = plain(text)
        expected[(doc_id, *(sum(x[2] == kind for x in spans) for kind in kinds), digest(spans))] += 1
    rows = job(spark, folder).collect()
    assert Counter(tuple(x)[: len(kinds) + 2] for x in rows) == expected


def test_language_model_counts(spark, folder, texts):
    def tokens(text):
        return [*WORD.findall(re.sub("[A-Z]", lambda x: x[0].lower(), text)), ""]

    counts, expected = Counter(), {}
    for doc_id, text in texts:
        if zlib.crc32(str(doc_id).encode()) % 7 != 2:
            counts.update(tokens(text))
    n = counts.total()
    for doc_id, text in texts:
        own = tokens(text)
        base = sum(log10((counts[x] + 1) / (n + len(counts) + 1)) for x in own)
        expected[doc_id] = (zlib.crc32(str(doc_id).encode()) % 7 == 2, len(own), sum(x in counts for x in own), n), base
    rows = queries.language_model_scores(spark, folder).collect()
    assert len(rows) == len(texts)
    for x in rows:
        exact, base = expected[x.doc_id]
        assert tuple(x)[1:5] == exact and x.base_score == pytest.approx(base, abs=1e-6) and x.score < 0
    held_out = [x for x in rows if x.held_out]
    assert sum(x.score for x in held_out) > sum(x.base_score for x in held_out)


def test_fingerprints_and_groups(spark, folder, texts):
    import numpy as np
    import xxhash

    prints = {}
    for doc_id, text in texts:
        words = WORD.findall(re.sub("[A-Z]", lambda x: x[0].lower(), text))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = np.array([xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles], np.uint64)
        ones = ((hashes[:, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1)).sum(axis=0)
        prints[doc_id] = sum(1 << i for i in range(64) if 2 * ones[i] > len(hashes))
    ids, values = np.array(sorted(prints)), np.array([prints[x] for x in sorted(prints)], np.uint64)
    root = {int(x): int(x) for x in ids}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, value in enumerate(values):
        for j in np.flatnonzero(np.bitwise_count(values[i + 1 :] ^ value) <= 4) + i + 1:
            a, b = sorted((find(int(ids[i])), find(int(ids[j]))))
            root[b] = a
    rows = queries.near_duplicate_groups(spark, folder).collect()
    assert len(rows) == len(texts)
    assert all((x.fingerprint, x.component_id) == (f"{prints[x.doc_id]:016x}", find(x.doc_id)) for x in rows)


@pytest.mark.parametrize("length", [300, 1_000, 4_000])
def test_long_texts_with_a_common_phrase_are_no_leak(spark, length):
    """Two texts of common words, made up for the test, that share eight words in a row."""
    import random

    rng = random.Random(length)
    common = [f"w{x}" for x in rng.choices(range(3_000), [1 / (i + 3) for i in range(3_000)], k=2 * length)]
    phrase = "a quiet morning by the old stone bridge".split()
    item, text = ([*own[: length // 2], *phrase, *own[length // 2 :]] for own in (common[:length], common[length:]))
    found = decontamination.contaminated(
        spark.createDataFrame([(1, " ".join(text)), (2, " ".join(item))], "doc_id long, text string"),
        spark.createDataFrame([(7, " ".join(item))], "item_id long, text string"),
    )
    assert [x.doc_id for x in found.collect()] == [2]


def test_long_secret_before_its_identifier(spark):
    # A made-up login name behind a made-up token of 300 characters, and the token alone.
    opaque = "".join("Ab3dEf9hJk"[i * 7 % 10] for i in range(300))
    documents = spark.createDataFrame([(1, f"use {opaque} user: m.keller"), (2, f"only {opaque} here")], "doc_id long, text string")
    found = {x.doc_id: [(s.kind, s.start) for s in x.secrets] for x in secret_scan.scan(documents).collect()}
    assert found == {1: [("opaque", 4), ("login", 305)], 2: []}
    assert secret_scan.redact(documents).where("doc_id = 1").first().text == "use [secret] [secret]"


def test_personal_data_takes_time_in_proportion():
    text = "ask @someone or @other.one, x@y and a.b@c.example " * 40_000
    began = time.process_time()
    exact = personal_data.exact_spans(text)
    found = list(personal_data.candidates(text, exact))
    assert len(exact) == 40_000 and len(found) < len(text) and time.process_time() - began < 20
