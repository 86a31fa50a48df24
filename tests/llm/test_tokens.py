"""Token ids, packed sequences and token files: exact round trips."""

import os
import random
import tempfile

import numpy as np
import pytest

from farebox.llm import packing, rans, token_files, tokens

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


@pytest.mark.parametrize("name", FILES)
def test_pieces_give_the_ids_of_whole_texts(tokenizer_dir, monkeypatch, name):
    monkeypatch.setattr(tokens, "PIECES", 300)
    monkeypatch.setattr(tokens, "PARTS", 200)
    from tokenizers import Tokenizer

    rng = random.Random(6)
    parts = [" ", "  ", "\n", "\t", "a", "Ñb", "'s", "don't", "9", "漢", "́", " ", "\x1c", "<|endoftext|>", "!?", "\r\n", "ß"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(3_000)]
    whole = Tokenizer.from_file(os.path.join(tokenizer_dir, name))
    whole.encode_special_tokens = True
    expected = [x.ids for x in whole.encode_batch(texts, add_special_tokens=False)]
    assert [x.tolist() for x in tokens.Encoder(os.path.join(tokenizer_dir, name)).encode(texts)] == expected


@pytest.mark.parametrize("name", FILES)
def test_letters_marks_and_signs_give_the_ids_of_whole_texts(tokenizer_dir, name):
    from tokenizers import Tokenizer

    rng = random.Random(9)
    parts = [" ", " ", "\n", "The", "étÉ", "ß", "İ", "h", "H\u0331", "h\u0331", "J\u030c", "E\u0301", "&&&", "'s", "'", ".", "=\u0338", "ª", "²", "7", "µ", "_", "œ"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(5_000)]
    whole = Tokenizer.from_file(os.path.join(tokenizer_dir, name))
    expected = [x.ids for x in whole.encode_batch(texts, add_special_tokens=False)]
    assert [x.tolist() for x in tokens.Encoder(os.path.join(tokenizer_dir, name)).encode(texts)] == expected


def test_a_word_is_encoded_once_for_all_cases_and_signs(tokenizer_dir):
    encoder = tokens.Encoder(os.path.join(tokenizer_dir, "word_bpe_49k.json"))
    encoder.encode(["x The the! the; THE the&&&"])
    assert set(encoder._parts._known) == {"x", " the", "!", ";", "&&&"}


def test_blocks_decode_whole_and_from_checkpoints():
    rng = np.random.default_rng(7)
    ids = np.minimum(rng.geometric(0.01, 1_200_000), 4_999).astype(np.uint32)
    coder = rans.Coder(rans.frequency_table(np.bincount(ids[:1000], minlength=5_000)))
    block = coder.encode(ids)
    assert (coder.decode(block) == ids).all()
    assert (coder.decode(block, 700_001, 900_123) == ids[700_001:900_123]).all()
    assert [len(coder.decode(coder.encode(ids[:n]))) for n in (0, 1, 1_024, 1_025)] == [0, 1, 1_024, 1_025]
    with pytest.raises(ValueError, match="checksum"):
        coder.decode(block[:100] + bytes([block[100] ^ 1]) + block[101:])


@pytest.mark.parametrize("limits", [packing.Limits(), packing.Limits(256, 5, 100)])
def test_every_id_lies_in_one_place_within_the_limits(limits):
    rng = random.Random(8)
    sizes = [rng.choice([1, 3, 50, 400, 6_000]) for _ in range(600)]
    texts = [(i, np.arange(n, dtype=np.uint32), rng.randint(0, n)) for i, n in enumerate(sizes)]
    rows = list(packing.pack(iter(texts), limits))
    for i, n in enumerate(sizes):
        own = sorted((start, length) for doc, start, length, *_ in rows if doc == i)
        assert [x[0] for x in own] == np.cumsum([0, *(x[1] for x in own)])[:-1].tolist() and sum(x[1] for x in own) == n
    sequences = {}
    for row in rows:
        sequences.setdefault(row[5], []).append(row)
    for own in sequences.values():
        used = sum(x[2] for x in own)
        assert [x[6] for x in own] == np.cumsum([0, *(x[2] for x in own)])[:-1].tolist()
        assert used == limits.tokens or used & (used - 1) == 0
        assert used <= limits.tokens and len(own) <= limits.segments and sum(x[7] for x in own) <= limits.loss_tokens


def test_odd_documents_survive_packing_and_files(spark, odd_documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, FILES[0])
    pieces = packing.pack_documents(odd_documents, path).collect()
    assert sum(r.length for r in pieces if r.start == 0 and r.doc_id in (2, 3)) == 2
    folder = tempfile.mkdtemp(prefix="token-files-") + "/files"
    token_files.write_token_files(odd_documents, path, folder, end_id=2)
    rows = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 1, 1, 2, 3, 4, 5, 6, 7, 7]
    assert [r.start for r in rows] == np.cumsum([0, *(len(r.ids) // 4 for r in rows)])[:-1].tolist()
    texts = {r.text or "" for r in odd_documents.collect()}
    decoder = tokens.encoder(path)._tokenizer
    assert {decoder.decode(np.frombuffer(r.ids, "<u4")[:-1].tolist()) for r in rows} == texts
    token_files.write_token_files(odd_documents.limit(0), path, folder + "-empty", end_id=2)
    assert token_files.read_token_files(spark, folder + "-empty").count() == 0
