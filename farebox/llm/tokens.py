"""Token ids of texts, from tokenizer files of the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import cache
from itertools import chain

import numpy as np

#: Distinct pieces, and parts of them, that an encoder remembers before it forgets the rarer half.
PIECES, PARTS = 600_000, 300_000

_SPACE_BESIDE_SPACE = re.compile(r" \s")
_BEFORE_WORD = re.compile(r" (?=\S)")
_LETTER, _SIGN = "A-Za-zÀ-ÖØ-öø-ÿ", r"!-/:-@\[-`{-~"
_LETTERS = [chr(x) for x in range(256) if re.match(f"[{_LETTER}]", chr(x))]
#: Within a piece words also end before a punctuation sign or a line break, and start after a single line break.
_WITHIN = re.compile(rf"(?<=[{_LETTER}])(?=[{_SIGN}\n])|(?<=[{_SIGN}])(?=\n)|(?<=[{_LETTER}{_SIGN}]\n)(?=[{_LETTER}])")


def _lower(text: str) -> str:
    """``text`` with a-z for A-Z, so that words are remembered once for both.

    Texts with combining marks stay as they are, since a mark may merge with a small letter only.
    """
    data = text.encode("utf-8", "surrogatepass")
    return text if b"\xcc" in data or b"\xcd" in data else data.lower().decode("utf-8", "surrogatepass")


class _Numbered(dict):
    """Numbers its keys in the order in which they are first looked up."""

    def __init__(self, keys=()):
        super().__init__(zip(keys, range(len(keys))))
        self.new: list = []

    def __missing__(self, key) -> int:
        self[key] = number = len(self)
        self.new.append(key)
        return number


class _Memory:
    """Token ids of strings seen before; ``learn`` gives the sizes and the joined ids of new ones."""

    def __init__(self, learn: Callable[[list], tuple[np.ndarray, np.ndarray]], most: int):
        self._learn, self._most, self._known = learn, most, _Numbered()
        #: By the number of a string: where its ids start in _ids, how many there are, how often it was used.
        self._starts, self._sizes, self._uses = (np.empty(0, np.int64) for _ in range(3))
        self._ids = np.empty(0, np.uint32)

    def __call__(self, strings: list) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each string has, and the ids of all, joined."""
        if len(self._known) > self._most:
            self._forget()
        codes = np.fromiter(map(self._known.__getitem__, strings), np.int64, len(strings))
        if new := self._known.new:
            self._known.new = []
            sizes, ids = self._learn(new)
            self._starts = np.concatenate([self._starts, len(self._ids) + np.cumsum(sizes) - sizes])
            self._sizes = np.concatenate([self._sizes, sizes])
            self._uses = np.concatenate([self._uses, np.zeros_like(sizes)])
            self._ids = np.concatenate([self._ids, ids])
        self._uses += np.bincount(codes, minlength=len(self._uses))
        sizes = self._sizes[codes]
        ends = np.cumsum(sizes)
        return sizes, self._ids[np.repeat(self._starts[codes] - ends + sizes, sizes) + np.arange(ends[-1])]

    def _forget(self) -> None:
        keep = self._uses > max(1, np.median(self._uses))
        strings = [x for x, kept in zip(self._known, keep.tolist()) if kept]
        self._ids = self._ids[np.repeat(keep, self._sizes)]
        self._known, self._sizes, self._uses = _Numbered(strings), self._sizes[keep], self._uses[keep] // 2
        self._starts = np.cumsum(self._sizes) - self._sizes


class Encoder:
    """Encodes texts piece by piece and remembers the ids of pieces seen before.

    A text is cut before single spaces that a non-space follows.  Tokenizers that split
    texts into words start a word there, so the ids of the pieces, joined, are those of
    the whole text.  Strings of special tokens in a text are ordinary text.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        normalizer = self._tokenizer.normalizer
        self._lowers = normalizer is not None and normalizer.normalize_str("AZ") == "az"
        self._forms = self._word_forms()
        self._word = re.compile(f" ?[{''.join(map(chr, self._forms.keys() - {32}))}]+" if self._forms else "(?!)")
        self._pieces, self._parts = _Memory(self._of_pieces, PIECES), _Memory(self._of_parts, PARTS)

    @property
    def vocabulary_size(self) -> int:
        return self._tokenizer.get_vocab_size()

    def _word_forms(self) -> dict[int, str]:
        """The letters that the tokenizer keeps together as a word, and a space before them, in the form in which its model gets them.

        Words of these letters can go to the model directly.  There are none if ordinary words may be added tokens.
        """
        normalizer, split = self._tokenizer.normalizer, self._tokenizer.pre_tokenizer
        if split is None or not all(x.special for x in self._tokenizer.get_added_tokens_decoder().values()):
            return {}
        letters = [x for x in _LETTERS if normalizer is None or normalizer.normalize_str(x) == x]
        forms = {ord(x): "".join(part for part, _ in split.pre_tokenize_str(x)) for x in letters}
        whole = [part for part, _ in split.pre_tokenize_str(" " + "".join(letters))]
        word = "".join(forms.values())
        if len(whole) != 1 or not whole[0].endswith(word):
            return {}
        return forms | {32: whole[0].removesuffix(word)}

    def _of_parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        words = [self._word.fullmatch(x) is not None for x in parts]
        others = [x for x, word in zip(parts, words) if not word]
        encoded, tokenize = iter(self._tokenizer.encode_batch_fast(others, add_special_tokens=False)), self._tokenizer.model.tokenize
        found = [[token.id for token in tokenize(x.translate(self._forms))] if word else next(encoded).ids for x, word in zip(parts, words)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return sizes, np.fromiter(chain.from_iterable(found), np.uint32, sizes.sum())

    def _of_pieces(self, pieces: list[str | tuple[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Pieces are strings, which follow a space, and tuples of a string that starts a text."""
        parts, counts = [], []
        for piece in pieces:
            own = _WITHIN.split(" " + piece if type(piece) is str else piece[0])
            parts += own
            counts.append(len(own))
        sizes, ids = self._parts(parts)
        return np.add.reduceat(sizes, np.cumsum(counts) - counts), ids

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, as unsigned 32-bit integers."""
        return [ids for at in range(0, len(texts), 1_000) for ids in self._encode(texts[at : at + 1_000])]

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        if self._lowers:
            texts = map(_lower, texts)
        pieces, counts = [], []
        for text in texts:
            own = _BEFORE_WORD.split(text) if _SPACE_BESIDE_SPACE.search(text) else text.split(" ")
            own[0] = (own[0],)
            pieces += own
            counts.append(len(own))
        sizes, ids = self._pieces(pieces)
        return np.split(ids, np.cumsum(sizes)[np.cumsum(counts) - 1][:-1])


@cache
def encoder(path: str) -> Encoder:
    """One encoder per file and process, so later tasks find its memory filled."""
    return Encoder(path)
