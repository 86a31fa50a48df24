"""A double-array trie of word sequences, walked from all places of a text at once.

Words are numbered, and a number is three steps of one byte, so that no node has more than 256
children.  State s leads with byte b to state base[s] + b if check[base[s] + b] is s.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BYTES = 3


def _bytes(numbers: np.ndarray) -> np.ndarray:
    return numbers.astype(">u4").view(np.uint8).reshape(*numbers.shape, 4)[..., 4 - BYTES :]


@dataclass(frozen=True)
class WordTrie:
    #: Words numbered from 1, and the states in which the phrases of each group start.
    words: pa.Array
    starts: dict[str, int]
    base: np.ndarray
    check: np.ndarray
    #: The phrase that ends in a state, counted from 1.
    ends: np.ndarray
    n_phrases: int
    longest: int

    def counts(self, group: str, words: pa.Array, codes: np.ndarray) -> np.ndarray:
        """How often each phrase of ``group`` occurs in a text, given as the places of its words in ``words``."""
        total = np.zeros(self.n_phrases + 1, np.int64)
        if group not in self.starts:
            return total[1:]
        steps = _bytes(pc.fill_null(pc.add(pc.index_in(words, self.words), 1), 0).to_numpy(zero_copy_only=False))
        # All places start in one state, so the first word needs a walk only once.
        state, live = np.full(len(words), self.starts[group]), np.ones(len(words), bool)
        for step in range(BYTES):
            to = self.base[state] + steps[:, step]
            live &= self.check[to] == state
            state = np.where(live, to, 0)
        at = np.flatnonzero(live[codes])
        state = state[codes[at]]
        total += np.bincount(self.ends[state], minlength=len(total))
        for word in range(1, self.longest):
            inside = at < len(codes) - word
            at, state = at[inside], state[inside]
            for step in range(BYTES):
                to = self.base[state] + steps[codes[at + word], step]
                live = self.check[to] == state
                at, state = at[live], to[live]
            total += np.bincount(self.ends[state], minlength=len(total))
        return total[1:]


def build(groups: pa.Array, phrases: pa.Array) -> WordTrie:
    """The trie of different ``phrases`` (words joined by spaces), each in its group."""
    split = pc.split_pattern(phrases, " ")
    lengths = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
    words, names = split.flatten().dictionary_encode(), groups.dictionary_encode()
    paths = np.zeros((len(phrases), 1 + lengths.max(initial=0)), np.int32)
    # A group is the first symbol of its phrases, numbered after the words.
    paths[:, 0] = names.indices.to_numpy() + len(words.dictionary) + 1
    row = np.repeat(np.arange(len(phrases)), lengths)
    paths[row, 1 + np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = words.indices.to_numpy() + 1
    steps = _bytes(paths).reshape(len(phrases), paths.shape[1] * BYTES)

    # Nodes are numbered level by level; node 0 is the root.
    node, parents, bytes_ = np.zeros(len(phrases), np.int64), [np.zeros(1, np.int64)], [np.zeros(1, np.int64)]
    n, started = 1, node
    for level in range(steps.shape[1]):
        on = np.flatnonzero(lengths * BYTES + BYTES > level)
        found, inverse = np.unique(node[on] * 256 + steps[on, level], return_inverse=True)
        parents.append(found >> 8)
        bytes_.append(found & 255)
        node = node.copy()
        node[on] = n + inverse
        n += len(found)
        if level == BYTES - 1:
            started = node
    parent, byte = np.concatenate(parents), np.concatenate(bytes_)
    slots, offsets, size = _placed(parent, byte)
    base, check, ends = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.zeros(size, np.int32)
    base[slots], check[slots[1:]] = offsets, slots[parent[1:]]
    ends[slots[node]] = np.arange(1, len(phrases) + 1)
    starts = dict(zip(groups.to_pylist(), slots[started].tolist()))
    return WordTrie(words.dictionary, starts, base, check, ends, len(phrases), int(lengths.max(initial=0)))


def _placed(parent: np.ndarray, byte: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """(slot of each node, offset of its children, size of the arrays); nodes are sorted by parent, and no two share a slot.

    Nodes try offsets by chance, many at once, until all their children meet free slots; those with most children go first.
    """
    n, chance = len(parent), np.random.default_rng(0)
    size = 2 * n + 1024
    n_children = np.bincount(parent[1:], minlength=n)
    first = np.cumsum(n_children) - n_children + 1
    taken, claims, offsets = np.zeros(size, bool), np.zeros(size, np.int32), np.zeros(n, np.int64)
    taken[0] = True
    for least, most in ((65, 256), (17, 64), (5, 16), (2, 4), (1, 1)):
        waiting = np.flatnonzero((n_children >= least) & (n_children <= most))
        while len(waiting):
            tried, own = chance.integers(1, size - 256, len(waiting)), n_children[waiting]
            begins = np.cumsum(own) - own
            number = np.repeat(np.arange(len(waiting)), own)
            wanted = tried[number] + byte[first[waiting][number] + np.arange(len(number)) - begins[number]]
            claims[wanted] = number
            fits = np.logical_and.reduceat(~taken[wanted] & (claims[wanted] == number), begins)
            taken[wanted[fits[number]]] = True
            offsets[waiting[fits]] = tried[fits]
            waiting = waiting[~fits]
    slots = offsets[parent] + byte
    slots[0] = 0
    return slots, offsets, size
