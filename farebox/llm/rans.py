"""Static range asymmetric numeral system (rANS) for token ids, in interleaved lanes.

All blocks share one table of symbol frequencies that sum to 2**PRECISION.  Within a
block, id t belongs to lane t % LANES.  The lanes' coder states advance together as
numpy arrays and share one stream of 32-bit words.  At fixed steps a block records all
states and the position in the stream, so decoding can start at any such checkpoint.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

PRECISION = 20
LANES = 1_024
#: Steps of all lanes between two checkpoints.
CHECKPOINT_STEPS = 512

_LOWEST = np.uint64(1 << 31)
_HEAD = struct.Struct("<4sIQQQ")
_MAGIC = b"RNS1"


def frequency_table(counts: np.ndarray) -> np.ndarray:
    """Frequencies of at least 1 for every symbol, in proportion to its count, summing to 2**PRECISION."""
    spare = (1 << PRECISION) - len(counts)
    if spare < 0:
        raise ValueError(f"more than {1 << PRECISION} symbols")
    share = counts.astype(np.float64) / max(1, counts.sum())
    table = 1 + np.floor(share * spare).astype(np.int64)
    table[np.argmax(counts)] += (1 << PRECISION) - table.sum()
    return table.astype(np.uint64)


class Coder:
    def __init__(self, table: np.ndarray):
        self.table = table.astype(np.uint64)
        self.below = np.cumsum(self.table) - self.table
        self.symbols = np.repeat(np.arange(len(table), dtype=np.uint32), table.astype(np.int64))

    def encode(self, ids: np.ndarray) -> bytes:
        """A block: header, checkpoints, words and a checksum."""
        steps = -(-len(ids) // LANES)
        states, words, marks, written = np.full(LANES, _LOWEST), [], [], 0
        for step in range(steps - 1, -1, -1):
            own = ids[step * LANES : (step + 1) * LANES]
            state, frequency = states[: len(own)], self.table[own]
            full = state >= frequency << np.uint64(63 - PRECISION)
            words.append((state[full] & np.uint64(0xFFFFFFFF)).astype("<u4"))
            written += len(words[-1])
            state = np.where(full, state >> np.uint64(32), state)
            rounds = state // frequency
            states[: len(own)] = (rounds << np.uint64(PRECISION)) + (state - rounds * frequency) + self.below[own]
            if step % CHECKPOINT_STEPS == 0:
                marks.append(np.append(states, np.uint64(written)))
        stream = np.concatenate(words[::-1]) if words else np.empty(0, "<u4")
        body = b"".join(x.astype("<u8").tobytes() for x in marks[::-1]) + stream.tobytes()
        head = _HEAD.pack(_MAGIC, LANES, len(ids), len(marks), len(stream))
        return head + body + struct.pack("<I", zlib.crc32(head + body))

    def decode(self, block: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Ids ``start`` to ``stop`` of a block, decoded from the last checkpoint before them."""
        if len(block) < _HEAD.size + 4 or zlib.crc32(block[:-4]) != struct.unpack("<I", block[-4:])[0]:
            raise ValueError("damaged block: its checksum differs")
        magic, lanes, length, n_marks, n_words = _HEAD.unpack_from(block)
        if magic != _MAGIC:
            raise ValueError("not a block of token ids")
        stop = length if stop is None else min(stop, length)
        if start >= stop:
            return np.empty(0, np.uint32)
        marks = np.frombuffer(block, "<u8", n_marks * (lanes + 1), _HEAD.size).reshape(n_marks, lanes + 1)
        words = np.frombuffer(block, "<u4", n_words, _HEAD.size + marks.nbytes).astype(np.uint64)
        mark = start // lanes // CHECKPOINT_STEPS
        states, at = marks[mark, :-1].astype(np.uint64), n_words - int(marks[mark, -1])
        first, out = mark * CHECKPOINT_STEPS, []
        for step in range(first, -(-stop // lanes)):
            state = states[: min(lanes, length - step * lanes)]
            slot = state & np.uint64((1 << PRECISION) - 1)
            own = self.symbols[slot]
            state[:] = self.table[own] * (state >> np.uint64(PRECISION)) + slot - self.below[own]
            empty = state < _LOWEST
            taken = int(np.count_nonzero(empty))
            state[empty] = (state[empty] << np.uint64(32)) | words[at : at + taken]
            at += taken
            out.append(own)
        return np.concatenate(out)[start - first * lanes : stop - first * lanes]
