"""Words of whole texts as 64-bit hashes, computed with numpy over Arrow string columns.

A word is a longest run of bytes outside a set of separator bytes. All separators used here are
ASCII, and UTF-8 never uses ASCII bytes inside a longer character, so splitting bytes splits
characters correctly. Texts are handled in pieces of a few megabytes cut between words, so
memory does not depend on how long a text is (only on its longest word).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], dtype=np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


@dataclass(frozen=True)
class Words:
    """Words of a run of texts: ``hashes[bounds[i]:bounds[i + 1]]`` are those of text ``i``."""

    hashes: np.ndarray
    bounds: np.ndarray


class WordHasher:
    """Splits lower-cased (A-Z only) texts at separator bytes and hashes the words."""

    def __init__(self, separators: bytes):
        is_word = np.ones(256, dtype=bool)
        is_word[np.frombuffer(separators, dtype=np.uint8)] = False
        self.is_word = is_word[LOWER]
        self.byte_value = LOWER.astype(np.uint64) + np.uint64(1)
        self._reserve(PIECE_BYTES + 1)

    def _reserve(self, n: int) -> None:
        self.powers = np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(n, BASE)]))
        self.inverses = np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(n, BASE_INVERSE)]))

    def _piece(self, data: np.ndarray) -> np.ndarray:
        """Hashes of the words in bytes that begin and end at word boundaries."""
        if len(data) >= len(self.powers):
            self._reserve(len(data) + 1)
        word = np.zeros(len(data) + 2, dtype=np.int8)
        word[1:-1] = self.is_word[data]
        edges = np.diff(word)
        starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(self.byte_value[data] * self.powers[: len(data)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self.inverses[starts])

    def words(self, data: np.ndarray, offsets: np.ndarray) -> Words:
        """Words of the texts ``data[offsets[i]:offsets[i + 1]]``."""
        hashes, counts = [], np.zeros(len(offsets) - 1, dtype=np.int64)
        for i in range(len(offsets) - 1):
            begin, end = int(offsets[i]), int(offsets[i + 1])
            while begin < end:
                cut = end
                if end - begin > PIECE_BYTES:
                    cut = self._cut(data, begin, end)
                found = self._piece(data[begin:cut])
                hashes.append(found)
                counts[i] += len(found)
                begin = cut
        bounds = np.concatenate([[0], np.cumsum(counts)])
        return Words(np.concatenate(hashes) if hashes else np.empty(0, np.uint64), bounds)

    def _cut(self, data: np.ndarray, begin: int, end: int) -> int:
        """The first separator at or after a piece's full size."""
        at = begin + PIECE_BYTES
        while at < end:
            gaps = np.flatnonzero(~self.is_word[data[at : at + PIECE_BYTES]])
            if len(gaps):
                return at + int(gaps[0])
            at += PIECE_BYTES
        return end
