"""Hashes of stretches of text, vectorised over whole batches."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

ODD = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.multiply.accumulate(np.full(size, f, np.uint64)) for f in (ODD, pow(ODD, -1, 1 << 64)))


class Stretches:
    """Hashes of any stretches of ``symbols``; a symbol 0 does not count."""

    def __init__(self, symbols: np.ndarray):
        power, self.back = _powers(1 << int(len(symbols) + 1).bit_length())
        table = mix(np.arange(1, 257, dtype=np.uint64))
        table[0] = 0
        self.total = np.append(np.uint64(0), np.cumsum(table[symbols] * power[:len(symbols)]))

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.total[end] - self.total[start]) * self.back[start])


#: Bytes of words, lower-cased; all others separate words.
WORD = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 0 for b in range(256)], np.uint8)


def words(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, hash and document of every word, ignoring case and punctuation."""
    folded = WORD[raw]
    inside = folded > 0
    begins = np.append(True, ~inside[:-1])[:len(raw)]
    begins[offsets[:-1][offsets[:-1] < len(raw)]] = True
    start = np.flatnonzero(inside & begins)
    return (start, Stretches(folded).hashes(start, np.append(start[1:], len(raw))[:len(start)]),
            np.searchsorted(offsets, start, "right") - 1)


def word_hashes(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and document of every word, ignoring case and punctuation."""
    return words(raw, offsets)[1:]
