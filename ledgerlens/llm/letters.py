"""Letters as 64 symbols, so that tables over letter sequences have a fixed greatest size."""

from __future__ import annotations

import string

import numpy as np

BITS = 6
SYMBOLS = 1 << BITS
SPACE = 0
#: Stands for a whole word that repeats the one before; no UTF-8 text has this byte.
DITTO = 255


def _symbol(byte: int) -> int:
    """White space, 26 letters of either case, digits, 9 groups of marks, 26 groups of other bytes."""
    if byte <= 32:
        return SPACE
    if byte == DITTO:
        return 37
    if byte >= 128:
        return 38 + byte % 26
    letter = chr(byte).lower()
    if letter in string.ascii_lowercase:
        return 1 + ord(letter) - 97
    if letter.isdigit():
        return 27
    for i, marks in enumerate((".,", "'\"", "-_", ":;", "!?", "()[]{}", "/\\", "#*$%&|<>")):
        if letter in marks:
            return 28 + i
    return 36


TABLE = np.array([_symbol(b) for b in range(256)], np.int32)


def grams(raw: np.ndarray, offsets: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Code and document of the ``order`` letters up to each position; texts begin after spaces."""
    n = len(offsets) - 1
    if not len(raw):
        return np.zeros(0, np.int32), np.zeros(0, np.int64)
    doc = np.repeat(np.arange(n), np.diff(offsets))
    padded = np.zeros(len(raw) + n * (order - 1), np.int32)
    at = np.arange(len(raw)) + (doc + 1) * (order - 1)
    padded[at] = TABLE[raw]
    code = padded.copy()
    for back in range(1, order):
        code[back:] |= padded[:-back] << (BITS * back)
    return code[at], doc
