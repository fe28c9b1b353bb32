"""Hashes of the words in many texts at once."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)

_CODES = np.arange(256, dtype=np.uint8)
LOWER = np.where((_CODES >= 65) & (_CODES <= 90), _CODES + 32, _CODES).astype(np.uint8)
#: Bytes that aren't ASCII white space.
NOT_SPACE = ~((_CODES == 32) | ((_CODES >= 9) & (_CODES <= 13)))
#: Letters, digits, and all parts of characters beyond ASCII.
ALPHANUMERIC = ((LOWER >= 97) & (LOWER <= 122)) | ((_CODES >= 48) & (_CODES <= 57)) | (_CODES >= 128)

_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit values with their bits well spread."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        tables = np.full(n, _BASE, np.uint64), np.full(n, _INVERSE, np.uint64)
        for table in tables:
            table[0] = 1
            np.multiply.accumulate(table, out=table)
        _powers = tables
    return _powers


def word_hashes(raw: np.ndarray, starts: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash each run of ``in_word`` bytes, with A-Z lower-cased, in texts laid end to end.

    ``starts`` has each text's first byte and the end.  Returns the hashes in order
    and, like ``starts``, each text's first word and their number.
    """
    inside = np.zeros(len(raw) + 1, bool)
    inside[:-1] = in_word[raw]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    edges = starts[:-1]
    opens[edges] = inside[edges]
    begin = np.flatnonzero(opens)
    # a word ends where the next byte is outside or starts another text
    closes = inside[:-1] & (~inside[1:] | opens[1:])
    end = np.flatnonzero(closes) + 1
    up, down = _power_tables(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((LOWER[raw].astype(np.uint64) + np.uint64(1)) * up[: len(raw)], out=sums[1:])
    hashes = mixed((sums[end] - sums[begin]) * down[begin])
    return hashes, np.searchsorted(begin, starts)
