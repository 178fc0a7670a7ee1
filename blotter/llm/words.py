"""Words and word shingles of many texts at once, as 64-bit fingerprints.

Words are runs of digits, ASCII letters and all characters beyond ASCII;
upper-case ASCII letters count as lower-case ones.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

from blotter.llm.frames import packed_text

#: Words in a shingle.
SHINGLE = 5
#: Stands for no shingle; the largest value, so it is never a minimum among others.
NONE = np.uint64(0xFFFFFFFFFFFFFFFF)

_BASE, _STEP = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93


def _lower() -> np.ndarray:
    """Every byte, upper-case ASCII letters as lower-case ones."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("A") : ord("Z") + 1] += 32
    return table


LOWER = _lower()
#: Bytes of words: digits, letters and all beyond ASCII.
LETTERS = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
#: Bytes of words that only white space separates.
NOT_BLANK = np.array([b not in b" \t\n\v\f\r" for b in range(256)])


#: Bytes up to which the powers are kept for the next texts; those for a longer text are let go.
_KEPT = 1 << 21


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    return tuple(np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size, b, np.uint64)])) for b in (_BASE, inverse))


@lru_cache(maxsize=1)
def _kept_powers() -> tuple[np.ndarray, np.ndarray]:
    return _powers(_KEPT)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; a bijection."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _prints(sums: np.ndarray, down: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mixed((sums[end] - sums[begin]) * down[begin] + (end - begin).astype(np.uint64))


def _sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums that give the fingerprint of any part of the data, and what levels them."""
    up, down = _kept_powers() if len(data) <= _KEPT else _powers(len(data))
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], dtype=np.uint64)]), down


def fingerprints(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Fingerprints of the bytes between each begin and end."""
    return _prints(*_sums(data), begin, end)


@dataclass
class Words:
    """Every word's fingerprint, text number and place in the bytes; ``first[i]`` is the first word of text i."""

    hashes: np.ndarray
    text: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    first: np.ndarray
    between: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None

    def prefixes(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprints of the first ``size`` bytes of all longer words, and their texts."""
        longer = self.end - self.begin > size
        begin = self.begin[longer]
        return (self.between(begin, begin + size) if len(begin) else begin.astype(np.uint64)), self.text[longer]

    def shingles(self, size: int = SHINGLE) -> np.ndarray:
        """Fingerprint of the ``size`` words from each word on; ``NONE`` where the text ends before."""
        count = len(self.hashes) - size + 1
        out = np.full(len(self.hashes), NONE)
        if count > 0:
            total = np.zeros(count, np.uint64)
            for i in range(size):
                total = total * np.uint64(_STEP) + self.hashes[i : i + count]
            whole = self.text[:count] == self.text[size - 1 :]
            out[:count] = np.where(whole, np.minimum(mixed(total), NONE - np.uint64(1)), NONE)
        return out


def words_of(column: pa.Array, of: np.ndarray = LETTERS) -> Words:
    """The words of a text column, runs of the bytes in ``of``; null counts as empty."""
    data, starts = packed_text(column)
    letters, inside = LOWER[data], of[data]
    edge = np.empty(len(data) + 1, bool)
    edge[0], edge[-1] = len(data) > 0 and inside[0], len(data) > 0 and inside[-1]
    edge[1:-1] = inside[1:] != inside[:-1]
    begin = np.flatnonzero(edge)
    if (between := starts[(starts > 0) & (starts < len(data))]).size:  # words end where texts do
        between = np.unique(between)
        joined = between[inside[between - 1] & inside[between]]
        begin = np.sort(np.concatenate([begin, joined, joined]))
    begin, end = begin[::2], begin[1::2]
    if not len(begin):
        none = np.empty(0, np.int64)
        return Words(none.astype(np.uint64), none, none, none, np.zeros(len(starts), np.int64))
    sums, down = _sums(letters)
    hashes = _prints(sums, down, begin, end)
    first = np.searchsorted(begin, starts)
    text = np.searchsorted(starts, begin, "right") - 1
    return Words(hashes, text, begin, end, first, lambda a, b: _prints(sums, down, a, b))
