"""Words of many texts at once, as NumPy arrays over the bytes of an Arrow column.

Splitting and hashing words one Python object at a time would cost more than
everything that follows. Here the texts of a batch stay one run of bytes; the
words' bounds and hashes come from a few passes over it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 1 << 64)
_SPREAD = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)

ASCII_SPACE = np.zeros(256, bool)
ASCII_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing steps of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PrefixHashes:
    """Polynomial hashes (modulo 2^64) of every prefix of a run of bytes or of
    64-bit codes, from which the hash of any part of it follows in constant
    time."""

    _powers = _inverses = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        if len(self._powers) <= len(data):
            n = max(len(data) + 1, 1 << 20)
            for name, base in (("_powers", _ODD), ("_inverses", _INVERSE)):
                table = np.full(n, base, np.uint64)
                table[0] = 1
                setattr(PrefixHashes, name, np.multiply.accumulate(table))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((_SPREAD[data] if data.dtype == np.uint8 else data) * self._powers[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the parts ``[start, end)``; equal parts have equal hashes."""
        return (self.sums[ends] - self.sums[starts]) * self._inverses[starts]


def text_slices(texts: pa.Array, most_bytes: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column of texts (NULL: empty) into slices of about ``most_bytes``,
    one text at least: first row, row after the last, bytes, and the texts'
    bounds in them."""
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + most_bytes, "right")) - 1)
        yield first, last, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last


def word_bounds(data: np.ndarray, bounds: np.ndarray, separator: np.ndarray = ASCII_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all words: runs of bytes that ``separator`` does not
    mark. None reaches from one text into the next."""
    inner = np.zeros(len(data) + 2, bool)
    inner[1:-1] = ~separator[data]
    first = np.zeros(len(data) + 1, bool)
    first[bounds] = True
    starts = np.flatnonzero(inner[1:] & (~inner[:-1] | first))
    ends = np.flatnonzero(inner[:-1] & (~inner[1:] | first))
    return starts, ends


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each word ``[start, end)``, with A-Z as a-z."""
    return mixed(PrefixHashes(LOWER[data]).of(starts, ends) + (ends - starts).astype(np.uint64))


def run_hashes(codes: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` codes within one text, and where they
    start. Text ``t`` owns the codes ``first[t]`` to ``first[t + 1]``."""
    n = len(codes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total = total * np.uint64(_ODD) + codes[k : k + n]
    inside = np.ones(len(codes), bool)
    for bound in (first[1:-1, None] - np.arange(1, length)).T:
        inside[bound[bound >= 0]] = False
    starts = np.flatnonzero(inside[:n])
    return mixed(total[starts]), starts
