"""Words of whole Arrow batches as 64-bit hashes, computed with numpy.

Texts are split on single bytes.  Bytes of multi-byte characters are never
separators, so the split equals one on code points.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

#: Separators: white space, and everything but a-z, A-Z, 0-9 and non-ASCII characters.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])

#: Bytes hashed at a time; a power table is kept for so many.
BLOCK = 1 << 20
BASE = 0x9E3779B97F4A7C15
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[ord("A") : ord("Z") + 1] += 32
_LOWER += np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def table(base: int) -> np.ndarray:
        out = np.full(n, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return table(BASE), table(pow(BASE, -1, 1 << 64))


class Words:
    """Word hashes of several texts, one after another.

    ``hashes[first[i]:first[i + 1]]`` are the words of text ``i``, with A-Z in
    lower case; ``starts`` and ``ends`` are their byte positions in ``data``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, separators: np.ndarray):
        self.data, self.offsets = data, offsets
        inside = ~separators[data]
        edges = np.zeros(len(data) + 1, bool)
        edges[offsets] = True
        before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
        if len(data):
            before[1:], after[:-1] = inside[:-1], inside[1:]
        self.starts = np.flatnonzero(inside & (~before | edges[:-1]))
        self.ends = np.flatnonzero(inside & (~after | edges[1:])) + 1
        self.first = np.searchsorted(self.starts, offsets)
        self.hashes = self._hash()

    def _hash(self) -> np.ndarray:
        out = np.empty(len(self.starts), np.uint64)
        i = 0
        while i < len(out):
            low = self.starts[i]
            j = max(i + 1, int(np.searchsorted(self.ends, low + BLOCK, "right")))
            part = self.data[low : self.ends[j - 1]]
            up, down = _powers(BLOCK if len(part) < BLOCK else len(part) + 1)
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(_LOWER[part] * up[: len(part)], out=sums[1:])
            s, e = self.starts[i:j] - low, self.ends[i:j] - low
            out[i:j] = (sums[e] - sums[s]) * down[s]
            i = j
        return mix(out)

    def grams(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``k`` words inside one text, and where each text's begin."""
        n = len(self.hashes) - k + 1
        counts = np.maximum(np.diff(self.first) - k + 1, 0)
        first = np.concatenate([[0], np.cumsum(counts)])
        if n <= 0:
            return np.empty(0, np.uint64), first
        sums = np.zeros(n, np.uint64)
        for j in range(k):
            sums += self.hashes[j : j + n] * np.uint64(pow(BASE, j + 1, 1 << 64))
        keep = np.repeat(self.first[:-1] - first[:-1], counts) + np.arange(first[-1])
        return mix(sums[keep]), first


def text_blocks(column: pa.Array, size: int = 4 * BLOCK) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, bytes and offsets of runs of texts of about ``size`` bytes; NULL is an empty text."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, where, what = column.buffers()
    offsets = np.frombuffer(where, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(what, np.uint8) if what else np.empty(0, np.uint8)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, "right")) - 1)
        yield i, data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
        i = j
