"""Words of UTF-8 text as 64-bit hashes, computed for many documents at once.

A word is a run of digits, letters and any characters beyond ASCII; A-Z count
as a-z.  All work is on the bytes of an Arrow column, so a batch costs a few
numpy passes and no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
BASE = 0x9E3779B97F4A7C15

FOLD = np.arange(256, dtype=np.uint8)
FOLD[ord("A"):ord("Z") + 1] += 32
IS_WORD = np.zeros(256, dtype=bool)
IS_WORD[ord("0"):ord("9") + 1] = True
IS_WORD[ord("a"):ord("z") + 1] = True
IS_WORD[0x80:] = True


class Words(NamedTuple):
    """Words of some documents in order; ``first`` has one entry more than documents."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    data: np.ndarray
    sums: np.ndarray

    def part(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the byte ranges [starts, ends)."""
        return mix((self.sums[ends] - self.sums[starts]) * _powers(len(self.sums))[1][starts])

    def run(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Hashes of the word sequences first..last-1."""
        up, down = _powers(len(self.hashes) + 1)
        sums = np.zeros(len(self.hashes) + 1, np.uint64)
        np.cumsum(self.hashes * up[:len(self.hashes)], out=sums[1:])
        return mix((sums[last] - sums[first]) * down[first])

    def text(self, first: int, last: int) -> list[str]:
        """The words first..last-1 themselves."""
        return [self.data[s:e].tobytes().decode("utf-8", "replace")
                for s, e in zip(self.starts[first:last], self.ends[first:last])]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_POWERS: list[np.ndarray] = []


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of BASE and of its inverse modulo 2**64."""
    if not _POWERS or len(_POWERS[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        _POWERS.clear()
        for base in (BASE, pow(BASE, -1, 1 << 64)):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _POWERS.append(np.cumprod(factors, dtype=np.uint64))
    return _POWERS[0], _POWERS[1]


def slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of parts of about SLICE_BYTES; nulls are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def words_of(raw: np.ndarray, offsets: np.ndarray) -> Words:
    """All words of the documents that lie back to back in ``raw``."""
    data = FOLD[raw]
    inside = IS_WORD[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.concatenate((inside[1:], [False])) if len(data) else inside
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(len(sums))[0][:len(data)], out=sums[1:])
    found = Words(np.empty(0, np.uint64), starts, ends, np.searchsorted(starts, offsets), data, sums)
    return found._replace(hashes=found.part(starts, ends))


def shingles(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash of the ``width`` words from each word on, whether they lie in one document)."""
    n = len(hashes)
    if n < width:
        return np.zeros(n, np.uint64), np.zeros(n, dtype=bool)
    out = np.zeros(n, np.uint64)
    for i in range(width):
        out[:n - width + 1] = out[:n - width + 1] * np.uint64(BASE) + hashes[i:n - width + 1 + i]
    last = np.repeat(first[1:], np.diff(first))
    return mix(out), np.arange(n) + width <= last
