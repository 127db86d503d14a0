"""Words and rolling hashes of whole batches of texts, computed with numpy.

Hashes are polynomials over the bytes in 64-bit integer arithmetic. The hash
of any span comes from two prefix sums, so a span costs the same at any length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = [0x20, *range(0x09, 0x0E)]
IS_SPACE = np.isin(np.arange(256), SPACES)
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[ord("A") : ord("Z") + 1] += 32
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 2**64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))


def release_memory() -> None:
    """Give back what Arrow keeps of earlier batches; workers live on, and batches of texts are large."""
    pa.default_memory_pool().release_unused()


def text_chunks(texts: pa.Array, size: int = 1 << 18) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Whole consecutive texts, about ``size`` bytes at a time: first row, bytes, start of each text and the end."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        upto = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, data[offsets[row] : offsets[upto]], offsets[row : upto + 1] - offsets[row]
        row = upto
    release_memory()


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text (and the end) the number of words before it."""
    inside = ~IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:-1]
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, offsets)


class SpanHashes:
    """Hashes of spans of one byte array."""

    def __init__(self) -> None:
        self.powers = self.inverses = np.ones(1, np.uint64)

    def load(self, data: np.ndarray) -> SpanHashes:
        if len(self.powers) <= len(data):
            n = len(data) + 1
            self.powers = np.cumprod(np.r_[np.uint64(1), np.full(n, BASE, np.uint64)], dtype=np.uint64)
            self.inverses = np.cumprod(np.r_[np.uint64(1), np.full(n, BASE_INVERSE, np.uint64)], dtype=np.uint64)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_CODES[data] * self.powers[: len(data)], out=self.sums[1:])
        return self

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverses[starts])
