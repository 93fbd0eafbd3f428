"""Words of texts as 64-bit hashes, computed over whole Arrow columns at once.

A word is a run of bytes outside space and \\t, \\n, \\v, \\f, \\r; UTF-8 keeps every other
character out of that set, so working on bytes is exact. Hashing a column costs a few
array passes per byte and needs memory in proportion to ``SLICE_BYTES``, not to the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20  # bytes hashed at a time
BATCH_BYTES = 1 << 23  # bytes of text handled at a time, at least one row

SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True

_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER = _BYTE.copy()
_LOWER[65:91] = _BYTE[97:123]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


_UP = _powers(_BASE, SLICE_BYTES + 1)
_DOWN = _powers(pow(_BASE, -1, 2**64), SLICE_BYTES + 1)


@dataclass
class Words:
    """Words of consecutive texts: those of text i are ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray    # the texts' UTF-8 bytes, end to end
    offsets: np.ndarray  # where each text starts in data, and the end
    starts: np.ndarray  # where each word starts in data
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self, lower: bool = False) -> np.ndarray:
        """One hash per word; ``lower`` ignores the case of A-Z."""
        table, out = _LOWER if lower else _BYTE, np.empty(len(self.starts), np.uint64)
        done = 0
        while done < len(out):
            first = self.starts[done]
            upto = max(done + 1, int(np.searchsorted(self.ends, first + SLICE_BYTES, "right")))
            part = self.data[first:self.ends[upto - 1]]
            up, down = _UP, _DOWN
            if len(part) >= len(up):  # a single word longer than a slice
                up, down = (_powers(b, len(part) + 1) for b in (_BASE, pow(_BASE, -1, 2**64)))
            total = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(table[part] * up[:len(part)], out=total[1:])
            a, b = self.starts[done:upto] - first, self.ends[done:upto] - first
            out[done:upto] = mix((total[b] - total[a]) * down[a])
            done = upto
        return out

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a text column; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[at[0]:at[-1]], at - at[0]


def words_of(column: pa.Array) -> Words:
    """Find the words of every text in ``column``."""
    data, offsets = text_bytes(column)
    edge = np.zeros(len(data) + 1, bool)  # a text starts or ends here
    edge[offsets] = True
    inside = ~SPACE[data]
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words; run i starts at word i."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * np.uint64(0xD6E8FEB86659FD93) + hashes[k:k + n]
    return mix(out)


def slices(batches: Iterator[pa.RecordBatch], text: str, size: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text, one row at least."""
    for batch in batches:
        _, at = text_bytes(batch.column(text))
        first = 0
        while first < batch.num_rows:
            upto = int(np.searchsorted(at, at[first] + size, "right")) - 1
            upto = min(max(upto, first + 1), batch.num_rows)
            yield batch.slice(first, upto - first)
            first = upto
