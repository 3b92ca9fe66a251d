"""Words of a batch of texts as flat NumPy arrays, and hashes of runs of them.

A word is a maximal run of bytes other than space and ``\\t\\n\\v\\f\\r``.  The
words of many texts lie in one buffer, so that hashing costs a few vector
operations for the whole batch instead of a Python call for each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
#: Text bytes handled at a time; working arrays take about thirty times as much.
CHUNK_BYTES = 4 << 20
#: Text bytes whose words are hashed at a time; the arrays for it take some forty times as much.
HASHED_BYTES = 1 << 18
LAST_ID = (1 << 63) - 1

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, 0 to n at least, modulo 2**64."""
    global _powers
    if len(_powers[0]) <= n:
        size = max(n + 1, 1 << 16)
        made = []
        for base in (_BASE, _INVERSE):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            made.append(np.cumprod(steps, dtype=np.uint64))
        _powers = (made[0], made[1])
    return _powers


def mixed(x: np.ndarray) -> np.ndarray:
    """The 64-bit values with every output bit depending on every input bit."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    up, _ = _powers_to(len(values))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return sums


def span_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive values; item i covers values i to i + width - 1."""
    if len(values) < width:
        return np.zeros(0, np.uint64)
    sums = _prefix_sums(values)
    _, down = _powers_to(len(values))
    return mixed((sums[width:] - sums[:-width]) * down[: len(values) - width + 1])


def sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        x = np.minimum(x[: len(x) - step], x[step:])
        done += step
    return x


def byte_values(data: bytes) -> np.ndarray:
    """A fixed 64-bit value for every byte, for use in hashes of spans."""
    return _BYTE_VALUES[np.frombuffer(data, np.uint8)]


def hashes_between(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the values from each start to its end, the same wherever they stand."""
    sums = _prefix_sums(values)
    _, down = _powers_to(len(values))
    return mixed((sums[ends] - sums[starts]) * down[starts])


@dataclass
class Words:
    """All words of some texts: ``data[starts[i]:ends[i]]`` is word i, of text ``text[i]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, the same in every process."""
        out = np.zeros(len(self.starts), np.uint64)
        edges = np.unique(np.r_[np.searchsorted(self.starts, np.arange(0, len(self.data), HASHED_BYTES)), len(out)])
        for i, j in zip(edges[:-1].tolist(), edges[1:].tolist()):
            first, last = int(self.starts[i]), int(self.ends[j - 1])
            out[i:j] = hashes_between(byte_values(self.data[first:last]), self.starts[i:j] - first, self.ends[i:j] - first)
        return out

    def firsts(self) -> np.ndarray:
        """Index of the first word of every text."""
        return np.concatenate([[0], np.cumsum(self.counts)[:-1]]).astype(np.int64)


def split_words(texts: list[bytes | None]) -> Words:
    """The words of all texts, single spaces between them; a missing text has none."""
    parts = [(t or b"").split() for t in texts]
    counts = np.fromiter(map(len, parts), np.int64, len(parts))
    data = b" ".join(chain.from_iterable(parts))
    if not data:
        none = np.zeros(0, np.int64)
        return Words(data, none, none, none, counts)
    gaps = np.flatnonzero(np.frombuffer(data, np.uint8) == 32)
    return Words(
        data,
        np.concatenate([[0], gaps + 1]),
        np.concatenate([gaps, [len(data)]]),
        np.repeat(np.arange(len(parts)), counts),
        counts,
    )


def bounded_slices(batch: pa.RecordBatch, column: str, max_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in slices of at most ``max_bytes`` of text, or of one row where that row is longer."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes.astype(np.int64))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def as_bytes(column: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of every text."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return column.cast(kind).to_pylist()
