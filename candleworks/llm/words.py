"""Words, lines and their hashes for whole Arrow columns of text at once.

Texts are handled as the UTF-8 bytes Arrow stores them in. A word is a run of
bytes other than space, tab, LF, VT, FF and CR, so multi-byte characters always
belong to words. A hash of any span comes from one prefix sum over the bytes,
which keeps the work at a few vector operations per byte, however long a text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

BLOCK_BYTES = 1 << 20
BATCH_BYTES = 8 << 20
PART_BYTES = 1 << 16
SPACES = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BYTE_VALUES = np.random.default_rng(7).integers(0, 2**64, 256, dtype=np.uint64)


class Spans(NamedTuple):
    """Spans of bytes in a column's buffer, in text order, and the row of each."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray


def bound_batches(spark: SparkSession) -> None:
    """Pass rows to Python at most 8 MB at a time, unless the session has a limit of its own.

    Both sides of every task hold a batch, and Spark's 64 MB are much beside a small executor's memory.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if key not in spark.conf.getAll:
        spark.conf.set(key, str(BATCH_BYTES))


def blocks(batches: Iterator[pa.RecordBatch], column: str,
           max_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about ``max_bytes`` of text each, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        block = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64)) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
        for begin, end in zip(cuts, cuts[1:]):
            yield batch.slice(begin, end - begin)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the offsets of its rows in them; null is empty."""
    filled = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(filled.buffers()[1], np.int64)[filled.offset:filled.offset + len(filled) + 1]
    data = filled.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets - offsets[0]


def runs(inside: np.ndarray, offsets: np.ndarray) -> Spans:
    """Maximal runs of true bytes, never across two rows."""
    filled = offsets[1:] > offsets[:-1]
    before = np.concatenate(([False], inside[:-1])) if len(inside) else inside.copy()
    after = np.concatenate((inside[1:], [False])) if len(inside) else inside.copy()
    before[offsets[:-1][filled]] = False
    after[offsets[1:][filled] - 1] = False
    start, end = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return Spans(start, end, np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(start, offsets))))


def words(data: np.ndarray, offsets: np.ndarray) -> Spans:
    return runs(~SPACES[data], offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


_INVERSE = pow(_BASE, -1, 2**64)
_POWERS, _INVERSES = _powers(_BASE, PART_BYTES), _powers(_INVERSE, PART_BYTES)


def hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span; equal bytes have equal hashes wherever they stand.

    The sums are built part by part, so that a small table of powers serves data of any length.
    """
    n_parts = len(data) // PART_BYTES + 1
    power, inverse = (_powers(pow(base, PART_BYTES, 2**64), n_parts) for base in (_BASE, _INVERSE))
    sums = np.zeros(len(data) + 1, np.uint64)
    for k, begin in enumerate(range(0, len(data), PART_BYTES)):
        values = _BYTE_VALUES[data[begin:begin + PART_BYTES]]
        values *= _POWERS[:len(values)]
        values *= power[k]
        values[:1] += sums[begin:begin + 1]
        np.cumsum(values, out=sums[begin + 1:begin + 1 + len(values)])
    found = sums[end] - sums[start]
    found *= _INVERSES[start % PART_BYTES]
    found *= inverse[start // PART_BYTES]
    return mix(found + (end - start).astype(np.uint64))


def shingles(hashed: np.ndarray, row: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """First word index and hash of every run of ``width`` words within a row."""
    n = len(hashed) - width + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    first = np.flatnonzero(row[:n] == row[width - 1:])
    value = np.zeros(len(first), np.uint64)
    for k in range(width):
        value = value * np.uint64(_BASE) + hashed[first + k]
    return first, mix(value)


def counts_by_row(row: np.ndarray, n_rows: int, weights: np.ndarray | None = None) -> np.ndarray:
    return np.bincount(row, weights, n_rows).astype(np.int64)


def sums_by_row(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of per-byte values over each row's bytes."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)))
    return total[offsets[1:]] - total[offsets[:-1]]
