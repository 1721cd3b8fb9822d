"""Hash filters of a fixed size that every task can hold: they let through all that is in them, and a few others."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Power of two of the bits of a hash filter: 32 MB at most, whatever the size of the corpus.  A fuller filter lets more
#: hashes through to the exact steps.
FILTER_BITS, SLICES = 28, 256


def bits_for(hashes: int) -> int:
    """Size of a filter for so many hashes, as a power of two: 16 bits for each, up to ``FILTER_BITS``."""
    return min(FILTER_BITS, max(16, (16 * hashes - 1).bit_length()))


def slots(hashes: np.ndarray, size: int = FILTER_BITS) -> tuple[np.ndarray, np.ndarray]:
    """The two bits that stand for each hash in a filter of two to the power of ``size`` bits."""
    shift = np.uint64(64 - size)
    return (hashes >> shift).astype(np.int64), ((hashes << np.uint64(size)) >> shift).astype(np.int64)


def passes(filter_bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes a filter lets through: all that are in it, and a few others."""
    first, second = slots(hashes, (8 * len(filter_bits)).bit_length() - 1)
    ok = (filter_bits[first >> 3] >> (first & 7).astype(np.uint8)) & 1 > 0
    at = np.flatnonzero(ok)
    ok[at] = (filter_bits[second[at] >> 3] >> (second[at] & 7).astype(np.uint8)) & 1 > 0
    return ok


def slot_rows(hashes: np.ndarray, size: int = FILTER_BITS) -> pa.RecordBatch:
    """Distinct bits of hashes, a row for each slice of the filter."""
    bits = np.unique(np.concatenate(slots(hashes, size)))
    cuts = np.searchsorted(bits, np.arange(SLICES + 1) * ((1 << size) // SLICES))
    some = np.flatnonzero(np.diff(cuts))
    return pa.RecordBatch.from_arrays([
        pa.array(some, pa.int32()), pa.array([bits[cuts[i]:cuts[i + 1]].astype(np.uint32).tobytes() for i in some], pa.binary())],
        ["slice", "bits"])


def hash_filter(rows: DataFrame, size: int = FILTER_BITS) -> np.ndarray:
    """Unite rows of ``slice`` and ``bits`` into one filter, slice by slice on the executors.

    The driver gets one row a slice, as large as the filter together, in a single job.
    """
    width = (1 << size) // SLICES

    def unite(table: pa.Table) -> pa.Table:
        own = table.column("slice")[0].as_py()
        bits = np.zeros(width, bool)
        for value in table.column("bits"):
            bits[np.frombuffer(value.as_buffer(), np.uint32).astype(np.int64) - own * width] = True
        return pa.table({"slice": pa.array([own], pa.int32()), "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()])})

    out = np.zeros((SLICES, width // 8), np.uint8)
    for row in rows.groupBy("slice").applyInArrow(unite, "slice int, bits binary").collect():
        out[row.slice] = np.frombuffer(row.bits, np.uint8)
    return out.ravel()
