"""NumPy helpers for ragged arrays, stored as a flat array plus offsets.

Segment ``n`` of a ragged array is ``flat[bounds[n]:bounds[n + 1]]``.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class SparseRows(NamedTuple):
    """A compressed sparse row (CSR) matrix with column indices sorted within each row."""

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def counting(cls, keys: np.ndarray, column_bits: int, n_rows: int) -> "SparseRows":
        """Build a count matrix from ``keys``, each a ``row_keys`` value plus a column index.

        Keys beyond the last row are ignored.
        """
        keys = np.sort(keys)
        run_starts = np.flatnonzero(run_start_mask(keys))
        unique_keys = keys[run_starts]
        bounds = np.searchsorted(
            unique_keys, np.arange(n_rows + 1, dtype=keys.dtype) << column_bits
        )
        columns = (unique_keys[: bounds[-1]] & (2**column_bits - 1)).astype(np.intp)
        return cls(columns, np.diff(run_starts, append=len(keys))[: bounds[-1]], bounds)

    def normalised(self, weights: np.ndarray) -> "SparseRows":
        """Return a matrix with the positive ``weights`` as its values, L2-normalised per row."""
        norms = np.sqrt(segment_sums(weights * weights, self.bounds, weights.dtype))
        return self._replace(values=weights / norms.repeat(np.diff(self.bounds)))

    def rows(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Iterate over each row's column indices and values."""
        return zip(split(self.columns, self.bounds), split(self.values, self.bounds))


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to segment bounds."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(bounds: np.ndarray, dtype: type = np.intp) -> np.ndarray:
    """Return the segment index of each element."""
    return np.arange(len(bounds) - 1, dtype=dtype).repeat(np.diff(bounds))


def row_keys(bounds: np.ndarray, column_bits: int) -> np.ndarray:
    """Return each element's segment index shifted left by ``column_bits``, as uint32 if it fits."""
    return (
        segment_ids(
            bounds, np.uint32 if len(bounds) << column_bits <= 2**32 else np.uint64
        )
        << column_bits
    )


def positions(bounds: np.ndarray) -> np.ndarray:
    """Return each element's position within its segment."""
    return np.arange(bounds[-1]) - bounds[:-1].repeat(np.diff(bounds))


def split(flat: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
    """Iterate over the segments as views of ``flat``."""
    return (flat[start:end] for start, end in pairwise(bounds.tolist()))


def segment_sums(
    flat: np.ndarray, bounds: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each segment. Empty segments sum to 0."""
    totals = np.zeros(len(bounds) - 1, dtype)
    non_empty = bounds[:-1] < bounds[1:]
    totals[non_empty] = np.add.reduceat(flat, bounds[:-1][non_empty], dtype=dtype)
    return totals


def run_start_mask(flat: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(flat), bool)
    np.not_equal(flat[1:], flat[:-1], out=mask[1:])
    return mask


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span that depends only on its content."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_block(start: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        block = uint64_view[start] & _LOW_BYTE_MASKS.take(remaining, mode="clip")
        return mix64(block + remaining.astype(np.uint64) * GOLDEN_RATIO_64)

    lengths = ends - starts
    hashes = hash_block(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_spans] - 1) // 8
    bounds = lengths_to_bounds(n_extra_blocks)
    block_starts = starts[long_spans].repeat(n_extra_blocks) + 8 * (
        positions(bounds) + 1
    )
    hashes[long_spans] += segment_sums(
        hash_block(
            block_starts, ends[long_spans].repeat(n_extra_blocks) - block_starts
        ),
        bounds,
        np.uint64,
    )
    return hashes


def sequence_hashes(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Combine each segment's element hashes into one order-sensitive hash."""
    positional_hashes = mix64(
        hashes + positions(bounds).astype(np.uint64) * GOLDEN_RATIO_64
    )
    return mix64(segment_sums(positional_hashes, bounds, np.uint64) + GOLDEN_RATIO_64)


def window_hashes(
    hashes: np.ndarray, bounds: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start index of every sliding window that fits within one segment."""
    n_windows = max(len(hashes) - window_size + 1, 0)
    combined = hashes[:n_windows].copy()
    for offset in range(1, window_size):
        combined *= GOLDEN_RATIO_64
        combined += hashes[offset : offset + n_windows]
    segment_idx = segment_ids(bounds, np.int32)
    starts = np.flatnonzero(segment_idx[:n_windows] == segment_idx[window_size - 1 :])
    return mix64(combined[starts]), starts


def from_binary(
    values: pa.Array, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Convert Arrow strings or binaries to a flat ``dtype`` array and bounds. Nulls become empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    flat = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return flat, (bounds - bounds[0]) // flat.itemsize


def to_binary(flat: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array with one value per segment."""
    offsets = np.asarray(
        bounds if flat.itemsize == 1 else bounds * flat.itemsize, np.int64
    )
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.ascontiguousarray(flat).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def from_lists(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert Arrow numeric lists to a flat array and bounds. Null lists become empty."""
    lengths = values.value_lengths().fill_null(0).to_numpy()
    return values.flatten().to_numpy(), lengths_to_bounds(lengths)


def to_lists(flat: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), flat)
