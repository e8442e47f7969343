"""Utilities for ragged arrays: variable-length sequences stored as a flat array plus offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sequence_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the sequence index of each element in the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def sequence_index_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the sequence containing each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def window_starts(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return the start position of every sliding window that fits within a single sequence."""
    return concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0))


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each maximal run of rows that are equal in all columns."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(is_start))


def find_true_spans(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each maximal run of true values within a sequence."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def coverage_mask(
    starts: np.ndarray, ends: np.ndarray, size: int, weights=1
) -> np.ndarray:
    """Return a boolean mask of positions whose covering spans have a positive total weight."""
    deltas = np.zeros(size + 1, np.int32)
    weights = np.asarray(weights, np.int32)
    np.add.at(deltas, starts, weights)
    np.subtract.at(deltas, ends, weights)
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size exceeds ``limit`` by at most one element's size."""
    starts, lengths = find_runs(lengths_to_offsets(sizes)[:-1] // limit)
    for start, length in zip(starts.tolist(), lengths.tolist()):
        yield slice(start, start + length)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
