"""Deterministic 64-bit content hashes that are consistent across executors."""

import numpy as np

from ticklake import ragged

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer, so that every output bit depends on every input bit."""
    mixed = values.astype(np.uint64) + _GOLDEN_RATIO_64
    mixed ^= mixed >> 30
    mixed *= _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two arrays of hashes element-wise. The result depends on argument order."""
    combined = left * _GOLDEN_RATIO_64
    combined += right
    combined ^= combined >> 29
    combined *= _FIRST
    return combined


def eight_grams(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as a uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash non-empty byte spans in eight-byte blocks."""
    grams, lengths = eight_grams(data), ends - starts
    hashes = mix(grams[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    extra_block_counts = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, extra_block_counts)
    offsets = 8 * ragged.concat_ranges(1, extra_block_counts)
    blocks = (
        grams[starts[span_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
    )
    np.add.at(hashes, span_ids, combine(mix(blocks), mix(offsets)))
    return combine(hashes, lengths.astype(np.uint64))


def hash_windows(hashes: np.ndarray, width: int, current_width: int = 1) -> np.ndarray:
    """Extend sliding-window hashes from ``current_width`` to ``width``.

    The window width doubles at each step, capped at ``width``. The result has no entry for the last
    ``width - current_width`` positions.
    """
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = combine(hashes[:-step], hashes[step:])
        current_width += step
    return hashes
