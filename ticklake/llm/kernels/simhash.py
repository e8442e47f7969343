"""SimHash fingerprints of sliding windows, and an index for searching them by Hamming distance."""

import numpy as np

from ticklake import ragged

MAX_WIDTH = 255

_BLOCKS, _BLOCK_VALUES = 4, 2**16


class SlidingSimHash:
    """Computes window fingerprints by a per-bit majority vote over the window's features.

    Votes are stored as prefix sums, with eight one-byte counters packed per machine word. Carries
    between counters cancel when two sums are subtracted, provided the window width fits in a byte.
    """

    def __init__(self, features: np.ndarray):
        votes = np.unpackbits(features.view(np.uint8), bitorder="little").view(
            np.uint64
        )
        self._sums = np.cumulative_sum(
            votes.reshape(-1, 8), axis=0, include_initial=True
        )

    def fingerprints(self, width: int) -> np.ndarray:
        """Return the fingerprint of each sliding window of ``width`` features."""
        votes = (self._sums[width:] - self._sums[:-width]).view(np.uint8)
        return np.packbits(votes > width // 2, bitorder="little").view(np.uint64)

    def whole_fingerprints(self, offsets: np.ndarray) -> np.ndarray:
        """Return the fingerprint of each feature sequence delimited by ``offsets``."""
        votes = np.diff(self._sums[offsets], axis=0).view(np.uint8)
        is_set = votes > np.diff(offsets)[:, None] // 2
        return np.packbits(is_set, bitorder="little").view(np.uint64)


class HammingIndex:
    """Multi-index hashing (Norouzi et al., 2012) over four 16-bit blocks.

    Fingerprints within ``radius`` differ by at most ``radius // 4`` bits in at least one block.
    Each fingerprint is indexed under every block value within that distance of its own, so one
    lookup per block finds all matches.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
        flip_masks = values[np.bitwise_count(values) <= radius // _BLOCKS]
        self._tables = []
        for block in _blocks(fingerprints):
            bucket_keys = (block[:, None] ^ flip_masks).ravel()
            entries = (
                np.argsort(bucket_keys, kind="stable") // len(flip_masks)
            ).astype(np.int32)
            counts = np.bincount(bucket_keys, minlength=_BLOCK_VALUES)
            self._tables.append(
                (
                    counts > 0,
                    ragged.lengths_to_offsets(counts).astype(np.int32),
                    entries,
                )
            )

    def search(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return probe and entry indices of all pairs within the radius. May contain duplicates."""
        matches = []
        for block, (is_occupied, offsets, entries) in zip(
            _blocks(probes), self._tables
        ):
            probe_ids = np.flatnonzero(is_occupied.take(block))
            bucket_keys = block.take(probe_ids)
            starts = offsets.take(bucket_keys)
            counts = offsets[1:].take(bucket_keys) - starts
            probe_ids = np.repeat(probe_ids, counts)
            entry_ids = entries.take(ragged.concat_ranges(starts, counts))
            distances = np.bitwise_count(
                probes.take(probe_ids) ^ self._fingerprints.take(entry_ids)
            )
            within_radius = np.flatnonzero(distances <= self._radius)
            matches.append((probe_ids[within_radius], entry_ids[within_radius]))
        probe_ids, entry_ids = map(np.concatenate, zip(*matches))
        return probe_ids, entry_ids


def _blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T
