"""Fuzzy search for text windows that are similar to any item in a bounded set."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from ticklake import ragged
from ticklake.llm.kernels import hashing
from ticklake.llm.kernels.simhash import MAX_WIDTH, HammingIndex, SlidingSimHash
from ticklake.llm.kernels.texts import Words

# Widths are odd so that SimHash bit votes never tie. Each is about a third larger than the last.
_WIDTHS = np.unique(np.geomspace(1, MAX_WIDTH, 20).astype(np.int64) | 1)

_WINDOW_BATCH_SIZE = 2**13
_VERIFY_BATCH_SIZE = 2**18


def shingle_sequences(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return shingle hashes in text order and per-text offsets, ignoring case and punctuation."""
    words = Words.alphanumeric(texts)
    starts = ragged.window_starts(words.offsets, width)
    shingles = hashing.mix(hashing.hash_windows(words.hashes(), width)[starts])
    return shingles, np.searchsorted(starts, words.offsets)


class ItemSearch:
    """Finds candidates with SimHash and scores them by weighted Jaccard similarity.

    Items of similar length share a window width no greater than their length, and every window of
    that width is indexed. A verbatim copy therefore always has a fingerprint at Hamming distance
    zero. A text shorter than the width is treated as a single window.
    """

    def __init__(
        self,
        shingles: np.ndarray,
        offsets: np.ndarray,
        weights: np.ndarray,
        unseen_weight: float,
        radius: int,
    ):
        self.lengths = np.diff(offsets)
        self._unseen_weight = unseen_weight
        shingle_item_ids = ragged.sequence_indices(self.lengths)
        self._members, first_idx = np.unique(
            _membership_keys(shingle_item_ids, shingles), return_index=True
        )
        self._weights = weights[first_idx]
        self._totals = np.bincount(shingle_item_ids[first_idx], self._weights)

        widths = _WIDTHS[np.searchsorted(_WIDTHS, self.lengths, side="right") - 1]
        simhash = SlidingSimHash(shingles)
        self._indexes = []
        for width in np.unique(widths).tolist():
            counts = np.where(widths == width, self.lengths - width + 1, 0)
            item_ids = ragged.sequence_indices(counts)
            shifts = ragged.concat_ranges(0, counts)
            index = HammingIndex(
                simhash.fingerprints(width)[offsets[item_ids] + shifts], radius
            )
            self._indexes.append((width, index, item_ids, shifts))

    def matches(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the text id, item id, start and similarity of each text-item pair's best match."""
        batches = *self._candidates(shingles, offsets), *self._short_ones(
            shingles, offsets
        )
        candidates = np.concatenate([np.empty((0, 3), np.int64), *batches])
        text_ids, item_ids, starts = np.unique(candidates, axis=0).T
        lengths = np.minimum(self.lengths[item_ids], offsets[text_ids + 1] - starts)
        similarities = np.zeros(len(item_ids))
        for chunk in ragged.chunk_slices(lengths, _VERIFY_BATCH_SIZE):
            windows = shingles[ragged.concat_ranges(starts[chunk], lengths[chunk])]
            similarities[chunk] = self._similarities(
                windows, lengths[chunk], item_ids[chunk]
            )
        order = np.lexsort((-similarities, item_ids, text_ids))
        best = order[ragged.find_runs(text_ids[order], item_ids[order])[0]]
        return (
            text_ids[best],
            item_ids[best],
            (starts - offsets[text_ids])[best],
            similarities[best],
        )

    def _candidates(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches of (text id, item id, position where the full item would start) rows."""
        for batch_start in range(0, len(shingles), _WINDOW_BATCH_SIZE):
            simhash = SlidingSimHash(
                shingles[batch_start : batch_start + _WINDOW_BATCH_SIZE + MAX_WIDTH]
            )
            for width, index, item_ids, shifts in self._indexes:
                positions, entries = index.search(
                    simhash.fingerprints(width)[:_WINDOW_BATCH_SIZE]
                )
                positions += batch_start
                text_ids = ragged.sequence_index_at(offsets, positions)
                starts = np.maximum(positions - shifts[entries], offsets[text_ids])
                is_within_text = positions + width <= offsets[text_ids + 1]
                yield np.column_stack([text_ids, item_ids[entries], starts])[
                    is_within_text
                ]

    def _short_ones(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Like `_candidates`, for texts shorter than a window, e.g. an item with words removed."""
        lengths = np.diff(offsets)
        for width, index, item_ids, _ in self._indexes:
            if len(short_ids := np.flatnonzero((lengths > 0) & (lengths < width))):
                simhash = SlidingSimHash(
                    shingles[
                        ragged.concat_ranges(offsets[short_ids], lengths[short_ids])
                    ]
                )
                fingerprints = simhash.whole_fingerprints(
                    ragged.lengths_to_offsets(lengths[short_ids])
                )
                probes, entries = index.search(fingerprints)
                yield np.column_stack(
                    [short_ids[probes], item_ids[entries], offsets[short_ids[probes]]]
                )

    def _similarities(
        self, windows: np.ndarray, lengths: np.ndarray, item_ids: np.ndarray
    ) -> np.ndarray:
        window_ids = ragged.sequence_indices(lengths)
        _, distinct_idx = np.unique(
            _membership_keys(window_ids, windows), return_index=True
        )
        window_ids = window_ids[distinct_idx]
        lookup_keys = _membership_keys(item_ids[window_ids], windows[distinct_idx])
        member_idx = np.searchsorted(self._members, lookup_keys).clip(
            max=len(self._members) - 1
        )
        is_shared = self._members[member_idx] == lookup_keys
        shared_weight = np.bincount(
            window_ids, self._weights[member_idx] * is_shared, len(item_ids)
        )
        unmatched_weight = (
            np.bincount(window_ids[~is_shared], minlength=len(item_ids))
            * self._unseen_weight
        )
        return (shared_weight / (self._totals[item_ids] + unmatched_weight)).round(12)


def _membership_keys(sequence_ids: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    return hashing.combine(hashing.mix(sequence_ids), shingles)
