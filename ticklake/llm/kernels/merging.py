"""Byte-pair encoding (BPE) merges of adjacent symbols, ordered by vocabulary score."""

import heapq

import numpy as np
import pandas as pd

from ticklake import ragged

_NO_MERGE_RANK = np.iinfo(np.int32).max
_WIDTHS = (4, 8, 12, 16, 32, 64)


class MergeTable:
    """Maps symbol pairs to their merge rank and merged symbol. Lower ranks merge first.

    Each sequence has a priority queue of its adjacent pairs. The lowest-ranked pair is merged,
    with ties going to the leftmost, and the two new neighbouring pairs are added to the queue.
    """

    def __init__(self, merges: dict[tuple[int, int], tuple[int, int]]):
        self._merges = merges
        lefts, rights = np.array(list(merges), np.int64).T
        ranks, results = np.array(list(merges.values()), np.int32).T
        self._pairs = pd.Index(lefts << 32 | rights)
        self._ranks = np.append(ranks, np.int32(_NO_MERGE_RANK))
        self._results = results

    def merge_all(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges to non-empty sequences. Short ones are batched, one merge each per step."""
        symbols = symbols.astype(np.int64)
        lengths = np.diff(offsets)
        buckets = np.searchsorted(_WIDTHS, lengths)
        for bucket, width in enumerate(_WIDTHS):
            in_bucket = buckets == bucket
            self._merge_in_step(
                symbols, offsets[:-1][in_bucket], lengths[in_bucket], width
            )
        for seq_idx in np.flatnonzero(buckets == len(_WIDTHS)):
            self._merge_by_heap(
                memoryview(symbols[offsets[seq_idx] : offsets[seq_idx + 1]])
            )
        remaining = np.flatnonzero(symbols >= 0)
        return symbols[remaining], np.searchsorted(remaining, offsets)

    def _merge_by_heap(self, symbols: memoryview) -> None:
        """Merge in place, writing each merged symbol to its first position and -1 to the rest."""
        size, heap = len(symbols), []
        prev_pos = memoryview(np.arange(-1, size))
        next_pos = memoryview(np.arange(1, size + 1))

        def find_merge(left: int) -> tuple[int, int] | None:
            if left < 0 or next_pos[left] == size:
                return None
            return self._merges.get((symbols[left], symbols[next_pos[left]]))

        def enqueue_pair(left: int) -> None:
            if merge := find_merge(left):
                heapq.heappush(heap, merge[0] * size + left)

        for position in range(size - 1):
            enqueue_pair(position)
        while heap:
            rank, left = divmod(heapq.heappop(heap), size)
            if (merge := find_merge(left)) and merge[0] == rank:
                right = next_pos[left]
                symbols[left], symbols[right] = merge[1], -1
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                enqueue_pair(prev_pos[left])
                enqueue_pair(left)

    def _merge_in_step(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
    ) -> None:
        """Vectorised `_merge_by_heap`, using one row of a rank matrix as each sequence's queue."""
        pair_ranks = np.full((len(starts), width), _NO_MERGE_RANK, np.int32)
        prev_pos = np.tile(np.arange(-1, width, dtype=np.int8), (len(starts), 1))
        next_pos = prev_pos + np.int8(2)

        def find_merges(rows: np.ndarray, left: np.ndarray) -> np.ndarray:
            base = starts[rows]
            pairs = symbols[base + left] << 32 | symbols[base + next_pos[rows, left]]
            return self._pairs.get_indexer(pairs)

        def enqueue_pairs(rows: np.ndarray, left: np.ndarray) -> None:
            has_pair = (left >= 0) & (next_pos[rows, left] < lengths[rows])
            rows, left = rows[has_pair], left[has_pair]
            pair_ranks[rows, left] = self._ranks[find_merges(rows, left)]

        enqueue_pairs(
            ragged.sequence_indices(lengths - 1), ragged.concat_ranges(0, lengths - 1)
        )
        rows = np.arange(len(starts))
        while len(rows):
            left = pair_ranks[rows].argmin(axis=1)
            has_merge = pair_ranks[rows, left] < _NO_MERGE_RANK
            rows, left = rows[has_merge], left[has_merge]
            right = next_pos[rows, left]
            symbols[starts[rows] + left] = self._results[find_merges(rows, left)]
            symbols[starts[rows] + right] = -1
            pair_ranks[rows, left] = pair_ranks[rows, right] = _NO_MERGE_RANK
            next_pos[rows, left] = successor = next_pos[rows, right]
            prev_pos[rows, successor] = left
            enqueue_pairs(rows, prev_pos[rows, left])
            enqueue_pairs(rows, left)
