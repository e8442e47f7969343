"""Recompression (Jeż, 2016): parsing a text so that equal substrings get equal inner symbols.

Each round replaces every maximal run of one symbol with a new symbol (block compression). It then
partitions the alphabet into left and right symbols and replaces each left-right pair (pair
compression). A symbol's name is the fingerprint of what it replaces and its side is one bit of
that fingerprint, so both are consistent across the corpus.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from ticklake.llm.kernels import hashing

# Block compression makes both ends of a substring context-dependent and rarely shortens prose,
# so pair compression runs several times per round.
_PAIRINGS_PER_ROUND = 8
_WINDOW_BATCH_SIZE = 2**17
_DISTANCE_SENTINEL = 2**30


@dataclass(frozen=True)
class _Level:
    """One level of the parse, where symbol ``i`` spans the tokens ``bounds[i]:bounds[i + 1]``.

    The tokens ``needs_from[i]:needs_to[i]`` are the symbol's context: any text containing them
    produces the same symbol at that position.
    """

    names: np.ndarray
    bounds: np.ndarray
    needs_from: np.ndarray
    needs_to: np.ndarray
    is_new: np.ndarray

    def with_runs_named(self) -> "_Level":
        """Return the next level by block compression. A run's bounds depend on both neighbours."""
        first, last = _group_bounds(self.names[1:] == self.names[:-1])
        return self._merged(first, last, hashing.mix(last - first), first - 1, last + 1)

    def with_pairs_named(self, bit: int) -> "_Level":
        """Return the next level by pair compression.

        An unpaired symbol depends on the neighbour it could have paired with.
        """
        is_left = (self.names >> np.uint64(bit % 64) & np.uint64(1)).astype(bool)
        first, last = _group_bounds(is_left[:-1] & ~is_left[1:])
        context_first = first - ~is_left[first]
        context_last = last + is_left[last]
        return self._merged(first, last, self.names[last], context_first, context_last)

    def _merged(
        self, first, last, second_hashes, context_first, context_last
    ) -> "_Level":
        fingerprints = self.names[first]
        is_new = last > first
        return _Level(
            np.where(
                is_new, hashing.combine(fingerprints, second_hashes), fingerprints
            ),
            np.append(self.bounds[first], self.bounds[-1]),
            np.append(self.needs_from, -_DISTANCE_SENTINEL)[context_first],
            np.append(self.needs_to, _DISTANCE_SENTINEL)[context_last],
            is_new,
        )


def window_anchors(tokens: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and fingerprint of each window's anchor.

    The anchor is the longest symbol whose context lies entirely inside the window, with ties going
    to the leftmost. Equal windows therefore have the same anchor at the same offset.
    """
    num_windows = max(len(tokens) - width + 1, 0)
    positions = np.empty(num_windows, np.int64)
    fingerprints = np.empty(num_windows, np.uint64)
    for start in range(0, num_windows, _WINDOW_BATCH_SIZE):
        stop = start + _WINDOW_BATCH_SIZE
        batch_positions, fingerprints[start:stop] = _anchors(
            tokens[start : stop + width - 1], width
        )
        positions[start:stop] = batch_positions + start
    return positions, fingerprints


def _anchors(tokens: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    size = len(tokens)
    by_level = (_inner_symbols(level, width) for level in _build_levels(tokens, width))
    fingerprints, starts, lengths, first_window, last_window = map(
        np.concatenate, zip(*by_level)
    )
    scores = (lengths * size - starts) * len(fingerprints) + np.arange(
        len(fingerprints)
    )
    best_scores = _max_over_covering_ranges(
        first_window.clip(0), last_window.clip(max=size - width), scores
    )
    anchor_idx = best_scores % len(fingerprints)
    return starts[anchor_idx], fingerprints[anchor_idx]


def _build_levels(tokens: np.ndarray, width: int) -> Iterator[_Level]:
    """Yield parse levels bottom-up until no symbol's context fits in a window."""
    bounds = np.arange(len(tokens) + 1)
    level = _Level(tokens, bounds, bounds[:-1], bounds[1:], np.ones(len(tokens), bool))
    for step in itertools.count():
        if (level.needs_to - level.needs_from).min() > width:
            return
        yield level
        starts_round = step % (_PAIRINGS_PER_ROUND + 1) == 0
        level = (
            level.with_runs_named() if starts_round else level.with_pairs_named(step)
        )


def _inner_symbols(level: _Level, width: int) -> tuple[np.ndarray, ...]:
    """Select the new symbols whose context fits in a window.

    Return each one's fingerprint, start, length, and first and last window containing its context.
    """
    idx = np.flatnonzero(level.is_new & (level.needs_to - level.needs_from <= width))
    starts = level.bounds[idx]
    lengths = level.bounds[idx + 1] - starts
    return (
        level.names[idx],
        starts,
        lengths,
        level.needs_to[idx] - width,
        level.needs_from[idx],
    )


def _group_bounds(merges_with_next: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    last = np.flatnonzero(np.append(~merges_with_next, True))
    return np.append(0, last[:-1] + 1), last


def _max_over_covering_ranges(
    first: np.ndarray, last: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Return the maximum value of the ranges covering each position, via a reverse sparse table."""
    size = last.max() + 1
    powers = np.frexp(last - first + 1)[1] - 1
    table = np.zeros((powers.max() + 1, size), np.int64)
    for start in (first, last + 1 - (1 << powers)):
        np.maximum.at(table.ravel(), powers * size + start, values)
    for power in range(len(table) - 1, 0, -1):
        parent_row = table[power]
        child_row = table[power - 1]
        half = 1 << (power - 1)
        np.maximum(child_row, parent_row, out=child_row)
        np.maximum(child_row[half:], parent_row[:-half], out=child_row[half:])
    return table[0]
