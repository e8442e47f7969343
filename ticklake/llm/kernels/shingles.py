"""Word shingle sets, MinHash signatures and an inverted-index similarity join within one tile."""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from ticklake import ragged
from ticklake.llm.kernels import hashing
from ticklake.llm.kernels.texts import Words

PairVerifier = Callable[[int, np.ndarray], np.ndarray]

_ASCII_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


@dataclass(frozen=True)
class ShingleSets:
    """Sorted fingerprints of each text's distinct shingles."""

    shingles: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build the shingle set of each text, ignoring ASCII case.

        A text with at least one word but fewer than ``width`` produces a single shingle.
        """
        words = Words.between_spaces(texts)
        lengths = np.diff(words.offsets)
        counts = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
        padded_starts = ragged.lengths_to_offsets(counts + width - 1)
        padded = np.zeros(padded_starts[-1], np.uint64)
        lowercased = replace(words, data=_ASCII_LOWER[words.data])
        padded[ragged.concat_ranges(padded_starts[:-1], lengths)] = lowercased.hashes()

        shingles = hashing.hash_windows(padded, width)[
            ragged.concat_ranges(padded_starts[:-1], counts)
        ]
        offsets = ragged.lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        distinct_idx, _ = ragged.find_runs(ragged.sequence_indices(counts), shingles)
        return cls(shingles[distinct_idx], np.searchsorted(distinct_idx, offsets))

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)

    def signatures(self, num_hashes: int) -> np.ndarray:
        """Return one MinHash signature per set: its minimum shingle under each permutation."""
        multipliers = hashing.mix(np.arange(num_hashes)) | np.uint64(1)
        return self._reduced(
            np.minimum, (self.shingles * multiplier for multiplier in multipliers)
        )

    def digests(self) -> np.ndarray:
        """Return one 128-bit digest row per set. Equal sets have equal digests."""
        return self._reduced(np.add, (self.shingles, hashing.mix(self.shingles)))

    def confirmer(self, threshold: Fraction) -> PairVerifier:
        """Return a filter keeping candidates with Jaccard similarity >= ``threshold`` to a probe."""
        distinct, shingle_ids = np.unique(self.shingles, return_inverse=True)
        sizes = self.sizes
        in_probe = np.zeros(len(distinct), np.int32)

        def verify(probe: int, candidates: np.ndarray) -> np.ndarray:
            probe_shingles = shingle_ids[self.offsets[probe] : self.offsets[probe + 1]]
            candidate_shingles = shingle_ids[
                ragged.concat_ranges(self.offsets[candidates], sizes[candidates])
            ]
            in_probe[probe_shingles] = 1
            overlap = np.add.reduceat(
                in_probe[candidate_shingles],
                ragged.lengths_to_offsets(sizes[candidates])[:-1],
            )
            in_probe[probe_shingles] = 0
            union = sizes[candidates] + len(probe_shingles) - overlap
            return candidates[
                overlap * threshold.denominator >= union * threshold.numerator
            ]

        return verify

    def _reduced(self, operation: np.ufunc, columns) -> np.ndarray:
        non_empty = np.flatnonzero(self.sizes)
        reduced = [
            operation.reduceat(column, self.offsets[non_empty]) for column in columns
        ]
        rows = np.zeros((len(self.sizes), len(reduced)), np.uint64)
        rows[non_empty] = np.column_stack(reduced)
        return rows.view(np.int64)


def least_collisions(num_hashes: int, similarity: float, miss_rate: float) -> int:
    """Return the highest collision threshold whose false negative rate is at most ``miss_rate``.

    The rate applies to pairs with the given ``similarity``. The threshold is never less than one.
    """
    cumulative_prob = 0.0
    for hits in range(num_hashes):
        misses = num_hashes - hits
        combinations = math.comb(num_hashes, hits)
        cumulative_prob += combinations * similarity**hits * (1 - similarity) ** misses
        if cumulative_prob > miss_rate:
            return max(hits, 1)
    return num_hashes


def merge_tile_clusters(
    signatures: np.ndarray,
    min_collisions: int,
    labels: np.ndarray,
    verify: PairVerifier,
) -> None:
    """Merge ``labels`` in place for verified pairs with at least ``min_collisions`` equal hashes.

    Uses prefix filtering: such rows share one of their ``num_hashes - min_collisions + 1`` rarest
    postings, so only those posting lists are scanned. The more frequent values are compared for
    candidates only. Candidates already in the probe's cluster are skipped, and those with the most
    collisions are verified first so that more of the rest can be skipped.
    """
    list_ids, posting_rows, list_starts, list_positions = _prefix_index(
        signatures, min_collisions
    )
    for probe in range(1, len(signatures)):
        shares_posting = np.zeros(probe, bool)
        shares_posting[
            posting_rows[
                ragged.concat_ranges(
                    list_starts[list_ids[probe]], list_positions[probe]
                )
            ]
        ] = True
        candidates = np.flatnonzero(shares_posting & (labels[:probe] != labels[probe]))
        collisions = np.count_nonzero(
            signatures[candidates] == signatures[probe], axis=1
        )
        ranked = candidates[np.argsort(-collisions)][
            : np.count_nonzero(collisions >= min_collisions)
        ]
        for batch in (ranked[:4], ranked[4:]):
            if len(unmerged := batch[labels[batch] != labels[probe]]):
                matched_labels = np.append(
                    labels[verify(probe, unmerged)], labels[probe]
                )
                labels[np.isin(labels, matched_labels)] = matched_labels.min()


def _prefix_index(
    signatures: np.ndarray, min_collisions: int
) -> tuple[np.ndarray, ...]:
    """Build the inverted index for prefix filtering.

    Return each row's posting list ids, the concatenated lists of row indices, the start of each
    list, and each row's position in its lists.
    """
    num_hashes = signatures.shape[1]
    postings = signatures.astype(np.int64) * num_hashes + np.arange(num_hashes)
    _, list_ids, lengths = np.unique(postings, return_inverse=True, return_counts=True)
    rarest_first = np.sort(lengths[list_ids] * len(lengths) + list_ids, axis=1) % len(
        lengths
    )
    list_ids = rarest_first[:, : num_hashes - min_collisions + 1]
    order = np.argsort(list_ids, axis=None, kind="stable")
    list_starts = ragged.lengths_to_offsets(np.bincount(list_ids.ravel()))
    list_positions = np.argsort(order).reshape(list_ids.shape) - list_starts[list_ids]
    return list_ids, order // list_ids.shape[1], list_starts, list_positions
