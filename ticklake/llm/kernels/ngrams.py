"""Hashed character n-gram features, stored as one sparse row per text."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ticklake import ragged
from ticklake.llm.kernels import texts

MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 17
FEATURES = 2**FEATURE_BITS

# Multiplier for 32-bit Fibonacci hashing.
_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class SparseRows:
    """CSR matrix of each text's distinct ``features`` and their ``values``. No row is empty."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def tf_idf(self, idf: np.ndarray) -> "SparseRows":
        """Convert counts to L2-normalised TF-IDF rows, using sublinear term frequency."""
        values = (1 + np.log(self.values)) * idf.take(self.features)
        norms = np.sqrt(np.add.reduceat(values * values, self.offsets[:-1]))
        return replace(self, values=values / np.repeat(norms, np.diff(self.offsets)))

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with each row of ``weights``."""
        products = (row.take(self.features) * self.values for row in weights)
        return np.column_stack(
            [np.add.reduceat(terms, self.offsets[:-1]) for terms in products]
        )


def count_ngrams(column: pa.Array) -> SparseRows:
    """Count n-grams of up to `MAX_NGRAM_LENGTH` characters per text, for fewer than 32,768 texts.

    Texts are lowercased and padded with spaces. Non-letter ASCII characters are treated as spaces.
    """
    code_points, offsets = texts.code_points(
        [f" {text} " for text in pc.utf8_lower(column).to_pylist()]
    )
    is_word_char = (code_points > 127) | (
        (code_points >= ord("a")) & (code_points <= ord("z"))
    )
    code_points = np.where(is_word_char, code_points, np.uint32(ord(" ")))
    row_keys = np.arange(len(offsets), dtype=np.uint32) << FEATURE_BITS
    char_rows = np.repeat(row_keys[:-1], np.diff(offsets))

    keys = []
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for shift in range(MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + code_points[shift:]) * _MULTIPLIER
        hashes ^= hashes >> 15
        start_rows = char_rows[: len(hashes)]
        keys.append(
            (start_rows | hashes >> (32 - FEATURE_BITS))[
                start_rows == char_rows[shift:]
            ]
        )
    keys = np.sort(np.concatenate(keys))
    starts, counts = ragged.find_runs(keys)
    keys = keys[starts]
    features = (keys % FEATURES).astype(np.intp)
    return SparseRows(
        np.searchsorted(keys, row_keys), features, counts.astype(np.float32)
    )
