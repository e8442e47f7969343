"""Suffix array construction by prefix-free parsing (Boucher et al., 2019).

A *trigger* is a byte window whose rolling hash is at most a threshold. A *phrase* runs from one
trigger to the end of the next. Phrase suffixes longer than a trigger form a prefix-free set, so
two text suffixes can be compared by the remainder of their current phrases, with ties broken by
the phrases that follow. Only the distinct phrases (the dictionary) and the sequence of phrases
(the parse) are suffix-sorted, and both are small for repetitive text.
"""

import numpy as np

from ticklake import ragged
from ticklake.llm.kernels import hashing, texts

TRIGGER_BYTES = 8


def rolling_hashes(data: np.ndarray) -> np.ndarray:
    """Hash the window of `TRIGGER_BYTES` bytes starting at each position."""
    return hashing.mix(hashing.eight_grams(data))


def is_trigger(hashes: np.ndarray, spacing: int) -> np.ndarray:
    """Return a mask that selects about one in ``spacing`` hashes as triggers."""
    return hashes <= np.uint64((2**64 - 1) // spacing)


def sort_suffixes(
    data: np.ndarray, offsets: np.ndarray, positions: np.ndarray, spacing: int = 24
) -> np.ndarray:
    """Return the indices that sort the suffixes at ``positions``. Each stops at its text's end."""
    starts, ends, parse_offsets = _find_phrase_spans(data, offsets, spacing)
    lengths = ends - starts
    phrase_bytes = data[ragged.concat_ranges(starts, lengths)]
    parsed = texts.from_flat_bytes(
        phrase_bytes, ragged.lengths_to_offsets(lengths)
    ).dictionary_encode()
    dictionary, dictionary_offsets = texts.to_flat_bytes(parsed.dictionary)
    entry_starts = dictionary_offsets[parsed.indices.to_numpy()]

    dictionary_ranks = suffix_ranks(dictionary, dictionary_offsets)
    parse_ranks = suffix_ranks(dictionary_ranks[entry_starts], parse_offsets)
    next_parse_ranks = _lead(parse_ranks, _suffix_lengths(parse_offsets), 1)

    phrase_idx = ragged.sequence_index_at(starts, positions)
    in_phrase_ranks = dictionary_ranks[
        entry_starts[phrase_idx] + positions - starts[phrase_idx]
    ]
    return np.argsort(
        in_phrase_ranks * (len(starts) + 1) + next_parse_ranks[phrase_idx]
    )


def suffix_ranks(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute 1-based dense ranks of all suffixes by prefix doubling. Equal suffixes tie."""
    remaining = _suffix_lengths(offsets)
    keys = symbols.astype(np.int64) + 1
    prefix_length = 1
    while prefix_length < remaining.max(initial=0):
        if keys.max() >= 2**31:
            keys = _dense_ranks(keys)
        keys = keys * (keys.max() + 1) + _lead(keys, remaining, prefix_length)
        prefix_length *= 2
    return _dense_ranks(keys)


def _find_phrase_spans(
    data: np.ndarray, offsets: np.ndarray, spacing: int
) -> tuple[np.ndarray, ...]:
    """Return phrase starts, phrase ends and per-text offsets into those arrays."""
    remaining = _suffix_lengths(offsets)
    is_start = is_trigger(rolling_hashes(data), spacing) & (remaining >= TRIGGER_BYTES)
    is_start[offsets[offsets < len(data)]] = True
    starts = np.flatnonzero(is_start)
    to_next_trigger = np.diff(starts, append=len(data)) + TRIGGER_BYTES
    ends = starts + np.minimum(to_next_trigger, remaining[starts])
    return starts, ends, np.searchsorted(starts, offsets)


def _suffix_lengths(offsets: np.ndarray) -> np.ndarray:
    return np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])


def _lead(values: np.ndarray, remaining: np.ndarray, step: int) -> np.ndarray:
    """Return the value ``step`` positions ahead, or zero past the end of the sequence."""
    return np.roll(values, -step) * (remaining > step)


def _dense_ranks(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1] + 1
