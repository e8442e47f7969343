"""Flat byte, word and code point representations of Arrow text columns."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ticklake import ragged
from ticklake.llm.kernels import hashing

_NON_ASCII_SEPARATORS = r"[^\x00-\x7F\pL\pM\pN]+"


def to_flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and per-text offsets. ``texts`` must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_flat_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary column from flat bytes and offsets. Inverse of `to_flat_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def extract_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.BinaryArray:
    """Extract byte spans into a binary column. Spans must be sorted and non-overlapping."""
    with_gaps = from_flat_bytes(
        data, np.append(np.column_stack([starts, ends]), len(data))
    )
    return with_gaps.take(np.arange(0, len(with_gaps), 2))


def remove_bytes(
    data: np.ndarray, offsets: np.ndarray, is_removed: np.ndarray
) -> pa.BinaryArray:
    """Return the texts without the bytes flagged in ``is_removed``."""
    removed_before = np.searchsorted(np.flatnonzero(is_removed), offsets)
    return from_flat_bytes(data[~is_removed], offsets - removed_before)


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated Unicode code points and per-text offsets."""
    points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    return points, ragged.lengths_to_offsets(np.fromiter(map(len, texts), np.int64))


@dataclass(frozen=True)
class Words:
    """Words in a batch of texts, as spans of ``data``. ``offsets`` delimits texts by word index."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace, without normalisation."""
        data, offsets = to_flat_bytes(texts)
        return cls._flagged(
            data, offsets, (data != ord(" ")) & ~_is_between(data, "\t", "\r")
        )

    @classmethod
    def alphanumeric(cls, texts: pa.Array) -> "Words":
        """Split texts into lowercase alphanumeric words, so case and punctuation are ignored."""
        casefolded = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
        data, offsets = to_flat_bytes(
            pc.replace_substring_regex(casefolded, _NON_ASCII_SEPARATORS, " ")
        )
        in_word = (
            (data > 127) | _is_between(data, "a", "z") | _is_between(data, "0", "9")
        )
        return cls._flagged(data, offsets, in_word)

    @classmethod
    def _flagged(
        cls, data: np.ndarray, byte_offsets: np.ndarray, in_word: np.ndarray
    ) -> "Words":
        starts, ends = ragged.find_true_spans(in_word, byte_offsets)
        return cls(data, starts, ends, np.searchsorted(starts, byte_offsets))

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return hashing.hash_spans(self.data, self.starts, self.ends)


def _is_between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return (data >= ord(first)) & (data <= ord(last))
