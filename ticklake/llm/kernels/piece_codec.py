"""Encoding and decoding of Arrow columns with a SentencePiece BPE vocabulary."""

import codecs
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece

from ticklake import ragged
from ticklake.llm.kernels import texts
from ticklake.llm.kernels.merging import MergeTable

_SPACE_MARK = "\u2581"
_NUM_CODE_POINTS = 0x110000


class PieceCodec:
    """Implements BPE merging and decoding; SentencePiece loads the model and normalises text.

    Symbols are piece ids. An out-of-vocabulary character is represented as the vocabulary size plus
    its code point, and is finally encoded as UTF-8 byte pieces (byte fallback).
    """

    def __init__(self, model: bytes):
        self.library = processor = sentencepiece.SentencePieceProcessor(
            model_proto=model
        )
        self._size = processor.get_piece_size()
        ids = range(self._size)
        self._byte_ids = np.array(
            [piece_id for piece_id in ids if processor.is_byte(piece_id)]
        )
        if len(self._byte_ids) != 256 or any(map(processor.is_unused, ids)):
            raise ValueError("the model must have byte fallback and no unused pieces")
        reserved_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
        )
        pieces = {
            processor.id_to_piece(piece_id): piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in reserved_checks)
        }
        self._symbol_of = np.arange(_NUM_CODE_POINTS, dtype=np.int32) + self._size
        for piece, piece_id in pieces.items():
            if len(piece) == 1:
                self._symbol_of[ord(piece)] = piece_id
        self._merges = MergeTable(self._merges_of(pieces))
        self._letter_of, self._can_join = _adjacent_characters(pieces)

        surfaces = [processor.decode([piece_id]).encode() for piece_id in ids]
        for piece, piece_id in pieces.items():
            surfaces[piece_id] = piece.replace(_SPACE_MARK, " ").encode()
        self._opens_with_mark = np.isin(
            ids, [i for p, i in pieces.items() if p[0] == _SPACE_MARK]
        )
        self._opens_with_mark &= processor.normalize("a").startswith(_SPACE_MARK)
        for byte_value, piece_id in enumerate(self._byte_ids):
            surfaces[piece_id] = bytes([byte_value])
        self._surfaces = pa.array(surfaces, pa.large_binary())

    def encode(self, column: pa.Array) -> pa.ListArray:
        """Encode each text as a list of piece ids.

        A merge cannot span two characters that are never adjacent in any piece. Splitting at those
        boundaries gives word-sized segments, and each distinct segment is merged only once.
        """
        code_points, offsets = texts.code_points(
            [self.library.normalize(t) for t in column.to_pylist()]
        )
        char_ids = self._letter_of[code_points]
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~self._can_join[char_ids[:-1], char_ids[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = texts.from_flat_bytes(
            code_points, 4 * boundaries
        ).dictionary_encode()

        data, byte_offsets = texts.to_flat_bytes(segments.dictionary)
        merged = self._merges.merge_all(
            self._symbol_of[data.view("<u4")], byte_offsets // 4
        )
        encoded_segments = self._with_byte_fallback(*merged).take(segments.indices)
        text_offsets = encoded_segments.offsets.to_numpy()[
            np.searchsorted(boundaries, offsets)
        ]
        return ragged.to_list_array(text_offsets, encoded_segments.values)

    def decode(self, column: pa.ListArray) -> pa.Array:
        """Decode each list of piece ids to text, stripping the leading space added by encoding."""
        ids = column.flatten().to_numpy()
        data, id_offsets = texts.to_flat_bytes(self._surfaces.take(ids))
        offsets = id_offsets[
            ragged.lengths_to_offsets(column.value_lengths().to_numpy())
        ]
        starts, ends = offsets[:-1].copy(), offsets[1:]
        non_empty = starts < ends
        starts[non_empty] += self._opens_with_mark[
            ids[ragged.sequence_index_at(id_offsets, starts[non_empty])]
        ]
        codecs.register_error(
            "replace_each_byte", lambda error: ("\ufffd", error.start + 1)
        )
        encoded = texts.extract_spans(data, starts, ends).to_pylist()
        return pa.array(
            [text.decode(errors="replace_each_byte") for text in encoded], pa.string()
        )

    def _merges_of(
        self, pieces: dict[str, int]
    ) -> dict[tuple[int, int], tuple[int, int]]:
        symbols = {
            c: int(self._symbol_of[ord(c)]) for c in set("".join(pieces))
        } | pieces
        scores = [-self.library.get_score(piece_id) for piece_id in pieces.values()]
        ranks = np.unique(scores, return_inverse=True)[1].tolist()
        return {
            (symbols[piece[:split]], symbols[piece[split:]]): (rank, piece_id)
            for (piece, piece_id), rank in zip(pieces.items(), ranks)
            for split in range(1, len(piece))
            if piece[:split] in symbols and piece[split:] in symbols
        }

    def _with_byte_fallback(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> pa.ListArray:
        is_unknown = symbols >= self._size
        code_points = (symbols[is_unknown] - self._size).astype("<u4")
        counts = np.ones(len(symbols), np.int64)
        counts[is_unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], code_points, side="right"
        )
        ids = np.repeat(symbols, counts).astype(np.int32)
        utf8_bytes = np.frombuffer(
            code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[ids >= self._size] = self._byte_ids[utf8_bytes]
        return ragged.to_list_array(ragged.lengths_to_offsets(counts)[offsets], ids)


def _adjacent_characters(pieces: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Return a compact id per code point and a matrix of which ids are adjacent in any piece."""
    pairs = np.array(
        list({pair for piece in pieces for pair in pairwise(map(ord, piece))})
    )
    alphabet = np.unique(pairs)
    char_ids = np.zeros(_NUM_CODE_POINTS, np.uint16)
    char_ids[alphabet] = np.arange(len(alphabet)) + 1
    is_adjacent = np.zeros((len(alphabet) + 1,) * 2, bool)
    is_adjacent[char_ids[pairs[:, 0]], char_ids[pairs[:, 1]]] = True
    return char_ids, is_adjacent
