"""Score short text windows by their compressed size under zstandard dictionaries."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import zstandard

from ticklake import ragged
from ticklake.llm.kernels import texts
from ticklake.llm.kernels.texts import Words

WINDOW_BYTES = 24

# The delimiters favor full-window matches over partial ones. Without the padding, zstandard
# would store such short inputs uncompressed.
_FRAME_TEMPLATE = b"\x02\x03%b\x04\x05"
_PADDING = bytes(24)

_ZSTD_PARAMETERS = {
    "format": zstandard.FORMAT_ZSTD1_MAGICLESS,
    "write_content_size": False,
    "write_dict_id": False,
    "min_match": 6,
    "search_log": 8,
    "strategy": zstandard.STRATEGY_LAZY2,
}


def extract_windows(column: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded windows of all texts and the per-text offsets.

    Each window is a lowercase word, or a chunk of up to `WINDOW_BYTES` of a longer word. In wider
    windows, noise from chance matches would mask the few bytes saved by a single word.
    """
    words = Words.alphanumeric(column)
    counts = -((words.starts - words.ends) // WINDOW_BYTES)
    starts = np.repeat(words.starts, counts) + WINDOW_BYTES * ragged.concat_ranges(
        0, counts
    )
    ends = np.minimum(starts + WINDOW_BYTES, np.repeat(words.ends, counts))
    windows = texts.extract_spans(words.data, starts, ends).dictionary_encode()
    return windows, ragged.lengths_to_offsets(counts)[words.offsets]


def train_dictionary(windows: Sequence[bytes]) -> bytes:
    """Train a dictionary on the windows, falling back to raw content if there are too few."""
    content = b"".join(_FRAME_TEMPLATE % window for window in windows) + b"\x01" * 8
    try:
        options = {"k": len(content), "d": 6, "split_point": 1.0}
        return zstandard.train_dictionary(
            len(content) + 1024, [content] * 8, **options
        ).as_bytes()
    except zstandard.ZstdError:
        return content


class CompressionScorer:
    """Score windows by their compressed length under a single dictionary."""

    def __init__(self, dictionary: bytes):
        parameters = zstandard.ZstdCompressionParameters.from_level(
            6, **_ZSTD_PARAMETERS
        )
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        self._compressor = zstandard.ZstdCompressor(
            dict_data=zstd_dict, compression_params=parameters
        )

    def lengths(self, windows: Sequence[bytes]) -> np.ndarray:
        """Return the compressed length of each window in bytes."""
        framed = map((_FRAME_TEMPLATE + _PADDING).__mod__, windows)
        return np.fromiter(map(len, map(self._compressor.compress, framed)), np.int32)
