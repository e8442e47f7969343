"""SentencePiece encoding and decoding for BPE vocabularies with byte fallback.

Both run in a single pass without a shuffle. Pairs are merged in score order, and a sample of each
Arrow batch is verified against the sentencepiece library. Any mismatch fails the job, so an
unsupported model cannot silently produce wrong ids.
"""

import os
from collections.abc import Callable
from functools import partial
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake import ragged
from ticklake.llm import documents
from ticklake.llm.batches import apply_text_kernel_with_setup
from ticklake.llm.kernels.piece_codec import PieceCodec

DEFAULT_MODEL = "piece_bpe_32k.model"

_ROUND_TRIP_SCHEMA = "ids array<int>, n_tokens long, decoded string"

# Larger batches allow more reuse of merged segments.
_ENCODE_BATCH_BYTES = 2 * 1024**2


def encode(
    docs: DataFrame, model_path: str | None = None, check_every: int = 32
) -> DataFrame:
    """Add each text's token ``ids``, without BOS or EOS, and the token count ``n_tokens``.

    ``model_path`` is a file on the driver and defaults to `DEFAULT_MODEL` in ``TOKENIZER_DIR``.
    Null and empty texts have no ids. In each batch, the first text and every ``check_every``-th
    after it are verified against the library.
    """
    init_codec = _make_codec_initializer(
        docs, model_path, partial(_convert_and_verify, "encode", check_every)
    )
    ids = apply_text_kernel_with_setup(
        init_codec, "array<int>", documents.valid_text(), limit=_ENCODE_BATCH_BYTES
    )
    return docs.withColumn("ids", ids).withColumn(
        "n_tokens", F.size("ids").cast("long")
    )


def decode(
    encoded: DataFrame, model_path: str | None = None, check_every: int = 32
) -> DataFrame:
    """Decode the token ``ids`` into a ``decoded`` text column.

    A null list decodes to an empty string, and null ids are skipped. Each byte piece that is not
    part of valid UTF-8 becomes U+FFFD. An out-of-vocabulary id raises an error.
    """
    init_codec = _make_codec_initializer(
        encoded, model_path, partial(_convert_and_verify, "decode", check_every)
    )
    ids = F.array_compact(F.coalesce("ids", F.array().cast("array<int>")))
    return encoded.withColumn(
        "decoded", apply_text_kernel_with_setup(init_codec, "string", ids)
    )


def round_trip(
    docs: DataFrame, model_path: str | None = None, check_every: int = 32
) -> DataFrame:
    """Combine `encode` and `decode`, using one Python worker per task instead of two."""

    def encode_and_decode(codec: PieceCodec, texts: pa.Array) -> pa.StructArray:
        ids = _convert_and_verify("encode", check_every, codec, texts)
        decoded = _convert_and_verify("decode", check_every, codec, ids)
        n_tokens = ids.value_lengths().cast(pa.int64())
        return ragged.to_struct_array(ids=ids, n_tokens=n_tokens, decoded=decoded)

    init_codec = _make_codec_initializer(docs, model_path, encode_and_decode)
    text = documents.valid_text()
    result = apply_text_kernel_with_setup(
        init_codec, _ROUND_TRIP_SCHEMA, text, limit=_ENCODE_BATCH_BYTES
    )
    return documents.with_struct_fields(docs, result)


def _make_codec_initializer(
    df: DataFrame, model_path: str | None, convert: Callable
) -> Callable:
    """Return a task initializer that loads the broadcast model and binds ``convert`` to its codec."""
    path = Path(model_path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_MODEL)
    model_bc = df.sparkSession.sparkContext.broadcast(path.read_bytes())
    return lambda: partial(convert, PieceCodec(model_bc.value))


def _convert_and_verify(
    direction: str, every: int, codec: PieceCodec, column: pa.Array
) -> pa.Array:
    converted = getattr(codec, direction)(column)
    reference_fn = getattr(codec.library, direction)
    for row in range(0, len(column), every):
        if _as_python(converted[row]) != reference_fn(_as_python(column[row])):
            raise ValueError(
                f"the sentencepiece library does not {direction} this model alike"
            )
    return converted


def _as_python(value: pa.Scalar) -> str | list[int]:
    return (
        value.values.to_numpy().tolist()
        if isinstance(value, pa.ListScalar)
        else value.as_py()
    )
