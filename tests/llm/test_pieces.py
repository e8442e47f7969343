"""Tests for the BPE encoder and decoder against the sentencepiece library."""

import hashlib
import os
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpora
from ticklake.llm import pieces, queries
from ticklake.llm.kernels.piece_codec import PieceCodec


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(
        (Path(os.environ["TOKENIZER_DIR"]) / pieces.DEFAULT_MODEL).read_bytes()
    )


TEXTS = st.one_of(
    st.text(),
    st.text(" \n▁aethin.-=é中", max_size=200),
    st.builds(
        str.__mul__, st.sampled_from([*" a-", "ab", "the", "<s>"]), st.integers(0, 150)
    ),
)


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(TEXTS, min_size=1))
def test_encode_matches_sentencepiece(codec, texts):
    assert codec.encode(pa.array(texts)).to_pylist() == list(
        map(codec.library.encode, texts)
    )


@settings(deadline=None, max_examples=300)
@given(
    lists=st.lists(st.lists(st.integers(0, 300) | st.integers(0, 31_999)), min_size=1)
)
def test_decode_matches_sentencepiece(codec, lists):
    decoded = codec.decode(pa.array(lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == list(map(codec.library.decode, lists))


def test_round_trip_query_hashes_match_sentencepiece(spark, tmp_path, codec):
    rows = corpora.rows_with_duplicates() + corpora.edge_case_rows()
    spark.createDataFrame(rows, corpora.DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = Counter()
    for doc_id, text in rows:
        ids = codec.library.encode(text or "")
        hash_inputs = ",".join(map(str, ids)), codec.library.decode(ids)
        expected[
            doc_id,
            len(ids),
            *(hashlib.sha256(s.encode()).hexdigest() for s in hash_inputs),
        ] += 1
    result_df = queries.sentencepiece_round_trip(spark, str(tmp_path))
    assert Counter(map(tuple, result_df.collect())) == expected


def test_decode_skips_null_ids(spark):
    encoded_df = spark.createDataFrame([(None,), ([264, None, 264],)], "ids array<int>")
    assert [row.decoded for row in pieces.decode(encoded_df).collect()] == ["", "a a"]
