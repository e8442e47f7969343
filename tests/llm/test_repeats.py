"""Test word- and byte-level substring deduplication against brute-force window counts."""

import hashlib
import random
from collections import Counter
from itertools import compress, groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpora
from ticklake.llm import queries, repeats
from ticklake.llm.kernels import hashing, prefix_free, texts
from ticklake.llm.kernels.recompression import window_anchors
from ticklake.llm.substring_dedup import remove_repeated_words
from ticklake.llm.suffix_dedup import remove_repeated_bytes

ROWS = corpora.rows_with_duplicates() + corpora.edge_case_rows()


def expected_keep_masks(sequences, width):
    def sliding_windows(sequence):
        return [
            sequence[start : start + width]
            for start in range(len(sequence) - width + 1)
        ]

    counts = Counter(
        window for sequence in sequences for window in sliding_windows(sequence)
    )
    for sequence in sequences:
        mask = [True] * len(sequence)
        for start, window in enumerate(sliding_windows(sequence)):
            if counts[window] > 1:
                mask[start : start + width] = [False] * width
        yield mask


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def small_alphabet_rows(separator):
    rng = random.Random(5)
    return [
        (doc_id, separator.join(rng.choices("ab", (3, 2), k=rng.randrange(120))))
        for doc_id in range(150)
    ]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("repeats")
    spark.createDataFrame(ROWS, corpora.DOCUMENT_SCHEMA).write.parquet(
        f"{folder}/documents.parquet"
    )
    return str(folder)


def test_word_dedup_matches_brute_force(spark, corpus_dir):
    sequences = [tuple((text or "").encode().split()) for _, text in ROWS]
    expected = Counter(
        (
            doc_id,
            len(words),
            mask.count(False),
            sha256(b" ".join(compress(words, mask))),
        )
        for (doc_id, _), words, mask in zip(
            ROWS, sequences, expected_keep_masks(sequences, 35)
        )
    )
    assert (
        Counter(map(tuple, queries.substring_dedup(spark, corpus_dir).collect()))
        == expected
    )


def test_byte_dedup_matches_brute_force(spark, corpus_dir):
    sequences = [(text or "").encode() for _, text in ROWS]
    expected = Counter()
    for (doc_id, _), data, mask in zip(
        ROWS, sequences, expected_keep_masks(sequences, 200)
    ):
        n_removed_spans = sum(not is_kept for is_kept, _ in groupby(mask))
        kept_bytes = bytes(compress(data, mask))
        expected[
            doc_id, len(data), mask.count(False), n_removed_spans, sha256(kept_bytes)
        ] += 1
    assert (
        Counter(map(tuple, queries.suffix_array_dedup(spark, corpus_dir).collect()))
        == expected
    )


@pytest.mark.parametrize("width", [1, 16])
def test_word_dedup_with_two_word_vocabulary(spark, width):
    rows = small_alphabet_rows(" ")
    sequences = [tuple(text.split()) for _, text in rows]
    deduped_df = remove_repeated_words(
        spark.createDataFrame(rows, corpora.DOCUMENT_SCHEMA), width
    )
    actual = [row.kept_text.split() for row in sorted(deduped_df.collect())]
    assert actual == list(
        map(list, map(compress, sequences, expected_keep_masks(sequences, width)))
    )


@pytest.mark.parametrize("max_core_uses", [3, 10_000])
def test_byte_dedup_is_independent_of_max_core_uses(spark, max_core_uses):
    rows = small_alphabet_rows("")
    sequences = [text.encode() for _, text in rows]
    docs_df = spark.createDataFrame(rows, corpora.DOCUMENT_SCHEMA)
    deduped_df = remove_repeated_bytes(docs_df, 17, max_core_uses=max_core_uses)
    actual = [row.kept_bytes for row in sorted(deduped_df.collect())]
    assert actual == list(
        map(bytes, map(compress, sequences, expected_keep_masks(sequences, 17)))
    )


def test_byte_dedup_handles_passage_repeated_in_many_contexts(spark):
    passage = corpora.generate_text(50, 0)
    texts = [
        f"{corpora.generate_text(30, n)} {passage} {corpora.generate_text(30, n << 9)}"
        for n in range(1, 200)
    ]
    sequences = [text.encode() for text in texts]
    docs_df = spark.createDataFrame(enumerate(texts), corpora.DOCUMENT_SCHEMA)
    deduped_df = remove_repeated_bytes(docs_df, max_core_uses=4)
    actual = [row.kept_bytes for row in sorted(deduped_df.collect())]
    assert actual == list(
        map(bytes, map(compress, sequences, expected_keep_masks(sequences, 200)))
    )


def test_periodic_text_produces_few_block_rows():
    starts = np.arange(100_000)
    constant_hashes = np.zeros(100_000, np.uint64)
    ids_and_offsets = pa.array([7]), np.array([0, 100_034])
    batches = repeats.build_block_batches(
        *ids_and_offsets,
        starts,
        np.ones_like(starts),
        core=constant_hashes,
        context=constant_hashes,
    )
    assert pa.Table.from_batches(batches)["count"].to_pylist() == [1, 1, 99_998]


def test_whole_characters_option_preserves_valid_utf8(spark):
    rows = [(1, "one ä shared passage é end"), (2, "two Ĥ shared passage è fin")]
    docs_df = spark.createDataFrame(rows, corpora.DOCUMENT_SCHEMA)
    deduped_df = remove_repeated_bytes(docs_df, 12, whole_characters=True)
    assert [row.kept_bytes.decode() for row in sorted(deduped_df.collect())] == [
        "one  end",
        "two  fin",
    ]


@settings(deadline=None)
@given(*[st.lists(st.integers(0, 4), min_size=size, max_size=40) for size in (0, 1, 0)])
def test_anchor_is_independent_of_context(prefix, window, suffix):
    (position,), (anchor_id,) = window_anchors(
        hashing.mix(np.array(window)), len(window)
    )
    positions, anchor_ids = window_anchors(
        hashing.mix(np.array(prefix + window + suffix)), len(window)
    )
    assert (positions[len(prefix)], anchor_ids[len(prefix)]) == (
        position + len(prefix),
        anchor_id,
    )


def test_many_windows_share_an_anchor():
    positions, _ = window_anchors(hashing.mix(np.arange(300_000)), 35)
    assert len(np.unique(positions)) < len(positions) / 5


@settings(deadline=None)
@given(
    st.lists(st.text("ab\x00", min_size=1, max_size=60), min_size=1), st.integers(1, 12)
)
def test_prefix_free_suffix_sort_matches_brute_force(strings, spacing):
    strings += [strings[0] + strings[-1]]
    suffixes = [string[start:] for string in strings for start in range(len(string))]
    data, offsets = texts.to_flat_bytes(pa.array(strings))
    suffix_array = prefix_free.sort_suffixes(
        data, offsets, np.arange(len(data)), spacing
    )
    assert [suffixes[i] for i in suffix_array] == sorted(suffixes)
