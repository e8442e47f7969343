"""Tests for Hamming search against brute force, and leak detection in synthetic documents."""

import numpy as np
import pytest

from tests.llm import corpora
from ticklake.llm.decontamination import LeakThresholds, find_leaks
from ticklake.llm.kernels import hashing
from ticklake.llm.kernels.simhash import HammingIndex, SlidingSimHash

BENCHMARK_SCHEMA = "item_id long, text string"


def leaks_by_document(spark, rows, items, thresholds=LeakThresholds()):
    docs = spark.createDataFrame(rows, corpora.DOCUMENT_SCHEMA)
    results = find_leaks(
        docs, spark.createDataFrame(items, BENCHMARK_SCHEMA), thresholds
    ).collect()
    assert len(results) == len(rows)
    return {
        row.doc_id: list(map(tuple, row.leaks)) for row in results if row.contaminated
    }


@pytest.mark.parametrize("width", [1, 13, 255])
def test_sliding_simhash_matches_bitwise_majority(width):
    features = np.append(
        hashing.mix(np.arange(700)), np.full(300, 2**64 - 1, np.uint64)
    )
    bits = features[:, None] >> np.arange(64, dtype=np.uint64) & np.uint64(1)
    expected = [
        sum(
            1 << int(bit)
            for bit in np.flatnonzero(2 * bits[i : i + width].sum(axis=0) > width)
        )
        for i in range(len(features) - width + 1)
    ]
    assert SlidingSimHash(features).fingerprints(width).tolist() == expected


@pytest.mark.parametrize("radius", [0, 3, 7, 11, 12])
def test_hamming_index_finds_all_matches_within_radius(radius):
    entries = hashing.mix(np.arange(300))
    flip_probs = np.linspace(0, 0.25, 6000)[:, None]
    flip_masks = np.packbits(
        np.random.default_rng(1).random((6000, 64)) < flip_probs
    ).view(np.uint64)
    probes = np.tile(entries, 20) ^ flip_masks
    expected = set(
        zip(*np.nonzero(np.bitwise_count(probes[:, None] ^ entries) <= radius))
    )
    assert set(zip(*HammingIndex(entries, radius).search(probes))) == expected


@pytest.mark.parametrize("shingles_per_pass", [500_000, 400])
def test_detects_items_of_any_length_at_any_offset(spark, shingles_per_pass):
    lengths = (5, 14, 23, 37, 59, 100, 700)
    items = [
        (length, corpora.generate_text(length, 7000 + length)) for length in lengths
    ]
    rows = [
        (n, f"{corpora.generate_text(n * 30, n)} {text}. {corpora.generate_text(9, 1)}")
        for n, text in items
    ]
    reformatted = items[2][1].title().replace(" ", " —\n")
    rows += [
        (1, f"{reformatted} {items[1][1]}"),
        (2, corpora.generate_text(30, 6000)),
        *corpora.edge_case_rows(),
    ]
    items += [
        items[0],
        (1, None),
        (2, ""),
        (3, "solo"),
        (None, corpora.generate_text(30, 6000)),
    ]

    expected = {length: [(length, length * 30, 1.0)] for length in lengths}
    expected |= {1: [(14, 23, 1.0), (23, 0, 1.0)], 2: [(None, 0, 1.0)]}
    thresholds = LeakThresholds(shingles_per_pass=shingles_per_pass)
    assert leaks_by_document(spark, rows, items, thresholds) == expected


def test_detects_most_lightly_edited_items(spark):
    items = [(n, corpora.generate_text(40 + n % 20, n)) for n in range(200)]
    rows = [
        (
            n,
            f"{corpora.generate_text(50, 500 + n)} {corpora.replace_random_words(text, 1, n)}",
        )
        for n, text in items
    ]
    leaks = leaks_by_document(spark, rows, items)
    assert len(leaks) >= 198
    assert all(
        item_id == doc_id and 0.8 < similarity < 1
        for doc_id, ((item_id, _, similarity),) in leaks.items()
    )


def test_detects_documents_consisting_of_a_truncated_item(spark):
    items = [
        (length, corpora.generate_text(length, length)) for length in range(30, 110)
    ]
    rows = [(length, text.rsplit(" ", 2)[0]) for length, text in items]
    leaks = leaks_by_document(spark, rows, items)
    assert len(leaks) >= len(rows) - 1
    assert all(
        item_id == doc_id and 0.9 < similarity < 1
        for doc_id, ((item_id, _, similarity),) in leaks.items()
    )


def test_shared_template_is_not_flagged_as_leak(spark):
    template = corpora.generate_text(60, 999)
    items = [(n, f"{template} {corpora.generate_text(6, n)}") for n in range(100)]
    rows = [(1, f"{template} {corpora.generate_text(30, 500)}"), (2, items[7][1])]
    assert leaks_by_document(spark, rows, items) == {2: [(7, 0, 1.0)]}


def test_matches_do_not_cross_document_boundaries(spark):
    words = corpora.generate_words(40, 1)
    halves = " ".join(words[:20]), " ".join(words[20:])
    docs = spark.createDataFrame(enumerate(halves), corpora.DOCUMENT_SCHEMA)
    benchmark = spark.createDataFrame([(1, " ".join(words))], BENCHMARK_SCHEMA)
    assert find_leaks(docs.coalesce(1), benchmark).filter("contaminated").isEmpty()
