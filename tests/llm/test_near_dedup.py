"""Tests for near-duplicate grouping against brute-force pairwise comparison."""

import math
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.llm import corpora
from ticklake.llm import tiling
from ticklake.llm.kernels.shingles import least_collisions
from ticklake.llm.likeness import SimilarityConfig
from ticklake.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from ticklake.sources import scratch


def near_duplicate_rows():
    """Return a large cluster with outliers, a chain of incremental edits, and short texts."""
    base = corpora.generate_text(150, 1)
    chain_text = corpora.generate_text(200, 2)
    texts = [corpora.replace_random_words(base, seed % 7, seed) for seed in range(90)]
    for step in range(12):
        texts.append(
            chain_text := corpora.replace_random_words(chain_text, 4, 100 + step)
        )
    texts += [
        "A b",
        "a\tB ",
        "a b c",
        "a",
        "É x y z",
        "é x y z",
        base.upper(),
        base.title(),
    ]
    return list(zip(range(len(texts), 0, -1), texts))


def shingles(text, width):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_groups(rows, width, threshold_pct):
    shingle_sets = [shingles(text, width) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            merged = groups[i] | groups[j]
            for member in merged:
                groups[member] = merged
    for (doc_id, _), doc_shingles, group in zip(rows, shingle_sets, groups):
        min_doc_id = min(rows[member][0] for member in group)
        yield doc_id, len(doc_shingles), min_doc_id, doc_id == min_doc_id


@pytest.mark.parametrize(
    "likeness",
    [
        SimilarityConfig(),
        SimilarityConfig(shingle_words=3, similarity=0.85, tile_rows=8),
    ],
    ids=["one tile", "many tiles"],
)
def test_groups_match_brute_force(spark, likeness):
    rows = near_duplicate_rows() + corpora.edge_case_rows()
    groups_df = near_duplicate_groups(
        spark.createDataFrame(rows, corpora.DOCUMENT_SCHEMA), likeness
    )
    expected = brute_force_groups(
        rows, likeness.shingle_words, round(100 * likeness.similarity)
    )
    assert Counter(map(tuple, groups_df.drop("text").collect())) == Counter(expected)


def copies_of_one_original():
    """Return a text and near duplicates that each match it but rarely match one another."""
    original = corpora.generate_text(150, 3)
    return [
        original,
        *(corpora.replace_random_words(original, 3, seed) for seed in range(400)),
    ]


def filled_in_templates():
    """Return texts that share a template and have unique suffixes of varying length.

    Texts with short suffixes match each other, longer ones match only the shortest, and the rest
    have no matches.
    """
    template = corpora.generate_text(150, 4)
    suffixes = ([f"own{i}x{j}" for j in range(6 + i % 25)] for i in range(400))
    return [" ".join([template, *suffix]) for suffix in suffixes]


@pytest.mark.parametrize("family", [copies_of_one_original, filled_in_templates])
def test_large_cluster_avoids_all_pairs_comparison(spark, monkeypatch, family):
    across_tiles = tiling.across_tiles
    assignment_counts = []

    def across_tiles_spy(*args):
        assignments_df = across_tiles(*args)
        assignment_counts.append(assignments_df.count())
        return assignments_df

    monkeypatch.setattr(tiling, "across_tiles", across_tiles_spy)
    rows = list(enumerate(family()))
    config = SimilarityConfig(shingle_words=3, similarity=0.85, tile_rows=8)
    groups_df = near_duplicate_groups(
        spark.createDataFrame(rows, corpora.DOCUMENT_SCHEMA), config
    )
    assert Counter(map(tuple, groups_df.drop("text").collect())) == Counter(
        brute_force_groups(rows, 3, 85)
    )
    # Comparing all pairs of the 50 tiles would replicate each row 50 times.
    assert assignment_counts[0] < 3 * len(rows)


def test_pruning_keeps_pairs_at_similarity_threshold(spark):
    template = " ".join(f"word{i}" for i in range(34))
    texts = [
        template,
        f"{template} a b c d e f",
        f"{template} g h i",
        f"{template} j k l",
    ]
    texts.append(f"{template} m n o p q r s")
    rows = [((doc_id, 0), text.encode()) for doc_id, text in enumerate(texts)]
    keyed_df = spark.createDataFrame(
        rows, "key struct<id: long, tag: long>, text binary"
    )
    members_df = keyed_df.selectExpr(
        "0L AS hood", "key", "1L AS load", "array(0S) AS signature"
    )
    roots_df = keyed_df.selectExpr("key AS node", "key AS root").limit(0)
    config = SimilarityConfig(shingle_words=1, similarity=0.85)
    with scratch.staging(spark, "tiles") as materialize:
        assignments_df = tiling.across_tiles(
            materialize(members_df),
            materialize(roots_df),
            keyed_df,
            config,
            materialize,
        )
        tiles = [
            set(ids)
            for _, ids in assignments_df.groupBy("tile")
            .agg(F.array_agg("key.id"))
            .collect()
        ]
    assert all(
        any(pair <= tile for tile in tiles) for pair in ({0, 1}, {0, 2}, {0, 3}, {2, 3})
    )
    assert not any(4 in tile for tile in tiles)


def test_threshold_is_inclusive_and_one_row_per_group_is_kept(spark):
    def make_text(prefix, n_words):
        return " ".join(f"{prefix}{i}" for i in range(n_words))

    rows = [
        (1, make_text("a", 20)),
        (2, make_text("a", 17)),
        (3, make_text("b", 100)),
        (4, make_text("b", 84)),
    ]
    docs = spark.createDataFrame(
        [*rows, rows[0], (5, None), (6, None)], corpora.DOCUMENT_SCHEMA
    )
    deduped_df = drop_near_duplicates(
        docs, SimilarityConfig(shingle_words=1, similarity=0.85)
    )
    assert sorted(row.doc_id for row in deduped_df.collect()) == [1, 3, 4, 5, 6]


def test_collision_threshold_is_highest_within_false_negative_rate():
    def probability_below(threshold):
        return sum(
            math.comb(128, n) * 0.85**n * 0.15 ** (128 - n) for n in range(threshold)
        )

    min_collisions = least_collisions(128, 0.85, 1e-6)
    assert (
        probability_below(min_collisions)
        <= 1e-6
        < probability_below(min_collisions + 1)
    )
