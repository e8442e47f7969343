"""Grouping near duplicates by an inverted join on the coordinates of MinHash signatures.

1. Equal shingle sets are collapsed, so copies cost nothing further.
2. Each set is posted under every (coordinate, value) of its signature. Sets that collide often
   enough must meet in a list of their *prefixes*, which hold their rarest postings.
3. Prefix lists with the same leading member are merged into a *neighbourhood*, so that a set
   travels a few times instead of once per list.
4. A task joins one *tile* of a neighbourhood: it counts collisions, confirms candidates on their
   full sets, and returns only links that connect something new.
5. A neighbourhood of many tiles is first joined within tiles. Most of a large group is connected
   by then, and only tiles that could still hold a new link have to meet; see `tiling`.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake import ragged
from ticklake.llm import documents, tiling
from ticklake.llm.batches import chunk_by_group, apply_text_kernel
from ticklake.llm.kernels.shingles import ShingleSets, merge_tile_clusters
from ticklake.llm.likeness import SimilarityConfig
from ticklake.operators.components import connected_components
from ticklake.operators.joins import aggregate_for_skew_join
from ticklake.sources import scratch

_SKETCH_SCHEMA = "n_shingles long, digest array<long>, signature array<long>"
_EDGE_SCHEMA = f"node {documents.KEY_TYPE}, root {documents.KEY_TYPE}"


def near_duplicate_groups(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group documents into connected components by the Jaccard similarity of their shingle sets.

    Adds ``n_shingles``, ``component_id`` (the smallest ``doc_id`` in the component, nulls last)
    and ``kept``, which is true for that document. Texts that are null or have no words match
    nothing. Duplicate rows all get the same result.
    """
    joined, result_col = documents.join_results_by_key(
        docs, _find_component_roots(docs, likeness)
    )
    result = F.struct(
        F.col(result_col)["n_shingles"].alias("n_shingles"),
        documents.doc_id_from_key(F.col(result_col)["root"]).alias("component_id"),
        (F.col(result_col)["root"] == F.col(result_col)["key"]).alias("kept"),
    )
    return documents.with_struct_fields(joined, result).drop(result_col)


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents kept by `near_duplicate_groups`, unchanged, dropping duplicate rows."""
    key_col = documents.temp_column_name()
    root_keys = (
        _find_component_roots(docs, likeness)
        .filter("root = key")
        .select(F.col("key").alias(key_col))
    )
    deduplicated = docs.withColumn(key_col, documents.doc_key()).dropDuplicates(
        [key_col]
    )
    return deduplicated.join(root_keys, key_col, "left_semi").drop(key_col)


def _find_component_roots(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return each ``key`` with its ``n_shingles`` and its component's smallest key as ``root``."""
    keyed = documents.keyed_texts(docs)
    with scratch.staging(docs.sparkSession, "near-dedup") as stage:
        sketches, sets = _deduplicate_shingle_sets(keyed, likeness, stage)
        roots = connected_components(
            _find_duplicate_edges(sets, keyed, likeness, stage)
        )
        sets_with_roots = sets.join(roots, F.col("key") == F.col("node"), "left")
        digest_roots = sets_with_roots.select(
            "digest", F.coalesce("root", "key").alias("root")
        )
        members = sketches.join(digest_roots, "digest", "left")
        members = members.select(
            "key", "n_shingles", F.coalesce("root", "key").alias("root")
        )
        return scratch.materialize(members.distinct(), "near-duplicates")


def _deduplicate_shingle_sets(
    keyed: DataFrame, likeness: SimilarityConfig, stage: scratch.Stage
) -> tuple[DataFrame, DataFrame]:
    """Return each document's set ``digest``, and each set's ``signature`` and smallest ``key``."""
    sketch = apply_text_kernel(
        partial(_compute_sketches, likeness=likeness), _SKETCH_SCHEMA, F.col("text")
    )
    with scratch.staging(keyed.sparkSession, "sketches") as stage_temp:
        sketches = stage_temp(documents.with_struct_fields(keyed, sketch).drop("text"))
        agg_exprs = (F.first(name).alias(name) for name in ("n_shingles", "signature"))
        by_digest = sketches.filter("n_shingles > 0").groupBy("digest")
        sets = by_digest.agg(F.min("key").alias("key"), *agg_exprs)
        return stage(sketches.drop("signature")), stage(sets)


def _compute_sketches(texts: pa.Array, likeness: SimilarityConfig) -> pa.StructArray:
    sets = ShingleSets.of(texts, likeness.shingle_words)
    digests, signatures = (
        ragged.to_list_array(
            np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
        )
        for matrix in (sets.digests(), sets.signatures(likeness.coordinates))
    )
    return ragged.to_struct_array(
        n_shingles=sets.sizes, digest=digests, signature=signatures
    )


def _find_duplicate_edges(
    sets: DataFrame, keyed: DataFrame, likeness: SimilarityConfig, stage: scratch.Stage
) -> DataFrame:
    """Return enough verified edges to preserve the similarity graph's connected components."""
    members = stage(
        _build_candidate_groups(stage(_prefix_filter_postings(sets, likeness, stage)))
    )
    profiles = stage(_build_set_profiles(sets, members, likeness))
    members = stage(
        _refine_candidate_groups(
            stage(tiling.with_tile_counts(members, profiles, likeness)), likeness
        )
    )
    texts = stage(_join_members(keyed, members).dropDuplicates(["key"]))
    members = stage(tiling.with_tile_counts(members, profiles, likeness))

    edges = stage(
        _find_edges_in_tiles(
            tiling.assign_initial_tiles(members).join(texts, "key"), likeness
        )
    )
    multi_tile_members = members.filter("tiles > 1")
    if multi_tile_members.isEmpty():
        return edges
    edges = connected_components(edges)
    cross_tile_rows = tiling.across_tiles(
        multi_tile_members, edges, texts, likeness, stage
    ).join(texts, "key")
    return edges.union(stage(_find_edges_in_tiles(cross_tile_rows, likeness)))


def _join_members(df: DataFrame, members: DataFrame) -> DataFrame:
    """Filter ``df`` to the keys in ``members``.

    Members grow with the corpus, so they are not broadcast. A shuffle hash join avoids a sort.
    """
    return df.join(members.select("key").hint("shuffle_hash"), "key", "left_semi")


def _prefix_filter_postings(
    sets: DataFrame, likeness: SimilarityConfig, stage: scratch.Stage
) -> DataFrame:
    """Return each set's shared postings, excluding its ``least_collisions - 1`` most frequent.

    A set's ``commonness`` is the total length of its shared posting lists.
    """
    coordinates = sets.select(
        "key.*", F.posexplode("signature").alias("coordinate", "value")
    )
    postings = coordinates.select(
        "id", "tag", F.xxhash64("coordinate", "value").alias("posting")
    )
    posting_counts = stage(
        postings.groupBy("posting")
        .agg(F.count("*").alias("length"))
        .filter("length > 1")
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("length", "posting"))).alias(
        "shared"
    )
    shared = (
        postings.join(posting_counts, "posting").groupBy("id", "tag").agg(rarest_first)
    )
    prefix_length = F.greatest(
        F.size("shared") - likeness.least_collisions + 1, F.lit(0)
    )
    prefix = F.slice(F.col("shared.posting"), 1, prefix_length)
    total_length = F.aggregate(
        "shared.length", F.lit(0).cast("long"), lambda total, n: total + n
    )
    scored = shared.withColumns(
        {"key": F.struct("id", "tag"), "commonness": total_length}
    )
    return scored.select("key", "commonness", F.explode(prefix).alias("posting"))


def _build_candidate_groups(postings: DataFrame) -> DataFrame:
    posting_stats = aggregate_for_skew_join(
        postings, ["posting"], hood=F.min(F.xxhash64("key")), length=F.count("*")
    )
    members = postings.join(posting_stats.filter("length > 1"), "posting")
    return members.select("hood", "key", "commonness").distinct()


def _build_set_profiles(
    sets: DataFrame, members: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Compute each set's tile load and truncated signature. Truncation never loses a collision."""
    min_load = F.lit(likeness.tile_shingles // likeness.tile_rows)
    load = F.least(
        F.greatest("n_shingles", min_load), F.lit(likeness.tile_shingles // 2)
    )
    low_bits = F.transform(
        "signature", lambda value: value.bitwiseAND(0x7FFF).cast("short")
    )
    profiles = sets.select("key", load.alias("load"), low_bits.alias("signature"))
    return profiles.join(members.drop("hood").distinct().hint("shuffle_hash"), "key")


def _refine_candidate_groups(
    members: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Recluster single-tile groups by signature only, to avoid shuffling false positives' text."""
    single_tile_members = members.filter("tiles = 1").withColumn("tile", F.col("hood"))
    endpoints = F.explode(F.array("node", "root"))
    regrouped = _find_edges_in_tiles(single_tile_members, likeness).select(
        F.xxhash64("root"), endpoints
    )
    return members.filter("tiles > 1").select("hood", "key").union(regrouped).distinct()


def _find_edges_in_tiles(tiled: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Find new edges within each ``tile``, verifying them if a ``text`` column is present."""
    input_cols = {"tile", "key", "component", "signature", "text"}
    projected = tiled.select(*(name for name in tiled.columns if name in input_cols))
    # Unlike hash partitioning, range partitioning avoids assigning two full tiles to one task.
    by_tile = projected.repartitionByRange("tile").sortWithinPartitions("tile", "key")
    return by_tile.mapInArrow(
        partial(_find_edges_in_batches, likeness=likeness), _EDGE_SCHEMA
    )


def _find_edges_in_batches(
    batches: Iterator[pa.RecordBatch], likeness: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    min_collisions = likeness.least_collisions
    threshold = Fraction(likeness.similarity).limit_denominator(10**6)
    for tile in chunk_by_group(batches, "tile"):
        if "text" in tile.schema.names:
            verify = ShingleSets.of(tile["text"], likeness.shingle_words).confirmer(
                threshold
            )
        else:
            verify = _skip_verification
        components = tile["component"].to_numpy()
        _, roots, inverse = np.unique(
            components, return_index=True, return_inverse=True
        )
        labels = roots[inverse]
        signatures = tile["signature"].flatten().to_numpy().reshape(len(tile), -1)
        merge_tile_clusters(signatures, min_collisions, labels, verify)
        merged = roots[labels[roots] != roots]
        keys = tile["key"]
        yield pa.record_batch(
            {"node": keys.take(merged), "root": keys.take(labels[merged])}
        )


def _skip_verification(probe: int, candidates: np.ndarray) -> np.ndarray:
    return candidates
