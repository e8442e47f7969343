"""Partition candidate groups of similar shingle sets into tiles that each fit in one task.

Comparing every pair of tiles in a large group would take quadratic work. Three optimizations avoid
this without losing any links:

- The most representative member is replicated to every tile, which connects the duplicates of one
  original in a single pass.
- Members of the largest connected component need not be compared with each other.
- Shingles exclusive to one component lower its similarity to any other. A member's *gap* is the
  ratio of its exclusive shingles to its shared ones. The similarity of two members of different
  components is at most ``1 / (1 + gap + other gap)``, which prunes most pairs of templated texts.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake import ragged
from ticklake.llm.batches import apply_text_kernel
from ticklake.llm.kernels.shingles import ShingleSets
from ticklake.llm.likeness import SimilarityConfig
from ticklake.operators.joins import aggregate_for_skew_join
from ticklake.sources.scratch import Stage

# Bit flags for a member's category. Members that share a flag need not be compared.
_IN_MAIN, _DISTANT = 1, 2
_NUM_CATEGORIES = 4

# Prevents rounding error from pruning a pair that is exactly at the threshold.
_MARGIN = 1e-5


def with_tile_counts(
    members: DataFrame, profiles: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Add each member's profile, initial ``component`` and number of ``tiles`` in its group (``hood``)."""
    members = members.select("hood", "key").join(profiles, "key")
    members = members.withColumn("component", F.xxhash64("key"))
    tile_count = _required_tile_count(F.sum("load"), likeness)
    return members.join(
        aggregate_for_skew_join(members, ["hood"], tiles=tile_count), "hood"
    )


def assign_initial_tiles(members: DataFrame) -> DataFrame:
    """Assign one tile per small group, plus tiles that connect most members of the large groups.

    Each shingle set is assigned to only two of the latter, however many large groups it belongs to.
    Two are needed so that per-tile results overlap and merge when the original document is missing.
    """
    member_cols = "key", "component", "signature"
    large_groups = members.filter("tiles > 1")
    by_size = F.struct("tiles", "hood")
    selected_groups = large_groups.groupBy("key", "component").agg(
        F.first("signature").alias("signature"),
        F.array(F.max(by_size), F.min(by_size)).alias("choices"),
    )
    assignments = selected_groups.select(
        "*", F.posexplode("choices").alias("deal", "choice")
    )
    tile_index = F.pmod(F.xxhash64("key", "deal"), F.col("choice.tiles"))
    assignments = assignments.withColumn(
        "tile", F.xxhash64("choice.hood", "deal", tile_index)
    )

    centres = aggregate_for_skew_join(
        large_groups, ["hood"], centre=F.max(F.struct("commonness", *member_cols))
    )
    tile_centres = (
        assignments.select("tile", "choice.hood").distinct().join(centres, "hood")
    )
    small_groups = members.filter("tiles = 1").withColumn("tile", F.col("hood"))
    return (
        assignments.select("tile", *member_cols)
        .union(tile_centres.select("tile", "centre.*").select("tile", *member_cols))
        .union(small_groups.select("tile", *member_cols))
    )


def across_tiles(
    members: DataFrame,
    roots: DataFrame,
    texts: DataFrame,
    likeness: SimilarityConfig,
    stage: Stage,
) -> DataFrame:
    """Build tiles covering every member pair that could still link two components in ``roots``."""
    members = _merge_groups_by_component(members, roots, stage)
    unresolved = stage(
        members.join(_find_largest_components(members).filter("outside > 0"), "hood")
    )
    gaps = stage(_compute_gaps(unresolved, texts, likeness))
    return _assign_tile_pairs(
        stage(_with_categories(unresolved.join(gaps, "key"), likeness)), likeness
    )


def _required_tile_count(load: Column, likeness: SimilarityConfig) -> Column:
    return F.ceil(load / likeness.tile_shingles)


def _merge_groups_by_component(
    members: DataFrame, roots: DataFrame, stage: Stage
) -> DataFrame:
    """Add each member's ``component`` and merge groups that share the same largest component.

    A large cluster appears in several groups, and its outliers should be compared with it only
    once. Groups are not merged if they overlap too little for that to reduce comparisons.
    """
    members = members.join(roots, F.col("key") == F.col("node"), "left")
    members = members.withColumn("component", F.xxhash64(F.coalesce("root", "key")))
    members = stage(members.join(_find_largest_components(members), "hood"))

    load = F.col("load").cast("double")
    is_outside = F.col("component") != F.col("main")
    loads = members.groupBy("main", "key", "component", "load").agg(
        F.sum("outside").alias("met")
    )
    merged_cost = F.sum(load) * F.sum(F.when(is_outside, load))
    separate_cost = F.sum(load * F.col("met"))
    flagged = members.join(
        aggregate_for_skew_join(loads, ["main"], saves=merged_cost < separate_cost),
        "main",
    )
    group_id = (
        F.when(F.col("saves"), F.col("main")).otherwise(F.col("hood")).alias("hood")
    )
    merged = flagged.select(group_id, "key", "component", "load", "signature")
    return stage(merged.dropDuplicates(["hood", "key"]))


def _find_largest_components(members: DataFrame) -> DataFrame:
    """Return each group's largest component (``main``) and the total load of the rest (``outside``)."""
    return aggregate_for_skew_join(
        members.groupBy("hood", "component").agg(F.sum("load").alias("load")),
        ["hood"],
        main=F.max(F.struct("load", "component"))["component"],
        outside=F.sum("load") - F.max("load"),
    )


def _compute_gaps(
    members: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Compute the ``gap`` for each ``key``, or null if it shares no shingles with another component."""
    docs = texts.join(
        members.select("key", "component").distinct().hint("shuffle_hash"), "key"
    )
    kernel = partial(_build_shingle_lists, width=likeness.shingle_words)
    docs = docs.withColumn(
        "shingles", apply_text_kernel(kernel, "array<long>", F.col("text"))
    )
    shingles = docs.select("key.*", "component", F.explode("shingles").alias("shingle"))
    exclusivity = aggregate_for_skew_join(
        shingles, ["shingle"], is_own=F.min("component") == F.max("component")
    )
    flagged = shingles.drop("component").join(exclusivity.hint("merge"), "shingle")
    gap = F.try_divide(F.count_if("is_own"), F.count_if(~F.col("is_own"))).alias("gap")
    return (
        flagged.groupBy("id", "tag")
        .agg(gap)
        .select(F.struct("id", "tag").alias("key"), "gap")
    )


def _build_shingle_lists(texts: pa.Array, width: int) -> pa.ListArray:
    shingle_sets = ShingleSets.of(texts, width)
    return ragged.to_list_array(
        shingle_sets.offsets, shingle_sets.shingles.view(np.int64)
    )


def _with_categories(members: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Add a category (``kind``), pruning members that cannot match even at their group's minimum gap."""
    max_gap_sum = 1 / likeness.similarity - 1 + _MARGIN
    gap = F.col("gap")
    members = members.join(
        aggregate_for_skew_join(members, ["hood"], least_gap=F.min(gap)), "hood"
    )
    is_main = F.col("component") == F.col("main")
    is_distant = 2 * gap > max_gap_sum
    category = is_main.cast("int") * _IN_MAIN + is_distant.cast("int") * _DISTANT
    candidates = members.filter(gap + F.col("least_gap") <= max_gap_sum)
    return candidates.select(
        "hood", "key", "component", "load", "signature", category.alias("kind")
    )


def _assign_tile_pairs(members: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Partition each category into its own tiles, then pair tiles whose categories share no flag.

    Within a group, a tile's index modulo `_NUM_CATEGORIES` is its category.
    """
    category = F.col("kind")
    tile_counts = F.col("tiles")
    loads = (
        F.sum(F.when(category == i, F.col("load")).otherwise(0))
        for i in range(_NUM_CATEGORIES)
    )
    counts = F.array(*(_required_tile_count(load, likeness) for load in loads))
    with_counts = members.join(
        aggregate_for_skew_join(members, ["hood"], tiles=counts), "hood"
    )

    def should_pair(other: Column) -> Column:
        return (other.bitwiseAND(category) == 0) & (tile_counts[other] > 0)

    other_category = F.col("met")
    paired = with_counts.withColumn(
        "met", F.explode(F.filter(F.lit(list(range(_NUM_CATEGORIES))), should_pair))
    )
    paired = paired.withColumn(
        "number", F.explode(F.sequence(F.lit(0), tile_counts[other_category] - 1))
    )
    own_index = (
        F.pmod(F.xxhash64("key", "hood"), tile_counts[category]) * _NUM_CATEGORIES
        + category
    )
    other_index = F.col("number") * _NUM_CATEGORIES + other_category
    tile = F.xxhash64(
        "hood", F.least(own_index, other_index), F.greatest(own_index, other_index)
    )
    return paired.withColumn("tile", tile)
