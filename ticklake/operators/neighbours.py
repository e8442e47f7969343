"""Approximate nearest-neighbour search over all symbols using locality-sensitive hashing (LSH).

Random hyperplanes (Charikar, 2002) hash similar return vectors into the same bucket, and only
symbols that share a bucket are compared. Reported similarities are exact.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from ticklake.operators.series import (
    BLOCK_SYMBOLS,
    Tile,
    as_matrix,
    compare_in_tiles,
    collect_return_series,
    center_and_normalize,
)
from ticklake.sources.scratch import checkpoint

_NEIGHBOUR_SCHEMA = "symbol STRING, neighbour STRING, similarity DOUBLE"
_MIN_BUCKETS = 16


def find_similar_symbols(
    daily_bars: DataFrame,
    max_neighbours: int = 5,
    min_similarity: float = 0.7,
    min_returns: int = 30,
    miss_rate: float = 0.03,
    bucket_symbols: int = BLOCK_SYMBOLS,
    seed: int = 0,
) -> DataFrame:
    """Return up to ``max_neighbours`` matches per symbol by cosine similarity of centred returns.

    A pair exactly at ``min_similarity`` is missed with probability at most ``miss_rate``. More
    similar pairs are less likely to be missed.
    """

    def find_nearest_neighbours(tile: Tile) -> pa.Table:
        vectors = center_and_normalize(tile.values, tile.present)
        similarity_matrix = vectors[tile.left] @ vectors[tile.right].T
        mask, first, second = tile.pairs(similarity_matrix >= min_similarity)
        symbol_idx = np.concatenate([first, second])
        neighbour_idx = np.concatenate([second, first])
        similarity = np.tile(similarity_matrix[mask], 2)
        order = np.lexsort((neighbour_idx, -similarity, symbol_idx))
        rank = np.arange(len(order)) - np.searchsorted(
            symbol_idx[order], symbol_idx[order]
        )
        top_k = order[rank < max_neighbours]
        return pa.table(
            {
                "symbol": tile.symbols.take(symbol_idx[top_k]),
                "neighbour": tile.symbols.take(neighbour_idx[top_k]),
                "similarity": similarity[top_k],
            }
        )

    series = checkpoint(collect_return_series(daily_bars, min_returns))
    bits, tables = choose_lsh_parameters(
        series.count(), bucket_symbols, min_similarity, miss_rate
    )
    bucket = F.explode_outer(_lsh_buckets(bits, tables, seed))
    members = checkpoint(series.select("symbol", bucket.alias("group")))
    pairs = compare_in_tiles(
        series, members, find_nearest_neighbours, _NEIGHBOUR_SCHEMA, 2 * bucket_symbols
    )
    rank_window = Window.partitionBy("symbol").orderBy(
        F.desc("similarity"), "neighbour"
    )
    return (
        pairs.groupBy("symbol", "neighbour")
        .agg(F.max("similarity").alias("similarity"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= max_neighbours)
        .drop("place")
    )


def choose_lsh_parameters(
    symbol_count: int, bucket_symbols: int, min_similarity: float, miss_rate: float
) -> tuple[int, int]:
    """Return the bits per hash for the target bucket size and the number of hash tables needed."""
    bits = math.ceil(math.log2(max(symbol_count / bucket_symbols, _MIN_BUCKETS)))
    collision_probability = (1 - math.acos(min_similarity) / math.pi) ** bits
    return bits, math.ceil(math.log(miss_rate) / math.log(1 - collision_probability))


def _lsh_buckets(bits: int, tables: int, seed: int) -> Column:
    """Return a series' bucket ID in each hash table.

    Hyperplane components are seeded per day, so all tasks use the same hyperplanes.
    """

    @F.arrow_udf(ArrayType(LongType()))
    def hyperplane_buckets(days: pa.Array, values: pa.Array) -> pa.Array:
        calendar, matrix, present = as_matrix(
            pa.record_batch({"days": days, "values": values})
        )
        rngs = [
            np.random.default_rng([seed, day]) for day in calendar.astype(np.uint32)
        ]
        planes = np.array([rng.standard_normal(tables * bits) for rng in rngs])
        sign_bits = (center_and_normalize(matrix, present) @ planes > 0).reshape(
            -1, tables, bits
        )
        buckets = sign_bits @ (1 << np.arange(bits)) + (np.arange(tables) << bits)
        return pa.ListArray.from_arrays(
            np.arange(len(buckets) + 1) * tables, buckets.ravel()
        )

    return hyperplane_buckets("days", "values")
