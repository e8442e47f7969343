"""Exact pairwise correlations of daily returns, computed over the days both symbols traded."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.operators.components import connected_components, find_component_roots
from ticklake.operators.series import (
    BLOCK_SYMBOLS,
    Tile,
    compare_in_tiles,
    collect_return_series,
)

# Variance below this fraction of the sum of squares is rounding error: the returns are constant.
_CONSTANT_TOLERANCE = 1e-12

_PEER_PAIR_SCHEMA = (
    "symbol_a STRING, symbol_b STRING, peer_group_id BIGINT, day_count BIGINT, "
    "correlation DOUBLE, covariance DOUBLE"
)


def peer_correlations(
    daily_bars: DataFrame,
    listings: DataFrame,
    min_days: int = 30,
    block_symbols: int = BLOCK_SYMBOLS,
) -> DataFrame:
    """Compute the correlation and sample covariance of each symbol pair within a peer group."""

    def compute_tile_correlations(tile: Tile) -> pa.Table:
        day_counts, covariance, correlation = _pairwise_statistics(tile)
        cells, left_indices, right_indices = tile.pairs(
            (day_counts >= min_days) & ~np.isnan(correlation)
        )
        return pa.table(
            {
                "symbol_a": tile.symbols.take(left_indices),
                "symbol_b": tile.symbols.take(right_indices),
                "peer_group_id": pa.repeat(tile.group, len(left_indices)),
                "day_count": day_counts[cells].astype(np.int64),
                "correlation": correlation[cells],
                "covariance": covariance[cells],
            }
        )

    series = collect_return_series(daily_bars, min_days)
    peers = _members(listings, "peer_group_id")
    return compare_in_tiles(
        series, peers, compute_tile_correlations, _PEER_PAIR_SCHEMA, block_symbols
    )


def correlation_clusters(
    daily_bars: DataFrame,
    listings: DataFrame,
    min_correlation: float = 0.6,
    min_days: int = 60,
    block_symbols: int = BLOCK_SYMBOLS,
) -> DataFrame:
    """Assign each listed symbol to a connected component of its sector's correlation graph.

    To avoid emitting up to one edge per pair, each tile only maps each symbol to the smallest
    symbol reachable within that tile.
    """

    def compute_tile_edges(tile: Tile) -> pa.Table:
        day_counts, _, correlation = _pairwise_statistics(tile)
        _, src, dst = tile.pairs(
            (day_counts >= min_days) & (correlation >= min_correlation)
        )
        roots = find_component_roots(len(tile.symbols), src, dst)
        nodes = np.flatnonzero(roots != np.arange(len(roots)))
        return pa.table(
            {"node": tile.symbols.take(nodes), "root": tile.symbols.take(roots[nodes])}
        )

    series = collect_return_series(daily_bars, min_days)
    sectors = _members(listings, "sector")
    edges = compare_in_tiles(
        series, sectors, compute_tile_edges, "node STRING, root STRING", block_symbols
    )
    roots = connected_components(edges).toDF("symbol", "cluster_symbol")
    cluster_sizes = roots.groupBy("cluster_symbol").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    return (
        listings.join(roots, "symbol", "left")
        .withColumn("cluster_symbol", F.coalesce("cluster_symbol", "symbol"))
        .join(cluster_sizes, "cluster_symbol", "left")
        .select("symbol", "cluster_symbol", "cluster_size")
        .fillna({"cluster_size": 1})
    )


def _members(listings: DataFrame, group_col: str) -> DataFrame:
    return listings.filter(F.col(group_col).isNotNull()).select(
        "symbol", F.col(group_col).alias("group")
    )


def _pairwise_statistics(tile: Tile) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return overlapping day counts, sample covariances and correlations (NaN if undefined).

    Each matrix has one row per left symbol and one column per right symbol.
    """
    # Center to avoid catastrophic cancellation in the sums of squares; the median is robust to outliers.
    medians = np.nanmedian(
        np.where(tile.present, tile.values, np.nan), axis=1, keepdims=True
    )
    centered = np.where(tile.present, tile.values - medians, 0.0)
    x, y = centered[tile.left], centered[tile.right].T
    mask_x = tile.present[tile.left].astype(float)
    mask_y = tile.present[tile.right].astype(float).T
    day_counts = mask_x @ mask_y
    sum_x, sum_y = x @ mask_y, mask_x @ y
    sum_sq_x, sum_sq_y = x**2 @ mask_y, mask_x @ y**2
    with np.errstate(divide="ignore", invalid="ignore"):
        sum_sq_dev_x = sum_sq_x - sum_x**2 / day_counts
        sum_sq_dev_y = sum_sq_y - sum_y**2 / day_counts
        comoment = x @ y - sum_x * sum_y / day_counts
        correlation = np.clip(
            comoment / np.sqrt(sum_sq_dev_x * sum_sq_dev_y), -1.0, 1.0
        )
        covariance = comoment / (day_counts - 1)
    correlation[sum_sq_dev_x <= _CONSTANT_TOLERANCE * sum_sq_x] = np.nan
    correlation[sum_sq_dev_y <= _CONSTANT_TOLERANCE * sum_sq_y] = np.nan
    return day_counts, covariance, correlation
