"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds a whole group in one task's memory. This module first uses a sketch to
find an interval around each quantile, then sorts only the distinct values in that interval, which
are a small fraction of the group.
"""

from collections.abc import Mapping, Sequence
from math import inf

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.operators.joins import lookup_join
from ticklake.sources.scratch import checkpoint

SKETCH_ACCURACY = 10_000


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    also: Sequence[Column] = (),
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Return one row per group with its ``row_count`` and named, linearly interpolated quantiles.

    Keys must not be null and values must be finite. ``also`` lists extra aggregates, which are
    computed in the first of the two passes.
    """
    margin = 3 / accuracy
    bounds = [
        min(max(p + sign * margin, 0.0), 1.0)
        for p in quantiles.values()
        for sign in (-1, 1)
    ]
    group_stats = df.groupBy(*keys).agg(
        F.count("*").alias("row_count"),
        F.percentile_approx(value_col, bounds, accuracy).alias("_edges"),
        *also,
    )
    group_stats = checkpoint(group_stats)

    with_bounds = lookup_join(
        df.select(*keys, value_col), group_stats.select(*keys, "_edges"), keys
    )
    bins = with_bounds.groupBy(
        *keys, *_histogram_bin(F.col(value_col), len(quantiles))
    ).agg(
        F.count("*").alias("_rows"),
        F.min(value_col).alias("_least"),
        F.max(value_col).alias("_greatest"),
    )
    group_window = Window.partitionBy(*keys)
    ranked_bins = bins.select(
        *keys,
        "_least",
        "_greatest",
        (F.sum("_rows").over(group_window.orderBy("_least")) - F.col("_rows")).alias(
            "_rank"
        ),
        F.sum("_rows").over(group_window).alias("row_count"),
    )
    result = ranked_bins.groupBy(*keys, "row_count").agg(
        *[_interpolate(p).alias(name) for name, p in quantiles.items()]
    )
    return (
        result.join(group_stats.drop("row_count", "_edges"), list(keys))
        if also
        else result
    )


def _histogram_bin(value: Column, interval_count: int) -> list[Column]:
    """Return the bin key: one bin per distinct value inside an interval, and one per gap outside."""
    edges = F.col("_edges")
    is_inside = F.lit(False)
    last_edge_below = F.lit(-inf)
    for interval in range(interval_count):
        low = edges[2 * interval]
        high = edges[2 * interval + 1]
        is_inside = is_inside | value.between(low, high)
        last_edge_below = F.greatest(last_edge_below, F.when(high < value, high))
    bin_start = F.when(is_inside, value).otherwise(last_edge_below)
    return [is_inside.alias("_is_inside"), bin_start.alias("_start")]


def _interpolate(p: float) -> Column:
    """Interpolate quantile ``p`` between the two values around its zero-based position."""
    position = p * (F.col("row_count") - 1)
    lower, upper = (
        _value_at_rank(rank) for rank in (F.floor(position), F.ceil(position))
    )
    return lower + (upper - lower) * (position - F.floor(position))


def _value_at_rank(rank: Column) -> Column:
    """Return the value at a zero-based rank.

    A requested rank is inside or adjacent to its interval, so the value is its bin's min or max.
    """
    start_rank = F.col("_rank")
    return F.max(
        F.when(start_rank == rank, F.col("_least")).when(
            start_rank < rank, F.col("_greatest")
        )
    )
