"""Mean prices with outliers removed by iterative sigma clipping.

Clipping only removes a symbol's lowest and highest closes, so a task receives one bin per distinct
close in the two tails and a single summary bin for the middle. It iterates until nothing is dropped
or a tail is exhausted, in which case another Spark pass computes the new tails. This bounds task
memory for symbols of any size, and most symbols need only one pass.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklake import ragged
from ticklake.functions.values import has_symbol, is_finite
from ticklake.operators.joins import lookup_join
from ticklake.operators.ticks import deduplicate_ticks
from ticklake.sources.scratch import checkpoint

# Spark applies a top-N window filter before the shuffle for limits up to this size.
TAIL_CLOSES = 1000

# Bounds are inclusive; this keeps rounding error from excluding a close exactly on a bound.
_BOUND_TOLERANCE_FACTOR = 1 + 1e-10

_CLIPPED_SCHEMA = (
    "symbol STRING, kept_count BIGINT, clipped_mean DOUBLE, min_close DOUBLE, max_close DOUBLE, "
    "is_done BOOLEAN"
)


def compute_clipped_mean_close(
    bronze: DataFrame, deviations: float = 4.0, tail_closes: int = TAIL_CLOSES
) -> DataFrame:
    """Compute each symbol's mean close after iteratively removing outliers until none remain."""
    if deviations < 1:
        raise ValueError(
            "clipping at less than one standard deviation could drop every close"
        )
    ticks = deduplicate_ticks(bronze.filter(has_symbol() & is_finite("close")))
    counts = checkpoint(
        ticks.groupBy("symbol", "close").agg(F.count("*").alias("ticks"))
    )
    remaining = counts
    converged = []
    clip_fn = partial(_clip_batches, deviations=deviations)
    while True:
        pass_result = checkpoint(
            _summarize_close_distribution(remaining, tail_closes).mapInArrow(
                clip_fn, _CLIPPED_SCHEMA
            )
        )
        converged.append(pass_result.filter("is_done"))
        if (unconverged := pass_result.filter("NOT is_done")).isEmpty():
            break
        inliers = lookup_join(remaining, unconverged, ["symbol"])
        inliers = inliers.filter("close BETWEEN min_close AND max_close")
        remaining = checkpoint(inliers.select(*counts.columns))

    totals = counts.groupBy("symbol").agg(F.sum("ticks").alias("total"))
    dropped_count = (F.col("total") - F.col("kept_count")).alias("dropped_count")
    clipped = reduce(DataFrame.union, converged).join(totals, "symbol")
    return clipped.select(
        "symbol", "kept_count", dropped_count, "clipped_mean", "min_close", "max_close"
    )


def _summarize_close_distribution(counts: DataFrame, tail_closes: int) -> DataFrame:
    """Build each symbol's sorted bins as ``parts``: one per tail close and one for the middle."""
    close = F.col("close")
    ticks = F.col("ticks")
    symbol_window = Window.partitionBy("symbol")
    low_edges, high_edges = (
        counts.withColumn("place", F.row_number().over(symbol_window.orderBy(order)))
        .filter(F.col("place") <= tail_closes)
        .groupBy("symbol")
        .agg(F.max_by(close, "place").alias(edge_col))
        for edge_col, order in (("low_edge", close.asc()), ("high_edge", close.desc()))
    )
    is_middle = (close > F.col("low_edge")) & (close < F.col("high_edge"))
    # Scale by the larger edge magnitude and offset from the lower edge so sums cannot overflow.
    scale = F.when(
        is_middle, F.greatest(F.abs("low_edge"), F.abs("high_edge"))
    ).otherwise(1.0)
    origin = F.when(is_middle, F.col("low_edge")).otherwise(close) / scale
    offset = close / F.col("unit") - F.col("origin")
    mean_offset, mean_square = (
        F.sum(term * ticks) / F.sum(ticks) for term in (offset, offset * offset)
    )
    bin_stats = F.struct(
        F.min(close).alias("low"),
        F.max(close).alias("high"),
        F.sum(ticks).alias("ticks"),
        ((F.col("origin") + mean_offset) * F.col("unit")).alias("mean"),
        (
            F.sqrt(F.greatest(mean_square - mean_offset * mean_offset, F.lit(0)))
            * F.col("unit")
        ).alias("spread"),
        F.col("is_middle").cast("int"),
    )
    return (
        lookup_join(
            counts, checkpoint(low_edges.join(high_edges, "symbol")), ["symbol"]
        )
        .withColumns({"unit": scale, "origin": origin, "is_middle": is_middle})
        .groupBy("symbol", "is_middle", "origin", "unit")
        .agg(bin_stats.alias("part"))
        .groupBy("symbol")
        .agg(F.sort_array(F.collect_list("part")).alias("parts"))
    )


def _clip_batches(
    batches: Iterable[pa.RecordBatch], deviations: float
) -> Iterator[pa.RecordBatch]:
    """Sigma-clip all symbols in a batch at once, with their bins flattened into one array."""
    for batch in filter(len, batches):
        bins = np.array(
            [field.to_numpy() for field in batch["parts"].flatten().flatten()]
        )
        symbol_idx = ragged.sequence_indices(batch["parts"].value_lengths().to_numpy())
        while True:
            kept_count, mean, lower, upper, has_tails = _compute_clip_bounds(
                bins, symbol_idx, deviations
            )
            low, high, *_ = bins
            is_outside = (high < lower[symbol_idx]) | (low > upper[symbol_idx])
            straddles_bound = ~is_outside & (
                (low < lower[symbol_idx]) | (high > upper[symbol_idx])
            )
            is_done = has_tails & (np.bincount(symbol_idx, straddles_bound) == 0)
            if not (drop_mask := is_outside & is_done[symbol_idx]).any():
                break
            symbol_idx = symbol_idx[~drop_mask]
            bins = bins[:, ~drop_mask]
        yield pa.record_batch(
            {
                "symbol": batch["symbol"],
                "kept_count": kept_count.astype(np.int64),
                "clipped_mean": mean,
                "min_close": lower,
                "max_close": upper,
                "is_done": is_done,
            }
        )


def _compute_clip_bounds(
    bins: np.ndarray, symbol_idx: np.ndarray, deviations: float
) -> tuple[np.ndarray, ...]:
    """Return each symbol's tick count, mean, lower and upper bounds, and whether both tails remain.

    Closes are first scaled to below one by a power of two, which is exact and prevents overflow
    when squaring. The middle bin's rounding error grows with the magnitude of its edges, so once
    either tail is exhausted, nothing more is clipped until the next pass.
    """
    low, high, ticks, bin_mean, bin_std, is_middle = bins
    starts, lengths = ragged.find_runs(symbol_idx)
    has_tails = is_middle[starts] + is_middle[starts + lengths - 1] == 0
    min_close = low[starts]
    max_close = high[starts + lengths - 1]
    exponent = np.frexp(np.maximum(-min_close, max_close))[1]
    bin_mean, bin_std = np.ldexp([bin_mean, bin_std], -exponent[symbol_idx])
    kept_count = np.bincount(symbol_idx, ticks)
    mean = np.bincount(symbol_idx, bin_mean * ticks) / kept_count
    variance = (
        np.bincount(
            symbol_idx, ((bin_mean - mean[symbol_idx]) ** 2 + bin_std**2) * ticks
        )
        / kept_count
    )
    margin = np.where(
        has_tails, deviations * np.sqrt(variance) * _BOUND_TOLERANCE_FACTOR, np.inf
    )
    with np.errstate(over="ignore"):
        mean, lower, upper = np.ldexp([mean, mean - margin, mean + margin], exponent)
    return (
        kept_count,
        *(value.clip(min_close, max_close) for value in (mean, lower, upper)),
        has_tails,
    )
