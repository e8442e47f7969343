"""Matrix representation of return series and tiled pairwise comparison.

Each group of symbols is split into blocks of bounded size. Each pair of blocks forms a tile, which
one task compares using a few matrix products. This distributes a group of any size across many
tasks, and only the pairs that an operator selects are materialized as rows.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.operators.bars import compute_daily_returns

BLOCK_SYMBOLS = 1024


@dataclass(frozen=True)
class Tile:
    """A matrix of series sorted by symbol, with the row indices of the two blocks to compare."""

    group: pa.Scalar
    symbols: pa.Array
    values: np.ndarray
    present: np.ndarray
    left: np.ndarray
    right: np.ndarray

    def pairs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Select the unique symbol pairs from a left-by-right boolean mask.

        Returns the deduplicated mask and the row indices of each pair's smaller and greater symbol.
        """
        if np.array_equal(self.left, self.right):
            mask = np.triu(mask, k=1)
        left_idx, right_idx = np.nonzero(mask)
        row_indices = self.left[left_idx], self.right[right_idx]
        return mask, np.minimum(*row_indices), np.maximum(*row_indices)


def collect_return_series(daily_bars: DataFrame, min_returns: int) -> DataFrame:
    """Collect each symbol's daily returns into ``days`` and ``values`` arrays.

    Drops series that are constant or have fewer than ``min_returns`` values.
    """
    daily_return = F.col("daily_return")
    point = F.struct(
        F.unix_date("bar_date").alias("days"), daily_return.alias("values")
    )
    series = (
        compute_daily_returns(daily_bars)
        .groupBy("symbol")
        .agg(F.collect_list(point).alias("points"))
    )
    return series.select("symbol", "points.days", "points.values").filter(
        (F.size("values") >= min_returns)
        & (F.array_min("values") < F.array_max("values"))
    )


def as_matrix(series: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct days, a series-by-day matrix (0 where missing) and a presence mask."""
    days, columns = np.unique(series["days"].flatten().to_numpy(), return_inverse=True)
    rows = np.repeat(np.arange(len(series)), series["days"].value_lengths().to_numpy())
    values = np.zeros((len(series), len(days)))
    present = np.zeros(values.shape, dtype=bool)
    values[rows, columns] = series["values"].flatten().to_numpy()
    present[rows, columns] = True
    return days, values, present


def center_and_normalize(values: np.ndarray, present: np.ndarray) -> np.ndarray:
    """Subtract each row's mean and scale the row to unit length, leaving missing values at 0."""
    means = values.sum(axis=1, keepdims=True) / present.sum(axis=1, keepdims=True)
    centred = np.where(present, values - means, 0.0)
    return centred / np.linalg.norm(centred, axis=1, keepdims=True)


def compare_in_tiles(
    series: DataFrame,
    members: DataFrame,
    compare: Callable[[Tile], pa.Table],
    schema: str,
    block_symbols: int = BLOCK_SYMBOLS,
) -> DataFrame:
    """Run ``compare`` on tiles that together cover every pair of symbols in a group once.

    ``members`` has the columns ``symbol`` and ``group``; a symbol may be in several groups.
    """
    block_counts = members.groupBy("group").agg(
        F.ceil(F.count("*") / block_symbols).alias("blocks")
    )
    block_assignments = members.join(block_counts, "group").select(
        "symbol",
        "group",
        "blocks",
        F.pmod(F.xxhash64("symbol"), "blocks").alias("block"),
    )
    other_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    replicated_series = (
        series.join(block_assignments, "symbol")
        .withColumn("partner", other_block)
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
    )

    def compare_tile(key: tuple, table: pa.Table) -> pa.Table:
        group, low, high = key
        batch = table.sort_by("symbol").combine_chunks().to_batches()[0]
        _, values, present = as_matrix(batch)
        block_ids = batch["block"].to_numpy()
        left, right = (
            np.flatnonzero(block_ids == block_id.as_py()) for block_id in (low, high)
        )
        return compare(Tile(group, batch["symbol"], values, present, left, right))

    return replicated_series.groupBy("group", "low", "high").applyInArrow(
        compare_tile, schema
    )
