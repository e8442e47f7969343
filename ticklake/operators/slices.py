"""Range-partition rows by arrival time into slices with roughly equal row counts.

A window partitioned by symbol sends all ticks of a hot symbol to one task, and fixed-duration
slices cause the same skew during bursts. Here, boundaries follow the data distribution and the
slice count scales with the cluster, keeping both rows per slice and slices per symbol small.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil, inf

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.operators.joins import lookup_join
from ticklake.sources.scratch import checkpoint

# Slices are hash-partitioned across tasks, so each task needs several to balance the load.
_SLICES_PER_TASK = 8

# Enough samples to estimate slice sizes to within about 10%.
_SAMPLES_PER_SLICE = 100

# After splitting this many of the hottest timestamps, no other holds more than 1% of the rows.
_HOT_TIMESTAMP_LIMIT = 100


@dataclass(frozen=True)
class Slices:
    """Range boundaries between slices, in epoch microseconds.

    ``crowded`` lists hot timestamps, such as those of bulk loads, that exceed the target slice
    size. Their rows are split further on the ``tie_break`` sort key, at the ``tie_edges`` bounds.
    """

    edges: Sequence[float]
    crowded: Sequence[int] = ()
    tie_break: Column | None = None
    tie_edges: Sequence[float] = ()

    @classmethod
    def of(
        cls,
        df: DataFrame,
        timestamp_col: str,
        tie_break: Column | None = None,
        count: int | None = None,
    ) -> "Slices":
        """Estimate boundaries for about ``count`` equally sized slices.

        Hot timestamps are split only if ``tie_break`` is given.
        """
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        count = count or _SLICES_PER_TASK * num_partitions
        edge_counts = Counter(
            _estimate_range_bounds(df, F.unix_micros(timestamp_col), count)
        )
        hot_timestamps = [
            int(edge)
            for edge, n in edge_counts.most_common(_HOT_TIMESTAMP_LIMIT)
            if n > 1
        ]
        if tie_break is None or not hot_timestamps:
            return cls(sorted(edge_counts))

        # Nulls sort first and NaNs last.
        tie_break = F.nanvl(
            F.coalesce(tie_break.cast("double"), F.lit(-inf)), F.lit(inf)
        )
        tie_edges = _estimate_range_bounds(
            df.filter(F.unix_micros(timestamp_col).isin(hot_timestamps)),
            tie_break,
            count,
        )
        return cls(
            sorted(edge_counts), hot_timestamps, tie_break, sorted(set(tie_edges))
        )

    @property
    def last(self) -> int:
        """The zero-based index of the last slice."""
        return len(self.edges) + len(self.crowded) * len(self.tie_edges)

    def assign(self, df: DataFrame, timestamp_col: str) -> DataFrame:
        """Add a ``slice`` index that is non-decreasing in (timestamp, tie-break) order."""
        micros = F.unix_micros(timestamp_col)
        bucketed_df = _with_bucket(df, "_span", micros, self.edges)
        slice_index = F.col("_span")
        if self.crowded:
            bucketed_df = _with_bucket(
                bucketed_df, "_tie", self.tie_break, self.tie_edges
            )
            earlier_hot_count = F.size(
                F.filter(F.lit(list(self.crowded)), lambda hot_ts: hot_ts < micros)
            )
            tie_bucket = F.when(
                micros.isin(list(self.crowded)), F.col("_tie")
            ).otherwise(0)
            slice_index += earlier_hot_count * len(self.tie_edges) + tie_bucket
        return bucketed_df.select(*df.columns, slice_index.cast("int").alias("slice"))


def slice_large_groups(
    df: DataFrame,
    keys: Sequence[str],
    timestamp_col: str,
    max_rows: int,
    tie_break: Column | None = None,
) -> DataFrame:
    """Add a ``slice`` column that splits large groups into slices of about ``max_rows`` rows.

    The column is null for groups with at most ``max_rows`` rows.
    """
    group_sizes = df.groupBy(*keys).agg(F.count("*").alias("_size"))
    large_groups = group_sizes.filter(F.col("_size") > max_rows)
    if large_groups.isEmpty():
        return df.withColumn("slice", F.lit(None).cast("int"))
    large_groups = checkpoint(large_groups)
    num_slices = ceil(large_groups.agg(F.sum("_size")).first()[0] / max_rows)
    joined_df = lookup_join(df, large_groups, keys, "left")
    is_large = F.col("_size").isNotNull()
    sliced_df = Slices.of(
        joined_df.filter(is_large), timestamp_col, tie_break, num_slices
    ).assign(joined_df, timestamp_col)
    return sliced_df.select(
        *df.columns, F.when(is_large, F.col("slice")).alias("slice")
    )


def _estimate_range_bounds(df: DataFrame, value: Column, count: int) -> list[float]:
    """Return one or more finite bounds that split the rows into about ``count`` equal parts.

    As in Spark's range partitioner, bounds are estimated from a small sample per partition.
    """
    fraction = min(_SAMPLES_PER_SLICE * count / max(df.count(), 1), 1.0)
    sample_df = (
        df.select(value.cast("double").alias("value")).sample(fraction, seed=0).dropna()
    )
    samples = np.sort(sample_df.toArrow()["value"].to_numpy())
    edges = (
        samples[np.arange(1, count) * len(samples) // count]
        if len(samples)
        else samples
    )
    return edges[np.isfinite(edges)].tolist() or [0.0]


def _with_bucket(
    df: DataFrame, output_col: str, value: Column, edges: Sequence[float]
) -> DataFrame:
    """Add a bucket index (the number of edges <= ``value``) by binary search in Spark expressions.

    Each search level receives only the edges it can compare against. They are passed as a single
    string literal, parsed at planning time, because a list would be sent one element at a time.
    """
    depth = len(edges).bit_length()
    # Pad with NaN, which Spark treats as greater than any number.
    padded_edges = [str(float(edge)) for edge in edges] + ["NaN"] * (
        2**depth - 1 - len(edges)
    )
    bucketed_df = df.withColumns({"_value": value.cast("double"), output_col: F.lit(0)})
    bucket = F.col(output_col)
    for step in (2**power for power in reversed(range(depth))):
        midpoints = F.split(
            F.lit(" ".join(padded_edges[step - 1 :: 2 * step])), " "
        ).cast("array<double>")
        in_upper_half = F.col("_value") >= midpoints[bucket]
        bucketed_df = bucketed_df.withColumn(
            output_col, 2 * bucket + in_upper_half.cast("int")
        )
    # The generator blocks predicate pushdown, which would double the predicate's size per level.
    return bucketed_df.withColumn(output_col, F.explode(F.array(bucket)))
