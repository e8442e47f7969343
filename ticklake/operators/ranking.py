"""Distributed row numbering for groups too large for a single window partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions.values import ColumnOrName
from ticklake.sources import scratch


def with_row_numbers(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add ``place``, the one-based row number within each group of ``keys``, and ``group_size``.

    Rows are range-partitioned and sorted across all tasks, so the window only processes each
    group's per-partition row counts. Null keys form a group like any other.
    """
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    id_cols = {
        "_stretch": F.struct(*keys, F.spark_partition_id().alias("_task")),
        "_serial": F.monotonically_increasing_id(),
    }
    indexed_df = scratch.materialize(sorted_df.withColumns(id_cols), "sorted")
    partition_counts = indexed_df.groupBy("_stretch").agg(
        F.max("_serial").alias("last"), F.count("*").alias("length")
    )
    group_window = Window.partitionBy(
        F.struct(F.lit(0), *(F.col("_stretch")[key] for key in keys))
    )
    offsets = partition_counts.select(
        "_stretch",
        (F.sum("length").over(group_window.orderBy("last")) - F.col("last")).alias(
            "_shift"
        ),
        F.sum("length").over(group_window).alias("group_size"),
    )
    row_number = (F.col("_serial") + F.col("_shift")).alias("place")
    return indexed_df.join(offsets, "_stretch").select(
        *df.columns, row_number, "group_size"
    )
