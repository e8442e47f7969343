"""Streaming deduplication with bounded state, regardless of how many duplicates a row has."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(
    df: DataFrame, time_col: str, watermark_seconds: int
) -> DataFrame:
    """Drop duplicate rows, evicting state once ``time_col`` is ``watermark_seconds`` old."""
    partially_deduped = deduplicate_within_batches(df)
    return partially_deduped.withWatermark(
        time_col, f"{watermark_seconds} seconds"
    ).dropDuplicates()


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, without a shuffle.

    Unlike the batch version, Spark's streaming ``dropDuplicates`` has no partial aggregation
    step, so it would shuffle every duplicate of a row to the same task.
    """
    return df.mapInArrow(_deduplicate_arrow_batches, df.schema)


def _deduplicate_arrow_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
        yield from groups.aggregate([]).to_batches()
