"""Replay historical data through a streaming job for backfills or testing."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticklake.operators.slices import Slices
from ticklake.session import default_settings
from ticklake.sources import files, parquet, scratch
from ticklake.sources.tables import read_table
from ticklake.streaming.control import AVAILABLE_NOW, await_queries

QueryStarter = Callable[..., Sequence[StreamingQuery]]

ROWS_PER_CORE_AND_BATCH = 1_000_000

# Decoding costs far more than reading, so even a few megabytes are worth splitting across tasks.
_SMALL_SPLIT_SETTINGS = {"spark.sql.files.openCostInBytes": "256k"}

_ARRIVAL_COLUMNS = {
    "bronze_ticks": "ingest_ts",
    "tick_messages": "sent_at",
    "minute_bars": "fetched_at",
}


@dataclass(frozen=True)
class ReplaySource:
    """A DataFrame to replay and the name of its arrival timestamp column."""

    rows: DataFrame
    arrival: str


def read_replay_source(
    spark: SparkSession, data_dir: str, table_name: str
) -> ReplaySource:
    """Read an input table as a replay source."""
    return ReplaySource(
        read_table(spark, data_dir, table_name), _ARRIVAL_COLUMNS[table_name]
    )


def replay(
    start_job: QueryStarter, *sources: ReplaySource, min_batches: int = 2
) -> None:
    """Replay the sources through a job in arrival order, with one stream per source.

    ``start_job`` takes the streams and the keyword argument ``every``. The data is split into time
    slices with similar row counts, so rows that arrived together share a batch and state expires
    as it would in a live run. The job stops after each slice and resumes for the next.
    """
    spark = sources[0].rows.sparkSession
    cores = spark.sparkContext.defaultParallelism
    arrivals = reduce(
        DataFrame.union, [s.rows.select(s.arrival) for s in sources]
    ).toDF("arrival")
    num_batches = max(
        min_batches, math.ceil(arrivals.count() / cores / ROWS_PER_CORE_AND_BATCH)
    )
    slices = Slices.of(arrivals, "arrival", count=num_batches)
    folders = [_stage_replay_files(source, slices) for source in sources]
    streams = [
        spark.readStream.schema(source.rows.schema).parquet(
            f"{folder}/released", recursiveFileLookup=True
        )
        for source, folder in zip(sources, folders)
    ]
    for slice_id in range(slices.last + 1):
        for folder in folders:
            _publish_batch(spark, folder, slice_id)
        _run_available_now(spark, start_job, streams)


def _run_available_now(
    spark: SparkSession, start_job: QueryStarter, streams: Sequence[DataFrame]
) -> None:
    # AQE does not coalesce shuffle partitions in stateful streams, so use one partition per core.
    shuffle_settings = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    with default_settings(spark, shuffle_settings), default_settings(
        spark, _SMALL_SPLIT_SETTINGS
    ):
        await_queries(start_job(*streams, every=AVAILABLE_NOW))


def _stage_replay_files(source: ReplaySource, slices: Slices) -> str:
    """Write the source to a new scratch folder, with enough files per slice to use all cores."""
    spark = source.rows.sparkSession
    folder = scratch.new_scratch_path(spark, "replay")
    salt = F.pmod(F.hash(source.arrival), spark.sparkContext.defaultParallelism)
    salted = slices.assign(source.rows, source.arrival).withColumn("lane", salt)
    rebalanced = salted.hint("rebalance", "slice", "lane").drop("lane")
    parquet.append(rebalanced, f"{folder}/held", "slice", rebalance=False)
    files.make_dirs(spark, f"{folder}/released")
    return folder


def _publish_batch(spark: SparkSession, folder: str, slice_id: int) -> None:
    staged_path = f"{folder}/held/slice={slice_id}"
    if files.exists(spark, staged_path):
        files.rename(spark, staged_path, f"{folder}/released/{slice_id}")
