"""Helpers for configuring, starting and awaiting streaming queries."""

import logging
from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ticklake.functions.times import MINUTE
from ticklake.session import default_settings
from ticklake.sources import files
from ticklake.sources.lake import Lake

log = logging.getLogger(__name__)

# Interval between polls of the data provider, and therefore between micro-batches.
POLL_INTERVAL = "5 seconds"

# The archiver writes one file per symbol per batch, so it triggers less often to limit small files.
ARCHIVE_INTERVAL = "5 minutes"

# Pass this as the trigger interval to process all available data and then stop.
AVAILABLE_NOW = None

# Maximum lag between topic partitions before their rows are considered late.
WATERMARK_DELAY_SECONDS = 10 * MINUTE

# For queries that emit nothing when state expires. Deferring eviction to the next batch with data
# avoids an empty micro-batch each time the watermark advances.
SKIP_NO_DATA_BATCHES = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}

_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_SETTINGS = {
    _STATE_PROVIDER: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

# On a local or mounted disk, the default checkpoint file manager spawns processes for every file.
_CHECKPOINT_MANAGER_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    )
}

TriggerInterval = str | None


def start_queries(
    spark: SparkSession, lake: Lake, every: TriggerInterval, **sinks: DataStreamWriter
) -> list[StreamingQuery]:
    """Start one query per sink, checkpointed in the lake under the sink's keyword argument name.

    Each query captures the session settings in effect when it starts.
    """
    trigger = (
        {"availableNow": True} if every is AVAILABLE_NOW else {"processingTime": every}
    )
    checkpoint_conf = (
        _CHECKPOINT_MANAGER_SETTINGS if files.is_local(spark, lake.root) else {}
    )
    with default_settings(spark, checkpoint_conf):
        return [
            sink.trigger(**trigger).start(checkpointLocation=lake.progress(name))
            for name, sink in sinks.items()
        ]


def rocksdb_state_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Default to RocksDB for queries that keep days of per-tick state, too much for the heap."""
    provider = spark.conf.get(_STATE_PROVIDER, _ROCKSDB_SETTINGS[_STATE_PROVIDER])
    return default_settings(
        spark,
        _ROCKSDB_SETTINGS if provider == _ROCKSDB_SETTINGS[_STATE_PROVIDER] else {},
    )


def get_delivery_id(batch_df: DataFrame, batch_id: int) -> str:
    """Return a unique ID for a micro-batch that is stable across replays."""
    return f"{batch_df.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. Stop them all if one fails or the wait is interrupted."""
    running, last_batch_ids = list(queries), dict.fromkeys(queries, -1)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
            last_batch_ids = {
                query: _report_late_rows(query, batch_id)
                for query, batch_id in last_batch_ids.items()
            }
    finally:
        for query in running:
            query.stop()


def _report_late_rows(query: StreamingQuery, last_batch_id: int) -> int:
    """Log a warning for rows dropped by the watermark and return the last batch ID checked."""
    progress = query.lastProgress
    if not progress or not progress.numInputRows or progress.batchId <= last_batch_id:
        return last_batch_id
    if dropped_count := sum(
        state.numRowsDroppedByWatermark for state in progress.stateOperators
    ):
        log.warning(
            "batch %d left out %d rows that came too late",
            progress.batchId,
            dropped_count,
        )
    return progress.batchId
