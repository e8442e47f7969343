"""Time-windowed aggregations over the topic that never drop late data.

There is no watermark. Each batch is reduced to partial aggregates and merged into the open
windows. Older windows are finalized; a late message for one of them appends another row of partial
aggregates, which is merged on read.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticklake.functions.times import HOUR, MINUTE, floor_time, seconds_between
from ticklake.operators import messages
from ticklake.sources.lake import Lake
from ticklake.streaming.control import (
    WATERMARK_DELAY_SECONDS,
    POLL_INTERVAL,
    TriggerInterval,
    start_queries,
)
from ticklake.streaming.sinks import LiveTable


@dataclass(frozen=True)
class _WindowTable:
    """A live table of windowed aggregates and the functions that merge them.

    The first two columns must be the grouping key and the window start.
    """

    name: str
    schema: str
    totals: Mapping[str, Callable[[str], Column]]

    def keep_current(
        self,
        message_metrics: DataFrame,
        window_seconds: int,
        lake: Lake,
        every: TriggerInterval,
    ) -> list[StreamingQuery]:
        """Start aggregating a stream into the table. Columns must match the schema by position."""

        def merge_batch(open_windows: DataFrame, batch: DataFrame) -> DataFrame:
            start_col = open_windows.columns[1]
            age = seconds_between(
                start_col, open_windows.agg(F.max(start_col)).scalar()
            )
            is_final = age >= window_seconds + WATERMARK_DELAY_SECONDS
            return self._added_up(open_windows.union(batch)).withColumn(
                "is_final", is_final
            )

        writer = LiveTable(lake.live(self.name), self.schema).writer(
            message_metrics, merge_batch
        )
        return start_queries(
            message_metrics.sparkSession, lake, every, **{self.name: writer}
        )

    def read(self, spark: SparkSession, lake: Lake) -> DataFrame:
        """Read the table, merging partial aggregates into one row per key and window."""
        return self._added_up(LiveTable(lake.live(self.name), self.schema).read(spark))

    def _added_up(self, df: DataFrame) -> DataFrame:
        agg_exprs = (
            agg_func(name).alias(name) for name, agg_func in self.totals.items()
        )
        return df.groupBy(*df.columns[:2]).agg(*agg_exprs)


_SLIDING_AVERAGE_TABLE = _WindowTable(
    "sliding_average",
    "symbol STRING, period_start TIMESTAMP, message_count BIGINT, "
    "close_sum DOUBLE, min_close DOUBLE, max_close DOUBLE",
    {
        "message_count": F.sum,
        "close_sum": F.sum,
        "min_close": F.min,
        "max_close": F.max,
    },
)
_TOPIC_HEALTH_TABLE = _WindowTable(
    "topic_health",
    "topic_partition BIGINT, hour_start TIMESTAMP, message_count BIGINT, reject_count BIGINT, "
    "byte_count BIGINT, first_offset BIGINT, last_offset BIGINT",
    dict.fromkeys(["message_count", "reject_count", "byte_count"], F.sum)
    | {"first_offset": F.min, "last_offset": F.max},
)


def start_sliding_average(
    topic_messages: DataFrame,
    lake: Lake,
    every: TriggerInterval = POLL_INTERVAL,
    length_seconds: int = 15 * MINUTE,
    step_seconds: int = 5 * MINUTE,
) -> list[StreamingQuery]:
    """Track each symbol's mean, minimum and maximum close over sliding windows."""
    window = F.window("sent_at", f"{length_seconds} seconds", f"{step_seconds} seconds")
    quotes = messages.parse_valid_quotes(topic_messages)
    message_metrics = quotes.select(
        "symbol", window["start"], F.lit(1), "close", "close", "close"
    )
    return _SLIDING_AVERAGE_TABLE.keep_current(
        message_metrics, length_seconds, lake, every
    )


def read_sliding_average(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the aggregates written by `start_sliding_average`, including open windows."""
    avg_close = F.col("close_sum") / F.col("message_count")
    windows = _SLIDING_AVERAGE_TABLE.read(spark, lake).withColumn(
        "close_sum", avg_close
    )
    return windows.withColumnRenamed("close_sum", "avg_close")


def start_topic_health(
    topic_messages: DataFrame, lake: Lake, every: TriggerInterval = POLL_INTERVAL
) -> list[StreamingQuery]:
    """Track hourly message, reject and byte counts and the offset range per topic partition."""
    message_metrics = messages.decode(topic_messages).select(
        "topic_partition",
        floor_time("sent_at", HOUR),
        F.lit(1),
        F.col("reason").isNotNull().cast("long"),
        F.zeroifnull(F.octet_length("value")),
        "topic_offset",
        "topic_offset",
    )
    return _TOPIC_HEALTH_TABLE.keep_current(message_metrics, HOUR, lake, every)


def read_topic_health(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the hourly metrics written by `start_topic_health`, including the current hour."""
    return _TOPIC_HEALTH_TABLE.read(spark, lake)
