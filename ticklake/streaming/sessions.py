"""Sessionize each symbol's messages by inactivity gap.

Spark's session window would shuffle every message of a hot symbol to one task, and emits a
session only after it closes. Instead, each batch is pre-aggregated into short intervals, which are
then merged with each other and with the symbol's open session.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticklake.functions.times import MINUTE, seconds_between, time_slice
from ticklake.functions.values import has_symbol
from ticklake.operators import messages
from ticklake.sources.lake import Lake
from ticklake.streaming.control import POLL_INTERVAL, TriggerInterval, start_queries
from ticklake.streaming.sinks import LiveTable

GAP_SECONDS = 30 * MINUTE

_SESSION_SCHEMA = (
    "symbol STRING, first_sent TIMESTAMP, last_sent TIMESTAMP, message_count BIGINT"
)


def start_feed_sessions(
    topic_messages: DataFrame,
    lake: Lake,
    every: TriggerInterval = POLL_INTERVAL,
    gap_seconds: int = GAP_SECONDS,
) -> list[StreamingQuery]:
    """Track per-symbol sessions, which close after more than ``gap_seconds`` of inactivity.

    A message that arrives after its session is finalized is stored separately and merged on read.
    """

    def update_sessions(open_sessions: DataFrame, batch: DataFrame) -> DataFrame:
        intervals = batch.groupBy(
            "symbol", time_slice("sent_at", gap_seconds).alias("slice")
        ).agg(
            F.min("sent_at").alias("first_sent"),
            F.max("sent_at").alias("last_sent"),
            F.count("*").alias("message_count"),
        )
        sessions = merge_intervals(
            open_sessions.union(intervals.drop("slice")), gap_seconds
        )
        age = seconds_between(
            "last_sent", F.max("last_sent").over(Window.partitionBy("symbol"))
        )
        return sessions.withColumn("is_final", age > 2 * gap_seconds)

    events = (
        messages.parse_valid_messages(topic_messages)
        .filter(has_symbol())
        .select("symbol", "sent_at")
    )
    sink = _table(lake).writer(events, update_sessions)
    return start_queries(topic_messages.sparkSession, lake, every, feed_sessions=sink)


def read_feed_sessions(
    spark: SparkSession, lake: Lake, gap_seconds: int = GAP_SECONDS
) -> DataFrame:
    """Read all sessions as of the last completed batch, including open ones.

    ``gap_seconds`` must match the value the stream was started with.
    """
    return merge_intervals(_table(lake).read(spark), gap_seconds)


def merge_intervals(df: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each symbol's intervals that overlap or are at most ``gap_seconds`` apart."""
    symbol_window = Window.partitionBy("symbol").orderBy("first_sent", "last_sent")
    prev_max_end = F.max("last_sent").over(
        symbol_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.withColumn(
            "starts_session", seconds_between(prev_max_end, "first_sent") > gap_seconds
        )
        .withColumn("session", F.count_if("starts_session").over(symbol_window))
        .groupBy("symbol", "session")
        .agg(
            F.min("first_sent").alias("first_sent"),
            F.max("last_sent").alias("last_sent"),
            F.sum("message_count").alias("message_count"),
        )
        .drop("session")
    )


def _table(lake: Lake) -> LiveTable:
    return LiveTable(lake.live("feed_sessions"), _SESSION_SCHEMA)
