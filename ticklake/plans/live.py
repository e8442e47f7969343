"""Queries that replay recorded data through a streaming job and return its output table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ticklake.sources.lake import Lake
from ticklake.streaming import alerts, latest, layers, matching, sessions, windows
from ticklake.streaming.replay import QueryStarter, read_replay_source, replay


def stream_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming silver table of deduplicated ticks, excluding late arrivals."""
    return layers.read_silver(
        spark, _run_stream(layers.start_silver, spark, data_dir, "bronze_ticks")
    )


def stream_running_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-symbol summary, updated incrementally as ticks arrive."""
    return layers.read_summary(
        spark, _run_stream(layers.start_summary, spark, data_dir, "bronze_ticks")
    )


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily summaries finalised by the five-day watermark."""
    return layers.read_daily(
        spark, _run_stream(layers.start_daily, spark, data_dir, "bronze_ticks")
    )


def stream_sliding_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and range of closes per symbol in 15-minute windows sliding by 5 minutes."""
    lake = _run_stream(windows.start_sliding_average, spark, data_dir, "tick_messages")
    return windows.read_sliding_average(spark, lake)


def stream_topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly message counts, reject counts, bytes and offsets per topic partition."""
    lake = _run_stream(windows.start_topic_health, spark, data_dir, "tick_messages")
    return windows.read_topic_health(spark, lake)


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each symbol's messages into sessions using a 30-minute inactivity gap."""
    lake = _run_stream(sessions.start_feed_sessions, spark, data_dir, "tick_messages")
    return sessions.read_feed_sessions(spark, lake)


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest quote on the topic for each symbol."""
    lake = _run_stream(latest.start_latest_quotes, spark, data_dir, "tick_messages")
    return latest.read_latest_quotes(spark, lake)


def stream_move_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages whose close moved more than 2% since the symbol's last alert."""
    lake = _run_stream(alerts.start_move_alerts, spark, data_dir, "tick_messages")
    return alerts.read_move_alerts(spark, lake)


def stream_tick_bar_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each streamed tick is within the price range of its completed minute bar."""
    lake = _run_stream(
        matching.start_tick_bar_match, spark, data_dir, "tick_messages", "minute_bars"
    )
    return matching.read_tick_bar_matches(spark, lake)


def _run_stream(
    start: QueryStarter, spark: SparkSession, data_dir: str, *inputs: str
) -> Lake:
    lake = Lake.in_scratch(spark)
    replay(
        partial(start, lake=lake),
        *[read_replay_source(spark, data_dir, name) for name in inputs]
    )
    return lake
