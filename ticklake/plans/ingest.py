"""Ingestion queries that publish provider quotes to the topic and archive them to bronze."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake import schemas
from ticklake.jobs import publish
from ticklake.operators import messages, quotes
from ticklake.operators.listings import filter_by_watchlist
from ticklake.schemas import MESSAGE_ID_FIELDS, TICK_FIELDS
from ticklake.sources import bronze, parquet
from ticklake.sources.lake import Lake
from ticklake.sources.scratch import new_scratch_path
from ticklake.sources.tables import read_table
from ticklake.sources.topics import FolderTopic
from ticklake.streaming.ingest import start_archiver, start_publisher
from ticklake.streaming.replay import read_replay_source, replay


def latest_day_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest day of minute bars for each watchlist symbol."""
    bars = read_table(spark, data_dir, "minute_bars")
    return quotes.get_latest_day_bars(
        filter_by_watchlist(bars, read_table(spark, data_dir, "watchlist"))
    )


def quote_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each watchlist symbol's latest bar once and return the topic's messages."""
    topic = FolderTopic(new_scratch_path(spark, "topic"))
    bars = read_table(spark, data_dir, "minute_bars")
    publish.publish_latest(bars, read_table(spark, data_dir, "watchlist"), topic)
    message = F.col("value").cast("string").alias("message")
    return messages.parse_valid_messages(topic.read(spark)).select(
        *TICK_FIELDS, message
    )


def quote_publish_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay recorded polls through the streaming publisher and return the tick for each poll."""
    lake = Lake.in_scratch(spark)
    topic = FolderTopic(lake.path("topic"))
    watchlist = read_table(spark, data_dir, "watchlist")
    publisher = partial(start_publisher, watchlist=watchlist, topic=topic, lake=lake)
    replay(publisher, read_replay_source(spark, data_dir, "minute_bars"))
    fetched_at = F.col("sent_at").alias("fetched_at")
    return messages.parse_valid_messages(topic.read(spark)).select(
        *TICK_FIELDS, fetched_at
    )


def bar_backfill_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the topic with daily bars for watchlist symbols and return the published ticks."""
    topic = FolderTopic(new_scratch_path(spark, "topic"))
    publish.publish_history(
        read_table(spark, data_dir, "daily_bars"),
        read_table(spark, data_dir, "watchlist"),
        read_table(spark, data_dir, "listings"),
        topic,
    )
    return messages.parse_valid_messages(topic.read(spark)).select(*TICK_FIELDS)


def bronze_archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay retained topic messages through the archiver and return the bronze records."""
    lake = Lake.in_scratch(spark)
    replay(
        partial(start_archiver, lake=lake),
        read_replay_source(spark, data_dir, "tick_messages"),
    )
    archived_df = bronze.read_archived(spark, lake)
    return archived_df.select(
        *MESSAGE_ID_FIELDS, *TICK_FIELDS, "route", "object_key", "raw"
    )


def message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected messages with their raw payloads and return each one's rejection reason."""
    path = Lake.in_scratch(spark).rejects("topic")
    parquet.replace_table(
        messages.get_rejected_messages(read_table(spark, data_dir, "tick_messages")),
        path,
    )
    return parquet.read(spark, path, schemas.REJECT).drop("value")
