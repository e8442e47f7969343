"""Streaming job that maintains a table of the latest quote for each symbol."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticklake import schemas
from ticklake.operators import messages
from ticklake.operators.ticks import with_event_time
from ticklake.sources.lake import Lake
from ticklake.streaming.control import POLL_INTERVAL, TriggerInterval, start_queries
from ticklake.streaming.sinks import LiveTable

_QUOTE_SCHEMA = f"{schemas.SILVER}, sent_at TIMESTAMP, {schemas.MESSAGE_ID_TYPES}"
_RECENCY_FIELDS = ("event_timestamp", "volume", "sent_at", *schemas.MESSAGE_ID_FIELDS)


def start_latest_quotes(
    topic_messages: DataFrame, lake: Lake, every: TriggerInterval = POLL_INTERVAL
) -> list[StreamingQuery]:
    """Upsert each micro-batch into the quote table, keyed by symbol.

    Stored and incoming quotes are compared by event time and then volume, so a late tick cannot
    overwrite a newer one. Ticks with an event time after ``sent_at`` are ignored, since a
    future-dated tick would block subsequent updates.
    """
    quotes = (
        with_event_time(messages.parse_valid_quotes(topic_messages))
        .filter(F.col("event_timestamp") <= F.col("sent_at"))
        .select("symbol", *_RECENCY_FIELDS, *schemas.PRICE_FIELDS)
    )
    sink = _table(lake).writer(quotes, _upsert)
    return start_queries(topic_messages.sparkSession, lake, every, latest_quotes=sink)


def read_latest_quotes(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the latest tick for each symbol, with its ``sent_at`` timestamp."""
    return _table(lake).read(spark).drop(*schemas.MESSAGE_ID_FIELDS)


def _upsert(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    latest = F.max(F.struct(*_RECENCY_FIELDS, *schemas.PRICE_FIELDS)).alias("latest")
    return (
        stored.unionByName(arrived)
        .groupBy("symbol")
        .agg(latest)
        .select("symbol", "latest.*")
    )


def _table(lake: Lake) -> LiveTable:
    return LiveTable(lake.live("latest_quotes"), _QUOTE_SCHEMA)
