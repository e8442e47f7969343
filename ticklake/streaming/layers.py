"""Streaming versions of the silver and gold layers, which consume bronze in arrival order.

They use only on-time rows, ingested zero to five days after their event time. Five days covers a
long weekend for feeds that timestamp a whole day at midnight. Filtering out the other rows first
also prevents clock skew from advancing the watermark and causing valid ticks to be dropped.
The batch refresh includes every row and remains the source of truth.
"""

from math import nan

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticklake import schemas
from ticklake.functions.times import DAY, MICROS_PER_SECOND, micros_between, utc_date
from ticklake.functions.values import symbol_or_null
from ticklake.operators import summaries
from ticklake.operators.ticks import with_event_time
from ticklake.session import default_settings
from ticklake.sources import parquet
from ticklake.sources.lake import Lake
from ticklake.streaming.control import (
    POLL_INTERVAL,
    SKIP_NO_DATA_BATCHES,
    TriggerInterval,
    start_queries,
    rocksdb_state_settings,
)
from ticklake.streaming.duplicates import deduplicate_stream
from ticklake.streaming.sinks import LiveTable, append_to

MAX_LATENESS_SECONDS = 5 * DAY


def start_silver(
    bronze_rows: DataFrame, lake: Lake, every: TriggerInterval = POLL_INTERVAL
) -> list[StreamingQuery]:
    """Append deduplicated on-time ticks to live silver, and untimely rows to a rejects table.

    Live silver is not partitioned by symbol, to avoid writing one file per symbol per micro-batch.
    """
    silver_sink = append_to(_deduplicate_ticks(bronze_rows), lake.live("silver"))
    rejected_df = (
        with_event_time(bronze_rows).filter(~_is_on_time()).drop("event_timestamp")
    )
    rejects_sink = append_to(rejected_df, lake.rejects("untimely"))
    spark = bronze_rows.sparkSession
    with rocksdb_state_settings(spark), default_settings(spark, SKIP_NO_DATA_BATCHES):
        return start_queries(
            spark, lake, every, silver=silver_sink, untimely=rejects_sink
        )


def read_silver(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the ticks written by `start_silver`."""
    return parquet.read(spark, lake.live("silver"), schemas.SILVER)


def read_untimely(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the bronze rows rejected as late, future-dated or missing a timestamp."""
    return parquet.read(spark, lake.rejects("untimely"), schemas.BRONZE)


def start_summary(
    bronze_rows: DataFrame, lake: Lake, every: TriggerInterval = POLL_INTERVAL
) -> list[StreamingQuery]:
    """Publish the per-symbol summary of all on-time ticks after every micro-batch."""
    summary = summaries.symbol_summary(_deduplicate_ticks(bronze_rows))
    writer = _summary_table(lake).writer(summary, lambda _, batch_df: batch_df)
    spark = bronze_rows.sparkSession
    with rocksdb_state_settings(spark), default_settings(spark, SKIP_NO_DATA_BATCHES):
        return start_queries(spark, lake, every, summary=writer.outputMode("complete"))


def read_summary(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the latest summary published by `start_summary`."""
    return _summary_table(lake).read(spark)


def start_daily(
    bronze_rows: DataFrame, lake: Lake, every: TriggerInterval = POLL_INTERVAL
) -> list[StreamingQuery]:
    """Append each symbol's daily summary and evict its state once the watermark passes that day."""
    daily_df = (
        _filter_on_time(bronze_rows)
        .withWatermark("event_timestamp", f"{MAX_LATENESS_SECONDS} seconds")
        .groupBy(symbol_or_null(), F.window("event_timestamp", "1 day"))
        .agg(*summaries.daily_aggregates())
        .select(
            "symbol", utc_date("window.start").alias("date"), *summaries.daily_values()
        )
    )
    return start_queries(
        bronze_rows.sparkSession,
        lake,
        every,
        daily=append_to(daily_df, lake.live("daily")),
    )


def read_daily(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the finalized daily summaries written by `start_daily`."""
    return parquet.read(spark, lake.live("daily"), schemas.DAILY)


def _is_on_time() -> Column:
    lag = micros_between("event_timestamp", "ingest_ts")
    return lag.isNotNull() & lag.between(0, MAX_LATENESS_SECONDS * MICROS_PER_SECOND)


def _filter_on_time(bronze_rows: DataFrame) -> DataFrame:
    return with_event_time(bronze_rows).filter(_is_on_time())


def _deduplicate_ticks(bronze_rows: DataFrame) -> DataFrame:
    # State keys are compared as bytes, so normalize negative zeros and NaN payloads first.
    normalized_prices = {
        price: F.nanvl(F.col(price) + 0.0, F.lit(nan)) for price in schemas.PRICE_FIELDS
    }
    ticks = _filter_on_time(bronze_rows).select(*schemas.TICK_FIELDS, "event_timestamp")
    # Spark drops rows that fall exactly on the watermark, so add one second to keep them.
    deduped_df = deduplicate_stream(
        ticks.withColumns(normalized_prices),
        "event_timestamp",
        MAX_LATENESS_SECONDS + 1,
    )
    return deduped_df.select(
        symbol_or_null(), "event_timestamp", *schemas.MEASURE_FIELDS
    )


def _summary_table(lake: Lake) -> LiveTable:
    return LiveTable(lake.live("summary"), schemas.SUMMARY)
