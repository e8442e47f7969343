"""Stream-stream join that validates live ticks against the completed minute bars arriving later."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ticklake.functions.times import DAY, MINUTE, seconds_between, time_slice
from ticklake.functions.values import is_finite
from ticklake.operators import messages
from ticklake.operators.joins import lookup_join
from ticklake.schemas import MESSAGE_ID_FIELDS, MESSAGE_ID_TYPES
from ticklake.session import default_settings
from ticklake.sources.lake import Lake
from ticklake.sources.scratch import staging
from ticklake.streaming.control import (
    WATERMARK_DELAY_SECONDS,
    POLL_INTERVAL,
    SKIP_NO_DATA_BATCHES,
    TriggerInterval,
    start_queries,
    rocksdb_state_settings,
)
from ticklake.streaming.duplicates import deduplicate_within_batches
from ticklake.streaming.sinks import LiveTable

_MATCH_SCHEMA = (
    f"{MESSAGE_ID_TYPES}, bar_ts TIMESTAMP, fetched_at TIMESTAMP, symbol STRING, "
    "tick_close DOUBLE, low DOUBLE, high DOUBLE, in_range BOOLEAN"
)
_ARRIVAL_SCHEMA = (
    f"side STRING, time TIMESTAMP, symbol STRING, {MESSAGE_ID_TYPES}, bar_ts TIMESTAMP"
)

# Number of salt buckets for the (ticks, bars) of a skewed minute. Ticks stay in state much
# longer than bars, so they are the side with the lower replication factor.
SALT_BUCKETS = (8, 2)

# A (symbol, minute) key is skewed if its combined tick and bar count exceeds this threshold.
_SKEW_THRESHOLD_ROWS = 256


def start_tick_bar_match(
    topic_messages: DataFrame,
    minute_bars: DataFrame,
    lake: Lake,
    every: TriggerInterval = POLL_INTERVAL,
    disorder_seconds: int = WATERMARK_DELAY_SECONDS,
    lanes: tuple[int, int] = SALT_BUCKETS,
) -> list[StreamingQuery]:
    """Join each tick to every version of its minute bar fetched within a day of the bar's start.

    The join key includes the minute, which distributes a hot symbol across all tasks. Skewed
    minutes are also salted, with ``lanes`` giving the (tick, bar) bucket counts. Each side is
    hashed into its own buckets and replicated across the other's, so a burst of ticks or bar
    fetches does not land in a single task.

    Ticks and bars are buffered once each, as open rows of the table, until they can no longer
    match. Rows more than ``disorder_seconds`` late may miss their matches; see `read_late_rows`.
    """
    spark = topic_messages.sparkSession
    ticks = _get_priced_ticks(topic_messages)
    bars = _get_completed_bars(minute_bars)
    sinks = {
        "bar_matches": _match_writer(ticks, bars, lake, disorder_seconds, lanes),
        "late_for_matching": _late_writer(ticks, bars, lake, disorder_seconds),
    }
    with rocksdb_state_settings(spark), default_settings(spark, SKIP_NO_DATA_BATCHES):
        return start_queries(spark, lake, every, **sinks)


def read_tick_bar_matches(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the matches written by `start_tick_bar_match`."""
    return (
        _match_table(lake)
        .read(spark)
        .filter(F.col("side").isNull())
        .drop("side", "time")
    )


def read_pending_rows(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the ticks and bars buffered in state because they may still match."""
    pending = _match_table(lake).read(spark).filter(F.col("side").isNotNull())
    return pending.select("side", "time", "symbol", *MESSAGE_ID_FIELDS, "bar_ts")


def read_late_rows(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the ticks and bars whose ``time`` was at or behind their side's watermark on arrival."""
    return _late_table(lake).read(spark).filter(F.col("symbol").isNotNull())


def _get_priced_ticks(topic_messages: DataFrame) -> DataFrame:
    valid = messages.parse_valid_messages(topic_messages)
    return valid.filter(is_finite("close") & F.col("symbol").isNotNull())


def _get_completed_bars(minute_bars: DataFrame) -> DataFrame:
    return (
        minute_bars.filter(is_finite("high") & is_finite("low"))
        .filter(seconds_between("bar_ts", "fetched_at").between(MINUTE, DAY))
        .select("symbol", "bar_ts", "fetched_at", "low", "high")
    )


def _match_writer(
    ticks: DataFrame,
    bars: DataFrame,
    lake: Lake,
    disorder_seconds: int,
    lanes: tuple[int, int],
) -> DataStreamWriter:
    """Build the join writer, first dropping duplicates and rows behind the minimum watermark."""
    table = _match_table(lake)
    delay = f"{disorder_seconds} seconds"

    def match_batch(batch: DataFrame, batch_id: int) -> None:
        pending = table.open_rows(batch.sparkSession, batch_id).select(*batch.columns)
        with staging(batch.sparkSession, "matching") as stage:
            new_rows = stage(batch).withColumn("is_new", F.lit(True))
            rows = new_rows.union(pending.withColumn("is_new", F.lit(False)))
            skewed_keys = stage(_find_skewed_minutes(rows))
            matches = _find_new_matches(rows, skewed_keys, lanes).withColumn(
                "is_final", F.lit(True)
            )
            next_state = rows.filter(_may_still_match(pending, disorder_seconds)).drop(
                "is_new"
            )
            table.write(
                matches.unionByName(next_state, allowMissingColumns=True), batch_id
            )

    tick_events = ticks.selectExpr(
        "'tick' AS side",
        "sent_at AS time",
        "symbol",
        *MESSAGE_ID_FIELDS,
        "close AS tick_close",
    )
    bar_events = deduplicate_within_batches(
        bars.filter(F.col("symbol").isNotNull())
    ).selectExpr(
        "'bar' AS side", "fetched_at AS time", "symbol", "bar_ts", "low", "high"
    )
    tick_events, bar_events = (
        df.withWatermark("time", delay) for df in (tick_events, bar_events)
    )
    events = tick_events.unionByName(bar_events, allowMissingColumns=True)
    return events.dropDuplicates().writeStream.foreachBatch(match_batch)


def _may_still_match(pending: DataFrame, disorder_seconds: int) -> Column:
    """Return the state retention predicate: true if a row ahead of the watermark could match.

    The latest row of each side is always retained.
    """
    max_event_times = (
        pending.groupBy("side").agg(F.max(F.unix_seconds("time"))).collect()
    )
    if len(max_event_times) < 2:
        return F.lit(True)
    watermark = min(max_time for _, max_time in max_event_times) - disorder_seconds
    retention_seconds = F.when(F.col("side") == "tick", DAY).otherwise(0)
    return F.unix_seconds("time") + retention_seconds >= watermark


def _explode_minutes(df: DataFrame) -> DataFrame:
    # A bar that is not aligned to a minute boundary overlaps two minutes.
    start_ts = F.coalesce("bar_ts", "time")
    end_ts = F.coalesce(F.col("bar_ts") + F.expr("INTERVAL 59.999999 SECONDS"), "time")
    minutes = F.sequence(time_slice(start_ts, MINUTE), time_slice(end_ts, MINUTE))
    return df.withColumn("minute", F.explode(minutes))


def _find_skewed_minutes(df: DataFrame) -> DataFrame:
    key_counts = (
        _explode_minutes(df)
        .groupBy("symbol", "minute")
        .agg(F.count("*").alias("crowd"))
    )
    return key_counts.filter(F.col("crowd") > _SKEW_THRESHOLD_ROWS)


def _find_new_matches(
    df: DataFrame, skewed_keys: DataFrame, lanes: tuple[int, int]
) -> DataFrame:
    """Return the tick-bar matches in which at least one row has ``is_new`` set."""
    flagged = lookup_join(
        _explode_minutes(df), skewed_keys, ["symbol", "minute"], "left"
    )
    bucket_counts = [
        F.when(F.col("crowd").isNull(), 1).otherwise(count) for count in lanes
    ]
    ticks = _salt_ticks(flagged.filter(F.col("side") == "tick"), *bucket_counts)
    bars = _salt_bars(flagged.filter(F.col("side") == "bar"), *bucket_counts)
    is_new = F.col("is_new")
    return _pairs(ticks, bars.filter(is_new)).union(
        _pairs(ticks.filter(is_new), bars.filter(~is_new))
    )


def _salt_ticks(
    ticks: DataFrame, tick_buckets: Column, bar_buckets: Column
) -> DataFrame:
    first_salt = F.pmod(F.hash(*MESSAGE_ID_FIELDS), tick_buckets) * bar_buckets
    return ticks.withColumn(
        "cell", F.explode(F.sequence(first_salt, first_salt + bar_buckets - 1))
    )


def _salt_bars(bars: DataFrame, tick_buckets: Column, bar_buckets: Column) -> DataFrame:
    first_salt = F.pmod(F.hash("time"), bar_buckets)
    salts = F.sequence(first_salt, tick_buckets * bar_buckets - 1, bar_buckets)
    return bars.withColumn("cell", F.explode(salts))


def _pairs(ticks: DataFrame, bars: DataFrame) -> DataFrame:
    """Join salted ticks to the bars that cover their send time.

    The partition count is fixed because AQE would coalesce partitions that have few input rows
    but a large join output.
    """
    keys = ["symbol", "minute", "cell"]
    partitions = int(ticks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left = ticks.selectExpr(*keys, *MESSAGE_ID_FIELDS, "time AS sent_at", "tick_close")
    right = bars.selectExpr(*keys, "bar_ts", "time AS fetched_at", "low", "high")
    joined = left.repartition(partitions, *keys).join(
        right.repartition(partitions, *keys).hint("merge"), keys
    )
    offset_seconds = seconds_between("bar_ts", "sent_at")
    in_range = (
        F.col("tick_close").between(F.col("low"), F.col("high")).alias("in_range")
    )
    return joined.filter((offset_seconds >= 0) & (offset_seconds < MINUTE)).select(
        *MESSAGE_ID_FIELDS,
        "bar_ts",
        "fetched_at",
        "symbol",
        "tick_close",
        "low",
        "high",
        in_range,
    )


def _match_table(lake: Lake) -> LiveTable:
    return LiveTable(
        lake.live("bar_matches"), f"{_MATCH_SCHEMA}, side STRING, time TIMESTAMP"
    )


def _late_writer(
    ticks: DataFrame, bars: DataFrame, lake: Lake, disorder_seconds: int
) -> DataStreamWriter:
    """Build the late-row writer. The table's open rows store only each side's max event time."""

    def record_late_rows(state: DataFrame, batch: DataFrame) -> DataFrame:
        max_event_times = state.select("side", F.col("time").alias("clock"))
        joined = batch.join(F.broadcast(max_event_times), "side")
        late_rows = joined.filter(
            seconds_between("time", "clock") >= disorder_seconds
        ).drop("clock")
        next_state = (
            state.unionByName(batch).groupBy("side").agg(F.max("time").alias("time"))
        )
        final_rows = late_rows.withColumn("is_final", F.lit(True))
        return final_rows.unionByName(next_state, allowMissingColumns=True)

    tick_events = ticks.selectExpr(
        "'tick' AS side", "sent_at AS time", "symbol", *MESSAGE_ID_FIELDS
    )
    bar_events = bars.selectExpr(
        "'bar' AS side", "fetched_at AS time", "symbol", "bar_ts"
    )
    events = tick_events.unionByName(bar_events, allowMissingColumns=True)
    return _late_table(lake).writer(events, record_late_rows)


def _late_table(lake: Lake) -> LiveTable:
    return LiveTable(lake.rejects("matching"), _ARRIVAL_SCHEMA)
