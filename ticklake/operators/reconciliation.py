"""Reconciliation of bronze against its source topic and the provider's final bars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.functions.times import local_date
from ticklake.functions.values import has_symbol, is_positive
from ticklake.operators.bars import get_daily_closes
from ticklake.operators.listings import with_time_zone
from ticklake.operators.messages import parse_valid_messages
from ticklake.operators.summaries import closing_tick
from ticklake.operators.ticks import filter_valid_event_time
from ticklake.schemas import TICK_FIELDS


def reconcile_archive(messages: DataFrame, bronze: DataFrame) -> DataFrame:
    """Count each symbol's ``matched``, ``replayed``, ``pending`` and ``lost`` ticks."""
    return (
        _compute_archive_status(messages, bronze)
        .groupBy("symbol", "status")
        .agg(
            F.count("*").alias("tick_count"),
            F.sum("sent").alias("sent_count"),
            F.sum("stored").alias("stored_count"),
        )
    )


def unarchived_ticks(messages: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return lost ticks that have no copy in bronze.

    Rows use the bronze schema, with ``ingest_ts`` set to the time the tick was first sent.
    """
    lost_ticks = _compute_archive_status(messages, bronze).filter(
        F.col("status") == "lost"
    )
    unarchived_ticks = lost_ticks.filter(F.col("stored") == 0)
    return unarchived_ticks.select(*TICK_FIELDS, F.col("first_sent").alias("ingest_ts"))


def reconcile_closes(
    bronze: DataFrame,
    daily_bars: DataFrame,
    listings: DataFrame,
    tolerance: float = 0.001,
) -> DataFrame:
    """Compare the last polled close of each exchange-local day with the provider's final close."""
    ticks = filter_valid_event_time(bronze.filter(has_symbol() & is_positive("close")))
    polled_closes = (
        with_time_zone(ticks, listings)
        .groupBy("symbol", local_date("event_timestamp", "time_zone").alias("date"))
        .agg(closing_tick()["close"].alias("tick_close"))
    )
    final_closes = get_daily_closes(daily_bars).select(
        "symbol", F.col("bar_date").alias("date"), F.col("close").alias("bar_close")
    )
    deviation = F.col("tick_close") / F.col("bar_close") - 1
    status = (
        F.when(F.col("bar_close").isNull(), "no_bar")
        .when(F.abs(deviation) > tolerance, "differs")
        .otherwise("agrees")
    )
    joined_closes = polled_closes.join(final_closes, ["symbol", "date"], "left")
    return joined_closes.withColumns({"deviation": deviation, "status": status})


def _compute_archive_status(messages: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return each tick on the topic with its ``sent`` and ``stored`` counts and its ``status``.

    Bronze rows older than the oldest retained message cannot be copies of one and are excluded.
    Both sides are counted in a single aggregation to avoid a null-safe join.
    """
    # Use a literal rather than a subquery so predicate pushdown can skip older row groups.
    topic_start_micros = messages.agg(F.unix_micros(F.min("sent_at"))).first()[0]
    topic_start = F.timestamp_micros(F.lit(topic_start_micros or 0))
    archive_end = bronze.agg(F.max("ingest_ts")).scalar()
    published = parse_valid_messages(messages).select(*TICK_FIELDS, "sent_at")
    archived = bronze.filter(F.col("ingest_ts") >= topic_start).select(
        *TICK_FIELDS, "ingest_ts"
    )
    status = (
        F.when(F.col("stored") == F.col("sent"), "matched")
        .when(F.col("stored") > F.col("sent"), "replayed")
        .when(F.col("last_sent") <= archive_end, "lost")
        .otherwise("pending")
    )
    return (
        published.unionByName(archived, allowMissingColumns=True)
        .groupBy(*TICK_FIELDS)
        .agg(
            F.count("sent_at").alias("sent"),
            F.count("ingest_ts").alias("stored"),
            F.min("sent_at").alias("first_sent"),
            F.max("sent_at").alias("last_sent"),
        )
        .filter(F.col("sent") > 0)
        .withColumn("status", status)
    )
