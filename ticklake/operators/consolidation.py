"""Consolidate daily bars, minute bars and polled ticks into a single daily price history."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.functions.times import local_date
from ticklake.functions.values import finite_or_null, has_symbol, has_valid_prices
from ticklake.operators.bars import get_valid_bars
from ticklake.operators.joins import lookup_join
from ticklake.operators.listings import with_time_zone
from ticklake.operators.ticks import filter_valid_event_time
from ticklake.schemas import MEASURE_FIELDS, PRICE_FIELDS


def consolidate(
    daily_bars: DataFrame,
    minute_bars: DataFrame,
    bronze: DataFrame,
    listings: DataFrame,
    sessions: DataFrame,
) -> DataFrame:
    """Return one bar per symbol and trading day from the highest-priority source available.

    The priority is the provider's daily bar, then aggregated minute bars, then the day's last tick.
    Fields are never mixed across sources. ``source`` is the selected source, and ``source_count``
    is the number of sources with a bar. Each source is reduced to one row per symbol and day
    before the union.
    """
    bars_by_source = {
        "daily": get_valid_bars(daily_bars, "bar_date").withColumnRenamed(
            "bar_date", "date"
        ),
        "minute": _daily_bars_from_minutes(minute_bars, listings),
        "tick": _daily_bars_from_ticks(bronze, listings),
    }
    volume = finite_or_null(F.col("volume").cast("double")).alias("volume")
    ranked_sources = (
        bars.select("symbol", "date", F.lit(rank).alias("rank"), *PRICE_FIELDS, volume)
        for rank, bars in enumerate(bars_by_source.values())
    )
    consolidated = (
        reduce(DataFrame.union, ranked_sources)
        .filter(has_symbol())
        .groupBy("symbol", "date")
        .agg(
            *(F.min_by(measure, "rank").alias(measure) for measure in MEASURE_FIELDS),
            F.lit(list(bars_by_source))[F.min("rank")].alias("source"),
            F.count("*").cast("int").alias("source_count"),
        )
    )
    trading_days = sessions.select(F.col("session_date").alias("date"))
    return lookup_join(consolidated, trading_days, ["date"], "left_semi").select(
        *consolidated.columns
    )


def _daily_bars_from_minutes(minute_bars: DataFrame, listings: DataFrame) -> DataFrame:
    bars = with_time_zone(get_valid_bars(minute_bars, "bar_ts"), listings)
    return bars.groupBy("symbol", local_date("bar_ts", "time_zone").alias("date")).agg(
        F.min_by("open", "bar_ts").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "bar_ts").alias("close"),
        F.sum(finite_or_null("volume")).alias("volume"),
    )


def _daily_bars_from_ticks(bronze: DataFrame, listings: DataFrame) -> DataFrame:
    ticks = with_time_zone(
        filter_valid_event_time(bronze.filter(has_symbol() & has_valid_prices())),
        listings,
    )
    latest_tick = F.max(
        F.struct("event_timestamp", "volume", "close", "high", "low", "open")
    )
    ticks_by_day = ticks.groupBy(
        "symbol", local_date("event_timestamp", "time_zone").alias("date")
    )
    return ticks_by_day.agg(latest_tick.alias("last")).select(
        "symbol", "date", "last.*"
    )
