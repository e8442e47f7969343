"""Conversion of the provider's bars into ticks for publishing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.functions.times import (
    format_local_midnight,
    utc_date,
    format_utc_timestamp,
)
from ticklake.functions.values import truncate_volume
from ticklake.operators.bars import deduplicate_bars
from ticklake.operators.joins import lookup_join
from ticklake.operators.listings import with_time_zone
from ticklake.schemas import MEASURE_FIELDS, PRICE_FIELDS
from ticklake.sources.scratch import checkpoint


def get_latest_day_bars(minute_bars: DataFrame) -> DataFrame:
    """Return the latest fetched version of every bar on each symbol's most recent UTC day."""
    latest_dates = minute_bars.groupBy("symbol").agg(
        utc_date(F.max("bar_ts")).alias("date")
    )
    dated_bars = minute_bars.withColumn("date", utc_date("bar_ts"))
    recent_bars = lookup_join(
        dated_bars, checkpoint(latest_dates), ["symbol", "date"], "left_semi"
    )
    return deduplicate_bars(recent_bars, "bar_ts")


def get_latest_ticks(minute_bars: DataFrame) -> DataFrame:
    """Return one tick per symbol, built from its latest bar.

    The bar is selected before validation: if its volume is invalid, the symbol is dropped rather
    than falling back to a stale quote that could be mistaken for a current one.
    """
    return _to_ticks(_get_latest_bars(minute_bars), format_utc_timestamp("bar_ts"))


def build_poll_ticks(minute_bars: DataFrame) -> DataFrame:
    """Build one tick per poll from the latest bar in its response, keeping ``fetched_at``."""
    latest_values = [
        F.max_by(measure, "bar_ts").alias(measure) for measure in MEASURE_FIELDS
    ]
    bars = minute_bars.groupBy("symbol", "fetched_at").agg(
        F.max("bar_ts").alias("bar_ts"), *latest_values
    )
    return _to_ticks(bars, format_utc_timestamp("bar_ts"), "fetched_at")


def build_history_ticks(daily_bars: DataFrame, listings: DataFrame) -> DataFrame:
    """Build one tick per daily bar, timestamped at midnight in the exchange's time zone."""
    bars = with_time_zone(deduplicate_bars(daily_bars, "bar_date"), listings)
    return _to_ticks(bars, format_local_midnight("bar_date", "time_zone"))


def audit_watchlist(minute_bars: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Classify each watchlist symbol as ``published``, ``unusable_bar`` or ``no_bars``.

    For ``no_bars``, ``suggestion`` is the trimmed, upper-case symbol, if that symbol has bars.
    """
    bars = _get_latest_bars(minute_bars).select("symbol", "bar_ts", "volume")
    entries = watchlist.groupBy("symbol").agg(F.count("*").alias("entry_count"))
    has_no_bars = F.col("bar_ts").isNull()
    status = (
        F.when(has_no_bars, "no_bars")
        .when(truncate_volume("volume").isNull(), "unusable_bar")
        .otherwise("published")
    )
    audited = entries.join(bars, "symbol", "left").select(
        "symbol",
        "entry_count",
        status.alias("status"),
        F.col("bar_ts").alias("last_bar"),
        F.when(has_no_bars, F.upper(F.trim("symbol")))
        .otherwise(F.col("symbol"))
        .alias("tidied"),
    )
    known_symbols = bars.select(
        F.col("symbol").alias("tidied"), F.col("symbol").alias("suggestion")
    )
    suggestion = F.nullif("suggestion", "symbol").alias("suggestion")
    return audited.join(known_symbols, "tidied", "left").select(
        *audited.columns[:-1], suggestion
    )


def _get_latest_bars(minute_bars: DataFrame) -> DataFrame:
    latest = F.max(F.struct("bar_ts", "fetched_at", *MEASURE_FIELDS)).alias("bar")
    return minute_bars.groupBy("symbol").agg(latest).select("symbol", "bar.*")


def _to_ticks(bars: DataFrame, timestamp: Column, *extra_cols: str) -> DataFrame:
    volume = truncate_volume("volume").alias("volume")
    ticks = bars.select(
        "symbol", timestamp.alias("timestamp"), *PRICE_FIELDS, volume, *extra_cols
    )
    return ticks.filter(F.col("volume").isNotNull())
