"""Aggregate feed data into coarser-grained candles and volume statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions.times import HOUR, MINUTE, floor_time, seconds_between, utc_date
from ticklake.functions.values import finite_or_null, has_symbol, is_positive
from ticklake.operators.bars import deduplicate_bars, get_valid_bars
from ticklake.operators.listings import join_sessions, with_exchange
from ticklake.operators.ticks import get_first_arrivals, filter_valid_event_time


def resample_to_daily(minute_bars: DataFrame) -> DataFrame:
    """Build one candle per symbol and UTC day from minute bars with non-cumulative volume."""
    grouped = get_valid_bars(minute_bars, "bar_ts").groupBy(
        "symbol", utc_date("bar_ts").alias("date")
    )
    prices = [
        F.col(price).alias(f"daily_{price}")
        for price in ("open", "close", "high", "low")
    ]
    return grouped.agg(*_ohlcv_aggregates("bar_ts")).select(
        "symbol", "date", *prices, "volume", "bar_count"
    )


def resample(
    minute_bars: DataFrame, intervals: Sequence[int] = (5, 15, 60)
) -> DataFrame:
    """Resample bars to each interval in minutes, aligned to the UTC hour. Gaps are not filled."""
    bars = get_valid_bars(minute_bars, "bar_ts").withColumn(
        "width_minutes", F.explode(F.lit(list(intervals)))
    )
    start = floor_time("bar_ts", F.col("width_minutes") * MINUTE).alias("period_start")
    return bars.groupBy("symbol", "width_minutes", start).agg(
        *_ohlcv_aggregates("bar_ts")
    )


def period_candles(
    daily_bars: DataFrame, periods: Sequence[str] = ("week", "month", "quarter")
) -> DataFrame:
    """Build candles per symbol and calendar period, with period-over-period returns."""
    bars = get_valid_bars(daily_bars, "bar_date").withColumn(
        "period", F.explode(F.lit(list(periods)))
    )
    start = F.expr("trunc(bar_date, period)").alias("period_start")
    candles = (
        bars.groupBy("symbol", "period", start)
        .agg(*_ohlcv_aggregates("bar_date"))
        .drop("bar_count")
    )
    prior_close = F.lag("close").over(
        Window.partitionBy("symbol", "period").orderBy("period_start")
    )
    return candles.withColumn("period_return", F.col("close") / prior_close - 1)


def build_snapshot_candles(bronze: DataFrame) -> DataFrame:
    """Build hourly candles by arrival time from snapshots with cumulative daily volume."""
    valid_ticks = bronze.filter(
        has_symbol() & is_positive("close") & (F.col("volume") >= 0)
    )
    sort_key = F.struct("arrival", "volume", "close")
    hourly_candles = (
        filter_valid_event_time(get_first_arrivals(valid_ticks))
        .groupBy(
            "symbol",
            utc_date("event_timestamp").alias("date"),
            floor_time("arrival", HOUR).alias("hour_start"),
        )
        .agg(
            F.min(sort_key)["close"].alias("open"),
            F.max("close").alias("high"),
            F.min("close").alias("low"),
            F.max(sort_key)["close"].alias("close"),
            F.max("volume").alias("traded"),
            F.count("*").alias("tick_count"),
        )
    )
    day_window = Window.partitionBy("symbol", "date").orderBy("hour_start")
    prior_volume = F.zeroifnull(
        F.max("traded").over(day_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    return hourly_candles.withColumn(
        "traded", F.greatest(F.col("traded") - prior_volume, F.lit(0))
    )


def running_vwap(minute_bars: DataFrame) -> DataFrame:
    """Compute the running volume-weighted average of typical prices per symbol and UTC day."""
    weight = F.when(is_positive("volume"), F.col("volume")).otherwise(0.0)
    typical_price = (F.col("high") + F.col("low") + F.col("close")) / 3
    running_window = Window.partitionBy("symbol", utc_date("bar_ts")).orderBy("bar_ts")
    running_window = running_window.rowsBetween(Window.unboundedPreceding, 0)
    totals = get_valid_bars(minute_bars, "bar_ts").select(
        "symbol",
        "bar_ts",
        "close",
        F.sum(weight).over(running_window).alias("running_volume"),
        F.sum(weight * typical_price).over(running_window).alias("turnover"),
    )
    return totals.withColumn("vwap", F.try_divide("turnover", "running_volume")).drop(
        "turnover"
    )


def compute_volume_profile(
    minute_bars: DataFrame,
    listings: DataFrame,
    sessions: DataFrame,
    slot_seconds: int = 30 * MINUTE,
) -> DataFrame:
    """Compute each exchange's volume distribution across the time slots of a trading session.

    ``mean_share`` weights every symbol-session pair equally, regardless of its total volume.
    """
    bars = with_exchange(
        deduplicate_bars(minute_bars, "bar_ts").filter(is_positive("volume")), listings
    )
    session_bars = join_sessions(bars, "bar_ts", sessions).filter(
        F.col("bar_ts") < F.col("close_ts")
    )
    slot = (
        F.floor(seconds_between("open_ts", "bar_ts") / slot_seconds)
        .cast("int")
        .alias("slot")
    )
    slot_volumes = session_bars.groupBy(
        "exchange_code", "session_date", "symbol", slot
    ).agg(F.count("*").alias("bar_count"), F.sum("volume").alias("volume"))
    symbol_session_window = Window.partitionBy("symbol", "session_date")
    volume_shares = slot_volumes.withColumns(
        {
            "share": F.col("volume") / F.sum("volume").over(symbol_session_window),
            "is_first": F.col("slot") == F.min("slot").over(symbol_session_window),
        }
    )
    profile = volume_shares.groupBy("exchange_code", "slot").agg(
        F.sum("bar_count").alias("bar_count"),
        F.sum("volume").alias("volume"),
        F.sum("share").alias("shares"),
        F.count_if("is_first").alias("starts"),
    )
    symbol_session_count = F.sum("starts").over(Window.partitionBy("exchange_code"))
    mean_share = F.col("shares") / symbol_session_count
    return profile.withColumn("mean_share", mean_share).drop("shares", "starts")


def _ohlcv_aggregates(order_col: str) -> list[Column]:
    return [
        F.min_by("open", order_col).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", order_col).alias("close"),
        F.sum(finite_or_null("volume")).alias("volume"),
        F.count("*").alias("bar_count"),
    ]
