"""Per-symbol price queries: candles, averages and technical indicators."""

from pyspark.sql import DataFrame, SparkSession

from ticklake.operators import (
    actions,
    candles,
    clipping,
    coverage,
    indicators,
    sequences,
    sketches,
)
from ticklake.operators.consolidation import consolidate
from ticklake.sources.tables import read_table, read_tables


def snapshot_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly candles from cumulative snapshots, with the volume traded in each hour."""
    return candles.build_snapshot_candles(read_table(spark, data_dir, "bronze_ticks"))


def resample_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample minute bars into 5-, 15- and 60-minute candles."""
    return candles.resample(read_table(spark, data_dir, "minute_bars"))


def period_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build weekly, monthly and quarterly candles with their returns."""
    return candles.period_candles(read_table(spark, data_dir, "daily_bars"))


def running_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running volume-weighted average price (VWAP) for each minute of the day."""
    return candles.running_vwap(read_table(spark, data_dir, "minute_bars"))


def time_weighted_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's time-weighted mean close, which is independent of polling frequency."""
    return sequences.time_weighted_close(read_table(spark, data_dir, "bronze_ticks"))


def clipped_mean_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's mean close after sigma clipping at four standard deviations."""
    return clipping.compute_clipped_mean_close(
        read_table(spark, data_dir, "bronze_ticks")
    )


def approx_close_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of each symbol's close."""
    return sketches.estimate_close_quantiles(
        read_table(spark, data_dir, "bronze_ticks")
    )


def filled_daily_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align closes to a common calendar, forward-filling holidays, halts and missing days."""
    return coverage.forward_fill_closes(
        *read_tables(spark, data_dir, "daily_bars", "market_sessions")
    )


def adjusted_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-adjust closes for splits and dividends so that they are comparable over time."""
    return actions.adjusted_closes(
        *read_tables(spark, data_dir, "daily_bars", "corporate_actions")
    )


def trading_day_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages of the close over 7, 50 and 200 trading days."""
    return indicators.compute_moving_averages(read_table(spark, data_dir, "daily_bars"))


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12- and 26-day EMAs, the MACD line and its 9-day signal line."""
    return indicators.compute_macd(read_table(spark, data_dir, "daily_bars"))


def relative_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-day relative strength index (RSI)."""
    return indicators.relative_strength(read_table(spark, data_dir, "daily_bars"))


def returns_and_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily returns, cumulative returns and annualised 20-day volatility."""
    return indicators.compute_returns_and_volatility(
        read_table(spark, data_dir, "daily_bars")
    )


def moving_average_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 20-day Bollinger Bands at two standard deviations and flag closes outside them."""
    return indicators.compute_bollinger_bands(read_table(spark, data_dir, "daily_bars"))


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which the 7-day moving average crosses the 30-day moving average."""
    return indicators.find_crossovers(read_table(spark, data_dir, "daily_bars"))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown with its peak, trough and recovery dates."""
    return indicators.max_drawdown(read_table(spark, data_dir, "daily_bars"))


def unusual_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a symbol's volume exceeded three times its trailing median."""
    return indicators.find_unusual_volume(read_table(spark, data_dir, "daily_bars"))


def consolidated_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provider's daily bars with gaps filled from minute bars or polled ticks."""
    table_names = (
        "daily_bars",
        "minute_bars",
        "bronze_ticks",
        "listings",
        "market_sessions",
    )
    return consolidate(*read_tables(spark, data_dir, *table_names))
