"""Technical indicators over each symbol's daily history. Windows count bars, not calendar days."""

from collections.abc import Sequence
from math import isqrt, sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions.smoothing import exponential_moving_average
from ticklake.functions.values import is_positive
from ticklake.operators.bars import (
    get_daily_closes,
    daily_return,
    preceding_window,
    history_window,
    trailing_window,
    deduplicate_bars,
    cumulative_window,
)

TRADING_DAYS_PER_YEAR = 252

# Relative tolerance for price comparisons, so rounding error does not trigger a signal.
_TOLERANCE = 1e-9


def compute_moving_averages(
    daily_bars: DataFrame, spans: Sequence[int] = (7, 50, 200)
) -> DataFrame:
    """Compute the simple moving average of the close for each span, allowing partial windows."""
    averages = [_trailing_mean("close", span).alias(f"avg_{span}") for span in spans]
    return get_daily_closes(daily_bars).select("symbol", "bar_date", "close", *averages)


def compute_returns_and_volatility(daily_bars: DataFrame, span: int = 20) -> DataFrame:
    """Compute daily and cumulative returns, and annualized volatility over the last ``span`` returns."""
    returns = get_daily_closes(daily_bars).select(
        "symbol",
        "bar_date",
        daily_return().alias("daily_return"),
        (F.col("close") / F.first("close").over(cumulative_window()) - 1).alias(
            "cumulative_return"
        ),
    )
    rolling_stddev = F.stddev_samp("daily_return").over(trailing_window(span))
    volatility = F.when(
        _bar_number() > span, rolling_stddev * sqrt(TRADING_DAYS_PER_YEAR)
    )
    return returns.withColumn(f"volatility_{span}", volatility)


def compute_bollinger_bands(
    daily_bars: DataFrame, span: int = 20, deviations: float = 2.0
) -> DataFrame:
    """Compute Bollinger Bands. ``breakout`` is 1 above the bands, -1 below and 0 otherwise."""
    close = F.col("close")
    rolling_stats = get_daily_closes(daily_bars).withColumns(
        {
            "number": _bar_number(),
            "middle_band": F.avg(close).over(trailing_window(span)),
            "width": deviations * F.stddev_pop(close).over(trailing_window(span)),
        }
    )
    upper = F.col("middle_band") + F.col("width")
    lower = F.col("middle_band") - F.col("width")
    breakout = (
        F.when(close - upper > _TOLERANCE * close, 1)
        .when(lower - close > _TOLERANCE * close, -1)
        .otherwise(0)
    )
    return rolling_stats.filter(F.col("number") >= span).select(
        "symbol",
        "bar_date",
        "close",
        "middle_band",
        upper.alias("upper_band"),
        lower.alias("lower_band"),
        breakout.alias("breakout"),
    )


def find_crossovers(daily_bars: DataFrame, fast: int = 7, slow: int = 30) -> DataFrame:
    """Find fast/slow moving average crossovers, each with the return until the next crossover."""
    averages = get_daily_closes(daily_bars).withColumns(
        {
            "number": _bar_number(),
            "fast_avg": F.avg("close").over(trailing_window(fast)),
            "slow_avg": F.avg("close").over(trailing_window(slow)),
        }
    )
    spread = F.col("fast_avg") - F.col("slow_avg")
    trends = averages.filter(
        (F.col("number") >= slow) & (F.abs(spread) > _TOLERANCE * F.col("slow_avg"))
    ).withColumn("direction", F.when(spread > 0, "up").otherwise("down"))
    return (
        trends.withColumn(
            "earlier_direction", F.lag("direction").over(history_window())
        )
        .filter(F.col("direction") != F.col("earlier_direction"))
        .select("symbol", "bar_date", "direction", "close", "fast_avg", "slow_avg")
        .withColumn(
            "return_to_next",
            F.lead("close").over(history_window()) / F.col("close") - 1,
        )
    )


def max_drawdown(daily_bars: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown, breaking ties by the earliest peak and trough."""
    tiebreaker = (-F.unix_date("bar_date")).alias("earliest")
    peak = F.max(F.struct("close", tiebreaker, "bar_date")).over(cumulative_window())
    drawdown = (1 - F.col("close") / F.col("peak.close")).alias("drawdown")
    max_drawdown = F.max(F.struct(drawdown, tiebreaker, "bar_date", "peak"))
    has_recovered = (F.col("bar_date") > F.col("worst.bar_date")) & (
        F.col("close") >= F.col("worst.peak.close")
    )
    drawdowns = (
        get_daily_closes(daily_bars)
        .withColumn("peak", peak)
        .withColumn("worst", max_drawdown.over(Window.partitionBy("symbol")))
        .groupBy("symbol")
        .agg(
            F.max("worst.drawdown").alias("max_drawdown"),
            F.max("worst.peak.bar_date").alias("peak_date"),
            F.max("worst.bar_date").alias("trough_date"),
            F.min(F.when(has_recovered, F.col("bar_date"))).alias("recovery_date"),
        )
    )
    has_drawdown = F.col("max_drawdown") > 0
    date_cols = ("peak_date", "trough_date", "recovery_date")
    return drawdowns.withColumns(
        {name: F.when(has_drawdown, F.col(name)) for name in date_cols}
    )


def find_unusual_volume(
    daily_bars: DataFrame, span: int = 20, multiplier: float = 3.0
) -> DataFrame:
    """Find days whose volume exceeds ``multiplier`` times the median of the previous ``span`` bars."""
    traded_bars = deduplicate_bars(daily_bars, "bar_date").filter(is_positive("volume"))
    previous_volumes = F.sort_array(
        F.collect_list("volume").over(preceding_window(span))
    )
    median = (F.get("earlier", (span - 1) // 2) + F.get("earlier", span // 2)) / 2
    return (
        traded_bars.withColumn("earlier", previous_volumes)
        .filter(F.size("earlier") == span)
        .select("symbol", "bar_date", "volume", median.alias("usual_volume"))
        .filter(F.col("volume") > multiplier * F.col("usual_volume"))
        .withColumn("volume_ratio", F.col("volume") / F.col("usual_volume"))
    )


def compute_macd(
    daily_bars: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute the fast and slow EMAs, MACD line and signal line over each symbol's full history."""
    fast_col, slow_col = f"ema_{fast}", f"ema_{slow}"
    series = (
        _collect_close_series(daily_bars)
        .withColumn(fast_col, exponential_moving_average("close", 2 / (fast + 1)))
        .withColumn(slow_col, exponential_moving_average("close", 2 / (slow + 1)))
        .withColumn("macd", F.zip_with(fast_col, slow_col, lambda a, b: a - b))
        .withColumn("signal", exponential_moving_average("macd", 2 / (signal + 1)))
    )
    daily_values = F.arrays_zip("bar_date", fast_col, slow_col, "macd", "signal")
    return series.select("symbol", F.inline_outer(daily_values))


def relative_strength(daily_bars: DataFrame, span: int = 14) -> DataFrame:
    """Compute Wilder's relative strength index, starting at each symbol's ``span``-th price change."""

    def apply_wilder_smoothing(values: Column) -> Column:
        seed = (
            F.aggregate(F.slice(values, 1, span), F.lit(0.0), lambda acc, x: acc + x)
            / span
        )
        return exponential_moving_average(
            F.array_prepend(_drop_first(values, span), seed), 1 / span
        )

    previous_closes = F.slice("close", 1, F.size("close") - 1)
    changes = F.zip_with(
        _drop_first(F.col("close"), 1), previous_closes, lambda a, b: a - b
    )
    gains = F.transform(
        "change", lambda change: F.when(change > 0, change).otherwise(0.0)
    )
    losses = F.transform(
        "change", lambda change: F.when(change < 0, -change).otherwise(0.0)
    )
    series = (
        _collect_close_series(daily_bars)
        .filter(F.size("close") > span)
        .withColumn("change", changes)
        .select(
            "symbol",
            _drop_first(F.col("bar_date"), span).alias("bar_date"),
            apply_wilder_smoothing(gains).alias("avg_gain"),
            apply_wilder_smoothing(losses).alias("avg_loss"),
        )
    )
    averages = series.select(
        "symbol", F.inline_outer(F.arrays_zip("bar_date", "avg_gain", "avg_loss"))
    )
    rsi = F.try_divide(100 * F.col("avg_gain"), F.col("avg_gain") + F.col("avg_loss"))
    return averages.withColumn("rsi", F.coalesce(rsi, F.lit(50.0)))


def _bar_number() -> Column:
    return F.row_number().over(history_window())


def _trailing_mean(value_col: str, span: int) -> Column:
    """Compute the rolling mean of the last ``span`` bars from partial sums over short blocks.

    Spark recomputes a sliding frame for every row, so blocks cut the per-row cost to about
    sqrt(span). A cumulative sum would be cheaper still, but one extreme outlier would degrade the
    precision of all later means.
    """
    block_size = next(
        size for size in range(min(2 * isqrt(span), span), span + 1) if span % size == 0
    )
    block_sum = F.sum(value_col).over(trailing_window(block_size))
    lagged_sums = [
        F.lag(block_sum, lag, 0.0).over(history_window())
        for lag in range(block_size, span, block_size)
    ]
    return sum(lagged_sums, block_sum) / F.least(_bar_number(), F.lit(span))


def _collect_close_series(daily_bars: DataFrame) -> DataFrame:
    """Collect each symbol's dates and closes into date-ordered arrays, one entry per trading day."""
    bars = F.sort_array(F.collect_list(F.struct("bar_date", "close"))).alias("bars")
    series = get_daily_closes(daily_bars).groupBy("symbol").agg(bars)
    return series.select("symbol", "bars.bar_date", "bars.close")


def _drop_first(values: Column, count: int) -> Column:
    return F.slice(values, count + 1, F.size(values))
