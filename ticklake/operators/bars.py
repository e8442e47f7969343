"""Deduplication, validation and window specs for the provider's bars.

After `deduplicate_bars`, a symbol has at most one row per day or minute, however often it was
fetched. Its row count is then bounded by the calendar, so windows can safely partition by symbol.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ticklake.functions.values import has_valid_prices, is_positive
from ticklake.schemas import MEASURE_FIELDS


def deduplicate_bars(bars: DataFrame, time_col: str) -> DataFrame:
    """Keep the most recently fetched row per symbol and ``time_col`` (``bar_ts`` or ``bar_date``).

    Rows that tie on ``fetched_at`` are exact duplicates, so each measure can be selected
    independently. This keeps it a hash aggregate that removes duplicates before the shuffle.
    """
    latest_values = [
        F.max_by(measure, "fetched_at").alias(measure) for measure in MEASURE_FIELDS
    ]
    return bars.groupBy("symbol", time_col).agg(*latest_values)


def get_valid_bars(bars: DataFrame, time_col: str) -> DataFrame:
    """Return deduplicated bars whose OHLC prices are all finite and positive."""
    return deduplicate_bars(bars, time_col).filter(has_valid_prices())


def get_daily_closes(daily_bars: DataFrame) -> DataFrame:
    """Return deduplicated daily bars whose close is finite and positive."""
    return deduplicate_bars(daily_bars, "bar_date").filter(is_positive("close"))


def compute_daily_returns(daily_bars: DataFrame) -> DataFrame:
    """Add ``daily_return`` to the output of `get_daily_closes` and drop each symbol's first bar."""
    returns = get_daily_closes(daily_bars).withColumn("daily_return", daily_return())
    return returns.filter(F.col("daily_return").isNotNull())


def history_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by bar date."""
    return Window.partitionBy("symbol").orderBy("bar_date")


def cumulative_window() -> WindowSpec:
    """Return a window over a symbol's daily bars up to and including the current row."""
    return history_window().rowsBetween(Window.unboundedPreceding, 0)


def trailing_window(size: int) -> WindowSpec:
    """Return a window over a symbol's last ``size`` daily bars, including the current row."""
    return history_window().rowsBetween(1 - size, 0)


def preceding_window(size: int | None = None) -> WindowSpec:
    """Return a window over the ``size`` daily bars before the current row (unbounded if None)."""
    return history_window().rowsBetween(
        Window.unboundedPreceding if size is None else -size, -1
    )


def daily_return() -> Column:
    """Compute the simple close-to-close return, which is null for a symbol's first bar."""
    return F.col("close") / F.lag("close").over(history_window()) - 1
