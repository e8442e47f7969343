"""Price adjustments for splits and dividends."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions.values import is_positive
from ticklake.operators.bars import get_daily_closes, history_window


def adjusted_closes(daily_bars: DataFrame, corporate_actions: DataFrame) -> DataFrame:
    """Multiply each close by the adjustment factors of all later splits and dividends.

    Bars and actions are unioned and sorted per symbol to avoid joining every bar to every action.
    """
    last_close = F.last("close", ignorenulls=True).over(
        _cumulative_window("bar_date", "is_bar")
    )
    dividend = F.col("dividend")
    prior_close = F.col("earlier_close")
    is_valid_dividend = (dividend > 0) & (dividend < prior_close)
    factor = F.when(is_valid_dividend, 1 - dividend / prior_close).otherwise(
        1.0
    ) / F.col("split")
    adjustment = F.product(factor).over(
        _cumulative_window(F.desc("bar_date"), F.desc("is_bar"))
    )
    return (
        _union_bars_and_actions(daily_bars, corporate_actions)
        .withColumn("earlier_close", last_close)
        .withColumn("adjustment", adjustment)
        .filter("is_bar")
        .select("symbol", "bar_date", "close", "adjustment")
        .withColumn("adjusted_close", F.col("close") * F.col("adjustment"))
    )


def compute_holding_prices(
    daily_bars: DataFrame, corporate_actions: DataFrame
) -> DataFrame:
    """Compute each bar's ``price``: the value of one original share after all splits to date."""
    split_factor = F.product("split").over(_cumulative_window("bar_date", "is_bar"))
    prices = _union_bars_and_actions(daily_bars, corporate_actions).withColumn(
        "price", split_factor * F.col("close")
    )
    return prices.filter("is_bar").select("symbol", "bar_date", "price")


def compute_split_adjusted_growth(
    daily_bars: DataFrame, corporate_actions: DataFrame
) -> DataFrame:
    """Compute each bar's ``growth``: its split-adjusted price divided by the previous bar's."""
    growth = F.try_divide("price", F.lag("price").over(history_window())).alias(
        "growth"
    )
    daily_growth = compute_holding_prices(daily_bars, corporate_actions).select(
        "symbol", "bar_date", growth
    )
    return daily_growth.filter(F.col("growth").isNotNull())


def _union_bars_and_actions(
    daily_bars: DataFrame, corporate_actions: DataFrame
) -> DataFrame:
    """Union bars and actions. Sorting on ``is_bar`` puts an action before the same day's bar."""
    bars = get_daily_closes(daily_bars).select(
        "symbol",
        "bar_date",
        "close",
        F.lit(True).alias("is_bar"),
        F.lit(1.0).alias("split"),
    )
    actions = corporate_actions.select(
        "symbol",
        F.col("ex_date").alias("bar_date"),
        F.lit(False).alias("is_bar"),
        F.when(is_positive("split_ratio"), F.col("split_ratio"))
        .otherwise(1.0)
        .alias("split"),
        "dividend",
    )
    return bars.unionByName(actions.distinct(), allowMissingColumns=True)


def _cumulative_window(*order_cols):
    return (
        Window.partitionBy("symbol")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
