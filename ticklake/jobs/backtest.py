"""Strategy backtesting on historical prices."""

from pyspark.sql import DataFrame, SparkSession

from ticklake.operators import portfolios
from ticklake.operators.actions import compute_holding_prices
from ticklake.sources import parquet, scratch
from ticklake.sources.lake import Lake


def run_momentum_backtest(
    daily_bars_df: DataFrame, corporate_actions_df: DataFrame, lake: Lake
) -> DataFrame:
    """Backtest a monthly momentum strategy, save its holdings and return the daily equity curve."""
    prices_df = scratch.materialize(
        compute_holding_prices(daily_bars_df, corporate_actions_df), "prices"
    )
    filled_prices_df = scratch.materialize(
        portfolios.forward_fill_prices(prices_df), "prices"
    )
    parquet.replace_table(
        portfolios.select_momentum_holdings(filled_prices_df), lake.holdings
    )
    return portfolios.compute_equity_curve(
        filled_prices_df, read_holdings(daily_bars_df.sparkSession, lake)
    )


def read_holdings(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the latest backtest's holdings after each rebalance."""
    return parquet.read(spark, lake.holdings, portfolios.HOLDING_SCHEMA)
