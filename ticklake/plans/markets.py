"""Cross-symbol and market-wide analytics queries."""

from pyspark.sql import DataFrame, SparkSession

from ticklake.jobs import backtest
from ticklake.operators import (
    candles,
    correlations,
    factors,
    market,
    neighbours,
    sequences,
)
from ticklake.operators.actions import compute_holding_prices
from ticklake.operators.listings import filter_by_watchlist
from ticklake.operators.portfolios import compute_value_at_risk
from ticklake.sources import scratch
from ticklake.sources.lake import Lake
from ticklake.sources.tables import read_table, read_tables

# Benchmark fund used as a proxy for the overall market.
MARKET_FUND_SYMBOL = "ZMKT"


def tick_index_asof(
    spark: SparkSession, data_dir: str, index: str = MARKET_FUND_SYMBOL
) -> DataFrame:
    """As-of join each tick to the latest benchmark close known at its arrival time."""
    return sequences.with_index_as_of(
        read_table(spark, data_dir, "bronze_ticks"), index
    )


def index_beta(
    spark: SparkSession, data_dir: str, index: str = MARKET_FUND_SYMBOL
) -> DataFrame:
    """Compute each symbol's beta, alpha and correlation against the benchmark."""
    return market.compute_index_beta(read_table(spark, data_dir, "daily_bars"), index)


def intraday_volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each exchange's volume traded in each half hour of a session."""
    tables = read_tables(spark, data_dir, "minute_bars", "listings", "market_sessions")
    return candles.compute_volume_profile(*tables)


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and losers for each trading day."""
    return market.find_top_movers(read_table(spark, data_dir, "daily_bars"))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily advancers and decliners by sector, by exchange and market-wide."""
    return market.compute_breadth(
        *read_tables(spark, data_dir, "daily_bars", "listings")
    )


def sector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-weighted price index for each sector with a base value of 100."""
    tables = read_tables(spark, data_dir, "daily_bars", "listings", "corporate_actions")
    return market.sector_index(*tables)


def peer_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation and covariance matrices for each peer group."""
    return correlations.peer_correlations(
        *read_tables(spark, data_dir, "daily_bars", "listings")
    )


def correlation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of correlated symbols within each sector."""
    tables = read_tables(spark, data_dir, "daily_bars", "listings")
    return correlations.correlation_clusters(*tables)


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top three factors of daily returns and their explained variance ratios."""
    return factors.compute_return_factors(read_table(spark, data_dir, "daily_bars"))


def approx_similar_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to five approximate nearest neighbours per symbol by returns, across all sectors."""
    return neighbours.find_similar_symbols(read_table(spark, data_dir, "daily_bars"))


def momentum_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily value of a momentum portfolio.

    The portfolio is rebalanced monthly into the top decile of symbols by three-month return.
    """
    tables = read_tables(spark, data_dir, "daily_bars", "corporate_actions")
    return backtest.run_momentum_backtest(*tables, Lake.in_scratch(spark))


def portfolio_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the watchlist's one-day value at risk (100-day lookback) and its realised loss."""
    table_names = "daily_bars", "corporate_actions", "watchlist"
    *tables, watchlist = read_tables(spark, data_dir, *table_names)
    prices = compute_holding_prices(
        *(filter_by_watchlist(table, watchlist) for table in tables)
    )
    return compute_value_at_risk(scratch.materialize(prices, "prices"))
