"""Cross-sectional analytics: top movers, market breadth, sector indices and index beta."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklake.operators.actions import compute_split_adjusted_growth
from ticklake.operators.bars import compute_daily_returns


def find_top_movers(daily_bars: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` gainers and losers. Each task shuffles only its local top N."""
    daily_return = F.col("daily_return")
    rank_window = Window.partitionBy("bar_date", "side").orderBy(
        F.abs(daily_return).desc(), "symbol"
    )
    return (
        compute_daily_returns(daily_bars)
        .filter(daily_return != 0)
        .withColumn("side", F.when(daily_return > 0, "gainer").otherwise("loser"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("bar_date", "side", "place", "symbol", "close", "daily_return")
    )


def compute_breadth(daily_bars: DataFrame, listings: DataFrame) -> DataFrame:
    """Count daily advancers and decliners by exchange and sector, with subtotals.

    Subtotals roll up the sector aggregates to avoid duplicating the returns for each grouping set.
    """
    daily_return = F.col("daily_return")
    keys = ["bar_date", "exchange_code", "sector"]
    sector_totals = (
        compute_daily_returns(daily_bars)
        .join(listings, "symbol", "left")
        .groupBy(*keys)
        .agg(
            F.count_if(daily_return > 0).alias("advancers"),
            F.count_if(daily_return < 0).alias("decliners"),
            F.count_if(daily_return == 0).alias("unchanged"),
            F.sum(daily_return).alias("return_sum"),
            F.count("*").alias("returns"),
        )
    )
    level = (
        F.when(F.grouping("exchange_code") == 1, "market")
        .when(F.grouping("sector") == 1, "exchange")
        .otherwise("sector")
    )
    count_cols = ["advancers", "decliners", "unchanged"]
    rollup = sector_totals.groupingSets([keys, keys[:2], keys[:1]], *keys).agg(
        level.alias("level"),
        *[F.sum(name).alias(name) for name in count_cols],
        (F.sum("return_sum") / F.sum("returns")).alias("mean_return"),
    )
    return rollup.select(
        "bar_date", "level", "exchange_code", "sector", *count_cols, "mean_return"
    )


def sector_index(
    daily_bars: DataFrame,
    listings: DataFrame,
    corporate_actions: DataFrame,
    base: float = 100.0,
) -> DataFrame:
    """Compute an equal-weighted, split-adjusted price index per sector, chain-linked daily."""
    constituents = listings.filter(F.col("sector").isNotNull())
    daily_growth = (
        compute_split_adjusted_growth(daily_bars, corporate_actions)
        .join(constituents, "symbol")
        .groupBy("sector", "bar_date")
        .agg(F.count("*").alias("member_count"), F.avg("growth").alias("mean_growth"))
    )
    cumulative_growth = F.product("mean_growth").over(
        Window.partitionBy("sector").orderBy("bar_date")
    )
    return daily_growth.withColumn("index_level", base * cumulative_growth)


def compute_index_beta(
    daily_bars: DataFrame, index_symbol: str, min_pairs: int = 30
) -> DataFrame:
    """Regress each symbol's returns on the index's, returning OLS beta, alpha and correlation."""
    is_index = F.col("symbol") == index_symbol
    y = F.col("daily_return")
    x = F.col("index_return")
    index_returns = compute_daily_returns(daily_bars.filter(is_index)).select(
        "bar_date", y.alias("index_return")
    )
    # Safe to broadcast: the index has one row per day regardless of the number of symbols.
    pairs = compute_daily_returns(daily_bars.filter(~is_index)).join(
        F.broadcast(index_returns), "bar_date"
    )
    covariance = F.covar_pop(y, x)
    beta = F.try_divide(covariance, F.var_pop(x))
    regressions = pairs.groupBy("symbol").agg(
        F.count("*").alias("pair_count"),
        beta.alias("beta"),
        (F.avg(y) - beta * F.avg(x)).alias("alpha"),
        F.try_divide(covariance, F.stddev_pop(y) * F.stddev_pop(x)).alias(
            "correlation"
        ),
        ((F.min(y) < F.max(y)) & (F.min(x) < F.max(x))).alias("both_vary"),
    )
    return regressions.filter(
        (F.col("pair_count") >= min_pairs) & F.col("both_vary")
    ).drop("both_vary")
