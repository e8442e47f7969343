"""Momentum backtesting and value at risk for equally weighted portfolios.

Trading days are indexed on the driver, in a list bounded by the length of the calendar. All data
that grows with the number of symbols stays distributed.
"""

from collections.abc import Iterable, Iterator
from datetime import date
from functools import partial
from itertools import groupby
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticklake import ragged
from ticklake.operators.bars import history_window
from ticklake.operators.ranking import with_row_numbers
from ticklake.sources.scratch import checkpoint

HOLDING_SCHEMA = "rebalanced_on DATE, symbol STRING, momentum DOUBLE, entry_price DOUBLE, weight DOUBLE"

_CELLS_PER_BATCH = 2**21


def forward_fill_prices(prices: DataFrame) -> DataFrame:
    """Forward-fill each symbol's ``price`` across all later trading days on which it has no bar.

    Adds ``has_bar``, ``is_rebalancing`` (true on the first trading day of each month) and
    ``rebalanced_on`` (the last rebalancing date strictly before the day).
    """
    days = _collect_trading_days(prices)
    calendar = F.broadcast(_build_calendar(prices.sparkSession, days))
    fill_end_day = (
        F.coalesce(F.lead("bar_day").over(history_window()), F.lit(len(days))) - 1
    )
    return (
        prices.join(
            calendar.select("bar_date", F.col("day").alias("bar_day")), "bar_date"
        )
        .withColumn("covered", F.sequence("bar_day", fill_end_day))
        .select("symbol", "price", "bar_day", F.explode("covered").alias("day"))
        .join(calendar, "day")
        .withColumn("has_bar", F.col("day") == F.col("bar_day"))
        .drop("day", "bar_day")
    )


def select_momentum_holdings(
    filled_prices: DataFrame, months: int = 3, quantile_count: int = 10
) -> DataFrame:
    """Select the top quantile of symbols by return over ``months`` at each rebalancing.

    Defaults to the top decile. The number of holdings is rounded up.
    """
    momentum = F.try_divide("price", F.lag("price", months).over(history_window()))
    candidates = filled_prices.filter("is_rebalancing").withColumn("momentum", momentum)
    candidates = candidates.filter("has_bar AND momentum IS NOT NULL")
    holding_count = F.ceil(F.col("group_size") / quantile_count)
    return (
        with_row_numbers(candidates, ["bar_date"], [F.desc("momentum"), "symbol"])
        .filter(F.col("place") <= holding_count)
        .select("bar_date", "symbol", "momentum", "price", 1 / holding_count)
        .toDF("rebalanced_on", "symbol", "momentum", "entry_price", "weight")
    )


def compute_equity_curve(filled_prices: DataFrame, holdings: DataFrame) -> DataFrame:
    """Compute the daily value of one unit invested in the holdings, or in cash when there are none."""
    days = filled_prices.select(
        "bar_date", "is_rebalancing", "rebalanced_on"
    ).distinct()
    positions = filled_prices.join(holdings, ["symbol", "rebalanced_on"])
    gains = positions.groupBy("bar_date").agg(
        F.avg(F.try_divide("price", "entry_price")).alias("gain")
    )
    holding_counts = holdings.groupBy(F.col("rebalanced_on").alias("bought_on")).count()

    gain = F.coalesce("gain", F.lit(1.0))
    is_rebalancing = F.col("is_rebalancing")
    preceding_window = Window.orderBy("bar_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    capital = F.coalesce(
        F.product(F.when(is_rebalancing, gain)).over(preceding_window), F.lit(1.0)
    )
    entry_date = F.when(is_rebalancing, F.col("bar_date")).otherwise(
        F.col("rebalanced_on")
    )
    return (
        days.withColumn("bought_on", entry_date)
        .join(gains, "bar_date", "left")
        .join(holding_counts, "bought_on", "left")
        .select("bar_date", capital * gain, F.zeroifnull("count"))
        .toDF("bar_date", "equity", "holding_count")
    )


def compute_value_at_risk(
    prices: DataFrame, window_days: int = 100, tail_days: int = 5
) -> DataFrame:
    """Compute daily value at risk by historical simulation over the last ``window_days``.

    ``value_at_risk`` is the smallest of the ``tail_days`` worst losses, and ``expected_shortfall``
    is their mean. Each task pre-aggregates its symbols' returns by day and scenario, which avoids
    replicating every bar once per scenario.
    """
    days = _collect_trading_days(prices)
    calendar = F.broadcast(
        _build_calendar(prices.sparkSession, days).select("bar_date", "day")
    )
    daily_return = F.zeroifnull(
        F.try_divide("price", F.lag("price").over(history_window())) - 1
    )
    returns = prices.join(calendar, "bar_date").withColumn("change", daily_return)
    series = returns.groupBy("symbol").agg(
        F.collect_list(F.struct("day", "change")).alias("bars")
    )
    sum_returns = partial(_sum_scenario_returns, days=len(days), window=window_days)
    partial_sums = series.mapInArrow(
        sum_returns, "day BIGINT, age BIGINT, held BIGINT, change DOUBLE"
    )

    loss = 0 - F.sum("change") / F.sum("held")
    losses = partial_sums.groupBy("day", "age").agg(
        F.sum("held").alias("held"), loss.alias("loss")
    )
    is_historical = F.col("age") >= 0
    loss = F.col("loss")
    tail_losses = F.col("worst")
    sorted_losses = F.sort_array(F.collect_list(F.when(is_historical, loss)), asc=False)
    daily_losses = losses.groupBy("day").agg(
        F.max("held").alias("holding_count"),
        F.slice(sorted_losses, 1, tail_days).alias("worst"),
        F.max(F.when(~is_historical, loss)).alias("next_loss"),
    )
    return daily_losses.join(calendar, "day").select(
        "bar_date",
        "holding_count",
        F.array_min(tail_losses).alias("value_at_risk"),
        (F.aggregate(tail_losses, F.lit(0.0), add) / tail_days).alias(
            "expected_shortfall"
        ),
        "next_loss",
        (F.col("next_loss") > F.array_min(tail_losses)).alias("breached"),
    )


def _sum_scenario_returns(
    batches: Iterable[pa.RecordBatch], days: int, window: int
) -> Iterator[pa.RecordBatch]:
    """Sum the returns of each day's holdings at a lag of ``age`` days; -1 is the next day."""
    report_days = np.arange(window, days)
    lags = np.arange(-1, window)
    holding_counts = np.zeros(len(report_days), np.int64)
    sums = np.zeros((len(report_days), len(lags)))
    for batch in batches:
        for chunk in ragged.chunk_slices(np.full(len(batch), days), _CELLS_PER_BATCH):
            bars = batch["bars"][chunk]
            day, daily_return = (field.to_numpy() for field in bars.flatten().flatten())
            indices = day, ragged.sequence_indices(bars.value_lengths().to_numpy())
            is_held, returns = np.zeros((2, days + 1, len(bars)))
            is_held[indices], returns[indices] = 1, daily_return
            holdings = is_held[report_days] > 0
            holding_counts += holdings.sum(axis=1)
            for column, lag in enumerate(lags):
                sums[:, column] += returns[report_days - lag].sum(
                    axis=1, where=holdings
                )
    row, column = np.nonzero(report_days[:, None] - lags < days)
    scenarios = {
        "day": report_days[row],
        "age": lags[column],
        "held": holding_counts[row],
    }
    yield pa.record_batch(scenarios | {"change": sums[row, column]})


def _collect_trading_days(prices: DataFrame) -> list[date]:
    return sorted(day for (day,) in prices.select("bar_date").distinct().collect())


def _build_calendar(spark: SparkSession, days: list[date]) -> DataFrame:
    rows, rebalanced_on = [], None
    for _, (first_day, *other_days) in groupby(days, lambda day: (day.year, day.month)):
        rows += [
            (first_day, True, rebalanced_on),
            *((day, False, first_day) for day in other_days),
        ]
        rebalanced_on = first_day
    indexed_rows = [(index, *row) for index, row in enumerate(rows)]
    schema = "day INT, bar_date DATE, is_rebalancing BOOLEAN, rebalanced_on DATE"
    return checkpoint(spark.createDataFrame(indexed_rows, schema))
