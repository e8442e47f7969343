"""Test approximate and iterative queries against exact brute-force results."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta
from fractions import Fraction
from statistics import mean, pvariance

import numpy as np
import pytest

from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_daily_bar_rows,
    make_df,
    collect_rows,
    tick,
    write_tables,
)
from ticklake import schemas
from ticklake.operators import clipping, neighbours, sketches
from ticklake.plans import markets, prices, quality
from ticklake.sources.tables import read_table


def closes_by_symbol(data_dir):
    rows = brute_force.read_records(data_dir, "bronze_ticks")
    distinct_ticks = {brute_force.tick_identity(row): row for row in rows}.values()
    valid_ticks = [
        row
        for row in distinct_ticks
        if row["symbol"] and brute_force.is_finite(row["close"])
    ]
    groups = brute_force.group_by(valid_ticks, lambda row: row["symbol"])
    return {
        symbol: sorted(row["close"] for row in rows) for symbol, rows in groups.items()
    }


def rows_by_arrival_day(data_dir):
    rows = brute_force.read_records(data_dir, "bronze_ticks")
    return brute_force.group_by(rows, lambda row: row["ingest_ts"].date())


def expected_clipped_stats(closes):
    """Sigma-clip in exact arithmetic; return inlier and outlier counts and inlier mean, min, max."""
    values = [Fraction(close) for close in closes]
    while True:
        mean_close, variance = mean(values), pvariance(values)
        inliers = [
            close for close in values if (close - mean_close) ** 2 <= 16 * variance
        ]
        if len(inliers) == len(values):
            return (
                len(values),
                len(closes) - len(values),
                *map(float, (mean_close, min(values), max(values))),
            )
        values = inliers


def check_neighbours(actual, data_dir):
    symbols, _, vectors = brute_force.normalized_return_vectors(data_dir)
    similarity = {
        a: dict(zip(symbols, row)) for a, row in zip(symbols, vectors @ vectors.T)
    }
    expected_pairs = set()
    for symbol, scores in similarity.items():
        ranked = sorted(
            (-score, neighbour)
            for neighbour, score in scores.items()
            if neighbour != symbol
        )
        expected_pairs |= {
            (symbol, neighbour)
            for neg_score, neighbour in ranked[:5]
            if -neg_score >= 0.7
        }

    assert expected_pairs
    assert len(expected_pairs - {row[:2] for row in actual}) <= 0.1 * len(
        expected_pairs
    )
    assert max(Counter(row[0] for row in actual).values()) <= 5
    for symbol, neighbour, score in actual:
        assert symbol != neighbour and 0.7 <= score == pytest.approx(
            similarity[symbol][neighbour]
        )


def test_close_quantile_rank_error_is_within_one_percent(spark, data_dir):
    closes = closes_by_symbol(data_dir)
    actual = collect_rows(prices.approx_close_quantiles(spark, data_dir))
    assert_same_rows(
        [row[:2] for row in actual], [(s, len(c)) for s, c in closes.items()]
    )
    for symbol, count, *estimates in actual:
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates):
            left, right = (
                bisect_fn(closes[symbol], estimate)
                for bisect_fn in (bisect_left, bisect_right)
            )
            ranks = range(left + 1, right + 1)
            assert any(
                abs(rank - quantile * count) <= 0.01 * count + 1 for rank in ranks
            )


def test_distinct_tick_estimates_are_within_five_percent(spark, data_dir):
    rows_by_day = rows_by_arrival_day(data_dir)
    tick_ids = {
        day: set(map(brute_force.tick_identity, rows))
        for day, rows in rows_by_day.items()
    }
    actual = collect_rows(quality.approx_distinct_ticks(spark, data_dir))
    assert_same_rows(
        [row[:2] for row in actual],
        [(day, len(rows)) for day, rows in rows_by_day.items()],
    )
    for end, _, *estimates in actual:
        for start, estimate in zip(
            (end, end - timedelta(6), min(rows_by_day)), estimates
        ):
            exact_count = len(
                set().union(
                    *[tick_ids[day] for day in rows_by_day if start <= day <= end]
                )
            )
            assert estimate == pytest.approx(exact_count, rel=0.05, abs=2)


def test_busiest_symbol_estimates_are_within_error_bounds(spark, data_dir):
    actual = collect_rows(quality.approx_busiest_symbols(spark, data_dir))
    actual_by_day = brute_force.group_by(actual, lambda row: row[0])
    for day, rows in rows_by_arrival_day(data_dir).items():
        exact_counts = Counter(row["symbol"] for row in rows if row["symbol"])
        heavy_hitters = {
            symbol
            for symbol, count in exact_counts.items()
            if count >= 0.01 * exact_counts.total()
        }
        assert heavy_hitters <= {row[1] for row in actual_by_day.get(day, ())}
        for _, symbol, estimate, total in actual_by_day.get(day, ()):
            assert total == exact_counts.total()
            assert (
                abs(estimate - exact_counts[symbol])
                <= 0.005 * total
                <= exact_counts[symbol]
            )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    symbols = [f"S{i}" for i in range(19_701)] + ["BUSY"] * 200 + ["QUIET"] * 99
    (actual,) = sketches.find_frequent_symbols(
        make_df(spark, map(tick, symbols), schemas.BRONZE)
    ).collect()
    assert actual.symbol == "BUSY" and actual.estimated_rows == pytest.approx(
        200, abs=100
    )


def test_clipped_means_match_exact_arithmetic(spark, data_dir):
    expected = [
        (symbol, *expected_clipped_stats(closes))
        for symbol, closes in closes_by_symbol(data_dir).items()
    ]
    assert_same_rows(prices.clipped_mean_close(spark, data_dir), expected)


@pytest.mark.parametrize("tail_closes", [1, 3, 1000])
def test_clipping_is_independent_of_tail_size(spark, tail_closes):
    closes = {
        "PEELED": [10.0 + i % 5 for i in range(60)] + [1e2, 1e4, -1e6],
        "ON_THE_LIMIT": [0.1] * 16 + [0.7],
        "PAST_THE_LIMIT": [0.1] * 17 + [0.7],
        "FLAT": [0.1] * 30,
        "HUGE": [10.0 + i / 100 for i in range(100)] + [1e200, 1.7e308, -1.7e308],
        "TINY": [1e-200] * 40 + [0.0, 1e-190],
    }
    rows = [tick(s, close=c, volume=n) for s in closes for n, c in enumerate(closes[s])]
    bronze_df = make_df(spark, rows, schemas.BRONZE)
    actual_df = clipping.compute_clipped_mean_close(bronze_df, tail_closes=tail_closes)
    assert_same_rows(
        actual_df,
        [
            (symbol, *expected_clipped_stats(values))
            for symbol, values in closes.items()
        ],
    )


def test_return_factors_match_exact_svd(spark, data_dir):
    symbols, days, vectors = brute_force.normalized_return_vectors(data_dir)
    _, singular_values, factors = np.linalg.svd(vectors, full_matrices=False)
    expected = [
        (i + 1, day, float(weight), float(singular_values[i] ** 2 / len(symbols)))
        for i, factor in enumerate(factors[:3])
        for day, weight in zip(days, factor * np.sign(max(factor, key=abs)))
    ]
    assert_same_rows(markets.return_factors(spark, data_dir), expected, tolerance=1e-7)


def test_similar_symbols_match_all_pairs_search(spark, data_dir):
    check_neighbours(
        collect_rows(markets.approx_similar_symbols(spark, data_dir)), data_dir
    )


def test_lsh_finds_neighbours_in_realistic_market(spark, large_market_dir):
    assert neighbours.choose_lsh_parameters(1, 1024, 0.7, 0.03)[0] >= 4
    actual_df = markets.approx_similar_symbols(spark, large_market_dir)
    check_neighbours(collect_rows(actual_df), large_market_dir)


def test_lsh_finds_neighbours_with_many_buckets(spark, tmp_path):
    rng = np.random.default_rng(1)
    returns = 0.01 * rng.normal(size=(40, 1, 80)) + 0.006 * rng.normal(size=(40, 6, 80))
    closes = 100 * np.exp(returns.reshape(-1, 80).cumsum(axis=1))
    bars = [
        bar
        for i, series in enumerate(closes)
        for bar in make_daily_bar_rows(f"S{i}", series)
    ]
    data_dir = write_tables(tmp_path, daily_bars=bars)
    actual_df = neighbours.find_similar_symbols(
        read_table(spark, data_dir, "daily_bars"), bucket_symbols=16
    )
    check_neighbours(collect_rows(actual_df), data_dir)
