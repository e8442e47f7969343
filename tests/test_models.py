"""Test that models match a reference fit or beat a holdout baseline, without lookahead bias."""

from datetime import date, timedelta
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import (
    FIRST_DAY,
    assert_same_rows,
    utc_timestamp,
    make_daily_bar_rows,
    get_data_file_mtimes,
    make_df,
    collect_rows,
)
from ticklake import schemas
from ticklake.models import (
    anomalies,
    autoregression,
    direction,
    large_moves,
    linear,
    ranges,
    segments,
)
from ticklake.models.separation import is_separable
from ticklake.operators import rules
from ticklake.plans import learning
from ticklake.schemas import PRICE_FIELDS, TICK_FIELDS
from ticklake.sources.tables import read_table

CHANGE_DAY = date(2025, 3, 3)


def collect_column_arrays(df, *columns):
    return np.array(collect_rows(df.select(*columns)), dtype=float).T


def perturb_future_bars(bars_df):
    """Scale high and close prices by 1.5 for bars on or after `CHANGE_DAY`."""
    factor = F.when(F.col("bar_date") >= CHANGE_DAY, 1.5).otherwise(1.0)
    return bars_df.withColumns(
        {column: F.col(column) * factor for column in ("high", "close")}
    )


def shape(quote):
    return [
        1.0,
        np.log(quote["close"] / quote["open"]),
        np.log(quote["high"] / quote["low"]),
    ]


def logistic(log_odds):
    return 1 / (1 + np.exp(-log_odds))


def test_autoregressions_match_least_squares(spark, data_dir):
    expected = []
    for symbol, bars in brute_force.read_bar_histories(data_dir).items():
        log_returns = np.diff(np.log([bar["close"] for bar in bars]))
        if len(log_returns) < 32:
            continue
        design = np.column_stack(
            [np.ones(len(log_returns) - 2), log_returns[1:-1], log_returns[:-2]]
        )
        coefficients, _, rank, _ = np.linalg.lstsq(design, log_returns[2:])
        forecast = float(
            bars[-1]["close"]
            * np.exp(coefficients @ [1, log_returns[-1], log_returns[-2]])
        )
        if rank == 3:
            expected.append(
                (
                    symbol,
                    len(design),
                    *coefficients.tolist(),
                    bars[-1]["bar_date"],
                    forecast,
                )
            )
    assert expected
    assert_same_rows(
        learning.next_close_forecast(spark, data_dir), expected, tolerance=1e-7
    )


def test_autoregression_excludes_symbols_with_rank_deficient_design(spark):
    constant_growth = 100 * 1.01 ** np.arange(60)
    alternating = [10, 11] * 30
    bars_df = make_df(
        spark,
        make_daily_bar_rows("A", constant_growth)
        + make_daily_bar_rows("B", alternating),
        schemas.DAILY_BAR,
    )
    assert autoregression.forecast_next_close(bars_df).isEmpty()


def test_range_forecasts_cover_test_set_and_beat_previous_range_baseline(
    spark, data_dir
):
    def has_positive_prices(bar):
        return all(brute_force.is_positive(bar[field]) for field in PRICE_FIELDS)

    expected = [
        (
            symbol,
            bar["bar_date"],
            *[(b["high"] - b["low"]) / b["close"] for b in (bar, previous_bar)],
        )
        for symbol, bars in brute_force.read_bar_histories(
            data_dir, has_positive_prices
        ).items()
        for previous_bar, bar in pairwise(bars[19:])
        if bar["bar_date"] >= learning.RANGE_TEST_START
    ]
    result_df = learning.range_forecast(spark, data_dir)
    assert_same_rows(result_df.drop("predicted_range"), expected)
    actual, previous, predicted = collect_column_arrays(
        result_df, *result_df.columns[2:]
    )
    assert np.isfinite(predicted).all() and (predicted >= 0).all()
    assert np.abs(predicted - actual).mean() <= 0.95 * np.abs(previous - actual).mean()


def test_saved_range_model_predictions_do_not_depend_on_future_data(
    spark, lake, awkward_dir
):
    bars_df = read_table(spark, awkward_dir, "daily_bars")
    test_start = learning.RANGE_TEST_START
    perturbed_df = ranges.forecast_ranges(
        perturb_future_bars(bars_df), test_start, lake
    )
    saved_model = linear.load(spark, lake.model("range"))
    results = [
        ranges.predict(ranges.build_range_examples(bars_df), saved_model),
        ranges.forecast_ranges(bars_df, test_start, lake),
    ]
    is_unaffected = F.col("bar_date").between(test_start, CHANGE_DAY)
    for result_df in results:
        assert_same_rows(
            *[
                df.filter(is_unaffected).drop("actual_range")
                for df in (result_df, perturbed_df)
            ]
        )


def test_large_move_classifier_labels_examples_and_beats_base_rate(spark, data_dir):
    examples = [
        (symbol, day, abs(daily_return) > 0.02)
        for symbol, returns in brute_force.daily_returns(data_dir).items()
        for day, daily_return in list(returns.items())[20:]
    ]
    test_examples = [
        example for example in examples if example[1] >= learning.LARGE_MOVE_TEST_START
    ]
    months = {day.replace(day=1) for _, day, _ in test_examples}
    training_labels = {
        month: [label for _, day, label in examples if day < month] for month in months
    }
    actual = collect_rows(learning.large_move_classifier(spark, data_dir))

    expected = [
        (*example, len(training_labels[example[1].replace(day=1)]))
        for example in test_examples
    ]
    assert_same_rows([row[:4] for row in actual], expected)
    base_rates = {month: np.mean(labels) for month, labels in training_labels.items()}
    model_brier = np.mean(
        [(probability - label) ** 2 for _, _, label, _, probability in actual]
    )
    baseline_brier = np.mean(
        [
            (base_rates[day.replace(day=1)] - label) ** 2
            for _, day, label in test_examples
        ]
    )
    assert all(0 <= row[4] <= 1 for row in actual) and model_brier < baseline_brier


def test_large_move_probabilities_do_not_depend_on_future_data(
    spark, lake, awkward_dir
):
    bars_df = read_table(spark, awkward_dir, "daily_bars")
    results = [
        large_moves.classify_large_moves(input_df, CHANGE_DAY, lake)
        .filter(F.col("bar_date") == CHANGE_DAY)
        .drop("large_move")
        for input_df in (bars_df, perturb_future_bars(bars_df))
    ]
    assert not results[0].isEmpty()
    assert_same_rows(*results)
    assert spark.read.parquet(lake.model("large_move_errors")).count() == 2


def test_segmentation_converges_to_compact_clusters(spark, data_dir):
    returns = brute_force.daily_returns(data_dir)
    volumes = {
        symbol: [
            bar["volume"] for bar in bars if brute_force.is_positive(bar["volume"])
        ]
        for symbol, bars in brute_force.read_bar_histories(data_dir).items()
    }
    expected = [
        (
            symbol,
            float(np.std([*symbol_returns.values()], ddof=1)),
            float(np.log(volumes[symbol]).mean()),
        )
        for symbol, symbol_returns in returns.items()
        if len(symbol_returns) >= 30 and volumes[symbol]
    ]
    result_df = learning.symbol_segments(spark, data_dir)
    assert_same_rows(result_df.drop("segment"), expected)

    *features, labels = collect_column_arrays(result_df, *segments.FEATURES, "segment")
    points = np.column_stack(
        [(feature - feature.mean()) / feature.std() for feature in features]
    )
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [points[labels == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(points)), labels.astype(int)].sum()
        <= (points**2).sum() / 2
    )


@pytest.mark.parametrize("points", [1, 3, 4])
def test_few_distinct_feature_vectors_get_one_segment_each(spark, points):
    rows = [(f"S{i}", 0.5, float(i % points)) for i in range(12)]
    features_df = make_df(
        spark, rows, "symbol STRING, volatility DOUBLE, log_volume DOUBLE"
    )
    assert {row.segment for row in segments.segment(features_df).collect()} == set(
        range(points)
    )


def test_streaming_scores_match_newtons_method(spark, data_dir):
    def is_training_bar(bar):
        return brute_force.is_sound(bar) and bar["bar_date"] < learning.SERVING_START

    histories = brute_force.read_bar_histories(data_dir, is_training_bar).values()
    bar_pairs = [pair for bars in histories for pair in pairwise(bars)]
    design = np.array([shape(bar) for bar, _ in bar_pairs])
    labels = np.array([next_bar["close"] > bar["close"] for bar, next_bar in bar_pairs])
    coefficients = np.zeros(3)
    for _ in range(30):
        probabilities = logistic(design @ coefficients)
        hessian = design.T * (probabilities * (1 - probabilities)) @ design
        coefficients += np.linalg.solve(hessian, design.T @ (labels - probabilities))

    expected = [
        (
            *map(message.get, (*schemas.MESSAGE_ID_FIELDS, "symbol")),
            float(logistic(shape(message) @ coefficients)),
        )
        for message in filter(
            brute_force.is_sound, brute_force.read_valid_messages(data_dir)
        )
    ]
    assert_same_rows(
        learning.stream_model_scoring(spark, data_dir), expected, tolerance=1e-7
    )


@pytest.mark.parametrize(
    "closes", [[10, 11, 12, 13, 14, 15, 16], [10, 12, 10, 12, 10, 12, 10]]
)
def test_direction_model_is_not_trained_on_linearly_separable_data(spark, lake, closes):
    rows = [
        (
            "AAA",
            FIRST_DAY + timedelta(day),
            11.0,
            20.0 + day**2,
            5.0,
            close,
            1.0,
            utc_timestamp("2025-01-01"),
        )
        for day, close in enumerate(closes)
    ]
    direction.train_if_missing(
        make_df(spark, rows, schemas.DAILY_BAR), date(2025, 1, 1), lake
    )
    assert direction.load(spark, lake) is None


@pytest.mark.parametrize(
    ("height", "separable"), [(0.001, True), (0.0, True), (-0.001, False)]
)
def test_single_point_determines_linear_separability(spark, height, separable):
    rng = np.random.default_rng(8)
    points = [
        (x, 0.25 * x + y_offset, int(y_offset > 0))
        for x, y_offset in rng.normal(size=(2000, 2))
    ]
    points += [(-1.0, -0.25, 0), (1.0, 0.25, 0), (0.5, 0.125 + height, 1)]
    examples_df = make_df(spark, points, "x DOUBLE, y DOUBLE, label INT")
    assert is_separable(examples_df, "x", "y", "label") == separable


def test_saved_direction_model_is_not_retrained(spark, lake, awkward_dir):
    bars_df = read_table(spark, awkward_dir, "daily_bars")
    direction.train_if_missing(bars_df, date(2025, 1, 1), lake)
    original_mtimes = get_data_file_mtimes(lake.model("direction"))
    direction.train_if_missing(bars_df, date(2025, 3, 1), lake)
    assert get_data_file_mtimes(lake.model("direction")) == original_mtimes


def test_anomalies_are_scored_per_symbol(spark, lake):
    rng = np.random.default_rng(2)

    def make_snapshot(symbol, minute, close, volume=1000, lag=timedelta(seconds=2)):
        event_time = utc_timestamp("2025-03-04 10:00") + timedelta(minutes=minute)
        prices = 100.0, max(close, 100.0), min(close, 100.0), close
        return (symbol, event_time.isoformat(), *prices, volume, event_time + lag)

    normal_rows = [
        make_snapshot(
            symbol, minute, 100 * np.exp(rng.normal(0, volatility)), 1000 + minute
        )
        for symbol, volatility in [("CALM", 0.002), ("WILD", 0.08)]
        for minute in range(200)
    ]
    injected_rows = [
        make_snapshot("CALM", 201, 112.0),
        make_snapshot("WILD", 201, 112.0),
        make_snapshot("WILD", 202, 100.0, volume=10**9),
        make_snapshot("CALM", 203, 100.0, lag=timedelta(3)),
    ]
    ranked_df = anomalies.rank_anomalies(
        make_df(spark, normal_rows + injected_rows, schemas.BRONZE), lake
    )
    first, second = ranked_df.filter("is_suspicious").orderBy("place").collect()
    (late,) = ranked_df.filter(
        F.col("lateness_score") >= anomalies.ANOMALY_SCORE_THRESHOLD
    ).collect()
    assert ranked_df.count() == len(normal_rows + injected_rows)
    assert (first.place, first.symbol, first.reason) == (1, "WILD", "volume")
    assert (second.place, second.symbol, second.close) == (2, "CALM", 112.0)
    assert (late.symbol, late.arrival - late.event_timestamp) == ("CALM", timedelta(3))


def test_injected_anomalies_rank_near_top_of_realistic_ticks(spark, lake, market_dir):
    bronze_df = read_table(spark, market_dir, "bronze_ticks")
    valid_df = (
        rules.validate_ticks(bronze_df)
        .filter(rules.passes_all_rules())
        .filter("volume > 0")
    )
    sampled_rows = collect_rows(
        valid_df.select(*TICK_FIELDS, "arrival")
        .orderBy(F.hash(*TICK_FIELDS))
        .limit(100)
    )
    # Synthetic anomalies that the static validation rules do not catch.
    anomalous_rows = [
        (
            (
                symbol,
                timestamp,
                open_price,
                max(high, close * 1.3),
                low,
                close * 1.3,
                volume,
                arrival,
            )
            if i % 2
            else (
                symbol,
                timestamp,
                open_price,
                high,
                low,
                close,
                volume * 1000,
                arrival,
            )
        )
        for i, (
            symbol,
            timestamp,
            open_price,
            high,
            low,
            close,
            volume,
            arrival,
        ) in enumerate(sampled_rows)
    ]
    injected_df = make_df(spark, anomalous_rows, schemas.BRONZE)
    ranked_df = anomalies.rank_anomalies(bronze_df.union(injected_df), lake)
    top_ranked_df = ranked_df.filter(F.col("place") <= 0.02 * ranked_df.count())
    assert (
        top_ranked_df.join(
            injected_df, ["symbol", "close", "volume"], "left_semi"
        ).count()
        >= 90
    )
