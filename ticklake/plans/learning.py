"""Model training and inference queries."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ticklake.models import (
    anomalies,
    autoregression,
    direction,
    large_moves,
    ranges,
    segments,
)
from ticklake.sources.lake import Lake
from ticklake.sources.tables import read_table
from ticklake.streaming.replay import read_replay_source, replay
from ticklake.streaming.scoring import read_scores, start_scoring

RANGE_TEST_START = date(2025, 2, 1)
LARGE_MOVE_TEST_START = date(2025, 1, 1)
SERVING_START = date(2025, 3, 28)


def next_close_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a small autoregressive model per symbol and forecast the next close."""
    return autoregression.forecast_next_close(read_table(spark, data_dir, "daily_bars"))


def range_forecast(
    spark: SparkSession, data_dir: str, test_from: date = RANGE_TEST_START
) -> DataFrame:
    """Return predicted and actual daily price ranges for the held-out test period."""
    bars = read_table(spark, data_dir, "daily_bars")
    return ranges.forecast_ranges(bars, test_from, Lake.in_scratch(spark))


def large_move_classifier(
    spark: SparkSession, data_dir: str, test_from: date = LARGE_MOVE_TEST_START
) -> DataFrame:
    """Predict the daily probability of a move above 2% with a model trained on earlier months."""
    bars = read_table(spark, data_dir, "daily_bars")
    return large_moves.classify_large_moves(bars, test_from, Lake.in_scratch(spark))


def symbol_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols into four segments by volatility and liquidity."""
    return segments.segment(
        segments.extract_symbol_features(read_table(spark, data_dir, "daily_bars"))
    )


def stream_model_scoring(
    spark: SparkSession, data_dir: str, train_before: date = SERVING_START
) -> DataFrame:
    """Train a model on daily bars to predict a higher next close, then score each streamed tick."""
    lake = Lake.in_scratch(spark)
    direction.train_if_missing(
        read_table(spark, data_dir, "daily_bars"), train_before, lake
    )
    replay(
        partial(start_scoring, lake=lake),
        read_replay_source(spark, data_dir, "tick_messages"),
    )
    return read_scores(spark, lake)


def tick_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticks that pass rule-based validation but are most anomalous for their symbol."""
    bronze_df = read_table(spark, data_dir, "bronze_ticks")
    return anomalies.rank_anomalies(bronze_df, Lake.in_scratch(spark))
