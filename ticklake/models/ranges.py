"""Forecast the next day's price range with a single model pooled across all symbols."""

import logging
from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.models import linear
from ticklake.models.linear import LinearModel
from ticklake.operators.bars import preceding_window, history_window, get_valid_bars
from ticklake.sources import parquet
from ticklake.sources.lake import Lake
from ticklake.sources.scratch import checkpoint

log = logging.getLogger(__name__)

MIN_HISTORY = 20

# Each feature is the mean log range over this many prior bars; None means the full history.
_FEATURE_LOOKBACKS = {
    "last_day": 1,
    "last_week": 5,
    "last_month": MIN_HISTORY,
    "all_history": None,
}

# Ranges outside these limits come from halts or bad prints, and would dominate a mean of logs.
_RANGE_LIMITS = (1e-4, 1.0)

_FALLBACK_MODEL = LinearModel(0.0, {"last_month": 1.0})


def forecast_ranges(daily_bars: DataFrame, test_start: date, lake: Lake) -> DataFrame:
    """Train on bars before ``test_start``, predict the rest, and save the model and its errors."""
    examples = checkpoint(build_range_examples(daily_bars))
    is_test = F.col("bar_date") >= test_start
    model = train(examples.filter(~is_test))
    linear.save(daily_bars.sparkSession, model, lake.model("range"))

    predictions = predict(examples.filter(is_test), model)
    errors = checkpoint(mean_absolute_errors(predictions))
    parquet.replace_table(errors, lake.model("range_errors"))
    log.info("range forecast from %s: %s", test_start, errors.first().asDict())
    return predictions


def build_range_examples(daily_bars: DataFrame) -> DataFrame:
    """Compute each bar's range, ``(high - low) / close``, with features from prior bars only."""
    min_range, max_range = (F.lit(limit) for limit in _RANGE_LIMITS)
    ranges = (
        get_valid_bars(daily_bars, "bar_date")
        .withColumn("actual_range", (F.col("high") - F.col("low")) / F.col("close"))
        .withColumn(
            "log_range",
            F.log(F.least(F.greatest(F.abs("actual_range"), min_range), max_range)),
        )
    )
    features = [
        F.avg("log_range").over(preceding_window(lookback)).alias(name)
        for name, lookback in _FEATURE_LOOKBACKS.items()
    ]
    return ranges.select(
        "symbol",
        "bar_date",
        "actual_range",
        "log_range",
        F.lag("actual_range").over(history_window()).alias("previous_range"),
        F.row_number().over(history_window()).alias("number"),
        *features,
    ).filter(F.col("number") > MIN_HISTORY)


def train(examples: DataFrame) -> LinearModel:
    """Fit a regression of the log range, which estimates the median and so suits absolute error.

    If there are no examples, fall back to predicting the geometric mean of the last month.
    """
    if examples.isEmpty():
        return _FALLBACK_MODEL
    features = list(_FEATURE_LOOKBACKS)
    estimator = LinearRegression(solver="normal", regParam=1e-4)
    return LinearModel.of(
        linear.fit(estimator, examples, features, "log_range"), features
    )


def predict(examples: DataFrame, model: LinearModel) -> DataFrame:
    """Return the actual, previous and predicted range for each example."""
    predicted = F.exp(model.score()).alias("predicted_range")
    return examples.select(
        "symbol", "bar_date", "actual_range", "previous_range", predicted
    )


def mean_absolute_errors(predictions: DataFrame) -> DataFrame:
    """Compute the MAE of the model and of a naive baseline that predicts the previous range."""
    actual = F.col("actual_range")
    return predictions.agg(
        F.count("*").alias("examples"),
        F.avg(F.abs(F.col("predicted_range") - actual)).alias("model_error"),
        F.avg(F.abs(F.col("previous_range") - actual)).alias("baseline_error"),
    )
