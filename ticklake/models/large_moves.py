"""Predict the probability of a large move on a symbol's next trading day, retraining monthly."""

import logging
import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from itertools import accumulate

from pyspark import inheritable_thread_target
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.models import linear
from ticklake.models.linear import LinearModel
from ticklake.operators.bars import (
    compute_daily_returns,
    preceding_window,
    history_window,
)
from ticklake.sources import parquet
from ticklake.sources.lake import Lake
from ticklake.sources.scratch import checkpoint

log = logging.getLogger(__name__)

LARGE_MOVE_THRESHOLD = 0.02
MIN_HISTORY = 20
FEATURES = ("past_odds", "week_size", "month_size")

# Cap absolute returns in the features to limit the effect of splits and bad prints.
_MAX_MOVE = 0.2
_MIN_MEAN_MOVE = 1e-4
_CONCURRENT_FITS = 4

# Round features to bound their cardinality regardless of the number of examples.
_FEATURE_DECIMALS = 1


def classify_large_moves(
    daily_bars: DataFrame, test_start: date, lake: Lake
) -> DataFrame:
    """Predict large moves from ``test_start`` onward and save the monthly error metrics."""
    predictions = walk_forward(checkpoint(build_move_examples(daily_bars)), test_start)
    errors = checkpoint(compute_monthly_errors(predictions))
    parquet.replace_table(errors, lake.model("large_move_errors"))
    for row in sorted(errors.collect()):
        log.info("large-move classifier: %s", row.asDict())
    return predictions.select(
        "symbol", "bar_date", "large_move", "train_count", "probability"
    )


def build_move_examples(daily_bars: DataFrame) -> DataFrame:
    """Label each return as large or not, with features from the symbol's prior returns only."""
    abs_return = F.abs("daily_return")
    prior_count = F.row_number().over(history_window()) - 1
    prior_large_count = F.count_if(abs_return > LARGE_MOVE_THRESHOLD).over(
        preceding_window()
    )

    def log_mean_abs_return(lookback: int) -> Column:
        mean = F.avg(F.least(abs_return, F.lit(_MAX_MOVE))).over(
            preceding_window(lookback)
        )
        return F.log(mean + _MIN_MEAN_MOVE)

    examples = compute_daily_returns(daily_bars).select(
        "symbol",
        "bar_date",
        F.trunc("bar_date", "month").alias("month"),
        (abs_return > LARGE_MOVE_THRESHOLD).alias("large_move"),
        prior_count.alias("earlier"),
        F.log((prior_large_count + 1) / (prior_count - prior_large_count + 1)).alias(
            "past_odds"
        ),
        log_mean_abs_return(5).alias("week_size"),
        log_mean_abs_return(MIN_HISTORY).alias("month_size"),
    )
    scale = 10**_FEATURE_DECIMALS
    rounded_features = {
        feature: F.rint(F.col(feature) * scale) / scale for feature in FEATURES
    }
    return (
        examples.filter(F.col("earlier") >= MIN_HISTORY)
        .withColumns(rounded_features)
        .drop("earlier")
    )


def walk_forward(examples: DataFrame, test_start: date) -> DataFrame:
    """Score each month with a model trained on all prior months, and include their base rate.

    Identical examples are aggregated into weighted rows, so each optimizer pass scans only those.
    """
    grouped = examples.groupBy("month", *FEATURES, "large_move").agg(
        F.count("*").alias("weight")
    )
    weighted_examples = checkpoint(grouped)
    positive_weight = F.sum(F.when(F.col("large_move"), F.col("weight")).otherwise(0))
    totals = (
        weighted_examples.groupBy("month")
        .agg(F.sum("weight"), positive_weight)
        .collect()
    )
    months, counts, positive_counts = zip(*sorted(totals)) if totals else ((), (), ())
    folds = zip(
        months, accumulate(counts, initial=0), accumulate(positive_counts, initial=0)
    )
    test_folds = [fold for fold in folds if fold[0] >= test_start.replace(day=1)]

    @inheritable_thread_target(examples.sparkSession)
    def build_fold_prediction(fold: tuple[date, int, int]) -> Column:
        month, count, positives = fold
        model = _train(
            weighted_examples.filter(F.col("month") < month), count, positives
        )
        prediction = _prediction_struct(
            count, model.probability(), positives / count if count else 0.5
        )
        return F.when(F.col("month") == month, prediction)

    with ThreadPoolExecutor(_CONCURRENT_FITS) as pool:
        fold_predictions = list(pool.map(build_fold_prediction, test_folds))
    prediction = F.coalesce(*fold_predictions, _prediction_struct(0, F.lit(0.5), 0.5))
    scored = examples.filter(F.col("bar_date") >= test_start).withColumn(
        "outcome", prediction
    )
    return scored.select("symbol", "bar_date", "month", "large_move", "outcome.*")


def compute_monthly_errors(predictions: DataFrame) -> DataFrame:
    """Compute monthly Brier scores for the model and a baseline of the training base rate."""
    actual = F.col("large_move").cast("double")
    return predictions.groupBy("month").agg(
        F.count("*").alias("examples"),
        F.avg((F.col("probability") - actual) ** 2).alias("model_error"),
        F.avg((F.col("train_share") - actual) ** 2).alias("baseline_error"),
    )


def _train(weighted_examples: DataFrame, count: int, positives: int) -> LinearModel:
    if positives in (0, count):
        return LinearModel(math.log((positives + 1) / (count - positives + 1)), {})
    # The regularization is equivalent to a fixed prior, so it weakens as the training set grows.
    estimator = LogisticRegression(
        regParam=1 / count, maxIter=30, tol=1e-4, weightCol="weight"
    )
    return LinearModel.of(
        linear.fit(estimator, weighted_examples, FEATURES, "large_move"), FEATURES
    )


def _prediction_struct(
    train_count: int, probability: Column, base_rate: float
) -> Column:
    return F.struct(
        F.lit(train_count).cast("long").alias("train_count"),
        probability.alias("probability"),
        F.lit(base_rate).alias("train_share"),
    )
