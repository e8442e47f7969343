"""Predict the probability that a symbol's next close is higher from its current bar's shape."""

import logging
from datetime import date

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.functions.values import has_consistent_range, has_valid_prices
from ticklake.models import linear
from ticklake.models.linear import LinearModel, are_linearly_independent
from ticklake.models.separation import is_separable
from ticklake.operators.bars import history_window, deduplicate_bars
from ticklake.sources import files
from ticklake.sources.lake import Lake
from ticklake.sources.scratch import checkpoint

log = logging.getLogger(__name__)

FEATURES = ("body", "span")

_MAX_ITERATIONS = 100


def train_if_missing(daily_bars: DataFrame, cutoff_date: date, lake: Lake) -> None:
    """Train and save the model, unless one already exists in the lake."""
    spark = daily_bars.sparkSession
    path = lake.model("direction")
    if not files.exists(spark, f"{path}/_SUCCESS"):
        linear.save(spark, train(daily_bars, cutoff_date), path)


def load(spark: SparkSession, lake: Lake) -> LinearModel | None:
    """Load the model saved by `train_if_missing`."""
    return linear.load(spark, lake.model("direction"))


def train(daily_bars: DataFrame, cutoff_date: date) -> LinearModel | None:
    """Fit a logistic regression on bars before ``cutoff_date``.

    Return None if there is no unique maximum-likelihood estimate.
    """
    bars = deduplicate_bars(
        daily_bars.filter(F.col("bar_date") < cutoff_date), "bar_date"
    )
    label = F.lead("close").over(history_window()) > F.col("close")
    labelled = _with_features(bars).select(*FEATURES, label.alias("rises"))
    examples = checkpoint(labelled.filter(F.col("rises").isNotNull()))

    has_both_labels = F.bool_or("rises") & ~F.bool_and("rises")
    is_identifiable = examples.agg(
        has_both_labels & are_linearly_independent(*FEATURES)
    ).first()[0]
    if not is_identifiable or is_separable(examples, *FEATURES, "rises"):
        log.warning("the bars before %s determine no direction model", cutoff_date)
        return None
    estimator = GeneralizedLinearRegression(
        family="binomial", maxIter=_MAX_ITERATIONS, tol=1e-6
    )
    fitted_model = linear.fit(estimator, examples, FEATURES, "rises")
    if fitted_model.summary.numIterations >= _MAX_ITERATIONS:
        raise ArithmeticError(
            f"the direction model did not converge in {_MAX_ITERATIONS} steps"
        )
    return LinearModel.of(fitted_model, FEATURES)


def score(quotes: DataFrame, model: LinearModel | None) -> DataFrame:
    """Return quotes with valid prices, adding ``up_probability`` (null if there is no model)."""
    probability = F.lit(None).cast("double") if model is None else model.probability()
    return (
        _with_features(quotes).withColumn("up_probability", probability).drop(*FEATURES)
    )


def _with_features(quotes: DataFrame) -> DataFrame:
    features = {"body": _log_ratio("close", "open"), "span": _log_ratio("high", "low")}
    return quotes.filter(has_valid_prices() & has_consistent_range()).withColumns(
        features
    )


def _log_ratio(numerator: str, denominator: str) -> Column:
    return F.log(numerator) - F.log(denominator)
