"""Linear models: fitted with MLlib, stored as one JSON record and scored without a UDF."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_MODEL_SCHEMA = "intercept DOUBLE, weights MAP<STRING, DOUBLE>"

# Variance in log prices below this threshold is floating-point noise.
_MIN_VARIANCE = 1e-26

# Two features are collinear if their squared correlation is within this tolerance of 1.
_COLLINEARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature column."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def of(cls, fitted_model: Model, features: Sequence[str]) -> "LinearModel":
        """Create an instance from a fitted MLlib model, keying coefficients by feature name."""
        return cls(
            fitted_model.intercept,
            dict(zip(features, fitted_model.coefficients.toArray().tolist())),
        )

    def score(self) -> Column:
        """Return the linear predictor: the intercept plus the weighted sum of the features."""
        terms = (weight * F.col(feature) for feature, weight in self.weights.items())
        return sum(terms, F.lit(self.intercept))

    def probability(self) -> Column:
        """Convert the score from log odds to a probability with the sigmoid function."""
        return 1 / (1 + F.exp(-self.score()))


def fit(
    estimator: Estimator, examples: DataFrame, features: Sequence[str], label: str
) -> Model:
    """Assemble numeric columns into a feature vector and fit an MLlib estimator."""
    inputs = {
        "features": array_to_vector(F.array(*features)),
        "label": F.col(label).cast("double"),
    }
    return estimator.fit(examples.withColumns(inputs))


def are_linearly_independent(col1: str, col2: str) -> Column:
    """Return an aggregate that is true if two features are non-constant and not collinear."""
    variances = F.var_pop(col1), F.var_pop(col2)
    squared_cov = F.covar_pop(col1, col2) ** 2
    both_vary = F.least(*variances) > _MIN_VARIANCE
    return both_vary & (
        squared_cov < (1 - _COLLINEARITY_TOLERANCE) * variances[0] * variances[1]
    )


def save(spark: SparkSession, model: LinearModel | None, path: str) -> None:
    """Overwrite the model at ``path``. Passing None records that no model could be fitted."""
    record = spark.range(1, numPartitions=1)
    if model is not None:
        names = F.lit(list(model.weights))
        weights = F.lit(list(model.weights.values()))
        record = record.withColumns(
            {
                "intercept": F.lit(model.intercept),
                "weights": F.map_from_arrays(names, weights),
            }
        )
    record.write.json(path, mode="overwrite")


def load(spark: SparkSession, path: str) -> LinearModel | None:
    """Load the model written by `save`, or return None if None was saved."""
    intercept, weights = spark.read.json(path, _MODEL_SCHEMA, mode="FAILFAST").first()
    return (
        None
        if intercept is None
        else LinearModel(intercept, dict(sorted(weights.items())))
    )
