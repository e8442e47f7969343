"""Cluster symbols into segments by volatility and liquidity."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.functions.values import is_positive
from ticklake.operators.bars import get_daily_closes, daily_return
from ticklake.sources.scratch import checkpoint

FEATURES = ("volatility", "log_volume")

_MAX_INITIALIZATIONS = 20


def extract_symbol_features(daily_bars: DataFrame, min_returns: int = 30) -> DataFrame:
    """Compute the standard deviation of returns and the mean log volume for each symbol."""
    features = (
        get_daily_closes(daily_bars)
        .withColumn("daily_return", daily_return())
        .groupBy("symbol")
        .agg(
            F.count("daily_return").alias("returns"),
            F.stddev_samp("daily_return").alias("volatility"),
            F.avg(F.when(is_positive("volume"), F.log("volume"))).alias("log_volume"),
        )
    )
    has_enough_data = (F.col("returns") >= min_returns) & F.col(
        "log_volume"
    ).isNotNull()
    return features.filter(has_enough_data).drop("returns")


def segment(
    features: DataFrame, num_segments: int = 4, max_unexplained_ratio: float = 0.5
) -> DataFrame:
    """Assign each symbol a ``segment`` using k-means on standardised features.

    A run that leaves a cluster empty, or more than ``max_unexplained_ratio`` of the variance
    within clusters, is treated as a poor local optimum and retried with a new seed.
    """
    features = checkpoint(features)
    distinct_count, count, *moments = features.agg(
        F.count_distinct(*FEATURES),
        F.count("*"),
        *[F.struct(F.avg(name), F.stddev_pop(name)) for name in FEATURES],
    ).first()
    if distinct_count < 2:
        return features.withColumn("segment", F.lit(0))

    scaled_cols = [
        (F.col(name) - mean) / sd
        for name, (mean, sd) in zip(FEATURES, moments)
        if sd > 0
    ]
    points = features.withColumn("features", array_to_vector(F.array(*scaled_cols)))
    k = min(num_segments, distinct_count)
    models = []
    for seed in range(_MAX_INITIALIZATIONS):
        estimator = KMeans(
            k=k, seed=seed, maxIter=100, tol=1e-3, predictionCol="segment"
        )
        models.append(estimator.fit(points))
        if _clustering_cost(models[-1], k) <= (
            0,
            max_unexplained_ratio * count * len(scaled_cols),
        ):
            break
    best_model = min(models, key=lambda model: _clustering_cost(model, k))
    return best_model.transform(points).drop("features")


def _clustering_cost(model: KMeansModel, k: int) -> tuple[int, float]:
    """Return the number of empty clusters and the within-cluster sum of squares."""
    non_empty_count = sum(size > 0 for size in model.summary.clusterSizes)
    return k - non_empty_count, model.summary.trainingCost
