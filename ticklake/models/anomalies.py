"""Per-symbol anomaly detection for ticks that pass validation.

A symbol's profile holds the median and spread of each feature. A tick's anomaly score is its
largest absolute robust z-score: the distance from the median, scaled to equal standard deviations
for normally distributed values. Quantile-based spreads keep outliers from inflating the profile.
A late tick can still be correct, so arrival lag is scored separately and excluded from the ranking.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.functions.times import HOUR, seconds_between, utc_date
from ticklake.operators import rules
from ticklake.operators.joins import lookup_join
from ticklake.operators.ranking import with_row_numbers
from ticklake.schemas import SILVER_FIELDS
from ticklake.sources import parquet
from ticklake.sources.lake import Lake
from ticklake.sources.scratch import checkpoint

# Minimum spread per feature, so that low-variance symbols are not flagged for noise.
MIN_SPREADS = {
    "price_level": 0.005,
    "move_from_open": 0.005,
    "day_range": 0.005,
    "volume": 0.5,
    "arrival_lag": 0.5,
}

# Spreads use the 5th and 95th percentiles, 1.645 standard deviations either side of the median.
_QUANTILES = [0.05, 0.5, 0.95]
_P95_Z_SCORE = 1.645
_SKETCH_ACCURACY = 1_000

# Symbols with fewer ticks fall back to the median spreads of the symbols that have enough.
_MIN_TICKS = 30

ANOMALY_SCORE_THRESHOLD = 6.0


def rank_anomalies(
    bronze: DataFrame, lake: Lake, score_threshold: float = ANOMALY_SCORE_THRESHOLD
) -> DataFrame:
    """Fit and save the profiles, then rank valid ticks; ``place`` 1 is the most anomalous."""
    ticks = extract_tick_features(bronze)
    fitted_profiles = fit_profiles(ticks)
    parquet.replace_table(fitted_profiles, lake.model("tick_profiles"))
    profiles = parquet.read(
        bronze.sparkSession, lake.model("tick_profiles"), fitted_profiles.schema
    )
    scored = score_ticks(ticks, profiles)
    is_suspicious = (F.col("score") >= score_threshold).alias("is_suspicious")
    ranked = with_row_numbers(scored, [], [F.desc("score"), *SILVER_FIELDS, "arrival"])
    return ranked.select("place", *scored.columns, is_suspicious)


def extract_tick_features(bronze: DataFrame) -> DataFrame:
    """Return the ticks that pass validation, with log-scaled features in the ``traits`` struct."""
    valid_ticks = (
        rules.validate_ticks(bronze)
        .filter(rules.passes_all_rules())
        .select(*SILVER_FIELDS, "arrival")
    )
    ticks = checkpoint(valid_ticks).withColumn("date", utc_date("event_timestamp"))
    median_close = F.percentile_approx("close", 0.5, _SKETCH_ACCURACY).alias(
        "day_close"
    )
    daily_medians = checkpoint(ticks.groupBy("symbol", "date").agg(median_close))
    features = F.struct(
        (F.log("close") - F.log("day_close")).alias("price_level"),
        (F.log("close") - F.log("open")).alias("move_from_open"),
        (F.log("high") - F.log("low")).alias("day_range"),
        F.log1p("volume").alias("volume"),
        F.log1p(seconds_between("event_timestamp", "arrival") / HOUR).alias(
            "arrival_lag"
        ),
    )
    enriched = lookup_join(ticks, daily_medians, ["symbol", "date"])
    return enriched.select(*SILVER_FIELDS, "arrival", features.alias("traits"))


def fit_profiles(ticks: DataFrame) -> DataFrame:
    """Compute the ``median`` and the spreads ``below`` and ``above`` it per symbol and feature."""
    quantile_aggs = [
        F.percentile_approx(f"traits.{feature}", _QUANTILES, _SKETCH_ACCURACY).alias(
            feature
        )
        for feature in MIN_SPREADS
    ]
    symbol_stats = checkpoint(
        ticks.groupBy("symbol").agg(F.count("*").alias("ticks"), *quantile_aggs)
    )
    has_enough_ticks = F.col("ticks") >= _MIN_TICKS
    half_widths = [
        F.percentile_approx((F.col(feature)[2] - F.col(feature)[0]) / 2, 0.5).alias(
            feature
        )
        for feature in MIN_SPREADS
    ]
    median_widths = symbol_stats.filter(has_enough_ticks).agg(*half_widths).first()

    def estimate_spread(feature: str, width: Column) -> Column:
        fallback_width = F.when(~has_enough_ticks, F.lit(median_widths[feature]))
        stddev = F.coalesce(fallback_width, width) / _P95_Z_SCORE
        return F.greatest(stddev, F.lit(MIN_SPREADS[feature]))

    def build_profile(feature: str) -> Column:
        low, median, high = (F.col(feature)[i] for i in range(3))
        below = estimate_spread(feature, median - low)
        above = estimate_spread(feature, high - median)
        return F.struct(
            median.alias("median"), below.alias("below"), above.alias("above")
        )

    feature_profiles = F.struct(
        *[build_profile(feature).alias(feature) for feature in MIN_SPREADS]
    )
    return symbol_stats.select("symbol", "ticks", feature_profiles.alias("usual"))


def score_ticks(ticks: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute each tick's ``score``, top-scoring feature (``reason``) and ``lateness_score``."""

    def compute_z_score(feature: str) -> Column:
        profile = F.col("usual")[feature]
        deviation = F.col("traits")[feature] - profile["median"]
        if feature == "volume":
            # Volume is cumulative over the day, so low values are expected until the price moves.
            deviation = F.greatest(
                deviation, F.when(F.col("high") == F.col("low"), 0.0)
            )
        return F.greatest(deviation / profile["above"], -deviation / profile["below"])

    z_scores = {
        feature: compute_z_score(feature)
        for feature in MIN_SPREADS
        if feature != "arrival_lag"
    }
    max_score = F.greatest(*z_scores.values())
    reason = F.coalesce(
        *[F.when(score == max_score, feature) for feature, score in z_scores.items()]
    )
    score_columns = {
        "score": max_score,
        "reason": reason,
        "lateness_score": compute_z_score("arrival_lag"),
    }
    scored = lookup_join(ticks, profiles, ["symbol"]).withColumns(score_columns)
    return scored.select(*SILVER_FIELDS, "arrival", *score_columns)
