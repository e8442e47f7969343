"""Outlier detection for tick prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.functions.times import utc_date
from ticklake.functions.values import has_symbol, is_finite
from ticklake.operators.joins import lookup_join
from ticklake.operators.quantiles import compute_exact_quantiles
from ticklake.operators.ticks import filter_valid_event_time
from ticklake.schemas import TICK_FIELDS
from ticklake.sources.scratch import checkpoint


def find_price_spikes(
    bronze: DataFrame,
    low_ratio: float = 0.8,
    high_ratio: float = 1.25,
    min_ticks: int = 5,
) -> DataFrame:
    """Return ticks whose close is far from the exact median close for their symbol and UTC day.

    The median lies between the minimum and maximum, so a day with a narrow price range cannot have
    a spike. Such days are filtered out first to avoid shuffling their rows.
    """
    keys = ["symbol", "date"]
    valid_ticks = filter_valid_event_time(
        bronze.filter(has_symbol() & is_finite("close"))
    )
    valid_ticks = valid_ticks.withColumn("date", utc_date("event_timestamp"))
    min_close = F.min("close")
    max_close = F.max("close")
    has_wide_range = (
        (min_close <= 0)
        | (F.try_divide(min_close, max_close) < low_ratio)
        | (F.try_divide(max_close, min_close) > high_ratio)
    )
    candidate_days = checkpoint(
        valid_ticks.groupBy(*keys)
        .agg(has_wide_range.alias("is_wide"))
        .filter("is_wide")
    )
    ticks = checkpoint(
        lookup_join(valid_ticks, candidate_days, keys, "left_semi")
        .dropDuplicates([*TICK_FIELDS, "event_timestamp", "date"])
        .select(*keys, "event_timestamp", "close", "volume")
    )
    medians = compute_exact_quantiles(ticks, keys, "close", {"median_close": 0.5})
    has_valid_median = (F.col("row_count") >= min_ticks) & (F.col("median_close") > 0)
    medians = checkpoint(medians.filter(has_valid_median))
    ratio = F.col("close") / F.col("median_close")
    return (
        lookup_join(ticks, medians, keys)
        .select("symbol", "event_timestamp", "close", "volume", "median_close")
        .withColumn("ratio", ratio)
        .filter(~F.col("ratio").between(low_ratio, high_ratio))
    )
