"""Static data quality rules for ticks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.functions.values import has_consistent_range, has_symbol, has_valid_prices
from ticklake.operators.ticks import get_first_arrivals, with_event_time


def violation_conditions() -> dict[str, Column]:
    """Map each rule name to its violation condition, in reporting order."""
    return {
        "no_symbol": _is_false_or_null(has_symbol()),
        "no_time": F.col("event_timestamp").isNull(),
        "future_time": F.col("event_timestamp") > F.col("arrival"),
        "bad_price": _is_false_or_null(has_valid_prices()),
        "bad_range": has_valid_prices() & ~has_consistent_range(),
        "bad_volume": _is_false_or_null(F.col("volume") >= 0),
    }


def validate_ticks(bronze: DataFrame) -> DataFrame:
    """Return each tick with its arrival time, event time and comma-separated ``broken_rules``."""
    violations = [
        F.when(condition, name) for name, condition in violation_conditions().items()
    ]
    ticks = with_event_time(get_first_arrivals(bronze))
    return ticks.withColumn("broken_rules", F.concat_ws(",", *violations))


def passes_all_rules() -> Column:
    """Return a predicate matching the rows of `validate_ticks` that have no violations."""
    return F.col("broken_rules") == ""


def _is_false_or_null(condition: Column) -> Column:
    return ~F.coalesce(condition, F.lit(False))
