"""Approximate aggregations using mergeable sketches whose size is independent of data volume."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions.times import utc_date
from ticklake.functions.values import has_symbol, is_finite
from ticklake.operators.ticks import deduplicate_ticks
from ticklake.schemas import TICK_FIELDS

DAILY_SKETCH_SCHEMA = "ingest_date DATE, row_count BIGINT, ticks BINARY"


def estimate_close_quantiles(bronze: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Estimate each symbol's 5th, 50th and 95th percentile close within ``rank_error`` in rank."""
    ticks = deduplicate_ticks(bronze.filter(has_symbol() & is_finite("close")))
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    sketch = F.percentile_approx(
        "close", list(quantiles.values()), round(1 / rank_error)
    )
    estimates = [sketch[index].alias(name) for index, name in enumerate(quantiles)]
    return ticks.groupBy("symbol").agg(F.count("*").alias("tick_count"), *estimates)


def build_daily_tick_sketches(bronze: DataFrame, precision: int = 14) -> DataFrame:
    """Build one HyperLogLog sketch of ticks per ingestion date (8 kB and 0.8% error by default)."""
    # xxhash64 skips nulls, so add null flags to distinguish the same value in adjacent columns.
    tick_hash = F.xxhash64(*TICK_FIELDS, *[F.isnull(field) for field in TICK_FIELDS])
    return bronze.groupBy(utc_date("ingest_ts").alias("ingest_date")).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(tick_hash, precision).alias("ticks"),
    )


def estimate_distinct_ticks(sketches: DataFrame) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative distinct tick counts from daily sketches."""
    date_window = Window.orderBy(F.unix_date("ingest_date"))
    union = F.hll_union_agg("ticks")
    return sketches.select(
        "ingest_date",
        "row_count",
        F.hll_sketch_estimate("ticks").alias("ticks_day"),
        F.hll_sketch_estimate(union.over(date_window.rangeBetween(-6, 0))).alias(
            "ticks_7day"
        ),
        F.hll_sketch_estimate(union.over(date_window)).alias("ticks_to_date"),
    )


def find_frequent_symbols(bronze: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return all symbols with at least ``min_share`` of a day's rows, and none below half of that.

    The frequent-items sketch is sized to keep its error under a tenth of ``min_share``, and the
    threshold is set halfway between the two bounds.
    """
    top_k = round(2 / min_share)
    max_tracked = round(30 / min_share)
    top_symbols = F.call_function(
        "approx_top_k", F.col("symbol"), F.lit(top_k), F.lit(max_tracked)
    )
    daily_counts = (
        bronze.filter(has_symbol())
        .groupBy(utc_date("ingest_ts").alias("ingest_date"))
        .agg(F.count("*").alias("day_rows"), top_symbols.alias("leaders"))
    )
    symbol_estimates = F.inline("leaders").alias("symbol", "estimated_rows")
    return daily_counts.select("ingest_date", symbol_estimates, "day_rows").filter(
        F.col("estimated_rows") >= 0.75 * min_share * F.col("day_rows")
    )
