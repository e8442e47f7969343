"""Data profiling for the layers: row counts, column statistics, duplicates and arrival lags."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.functions.times import DAY, parse_event_time, seconds_between, utc_date
from ticklake.functions.values import symbol_or_null
from ticklake.operators.quantiles import compute_exact_quantiles
from ticklake.operators.ticks import count_tick_copies, filter_valid_event_time
from ticklake.schemas import MEASURE_FIELDS


def count_rows_by_layer(bronze: DataFrame) -> DataFrame:
    """Count the rows and non-null symbols in each layer of a refresh, in one pass over bronze."""
    daily_counts = (
        count_tick_copies(bronze)
        .groupBy(symbol_or_null(), utc_date(parse_event_time()).alias("date"))
        .agg(F.sum("copies").alias("bronze"), F.count("*").alias("silver"))
    )
    counts_by_symbol = daily_counts.groupBy("symbol").agg(
        F.sum("bronze").alias("bronze"),
        F.sum("silver").alias("silver"),
        F.lit(1).alias("gold_summary"),
        F.count("date").alias("gold_daily"),
    )
    layer_counts = [
        F.struct(
            F.lit(layer).alias("layer"),
            F.coalesce(F.sum(layer), F.lit(0)).alias("row_count"),
            F.count_if(F.col("symbol").isNotNull() & (F.col(layer) > 0)).alias(
                "symbol_count"
            ),
        )
        for layer in ("bronze", "silver", "gold_summary", "gold_daily")
    ]
    return _aggregate_to_rows(counts_by_symbol, layer_counts)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's data type and exact counts of nulls, NaNs and distinct values."""
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(name)).alias("null_count"),
            F.count_if(F.isnan(name) if data_type == "double" else F.lit(False)).alias(
                "nan_count"
            ),
            F.count_distinct(name).alias("distinct_count"),
        )
        for name, data_type in df.dtypes
    ]
    return _aggregate_to_rows(df, profiles)


def summarize_duplicates(bronze: DataFrame) -> DataFrame:
    """Count each symbol's bronze rows at successive levels of deduplication.

    The levels remove exact duplicates, timestamp format variants and revisions, in that order.
    Each level aggregates the one before it, so bronze is read once.
    """
    quotes = (
        count_tick_copies(bronze)
        .groupBy("symbol", parse_event_time().alias("time"), *MEASURE_FIELDS)
        .agg(F.sum("copies").alias("rows"), F.count("*").alias("ticks"))
    )
    counts_by_symbol = quotes.groupBy("symbol").agg(
        F.sum("rows").alias("bronze_rows"),
        F.sum("ticks").alias("distinct_ticks"),
        F.count("*").alias("distinct_quotes"),
        F.count_distinct("time").alias("distinct_times"),
    )
    duplicate_count = F.col("bronze_rows") - F.col("distinct_ticks")
    return counts_by_symbol.withColumn(
        "repeat_share", duplicate_count / F.col("bronze_rows")
    )


def summarize_arrival_lags(
    bronze: DataFrame, late_after_seconds: int = 5 * DAY
) -> DataFrame:
    """Summarize the lag from event time to ingestion time, in seconds, per ingestion date."""
    lag = F.col("lag")
    lags = filter_valid_event_time(bronze).select(
        utc_date("ingest_ts").alias("ingest_date"),
        seconds_between("event_timestamp", "ingest_ts").alias("lag"),
    )
    extra_aggregates = [
        F.max(lag).alias("max_lag"),
        F.count_if(lag > late_after_seconds).alias("late_count"),
        F.count_if(lag < 0).alias("early_count"),
    ]
    quantiles = {"median_lag": 0.5, "p99_lag": 0.99}
    return compute_exact_quantiles(
        lags, ["ingest_date"], "lag", quantiles, also=extra_aggregates
    )


def _aggregate_to_rows(df: DataFrame, aggregates: list[Column]) -> DataFrame:
    return df.agg(F.array(*aggregates).alias("rows")).select(F.inline("rows"))
