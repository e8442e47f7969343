"""Data quality queries that profile and audit the feed."""

from pyspark.sql import DataFrame, SparkSession

from ticklake.jobs import validation
from ticklake.operators import (
    coverage,
    objects,
    outliers,
    profiles,
    quotes,
    reconciliation,
    sequences,
    sketches,
    summaries,
    ticks,
)
from ticklake.schemas import TICK_FIELDS
from ticklake.sources import parquet
from ticklake.sources.lake import Lake
from ticklake.sources.tables import read_table, read_tables


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and symbols in bronze, silver and the two gold tables."""
    return profiles.count_rows_by_layer(read_table(spark, data_dir, "bronze_ticks"))


def silver_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each silver column's data type and its null, NaN and distinct counts."""
    return profiles.profile_columns(
        ticks.clean_ticks(read_table(spark, data_dir, "bronze_ticks"))
    )


def bronze_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fields and JSON types in raw objects to catch schema drift upstream of silver."""
    return objects.field_census(read_table(spark, data_dir, "bronze_objects"))


def bronze_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw objects that are missed by the silver load, unreadable or in the wrong directory."""
    return objects.key_problems(read_table(spark, data_dir, "bronze_objects"))


def tick_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate ticks against the data quality rules and return the quarantined records."""
    lake = Lake.in_scratch(spark)
    validation.validate(read_table(spark, data_dir, "bronze_ticks"), lake)
    return validation.read_quarantined(spark, lake).select(*TICK_FIELDS, "broken_rules")


def gold_summary_distortion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact of invalid ticks on each symbol's gold summary metrics."""
    return summaries.summary_distortion(read_table(spark, data_dir, "bronze_ticks"))


def watchlist_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List watchlist symbols the publisher silently skips, with reasons and suggested spellings."""
    return quotes.audit_watchlist(
        *read_tables(spark, data_dir, "minute_bars", "watchlist")
    )


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise duplicates, timestamp format variants and revisions in bronze for each symbol."""
    return profiles.summarize_duplicates(read_table(spark, data_dir, "bronze_ticks"))


def archive_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the topic with bronze, reporting archived, duplicated, lost and pending ticks."""
    tables = read_tables(spark, data_dir, "tick_messages", "bronze_ticks")
    return reconciliation.reconcile_archive(*tables)


def unarchived_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find topic ticks missing from bronze so that they can be imported before they expire."""
    tables = read_tables(spark, data_dir, "tick_messages", "bronze_ticks")
    return reconciliation.unarchived_ticks(*tables)


def close_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each day's last polled close with the provider's final bar."""
    tables = read_tables(spark, data_dir, "bronze_ticks", "daily_bars", "listings")
    return reconciliation.reconcile_closes(*tables)


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than 15 minutes in each exchange's feed during trading hours."""
    tables = read_tables(spark, data_dir, "bronze_ticks", "listings", "market_sessions")
    return coverage.feed_outages(*tables)


def missing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of trading days that need a backfill because a symbol has no usable bar."""
    tables = read_tables(spark, data_dir, "daily_bars", "listings", "market_sessions")
    return coverage.missing_sessions(*tables)


def arrival_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise daily tick arrival lag to help choose a streaming watermark."""
    return profiles.summarize_arrival_lags(read_table(spark, data_dir, "bronze_ticks"))


def stale_quote_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of five or more consecutive deliveries of an unchanged quote."""
    return sequences.stale_runs(read_table(spark, data_dir, "bronze_ticks"))


def snapshot_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find snapshots whose cumulative volume decreased, indicating out-of-order or corrupt data."""
    return sequences.volume_regressions(read_table(spark, data_dir, "bronze_ticks"))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closes more than 20% below or 25% above the symbol's daily median."""
    return outliers.find_price_spikes(read_table(spark, data_dir, "bronze_ticks"))


def approx_distinct_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily tick cardinality sketches and use them to estimate the silver row count."""
    path = Lake.in_scratch(spark).path("tick_sketches")
    daily_sketches = sketches.build_daily_tick_sketches(
        read_table(spark, data_dir, "bronze_ticks")
    )
    parquet.replace_table(daily_sketches, path)
    return sketches.estimate_distinct_ticks(
        parquet.read(spark, path, sketches.DAILY_SKETCH_SCHEMA)
    )


def approx_busiest_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbols that account for roughly 1% or more of a day's feed."""
    return sketches.find_frequent_symbols(read_table(spark, data_dir, "bronze_ticks"))
