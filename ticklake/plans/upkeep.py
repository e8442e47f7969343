"""Queries for incremental table updates and bronze maintenance."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake import schemas
from ticklake.functions import keys
from ticklake.functions.times import utc_date
from ticklake.jobs import housekeeping, incremental, refresh
from ticklake.operators import objects
from ticklake.operators.open_schema import EXTRAS, extra_number
from ticklake.sources import parquet, silver
from ticklake.sources.lake import Lake
from ticklake.sources.objects import read_compacted
from ticklake.sources.tables import read_table

LAST_FULL_REFRESH = datetime(2025, 3, 17, tzinfo=UTC)
LAST_OPEN_REFRESH = date(2025, 2, 12)
LAST_DAILY_UPSERT = datetime(2025, 3, 19, 16, tzinfo=UTC)


def silver_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge topic messages into silver and return the table with new ticks flagged as ``added``."""
    lake = Lake.in_scratch(spark)
    refresh.replace_silver(
        read_table(spark, data_dir, "bronze_ticks"), lake, mergeable=True
    )
    incremental.merge_messages(read_table(spark, data_dir, "tick_messages"), lake)
    merged_df = parquet.coalesce_scan(
        silver.read(spark, lake, schemas.MERGEABLE_SILVER)
    )
    return merged_df.select(*schemas.SILVER_FIELDS, "added")


def silver_symbol_refresh(
    spark: SparkSession, data_dir: str, last_full_refresh: datetime = LAST_FULL_REFRESH
) -> DataFrame:
    """Refresh only the watchlist symbols and report data freshness for every symbol."""
    lake = Lake.in_scratch(spark)
    bronze_df = read_table(spark, data_dir, "bronze_ticks")
    watchlist = read_table(spark, data_dir, "watchlist")
    refresh.replace_silver(
        bronze_df.filter(F.col("ingest_ts") < last_full_refresh), lake
    )
    incremental.refresh_symbols(bronze_df, watchlist, lake)
    refreshed_symbols = watchlist.distinct().withColumn("refreshed", F.lit(True))
    return (
        silver.read(spark, lake)
        .groupBy("symbol")
        .agg(
            F.count("*").alias("row_count"),
            F.max("event_timestamp").alias("last_event"),
        )
        .join(refreshed_symbols, "symbol", "left")
        .fillna({"refreshed": False})
        .select("symbol", "refreshed", "row_count", "last_event")
    )


def silver_schema_evolution(
    spark: SparkSession, data_dir: str, last_full_refresh: date = LAST_OPEN_REFRESH
) -> DataFrame:
    """Run full and watchlist refreshes that preserve extra fields, then summarise each symbol."""
    lake = Lake.in_scratch(spark)
    bronze_objects = read_table(spark, data_dir, "bronze_objects")
    initial_objects = bronze_objects.filter(
        keys.key_name() < last_full_refresh.isoformat()
    )
    refresh.refresh(spark, lake, initial_objects, "open")
    refresh.rebuild_symbols(
        spark, lake, read_table(spark, data_dir, "watchlist"), bronze_objects
    )

    extras = F.from_json(EXTRAS, "MAP<STRING, STRING>")
    extra_field_names = F.array_distinct(F.flatten(F.collect_set(F.map_keys(extras))))
    by_symbol = silver.read(spark, lake).groupBy("symbol")
    return by_symbol.agg(
        F.count("volume").alias("total_records"),
        F.count(extras["venue"]).alias("venue_count"),
        F.avg("close").alias("avg_closing_price"),
        F.avg(extra_number("quote", "bid")).alias("avg_bid"),
        F.array_join(F.sort_array(extra_field_names), ",").alias("extra_fields"),
    )


def gold_daily_upsert(
    spark: SparkSession, data_dir: str, last_upsert: datetime = LAST_DAILY_UPSERT
) -> DataFrame:
    """Upsert ticks ingested since ``last_upsert`` and label each daily row with its change type."""
    lake = Lake.in_scratch(spark)
    bronze_df = read_table(spark, data_dir, "bronze_ticks")
    is_new = F.col("ingest_ts") >= last_upsert
    incremental.upsert_daily(bronze_df.filter(~is_new), lake)
    changes = incremental.upsert_daily(bronze_df.filter(is_new), lake)
    daily_df = incremental.read_daily(spark, lake)
    join_condition = [
        daily_df["symbol"].eqNullSafe(changes["symbol"]),
        daily_df["date"] == changes["date"],
    ]
    labelled_df = daily_df.join(changes, join_condition, "left").select(
        daily_df["*"], "change"
    )
    return labelled_df.fillna({"change": "unchanged"})


def daily_bar_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bar history, merge the latest day's fetches and return all versions."""
    lake = Lake.in_scratch(spark)
    bars = read_table(spark, data_dir, "daily_bars")
    fetch_date = utc_date("fetched_at")
    is_new = fetch_date == bars.agg(F.max(fetch_date)).first()[0]
    incremental.merge_fetches(bars.filter(~is_new), lake)
    incremental.merge_fetches(bars.filter(is_new), lake)
    return incremental.read_versions(spark, lake)


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact single-message objects into large files and return the resulting manifest."""
    lake = Lake.in_scratch(spark)
    housekeeping.compact(read_table(spark, data_dir, "bronze_objects"), lake)
    return objects.manifest(read_compacted(spark, lake))


def bronze_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move expired days of bronze data to the archive tier and summarise each tier by route."""
    lake = Lake.in_scratch(spark)
    housekeeping.load_active_tier(read_table(spark, data_dir, "bronze_ticks"), lake)
    housekeeping.archive_expired(spark, lake)
    return (
        housekeeping.read_tiers(spark, lake)
        .groupBy("tier", keys.route().alias("route"))
        .agg(
            F.count("*").alias("row_count"),
            F.min("ingest_ts").alias("first_ingest"),
            F.max("ingest_ts").alias("last_ingest"),
        )
    )
