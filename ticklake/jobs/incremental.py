"""Incremental table updates that avoid rebuilding history. All jobs are idempotent."""

from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake import schemas
from ticklake.functions.times import DAY, time_slice
from ticklake.functions.values import all_of, any_of, has_symbol
from ticklake.operators import messages, summaries, ticks, versions
from ticklake.operators.listings import Watchlist, filter_by_watchlist
from ticklake.session import small_file_settings
from ticklake.sources import parquet, silver
from ticklake.sources.journal import JournaledTable
from ticklake.sources.lake import Lake
from ticklake.sources.scratch import checkpoint

_TICK_DEDUP_KEYS = (*schemas.SILVER_FIELDS, "timestamp_text", "symbol_was_empty")
_DAILY_TOTALS_SCHEMA = (
    "symbol STRING, date DATE, "
    "closing_tick STRUCT<event_timestamp TIMESTAMP, volume BIGINT, close DOUBLE>, "
    "daily_high DOUBLE, daily_low DOUBLE, volume BIGINT"
)

# Bound the size of the time predicate by skipping only the widest gaps between the input days.
_MAX_SKIPPED_GAPS = 32


def merge_messages(topic_messages: DataFrame, lake: Lake) -> None:
    """Append new ticks to a mergeable silver table and quarantine invalid messages."""
    spark = topic_messages.sparkSession
    if not silver.is_mergeable(spark, lake):
        raise ValueError(
            f"rebuild {lake.silver} as a mergeable table before merging into it"
        )

    rejects = messages.get_rejected_messages(topic_messages)
    existing_rejects = read_merge_rejects(spark, lake)
    new_rejects = rejects.join(
        existing_rejects, list(schemas.MESSAGE_ID_FIELDS), "left_anti"
    )
    parquet.append(new_rejects, lake.rejects("merge"))

    valid = messages.parse_valid_messages(topic_messages)
    incoming = checkpoint(ticks.clean_ticks(valid, *ticks.merge_columns(added=True)))
    existing = silver.read(spark, lake, schemas.MERGEABLE_SILVER).filter(
        _day_pushdown_filter(incoming)
    )
    join_condition = all_of(
        incoming[field].eqNullSafe(existing[field]) for field in _TICK_DEDUP_KEYS
    )
    with small_file_settings(spark):
        silver.append(incoming.join(existing, join_condition, "left_anti"), lake)


def read_merge_rejects(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the messages quarantined by `merge_messages`, including their raw bytes."""
    return parquet.read_or_empty(spark, lake.rejects("merge"), schemas.REJECT)


def refresh_symbols(bronze_df: DataFrame, symbols: Watchlist, lake: Lake) -> None:
    """Rebuild the given symbols in silver without rewriting other symbols' files."""
    if silver.extra_fields(bronze_df.sparkSession, lake) is not None:
        raise ValueError(
            f"{lake.silver} keeps extra fields, which these rows do not carry"
        )
    selected = filter_by_watchlist(bronze_df.filter(has_symbol()), symbols)
    extra_columns = (
        ticks.merge_columns()
        if silver.is_mergeable(bronze_df.sparkSession, lake)
        else []
    )
    silver.replace_symbols(ticks.clean_ticks(selected, *extra_columns), lake)


def upsert_daily(bronze_df: DataFrame, lake: Lake) -> DataFrame:
    """Upsert ticks into the daily table; return ``symbol, date, change`` for the affected rows.

    Each row stores its closing tick, so it can be re-aggregated with new ticks without reading
    tick history. Only date partitions that contain changes are rewritten.
    """
    incoming = checkpoint(summaries.daily_totals(ticks.as_silver(bronze_df)))
    table = JournaledTable(lake.daily, _DAILY_TOTALS_SCHEMA, "date")
    existing = table.read_for_change(bronze_df.sparkSession).filter(
        _date_partition_filter("date", incoming)
    )
    totals = F.struct("closing_tick", "daily_high", "daily_low", "volume")
    published = F.struct(*summaries.daily_values())
    merged = checkpoint(
        existing.withColumns({"old_totals": totals, "old_published": published})
        .unionByName(incoming, allowMissingColumns=True)
        .groupBy("symbol", "date")
        .agg(
            F.max("closing_tick").alias("closing_tick"),
            F.max("daily_high").alias("daily_high"),
            F.min("daily_low").alias("daily_low"),
            F.max("volume").alias("volume"),
            F.max("old_totals").alias("old_totals"),
            F.max("old_published").alias("old_published"),
        )
    )
    changed_totals = merged.filter(~totals.eqNullSafe(F.col("old_totals")))
    rows_to_write = merged.filter(_date_partition_filter("date", changed_totals))
    columns = ["symbol", "date", *summaries.daily_values(), "closing_tick"]
    table.replace_partitions(rows_to_write.select(*columns))

    change_type = F.when(F.col("old_published").isNull(), "inserted").otherwise(
        "updated"
    )
    changed_rows = merged.filter(~published.eqNullSafe(F.col("old_published")))
    return changed_rows.select("symbol", "date", change_type.alias("change"))


def read_daily(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the daily table maintained by `upsert_daily`."""
    return JournaledTable(lake.daily, schemas.DAILY, "date").read(spark)


def merge_fetches(daily_bars: DataFrame, lake: Lake) -> None:
    """Merge fetches, in any order, into the bar history, rewriting only their date partitions."""
    table = _bar_history_table(lake)
    existing = table.read_for_change(daily_bars.sparkSession).filter(
        _date_partition_filter("bar_date", daily_bars)
    )
    fetches = existing.select(*versions.FETCH_FIELDS).union(
        daily_bars.select(*versions.FETCH_FIELDS)
    )
    table.replace_partitions(versions.build_fetch_history(fetches))


def read_versions(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read all bar versions loaded by `merge_fetches`."""
    return versions.extract_versions(_bar_history_table(lake).read(spark))


def _bar_history_table(lake: Lake) -> JournaledTable:
    return JournaledTable(lake.bar_history, versions.FETCH_HISTORY_SCHEMA, "bar_date")


def _date_partition_filter(date_column: str, df: DataFrame) -> Column:
    """Match the dates present in ``df``, using a literal list to enable partition pruning."""
    epoch_day = F.unix_date(date_column)
    return epoch_day.isin(df.agg(F.collect_set(epoch_day)).first()[0])


def _day_pushdown_filter(incoming: DataFrame) -> Column:
    """Build a Parquet pushdown predicate covering the incoming ticks' days and null timestamps."""
    days = sorted(
        incoming.agg(F.collect_set(time_slice("event_timestamp", DAY))).first()[0]
    )
    widest_gaps = sorted(
        sorted(pairwise(days), key=lambda gap: gap[0] - gap[1])[:_MAX_SKIPPED_GAPS]
    )
    bounds = [*days[:1], *chain(*widest_gaps), *days[-1:]]
    event_time = F.col("event_timestamp")
    return event_time.isNull() | any_of(
        (event_time >= _epoch_day_to_timestamp(first))
        & (event_time < _epoch_day_to_timestamp(last + 1))
        for first, last in zip(bounds[::2], bounds[1::2])
    )


def _epoch_day_to_timestamp(day: int) -> Column:
    return F.timestamp_seconds(F.lit(day * DAY))
