"""Transform bronze rows into silver ticks.

Rows are duplicates if all seven tick fields are equal, with the timestamp compared as a string.
Revised snapshots and different formats of the same timestamp are therefore distinct ticks.
Grouping on all seven fields avoids skew from hot symbols and allows map-side deduplication.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.functions.times import parse_event_time
from ticklake.functions.values import symbol_or_null
from ticklake.operators.columns import with_column_once
from ticklake.schemas import MEASURE_FIELDS, TICK_FIELDS


def deduplicate_ticks(bronze: DataFrame) -> DataFrame:
    """Return distinct ticks. Nulls compare equal to each other, as do NaNs and signed zeros."""
    return bronze.select(*TICK_FIELDS).distinct()


def count_tick_copies(bronze: DataFrame, *extra_keys: str) -> DataFrame:
    """Group by the tick fields and ``extra_keys``, returning each row count as ``copies``."""
    return bronze.groupBy(*TICK_FIELDS, *extra_keys).agg(F.count("*").alias("copies"))


def get_first_arrivals(bronze: DataFrame) -> DataFrame:
    """Return one row per tick, with its earliest ``ingest_ts`` as ``arrival``."""
    return bronze.groupBy(*TICK_FIELDS).agg(F.min("ingest_ts").alias("arrival"))


def with_event_time(ticks: DataFrame) -> DataFrame:
    """Add ``event_timestamp``, which is null if the timestamp string cannot be parsed."""
    return with_column_once(ticks, "event_timestamp", parse_event_time())


def filter_valid_event_time(ticks: DataFrame) -> DataFrame:
    """Add ``event_timestamp`` and drop rows whose timestamp cannot be parsed."""
    return with_event_time(ticks).filter(F.col("event_timestamp").isNotNull())


def as_silver(ticks: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Project to the silver schema, parsing timestamps and converting empty symbols to null."""
    return with_event_time(ticks).select(
        symbol_or_null(), "event_timestamp", *MEASURE_FIELDS, *extra_cols
    )


def merge_columns(added: bool = False) -> list[Column]:
    """Return columns that preserve the parts of a tick's merge key lost in the silver schema.

    ``added`` distinguishes ticks inserted by a merge from those written by a rebuild.
    """
    return [
        F.col("timestamp").alias("timestamp_text"),
        F.col("symbol").eqNullSafe("").alias("symbol_was_empty"),
        F.lit(added).alias("added"),
    ]


def clean_ticks(bronze: DataFrame, *extra_cols: Column) -> DataFrame:
    """Build silver by deduplicating ticks, then parsing timestamps. Invalid ticks are kept."""
    return as_silver(deduplicate_ticks(bronze), *extra_cols)
