"""Timestamp parsing, formatting and bucketing, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticklake.functions.values import ColumnOrName, as_column

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_HOUR_MINUTE_PATTERN = r"[ T]\d\d:\d\d"
_SECONDS_PATTERN = r":\d\d(?:\.\d+)?"
_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def parse_event_time(column: str = "timestamp") -> Column:
    """Parse an ISO 8601 date or datetime, defaulting to UTC. Return null for invalid input.

    Missing seconds and offsets are filled in before casting. A plain Spark cast would use the
    session time zone and assign today's date to a time-only string.
    """
    return F.expr(rf"""
        try_cast(CASE
            WHEN `{column}` RLIKE r'^\s*{_DATE_PATTERN}{_HOUR_MINUTE_PATTERN}{_SECONDS_PATTERN}{_OFFSET_PATTERN}\s*\z'
                THEN `{column}`
            WHEN `{column}` RLIKE r'^\s*{_DATE_PATTERN}{_HOUR_MINUTE_PATTERN}{_SECONDS_PATTERN}\s*\z'
                THEN `{column}` || 'Z'
            WHEN `{column}` RLIKE r'^\s*{_DATE_PATTERN}\s*\z'
                THEN regexp_substr(`{column}`, r'{_DATE_PATTERN}') || ' 00:00:00Z'
            WHEN `{column}` RLIKE r'^\s*{_DATE_PATTERN}{_HOUR_MINUTE_PATTERN}{_OFFSET_PATTERN}?\s*\z'
                THEN regexp_substr(`{column}`, r'{_DATE_PATTERN}{_HOUR_MINUTE_PATTERN}') || ':00'
                    || coalesce(regexp_substr(`{column}`, r'(?<={_HOUR_MINUTE_PATTERN}){_OFFSET_PATTERN}'), 'Z')
        END AS TIMESTAMP)
    """)


def time_slice(timestamp: ColumnOrName, bucket_seconds: int | Column) -> Column:
    """Return the index of the time bucket containing the timestamp, counted from the epoch."""
    return F.floor(F.unix_seconds(timestamp) / bucket_seconds)


def floor_time(timestamp: ColumnOrName, bucket_seconds: int | Column) -> Column:
    """Round the timestamp down to the start of its UTC-aligned time bucket."""
    return F.timestamp_seconds(time_slice(timestamp, bucket_seconds) * bucket_seconds)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed microseconds, negative if ``end`` precedes ``start``."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time in fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the timestamp's calendar date in UTC."""
    return F.date_from_unix_date(time_slice(timestamp, DAY).cast("int"))


def local_date(timestamp: ColumnOrName, zone: ColumnOrName) -> Column:
    """Return the timestamp's calendar date in the time zone given by the ``zone`` column."""
    return utc_date(F.from_utc_timestamp(timestamp, as_column(zone)))


def is_known_zone(zone: ColumnOrName) -> Column:
    """Check that the time zone ID is valid; Spark's time functions fail on unknown IDs."""
    zone_id = F.try_reflect(F.lit("java.time.ZoneId"), F.lit("of"), as_column(zone))
    return zone_id.isNotNull()


def format_utc_timestamp(timestamp: ColumnOrName) -> Column:
    """Format the timestamp in UTC with second precision, e.g. ``2025-04-04 19:59:00+00:00``."""
    return F.concat(_format_utc_datetime(timestamp), F.lit("+00:00"))


def format_local_midnight(date: ColumnOrName, zone: ColumnOrName) -> Column:
    """Local midnight with the offset in force then, like ``2025-03-04 00:00:00-05:00``."""
    local_epoch_seconds = F.unix_date(date).cast("long") * DAY
    midnight = F.to_utc_timestamp(
        F.timestamp_seconds(local_epoch_seconds), as_column(zone)
    )
    offset = local_epoch_seconds - F.unix_seconds(midnight)
    return F.format_string(
        "%s 00:00:00%s%02d:%02d",
        as_column(date).cast("string"),
        F.when(offset < 0, "-").otherwise("+"),
        F.floor(F.abs(offset) / HOUR),
        F.floor(F.abs(offset) % HOUR / MINUTE),
    )


def format_filename_timestamp(timestamp: ColumnOrName) -> Column:
    """Format the timestamp in UTC for use in a file name, e.g. ``2025-03-28_14-05-09-123000``."""
    micros = F.pmod(F.unix_micros(timestamp), F.lit(MICROS_PER_SECOND)).cast("string")
    formatted_datetime = F.translate(_format_utc_datetime(timestamp), " :", "_-")
    return F.concat(formatted_datetime, F.lit("-"), F.lpad(micros, 6, "0"))


def _format_utc_datetime(timestamp: ColumnOrName) -> Column:
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch).cast("string")
