"""Explicit schemas for the input tables and all storage layers.

These avoid a schema inference pass and prevent a symbol such as ``00417`` from being parsed as
a number when it is read from a partition directory name.
"""

PRICE_FIELDS = ("open", "high", "low", "close")
MEASURE_FIELDS = (*PRICE_FIELDS, "volume")
TICK_FIELDS = ("symbol", "timestamp", *MEASURE_FIELDS)
SILVER_FIELDS = ("symbol", "event_timestamp", *MEASURE_FIELDS)
MESSAGE_ID_FIELDS = ("topic_partition", "topic_offset")

PRICE_TYPES = "open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE"
MESSAGE_ID_TYPES = "topic_partition BIGINT, topic_offset BIGINT"

TICK = f"symbol STRING, timestamp STRING, {PRICE_TYPES}, volume BIGINT"
MESSAGE = f"{MESSAGE_ID_TYPES}, sent_at TIMESTAMP, value BINARY"
REJECT = f"{MESSAGE}, reason STRING, byte_count BIGINT"

BRONZE = f"{TICK}, ingest_ts TIMESTAMP"
BRONZE_RECORD = f"{BRONZE}, {MESSAGE_ID_TYPES}, object_key STRING, raw STRING"
BRONZE_OBJECT = "object_key STRING, body STRING"

SILVER = f"symbol STRING, event_timestamp TIMESTAMP, {PRICE_TYPES}, volume BIGINT"
MERGEABLE_SILVER = (
    f"{SILVER}, timestamp_text STRING, symbol_was_empty BOOLEAN, added BOOLEAN"
)

SUMMARY = (
    "symbol STRING, avg_closing_price DOUBLE, max_high_price DOUBLE, min_low_price DOUBLE, "
    "total_records BIGINT"
)
DAILY = (
    "symbol STRING, date DATE, daily_close DOUBLE, daily_high DOUBLE, daily_low DOUBLE, "
    "volume BIGINT"
)

MINUTE_BAR = f"symbol STRING, bar_ts TIMESTAMP, {PRICE_TYPES}, volume DOUBLE, fetched_at TIMESTAMP"
DAILY_BAR = (
    f"symbol STRING, bar_date DATE, {PRICE_TYPES}, volume DOUBLE, fetched_at TIMESTAMP"
)
CORPORATE_ACTION = "symbol STRING, ex_date DATE, dividend DOUBLE, split_ratio DOUBLE"
LISTING = (
    "symbol STRING, long_name STRING, exchange_code STRING, time_zone STRING, sector STRING, "
    "peer_group_id BIGINT"
)
WATCHLIST = "symbol STRING"
MARKET_SESSION = (
    "exchange_code STRING, session_date DATE, open_ts TIMESTAMP, close_ts TIMESTAMP"
)
