"""Serialize and deserialize tick messages. All transforms are stateless, for batch or streaming use.

A message is valid if it is a single UTF-8 JSON object whose tick fields are absent, null or correctly
typed: a string for symbol and timestamp, a number or NaN for prices, a 64-bit integer for volume.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.functions import codec, keys
from ticklake.functions.values import has_symbol, is_positive
from ticklake.operators.columns import with_column_once
from ticklake.schemas import MEASURE_FIELDS, MESSAGE_ID_FIELDS, TICK_FIELDS


def encode(ticks: DataFrame) -> DataFrame:
    """Replace the tick fields with a UTF-8 JSON ``value`` column, preserving other columns."""
    return ticks.withColumn("value", codec.encode_tick().cast("binary")).drop(
        *TICK_FIELDS
    )


def decode(messages: DataFrame, payload_col: str = "value") -> DataFrame:
    """Add the parsed tick fields and a rejection ``reason``, which is null for valid messages.

    For invalid messages, ``reason`` is the first match among ``empty``, ``not_object`` and
    ``wrong_type``, and the tick fields are undefined.
    """
    reason = F.when(
        ~codec.is_well_typed("_tick", payload_col), _rejection_reason(payload_col)
    )
    return (
        _with_tick_fields(messages, payload_col)
        .withColumn("reason", reason)
        .drop("_tick")
    )


def parse_valid_messages(messages: DataFrame, payload_col: str = "value") -> DataFrame:
    """Return the valid messages with their parsed tick fields added."""
    decoded = _with_tick_fields(messages, payload_col)
    return decoded.filter(codec.is_well_typed("_tick", payload_col)).drop("_tick")


def get_rejected_messages(messages: DataFrame, payload_col: str = "value") -> DataFrame:
    """Return the invalid messages with their original columns plus ``reason`` and ``byte_count``."""
    non_canonical = messages.filter(
        F.col(payload_col).isNull() | ~codec.is_canonical_tick(payload_col)
    )
    invalid = _with_tick_fields(non_canonical, payload_col).filter(
        ~codec.is_well_typed("_tick", payload_col)
    )
    byte_count = (
        F.zeroifnull(F.octet_length(payload_col)).cast("long").alias("byte_count")
    )
    return invalid.select(
        *messages.columns, _rejection_reason(payload_col).alias("reason"), byte_count
    )


def with_parsed_json(
    df: DataFrame, output_col: str, payload_col: str, data_type: str
) -> DataFrame:
    """Parse the payload as strict JSON of ``data_type`` into ``output_col``, or null on failure."""
    document = codec.parse_document(payload_col, data_type)
    parsed = with_column_once(df, "_parsed", document)
    return with_column_once(
        parsed, output_col, codec.document_value(F.col("_parsed"))
    ).drop("_parsed")


def parse_valid_quotes(messages: DataFrame) -> DataFrame:
    """Return the valid messages that have a symbol and a finite, positive close."""
    return parse_valid_messages(messages).filter(has_symbol() & is_positive("close"))


def to_bronze_rows(messages: DataFrame) -> DataFrame:
    """Convert valid messages to bronze rows: tick fields, ingestion metadata, route and raw payload."""
    return parse_valid_messages(messages).select(
        *TICK_FIELDS,
        F.col("sent_at").alias("ingest_ts"),
        *MESSAGE_ID_FIELDS,
        keys.object_key(keys.route(), "sent_at").alias("object_key"),
        F.col("value").cast("string").alias("raw"),
        keys.route().alias("route"),
    )


def _with_tick_fields(messages: DataFrame, payload_col: str) -> DataFrame:
    return with_parsed_json(
        messages, "_tick", payload_col, codec.TICK_JSON_SCHEMA
    ).selectExpr(
        "*",
        "try_cast(_tick.symbol AS STRING) AS symbol",
        "try_cast(_tick.timestamp AS STRING) AS timestamp",
        *[f"_tick.{measure}" for measure in MEASURE_FIELDS],
    )


def _rejection_reason(payload_col: str) -> Column:
    return (
        F.when(F.zeroifnull(F.octet_length(payload_col)) == 0, "empty")
        .when(codec.is_json_object(payload_col), "wrong_type")
        .otherwise("not_object")
    )
