"""Test the publisher, topic and archiver. Malformed messages are synthetic."""

import json
from math import nan

import pytest

from tests import brute_force
from tests.support import (
    assert_same_rows,
    utc_timestamp,
    drain,
    make_df,
    collect_rows,
    publish_messages,
)
from ticklake import schemas
from ticklake.jobs.publish import publish_latest
from ticklake.operators.messages import parse_valid_messages
from ticklake.plans.ingest import quote_publish
from ticklake.schemas import PRICE_FIELDS, TICK_FIELDS
from ticklake.sources.tables import FORMATS, read_input
from ticklake.sources.topics import KafkaTopic, from_kafka_records


def make_bar(symbol, minute, close, volume, fetched):
    timestamps = (utc_timestamp(f"2025-03-04 15:{m:02d}") for m in (minute, fetched))
    return (symbol, next(timestamps), *[close] * 4, volume, next(timestamps))


def test_poll_publishes_latest_bar_only_if_valid(spark, topic):
    bars = [
        make_bar("AAA", 0, 11.0, 900.0, fetched=9),
        make_bar("AAA", 1, 13.0, 100.0, fetched=1),
        make_bar("AAA", 1, 12.0, 250.9, fetched=2),
        make_bar("BBB", 0, 21.0, 300.0, fetched=1),
        make_bar("BBB", 1, 22.0, nan, fetched=2),
        make_bar("UNWATCHED", 1, 31.0, 400.0, fetched=2),
    ]
    publish_latest(
        make_df(spark, bars, schemas.MINUTE_BAR), ["AAA", "BBB", "IDLE"], topic
    )
    assert collect_rows(
        parse_valid_messages(topic.read(spark)).select(*TICK_FIELDS)
    ) == [("AAA", "2025-03-04 15:01:00+00:00", 12.0, 12.0, 12.0, 12.0, 250)]


def test_published_quotes_match_brute_force(spark, data_dir):
    watchlist = {
        row["symbol"] for row in brute_force.read_records(data_dir, "watchlist")
    }
    bars = brute_force.read_records(data_dir, "minute_bars")
    latest_bars = {
        b["symbol"]: b
        for b in sorted(bars, key=lambda b: (b["bar_ts"], b["fetched_at"]))
    }
    expected = [
        (
            symbol,
            f"{b['bar_ts']:%Y-%m-%d %H:%M:%S}+00:00",
            *map(b.get, PRICE_FIELDS),
            int(b["volume"]),
        )
        for symbol, b in latest_bars.items()
        if symbol in watchlist
        and b["volume"] is not None
        and -(2**63) <= b["volume"] < 2**63
    ]
    published = collect_rows(quote_publish(spark, data_dir))
    assert expected
    assert_same_rows([row[:-1] for row in published], expected)
    assert_same_rows([json.loads(row[-1]).values() for row in published], expected)


@pytest.mark.parametrize("file_format", FORMATS)
def test_reads_bars_in_every_supported_format(spark, tmp_path, file_format):
    bars = [make_bar("00417", 0, 1.5, nan, fetched=1)]
    path = str(tmp_path / "bars")
    make_df(spark, bars, schemas.MINUTE_BAR).write.save(path, file_format, header=True)
    assert_same_rows(read_input(spark, path, "minute_bars", file_format), bars)


def test_folder_topic_assigns_unique_message_ids(spark, topic):
    publish_messages(spark, topic, ["same"] * 20)
    publish_messages(spark, topic, ["same"] * 20)
    assert topic.read(spark).select(*schemas.MESSAGE_ID_FIELDS).distinct().count() == 40


def test_kafka_topic_uses_earliest_offset_and_custom_options():
    kafka = KafkaTopic(
        "ticks", "broker:9092", options={"kafka.security.protocol": "SSL"}
    )
    connection_options = {
        "kafka.bootstrap.servers": "broker:9092",
        "kafka.security.protocol": "SSL",
    }
    subscription_options = {"subscribe": "ticks", "startingOffsets": "earliest"}
    assert kafka.source_options() == connection_options | subscription_options
    assert kafka.sink_options() == connection_options | {"topic": "ticks"}


def test_converts_kafka_records_to_message_schema(spark):
    schema = (
        "key BINARY, value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP"
    )
    actual_df = from_kafka_records(
        make_df(spark, [(None, b"{}", 3, 7, utc_timestamp("2025-03-04"))], schema)
    )
    assert actual_df.dtypes == make_df(spark, [], schemas.MESSAGE).dtypes
    assert collect_rows(actual_df) == [(3, 7, utc_timestamp("2025-03-04"), b"{}")]
