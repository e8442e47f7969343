"""Timestamp parsing and formatting are independent of the session time zone."""

from datetime import date

import pytest

from tests.support import assert_same_rows, utc_timestamp, make_df, collect_rows
from ticklake.functions import times
from ticklake.session import settings

VALID_TIMESTAMPS = {
    "2025-03-04 10:30:00": "2025-03-04 10:30",
    "2025-03-04T10:30:00Z": "2025-03-04 10:30",
    "2025-03-04 00:00:00+09:00": "2025-03-03 15:00",
    "2025-03-04 00:00:00-03:30": "2025-03-04 03:30",
    "2025-03-04 00:00:00-0500": "2025-03-04 05:00",
    "2025-03-04 00:00:00+01": "2025-03-03 23:00",
    "2025-03-04T10:30:00.25": "2025-03-04 10:30:00.25",
    "2025-03-04T10:30:00.123456789Z": "2025-03-04 10:30:00.123456",
    "2025-03-04 10:30": "2025-03-04 10:30",
    "2025-03-04T10:30+05:30": "2025-03-04 05:00",
    "  2025-03-04 10:30:00 \t": "2025-03-04 10:30",
    " 2025-03-04 ": "2025-03-04",
    "2024-02-29": "2024-02-29",
    "2025-03-09 02:30:00": "2025-03-09 02:30",
    "1969-12-31 23:59:59.5": "1969-12-31 23:59:59.5",
}
INVALID_TIMESTAMPS = [
    None,
    "",
    "NaT",
    "now",
    "10:30:00",
    "1741000000",
    "04/03/2025 10:00:00",
    "2025-02-30 10:00:00",
    "2025-03-04 25:00:00",
    "2025-03-04 10:30:00+25:00",
    "2025-03-04 10:30:00 Europe/Paris",
]


@pytest.fixture(autouse=True, params=["UTC", "America/New_York"])
def session_zone(spark, request):
    with settings(spark, {"spark.sql.session.timeZone": request.param}):
        yield


def test_parse_event_time_parses_iso_8601_or_returns_null(spark):
    expected = [(text, utc_timestamp(time)) for text, time in VALID_TIMESTAMPS.items()]
    expected += [(text, None) for text in INVALID_TIMESTAMPS]
    input_df = make_df(spark, [row[:1] for row in expected], "timestamp STRING")
    assert_same_rows(input_df.select("timestamp", times.parse_event_time()), expected)


def test_pre_epoch_timestamps_round_down(spark):
    input_df = make_df(
        spark, [(utc_timestamp("1969-12-31 23:59:59.25"),)], "at TIMESTAMP"
    )
    result_df = input_df.select(
        times.utc_date("at"),
        times.format_utc_timestamp("at"),
        times.format_filename_timestamp("at"),
    )
    assert collect_rows(result_df) == [
        (date(1969, 12, 31), "1969-12-31 23:59:59+00:00", "1969-12-31_23-59-59-250000")
    ]


def test_format_local_midnight_uses_utc_offset_at_midnight(spark):
    expected = [
        (date(2025, 3, 9), "America/New_York", "2025-03-09 00:00:00-05:00"),
        (date(2025, 3, 10), "America/New_York", "2025-03-10 00:00:00-04:00"),
        (date(2025, 1, 6), "America/St_Johns", "2025-01-06 00:00:00-03:30"),
        (date(2025, 1, 6), "Asia/Kathmandu", "2025-01-06 00:00:00+05:45"),
        (date(2025, 1, 6), "UTC", "2025-01-06 00:00:00+00:00"),
    ]
    input_df = make_df(spark, [row[:2] for row in expected], "day DATE, zone STRING")
    assert_same_rows(
        input_df.select("*", times.format_local_midnight("day", "zone")), expected
    )
