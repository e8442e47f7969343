"""Test that incremental updates match a full rebuild, minimize rewrites and are idempotent."""

from datetime import date
from math import nan

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    utc_timestamp,
    get_data_file_mtimes,
    make_df,
    message_rows,
    collect_rows,
    tick,
)
from ticklake import schemas
from ticklake.jobs import incremental
from ticklake.operators import ticks, versions
from ticklake.sources import parquet


def make_bronze_df(spark, *rows):
    return make_df(spark, rows, schemas.BRONZE)


def make_messages_df(spark, *payloads):
    return make_df(spark, message_rows(payloads), schemas.MESSAGE)


def test_upsert_rewrites_only_changed_partitions(spark, lake):
    monday_tick = tick(timestamp="2025-03-03 12:00:00")
    tuesday_tick = tick(timestamp="2025-03-04 12:00:00")
    incremental.upsert_daily(
        make_bronze_df(spark, monday_tick, tuesday_tick, tick("BBB")), lake
    )
    monday_mtimes = {
        item for item in get_data_file_mtimes(lake.daily).items() if "03-03" in item[0]
    }
    late_df = make_bronze_df(
        spark, monday_tick, tick(close=4.0), tick(None, "2025-03-05")
    )

    expected_changes = [
        ("AAA", date(2025, 3, 4), "updated"),
        (None, date(2025, 3, 5), "inserted"),
    ]
    assert_same_rows(incremental.upsert_daily(late_df, lake), expected_changes)
    upserted_mtimes = get_data_file_mtimes(lake.daily)
    assert incremental.upsert_daily(late_df, lake).isEmpty()

    assert (
        monday_mtimes
        and monday_mtimes
        < upserted_mtimes.items()
        == get_data_file_mtimes(lake.daily).items()
    )
    assert_same_rows(
        incremental.read_daily(spark, lake).filter("date = '2025-03-04'").drop("date"),
        [("AAA", 10.0, 10.0, 4.0, 100), ("BBB", 10.0, 10.0, 10.0, 100)],
    )


def test_upsert_interrupted_during_partition_overwrite_loses_no_data(
    spark, lake, monkeypatch
):
    def fail_after_partial_write(df, *args):
        original_replace(df.filter("symbol = 'NEW'"), *args)
        raise ConnectionError

    original_replace = parquet.replace_partitions
    incremental.upsert_daily(
        make_bronze_df(spark, tick("OLD"), tick("OTHER", "2025-03-03")), lake
    )
    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(parquet, "replace_partitions", fail_after_partial_write)
        incremental.upsert_daily(make_bronze_df(spark, tick("NEW")), lake)

    expected_symbols = [("OLD",), ("OTHER",), ("NEW",)]
    assert_same_rows(
        incremental.read_daily(spark, lake).select("symbol"), expected_symbols
    )
    incremental.upsert_daily(make_bronze_df(spark, tick("NEW")), lake)
    assert_same_rows(spark.read.parquet(lake.daily).select("symbol"), expected_symbols)


def test_upsert_handles_extreme_timestamps(spark, lake):
    timestamps = ["0001-01-01T00:00:00+09:00", "9999-12-31T23:00:00-05:00"]
    incremental.upsert_daily(
        make_bronze_df(spark, *[tick(timestamp=ts) for ts in timestamps]), lake
    )
    years_df = incremental.read_daily(spark, lake).select(F.year("date"))
    assert_same_rows(years_df, [(0,), (10_000,)])


def test_later_tick_with_same_values_becomes_closing_tick(spark, lake):
    for hour, close in [(10, 10.0), (12, 10.0), (11, 5.0)]:
        row = tick(timestamp=f"2025-03-04 {hour}:00:00", close=close)
        incremental.upsert_daily(make_bronze_df(spark, row), lake)
    assert incremental.read_daily(spark, lake).first().daily_close == 10.0


@pytest.mark.parametrize("loads", [[(1, 2), (3, 4)], [(1, 4), (3,), (2, 3)]])
def test_versions_are_independent_of_load_order(spark, lake, loads):
    closes = {1: nan, 2: nan, 3: 11.0, 4: nan}
    fetched_at = {day: utc_timestamp(f"2025-03-0{day}") for day in closes}
    for days in loads:
        rows = [
            ("AAA", date(2025, 2, 28), *[closes[day]] * 4, None, fetched_at[day])
            for day in days
        ]
        incremental.merge_fetches(make_df(spark, rows, schemas.DAILY_BAR), lake)

    versions_df = incremental.read_versions(spark, lake)
    assert_same_rows(
        versions_df.select("version", "close", "valid_from", "valid_to"),
        [
            (1, nan, fetched_at[1], fetched_at[3]),
            (2, 11.0, fetched_at[3], fetched_at[4]),
            (3, nan, fetched_at[4], None),
        ],
    )
    assert collect_rows(
        versions.get_versions_as_of(versions_df, F.lit(fetched_at[3])).select("version")
    ) == [(2,)]
