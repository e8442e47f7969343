"""Test that compaction, retention and validation lose no data. Malformed payloads are synthetic."""

import re
from datetime import date, timedelta
from math import nan

import pytest

from tests.support import (
    assert_same_rows,
    utc_timestamp,
    drain,
    make_df,
    collect_rows,
    tick,
)
from ticklake import schemas
from ticklake.jobs import housekeeping, validation
from ticklake.sources import parquet

LAST_ARRIVAL = utc_timestamp("2025-04-01 08:00")


@pytest.fixture
def aged_rows(spark, lake):
    """Load two identical rows per age (0, 30, 31 and 90 days) into the active tier."""
    rows = [
        tick(volume=age, arrival=LAST_ARRIVAL - timedelta(age))
        for age in (0, 30, 31, 90)
    ] * 2
    housekeeping.load_active_tier(make_df(spark, rows, schemas.BRONZE), lake)
    return rows


def count_by_volume_and_tier(spark, lake):
    return sorted(
        collect_rows(
            housekeeping.read_tiers(spark, lake).groupBy("volume", "tier").count()
        )
    )


def get_scanned_partitions(df):
    """Return the (table, arrival date) pairs of the DataFrame's input files."""
    partition_pattern = re.compile(r"(\w+)/arrival_date=2025-([\d-]+)")
    return {partition_pattern.search(path).groups() for path in df.inputFiles()}


def test_compaction_detects_payload_mismatch_with_source(spark, lake):
    housekeeping.compact(
        make_df(spark, [("bronze/A/1.json", "{}")], schemas.BRONZE_OBJECT), lake
    )
    with pytest.raises(housekeeping.IncompleteCopyError):
        housekeeping.compact(
            make_df(spark, [("bronze/A/1.json", "[]")], schemas.BRONZE_OBJECT), lake
        )


def test_retention_archives_rows_older_than_thirty_days_idempotently(
    spark, lake, aged_rows
):
    for _ in range(2):
        assert housekeeping.archive_expired(spark, lake) == date(2025, 3, 2)
        housekeeping.load_active_tier(make_df(spark, aged_rows, schemas.BRONZE), lake)
    expected = [
        (0, "active", 2),
        (30, "active", 2),
        (31, "archive", 2),
        (90, "archive", 2),
    ]
    assert count_by_volume_and_tier(spark, lake) == expected
    assert_same_rows(
        housekeeping.read_tiers(spark, lake).drop("arrival_date", "tier"), aged_rows
    )


def test_row_with_null_arrival_time_stays_active(spark, lake, aged_rows):
    null_arrival_row = (*tick(volume=-1)[:-1], None)
    housekeeping.load_active_tier(
        make_df(spark, [null_arrival_row], schemas.BRONZE), lake
    )
    housekeeping.archive_expired(spark, lake)
    assert count_by_volume_and_tier(spark, lake)[0] == (-1, "active", 1)


def test_rows_stay_active_until_archive_copy_is_complete(
    spark, lake, aged_rows, monkeypatch
):
    original_replace = parquet.replace_partitions
    with monkeypatch.context() as patched, pytest.raises(
        housekeeping.IncompleteCopyError
    ):
        patched.setattr(
            parquet,
            "replace_partitions",
            lambda df, *args: original_replace(df.limit(1), *args),
        )
        housekeeping.archive_expired(spark, lake)
    assert count_by_volume_and_tier(spark, lake) == [
        (age, "active", 2) for age in (0, 30, 31, 90)
    ]

    housekeeping.archive_expired(spark, lake)
    assert count_by_volume_and_tier(spark, lake)[2:] == [
        (31, "archive", 2),
        (90, "archive", 2),
    ]


def test_validation_routes_each_tick_to_one_table_and_counts_violations(spark, lake):
    out_of_range = (
        "AAA",
        "2025-03-04",
        10.0,
        11.0,
        9.0,
        12.0,
        0,
        utc_timestamp("2025-03-04"),
    )
    rows = [
        tick(),
        tick(),
        tick("", "NaT", nan, None),
        tick(timestamp="2035-01-01"),
        out_of_range,
    ]
    violation_counts = validation.validate(
        make_df(spark, [*rows, tick(volume=-1)], schemas.BRONZE), lake
    )

    single_violations = dict.fromkeys(
        ["no_symbol", "no_time", "future_time", "bad_price", "bad_range"], 1
    )
    assert violation_counts == single_violations | {"bad_volume": 2}
    assert validation.read_checked(spark, lake).count() == 1
    assert validation.read_quarantined(spark, lake).count() == 4
