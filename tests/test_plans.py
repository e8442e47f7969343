"""Test that core jobs avoid unnecessary scans and shuffles and use shared scratch storage."""

import re
from types import SimpleNamespace

import pytest

from tests.support import get_query_plan
from ticklake import schemas
from ticklake.operators import market, messages, quotes, reconciliation, ticks
from ticklake.operators.listings import filter_by_watchlist
from ticklake.session import default_settings, settings
from ticklake.sources import scratch
from ticklake.sources.lake import Lake
from ticklake.sources.tables import read_table, read_tables


def count_shuffles(df):
    return len(re.findall(r"^\(\d+\) Exchange", get_query_plan(df), re.MULTILINE))


def test_cleaning_shuffles_once_on_all_tick_fields(spark, awkward_dir):
    cleaned_df = ticks.clean_ticks(read_table(spark, awkward_dir, "bronze_ticks"))
    (shuffle_keys,) = re.findall(
        r"hashpartitioning\((.*)\)", get_query_plan(cleaned_df)
    )
    assert all(field in shuffle_keys for field in schemas.TICK_FIELDS)
    assert "ingest_ts" not in get_query_plan(cleaned_df)


def test_codec_uses_no_python_udfs(spark, awkward_dir):
    bronze_df = messages.to_bronze_rows(read_table(spark, awkward_dir, "tick_messages"))
    assert "Python" not in get_query_plan(messages.encode(bronze_df))


def test_symbol_filter_is_pushed_down_to_scan(spark, awkward_dir):
    bars_df = filter_by_watchlist(
        read_table(spark, awkward_dir, "minute_bars"), ["AAA", "BBB"]
    )
    assert "PushedFilters: [In(symbol, [AAA,BBB])]" in get_query_plan(
        quotes.get_latest_ticks(bars_df)
    )


def test_reconciliation_skips_bronze_rows_older_than_topic(spark, awkward_dir):
    tables = read_tables(spark, awkward_dir, "tick_messages", "bronze_ticks")
    assert "GreaterThanOrEqual(ingest_ts" in get_query_plan(
        reconciliation.reconcile_archive(*tables)
    )


def test_top_movers_applies_group_limit_before_shuffle(spark, awkward_dir):
    plan = get_query_plan(
        market.find_top_movers(read_table(spark, awkward_dir, "daily_bars"))
    )
    assert "row_number(), 10, Partial" in plan


def test_scratch_data_uses_configured_checkpoint_dir(spark):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": "hdfs://cluster/scratch/"}):
            assert Lake.in_scratch(spark).root.startswith(
                "hdfs://cluster/scratch/lake-"
            )


def test_get_scratch_dir_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_default_settings_preserve_existing_values_and_reset_on_exit(spark):
    key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {key: "1"}), default_settings(
        spark, {key: "2", "another": "3"}
    ):
        assert (spark.conf.get(key), spark.conf.get("another")) == ("1", "3")
    assert spark.conf.get(key, None) is None
