"""Test that skew handling distributes hot keys across tasks without changing results."""

import random
from datetime import date, timedelta
from math import nan

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests import awkward_market, brute_force
from tests.support import (
    assert_same_rows,
    utc_timestamp,
    drain,
    make_df,
    get_query_plan,
    run_sql,
    write_tables,
)
from ticklake import schemas
from ticklake.operators import correlations, moves, sequences, versions
from ticklake.operators.components import connected_components
from ticklake.operators.joins import BROADCAST_CONFIG_KEY, lookup_join
from ticklake.operators.quantiles import compute_exact_quantiles
from ticklake.operators.ranking import with_row_numbers
from ticklake.operators.slices import Slices, slice_large_groups
from ticklake.plans.catalog import defining_sql
from ticklake.session import settings
from ticklake.sources.tables import read_table, read_tables
from ticklake.streaming.duplicates import deduplicate_within_batches

NO_BROADCAST_OR_COALESCE_CONF = {
    BROADCAST_CONFIG_KEY: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

SMALL_PARTITION_CONF = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k"}

TIME_SLICED_QUERIES = {
    "stale_quote_runs": sequences.stale_runs,
    "snapshot_regressions": sequences.volume_regressions,
    "time_weighted_close": sequences.time_weighted_close,
    "tick_index_asof": lambda df, **options: sequences.with_index_as_of(
        df, "ZMKT", **options
    ),
}
TILED_QUERIES = {
    "peer_correlations": correlations.peer_correlations,
    "correlation_clusters": correlations.correlation_clusters,
}


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write edge-case ticks skewed so that two ingest timestamps each hold about a third of them."""
    bulk_load_times = [
        utc_timestamp("2025-03-10 14:05"),
        utc_timestamp("2025-03-10 14:15"),
    ]
    rng = random.Random(3)
    ticks = awkward_market.generate_tables()["bronze_ticks"]
    rows = [(*row[:-1], rng.choice([row[-1], *bulk_load_times])) for row in ticks]
    return write_tables(tmp_path_factory.mktemp("crowded"), bronze_ticks=rows)


def largest_group_fraction(df, group_col):
    sizes = [row["count"] for row in df.groupBy(group_col).count().collect()]
    return max(sizes) / sum(sizes)


def test_slices_stay_small_with_skewed_timestamps(spark, crowded_dir):
    bronze_df = read_table(spark, crowded_dir, "bronze_ticks")
    sliced_df = Slices.of(bronze_df, "ingest_ts", F.col("close"), count=50).assign(
        bronze_df, "ingest_ts"
    )
    assert largest_group_fraction(bronze_df, "ingest_ts") > 0.3
    assert largest_group_fraction(sliced_df, "slice") < 0.1


@pytest.mark.parametrize("edge_count", [1, 2, 3, 4, 7, 8, 128_000])
def test_slice_id_counts_boundaries_at_or_before_timestamp(spark, edge_count):
    start_micros = 1_740_000_000_000_000
    slices = Slices([float(start_micros + 2 * i) for i in range(edge_count)])
    offset = F.col("id") - start_micros
    expected = F.least(F.floor(offset / 2) + 1, F.lit(edge_count))
    df = spark.range(start_micros - 1, start_micros + 2 * edge_count + 3)
    sliced_df = slices.assign(df.withColumn("at", F.timestamp_micros("id")), "at")
    assert sliced_df.filter(~F.col("slice").eqNullSafe(expected)).isEmpty()


@pytest.mark.parametrize("slice_count", [1, 400])
@pytest.mark.parametrize("name", TIME_SLICED_QUERIES)
def test_results_do_not_depend_on_slice_count(spark, crowded_dir, name, slice_count):
    result_df = TIME_SLICED_QUERIES[name](
        read_table(spark, crowded_dir, "bronze_ticks"), slice_count=slice_count
    )
    expected = run_sql(defining_sql()[name], crowded_dir)
    assert expected.num_rows
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("name", TILED_QUERIES)
def test_results_match_sql_when_groups_exceed_tile_size(spark, market_dir, name):
    result_df = TILED_QUERIES[name](
        *read_tables(spark, market_dir, "daily_bars", "listings"), block_symbols=2
    )
    assert_same_rows(result_df, run_sql(defining_sql()[name], market_dir))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_non_broadcast_lookup_join_distributes_hot_keys(spark, how):
    row_id = F.col("id")
    join_key = (
        F.when(row_id % 4 == 0, 0)
        .when(row_id % 4 == 1, -1)
        .when(row_id % 4 == 2, row_id)
    )
    skewed_df = spark.range(0, 4000, numPartitions=8).withColumn("key", join_key)
    lookup_df = spark.range(2000).select(
        row_id.alias("key"), (row_id * 2).alias("fact")
    )
    with settings(
        spark, NO_BROADCAST_OR_COALESCE_CONF | {"spark.sql.shuffle.partitions": "12"}
    ):
        joined_df = lookup_join(skewed_df, lookup_df, ["key"], how, hot_share=0.1)
        assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
        assert "SortMergeJoin" in get_query_plan(joined_df)
        assert (
            largest_group_fraction(
                joined_df.withColumn("task", F.spark_partition_id()), "task"
            )
            < 0.15
        )


@pytest.mark.parametrize("accuracy", [10, 10_000])
def test_exact_quantiles_do_not_depend_on_sketch_accuracy(spark, accuracy):
    rng = np.random.default_rng(4)
    groups = [
        [7.0],
        [1.0, 2.0],
        [3.0] * 50,
        rng.integers(0, 4, 1000),
        rng.standard_cauchy(30_000),
    ]
    rows = [
        (key, float(value)) for key, values in enumerate(groups) for value in values
    ]
    probabilities = {
        "least": 0.0,
        "median": 0.5,
        "p51": 0.51,
        "p99": 0.99,
        "greatest": 1.0,
    }
    df = make_df(spark, rows, "key INT, value DOUBLE").repartition(4)
    expected = [
        (key, len(values), *np.quantile(values, list(probabilities.values())).tolist())
        for key, values in enumerate(groups)
    ]
    assert_same_rows(
        compute_exact_quantiles(df, ["key"], "value", probabilities, accuracy=accuracy),
        expected,
    )


def test_connected_components_handles_long_chains(spark):
    chain = random.Random(5).sample(range(300), 300)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])]
    edges += [(999, leaf) for leaf in range(500, 600)]
    expected = [(node, 0) for node in range(1, 300)] + [
        (n, 500) for n in [*range(501, 600), 999]
    ]
    assert_same_rows(
        connected_components(make_df(spark, edges, "node INT, root INT")), expected
    )


def test_deduplicates_within_batches_without_shuffle(spark):
    row_id = F.col("id")
    df = spark.range(0, 60_000, numPartitions=4).select(
        F.when(row_id % 3 > 0, row_id).alias("n")
    )
    deduplicated_df = deduplicate_within_batches(df)
    assert "Exchange" not in get_query_plan(deduplicated_df)
    assert (
        40_001 == deduplicated_df.distinct().count() <= deduplicated_df.count() < 40_020
    )


def random_walk(volatility, outlier_count=0):
    rng = np.random.default_rng(6)
    closes = 100 * np.exp(rng.normal(0, volatility, 20_000).cumsum())
    closes[rng.integers(0, len(closes), outlier_count)] *= 10
    return closes


def check_moves(spark, closes, interval_ms):
    """Check sliced move detection against a sequential scan.

    Return the fraction of quotes kept as slice extremes, which a single task must process.
    """
    rows = [
        (
            0,
            offset,
            "BUSY",
            utc_timestamp("2025-03-04") + timedelta(milliseconds=interval_ms * offset),
            float(close),
        )
        for offset, close in enumerate(closes)
    ]
    anchor, expected = rows[0][-1], []
    for row in rows:
        if not 0.98 <= row[-1] / anchor <= 1.02:
            expected.append((*row, anchor))
            anchor = row[-1]

    schema = (
        f"{schemas.MESSAGE_ID_TYPES}, symbol STRING, sent_at TIMESTAMP, close DOUBLE"
    )
    quotes_df = make_df(spark, rows, schema)
    slices_df = moves.collect_quote_slices(quotes_df, slice_quotes=len(rows) // 16)
    result_df = moves.find_moves_and_anchors(slices_df, quotes_df.limit(0), 0.02)
    assert_same_rows(
        result_df, [*expected, (None, None, "BUSY", rows[-1][3], anchor, None)]
    )
    assert slices_df.agg(F.max(F.size("quotes"))).first()[0] < len(rows) / 8
    return moves.summarize_slices(slices_df, 0.02).agg(
        F.sum(F.size("extremes"))
    ).first()[0] / len(rows)


@pytest.mark.parametrize(
    ("closes", "pause"),
    [
        (random_walk(0.0002, 20), 50),
        (random_walk(0.0002, 5000), 50),
        (random_walk(0.03), 50),
        (random_walk(0.03), 0),
        ([100.0, 103.0] * 10_000, 50),
    ],
    ids=["calm", "bad prints", "wild", "one instant", "bounce"],
)
def test_move_detection_distributes_hot_symbol_without_missing_moves(
    spark, closes, pause
):
    assert check_moves(spark, closes, pause) < 1 / 8


def test_move_detection_slices_monotonic_prices_even_if_all_quotes_are_extremes(spark):
    assert check_moves(spark, 100 * 1.0001 ** np.arange(20_000), 50) <= 1


def test_short_slices_retain_few_extremes_for_market_fund(spark, large_market_dir):
    messages = brute_force.read_valid_messages(large_market_dir)
    closes = [m["close"] for m in messages if m["symbol"] == "ZMKT"]
    assert check_moves(spark, list(filter(brute_force.is_positive, closes)), 50) < 1 / 5


def test_slicing_hot_bar_preserves_fetch_history(spark):
    rng = random.Random(7)
    closes = sum(
        ([rng.choice([1.0, nan, None])] * rng.randint(1, 40) for _ in range(60)), []
    )
    rows = [
        (
            symbol,
            date(2025, 3, 4),
            *[close] * 5,
            utc_timestamp("2025-03-05") + timedelta(seconds=i),
        )
        for i, close in enumerate(closes)
        for symbol in ["BUSY", "QUIET"][: 1 + (i % 200 == 0)]
    ]
    bars_df = make_df(spark, rows, schemas.DAILY_BAR)
    assert_same_rows(
        versions.build_fetch_history(bars_df, slice_fetches=10),
        versions.build_fetch_history(bars_df),
    )
    assert (
        largest_group_fraction(
            slice_large_groups(bars_df, ["symbol"], "fetched_at", 10), "slice"
        )
        < 0.05
    )


def test_with_row_numbers_matches_window_functions(spark):
    df = spark.range(3000).selectExpr("id", "nullif(least(id % 5, 2), 0) AS key")
    window = Window.partitionBy("key")
    order_by = [F.desc(F.hash("id")), "id"]
    row_number = F.row_number().over(window.orderBy(*order_by))
    group_size = F.count("*").over(window)
    expected_df = df.select("*", row_number, group_size)
    with settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        assert_same_rows(with_row_numbers(df, ["key"], order_by), expected_df)
