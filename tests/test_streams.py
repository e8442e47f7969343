"""Test streaming jobs for independence from batch boundaries, crash recovery and bounded state."""

from datetime import date, timedelta
from functools import partial

import pytest

from tests import brute_force
from tests.support import (
    assert_same_rows,
    utc_timestamp,
    body,
    drain,
    delete_last_commit,
    make_df,
    message_rows,
    collect_rows,
    run_sql,
    publish_messages,
    tick,
    write_tables,
)
from ticklake import schemas
from ticklake.plans import live
from ticklake.plans.catalog import defining_sql
from ticklake.sources.tables import read_table, stream_input
from ticklake.streaming import alerts, latest, layers, matching, sessions, windows
from ticklake.streaming.control import start_queries
from ticklake.streaming.replay import read_replay_source, replay

# Job name -> (input table, start function, output reader).
JOBS = {
    "silver": ("bronze_ticks", layers.start_silver, layers.read_silver),
    "running_summary": ("bronze_ticks", layers.start_summary, layers.read_summary),
    "daily_summary": ("bronze_ticks", layers.start_daily, layers.read_daily),
    "sliding_average": (
        "tick_messages",
        windows.start_sliding_average,
        windows.read_sliding_average,
    ),
    "topic_health": (
        "tick_messages",
        windows.start_topic_health,
        windows.read_topic_health,
    ),
    "feed_sessions": (
        "tick_messages",
        sessions.start_feed_sessions,
        sessions.read_feed_sessions,
    ),
    "latest_quotes": (
        "tick_messages",
        latest.start_latest_quotes,
        latest.read_latest_quotes,
    ),
}


@pytest.fixture
def arrive(spark, tmp_path):
    """Provide a function that appends rows to a table directory and returns a stream over it."""

    def append_rows(table, schema, *rows):
        make_df(spark, rows, schema).write.parquet(str(tmp_path / table), mode="append")
        return stream_input(spark, str(tmp_path / table), table)

    return append_rows


def make_on_time_tick(day, **overrides):
    return tick(
        timestamp=f"2025-03-{day:02d}",
        arrival=utc_timestamp(f"2025-03-{day:02d} 12:00"),
        **overrides,
    )


def count_state_rows(query):
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


def expected_alerts(data_dir):
    anchors, alert_rows = {}, []
    for message in brute_force.read_valid_messages(data_dir):
        symbol = message["symbol"]
        close = message["close"]
        if symbol and brute_force.is_positive(close):
            anchor = anchors.setdefault(symbol, close)
            if not 0.98 <= close / anchor <= 1.02:
                message_id = map(message.get, schemas.MESSAGE_ID_FIELDS)
                alert_rows.append(
                    (*message_id, symbol, message["sent_at"], close, anchor)
                )
                anchors[symbol] = close
    return alert_rows


def expected_matches(data_dir):
    minute = timedelta(minutes=1)
    bars = {
        (bar["symbol"], bar["bar_ts"], bar["fetched_at"], bar["low"], bar["high"])
        for bar in brute_force.read_records(data_dir, "minute_bars")
        if brute_force.is_finite(bar["high"]) and brute_force.is_finite(bar["low"])
        if minute <= bar["fetched_at"] - bar["bar_ts"] <= timedelta(1)
    }
    bars_by_symbol = brute_force.group_by(bars, lambda bar: bar[0])
    matches = []
    for message in brute_force.read_valid_messages(data_dir):
        message_id, close = [
            message[field] for field in schemas.MESSAGE_ID_FIELDS
        ], message["close"]
        matches += [
            (
                *message_id,
                bar_start,
                fetched_at,
                symbol,
                close,
                low,
                high,
                low <= close <= high,
            )
            for symbol, bar_start, fetched_at, low, high in bars_by_symbol.get(
                message["symbol"], ()
            )
            if brute_force.is_finite(close)
            and bar_start <= message["sent_at"] < bar_start + minute
        ]
    return matches


@pytest.mark.parametrize("name", JOBS)
def test_output_matches_sql_after_multiple_restarts(spark, lake, awkward_dir, name):
    table, start_job, read_output = JOBS[name]
    replay(
        partial(start_job, lake=lake),
        read_replay_source(spark, awkward_dir, table),
        min_batches=5,
    )
    assert_same_rows(
        read_output(spark, lake), run_sql(defining_sql()[f"stream_{name}"], awkward_dir)
    )


def test_alerts_match_brute_force(spark, data_dir):
    expected = expected_alerts(data_dir)
    assert expected
    assert_same_rows(live.stream_move_alerts(spark, data_dir), expected)


def test_alerts_match_brute_force_after_multiple_restarts(spark, lake, awkward_dir):
    source = read_replay_source(spark, awkward_dir, "tick_messages")
    replay(partial(alerts.start_move_alerts, lake=lake), source, min_batches=5)
    assert_same_rows(alerts.read_move_alerts(spark, lake), expected_alerts(awkward_dir))


def test_large_history_is_replayed_in_batches_of_bounded_size(
    spark, lake, market_dir, monkeypatch
):
    monkeypatch.setattr("ticklake.streaming.replay.ROWS_PER_CORE_AND_BATCH", 300)
    source = read_replay_source(spark, market_dir, "tick_messages")
    batch_sizes = []

    def start_job(stream, every):
        writer = stream.writeStream.foreachBatch(
            lambda batch_df, _: batch_sizes.append(batch_df.count())
        )
        return start_queries(spark, lake, every, sizes=writer)

    replay(start_job, source)
    assert sum(batch_sizes) == source.rows.count()
    assert max(batch_sizes) < 1.3 * 300 * spark.sparkContext.defaultParallelism


def test_tick_bar_join_matches_brute_force(spark, data_dir):
    expected = expected_matches(data_dir)
    assert expected
    assert_same_rows(live.stream_tick_bar_match(spark, data_dir), expected)


def test_state_eviction_between_batches_loses_no_matches(spark, lake, awkward_dir):
    sources = [
        read_replay_source(spark, awkward_dir, table)
        for table in ("tick_messages", "minute_bars")
    ]
    start_job = partial(matching.start_tick_bar_match, lake=lake)
    replay(start_job, *sources, min_batches=8)
    assert_same_rows(
        matching.read_tick_bar_matches(spark, lake), expected_matches(awkward_dir)
    )


def test_tick_bar_join_distributes_tick_burst_across_tasks(spark, tmp_path):
    bar_start = utc_timestamp("2025-03-04 10:00")
    burst = message_rows([body(tick())] * 1000, [bar_start] * 1000)
    bar = ("AAA", bar_start, *[10.0] * 5, bar_start + timedelta(minutes=1))
    data_dir = write_tables(tmp_path, tick_messages=burst, minute_bars=[bar])
    counts_df = (
        live.stream_tick_bar_match(spark, data_dir)
        .groupBy("_metadata.file_name")
        .count()
    )
    rows_per_file = [count for _, count in collect_rows(counts_df)]
    assert sum(rows_per_file) == 1000 and max(rows_per_file) < 500


def test_tick_bar_join_distributes_repeated_bar_fetches_across_tasks(
    spark, lake, topic, arrive
):
    bar_start = utc_timestamp("2025-03-04 10:00")
    publish_messages(spark, topic, [body(tick())], [bar_start])
    fetches = [
        ("AAA", bar_start, *[10.0] * 5, bar_start + timedelta(seconds=60 + n))
        for n in range(1000)
    ]
    bar_stream = arrive("minute_bars", schemas.MINUTE_BAR, *fetches)
    drain(
        matching.start_tick_bar_match,
        topic.stream(spark),
        bar_stream,
        lake,
        lanes=(2, 32),
    )
    counts_df = (
        matching.read_tick_bar_matches(spark, lake)
        .groupBy("_metadata.file_name")
        .count()
    )
    rows_per_file = [count for _, count in collect_rows(counts_df)]
    assert sum(rows_per_file) == 1000 and max(rows_per_file) < 500


@pytest.mark.parametrize("name", ["sliding_average", "topic_health", "feed_sessions"])
def test_no_messages_are_lost_when_partitions_lag_by_days(
    spark, lake, topic, market_dir, name
):
    _, start_job, read_output = JOBS[name]
    read_table(spark, market_dir, "tick_messages").repartition(4).write.parquet(
        topic.path
    )
    reader = spark.readStream.schema(schemas.MESSAGE).option("maxFilesPerTrigger", 1)
    stream = reader.parquet(topic.path)
    (query,) = drain(start_job, stream, lake)
    assert query.lastProgress.batchId == 3
    assert_same_rows(
        read_output(spark, lake), run_sql(defining_sql()[f"stream_{name}"], market_dir)
    )


def test_topic_segment_is_not_split_across_batches(spark, lake, topic, market_dir):
    topic.publish(read_table(spark, market_dir, "tick_messages").repartition(4))
    (query,) = drain(alerts.start_move_alerts, topic.stream(spark), lake)
    assert query.lastProgress.batchId == 0
    assert alerts.read_move_alerts(spark, lake).count() == len(
        expected_alerts(market_dir)
    )


def test_out_of_order_quote_is_quarantined_without_alerting(spark, lake, topic):
    for close, time in [(100.0, "10:00"), (50.0, "09:00"), (101.0, "11:00")]:
        publish_messages(
            spark,
            topic,
            [body(tick(close=close))],
            [utc_timestamp(f"2025-03-04 {time}")],
        )
        drain(alerts.start_move_alerts, topic.stream(spark), lake)
    assert alerts.read_move_alerts(spark, lake).isEmpty()
    assert collect_rows(alerts.read_late_quotes(spark, lake).select("close")) == [
        (50.0,)
    ]


def test_tick_bar_join_quarantines_late_rows(spark, lake, topic, arrive, caplog):
    for hour in (10, 11, 12, 10):
        bar_start = utc_timestamp(f"2025-03-04 {hour}:00")
        publish_messages(spark, topic, [body(tick())], [bar_start])
        bar = ("AAA", bar_start, *[10.0] * 5, bar_start + timedelta(minutes=2))
        bar_stream = arrive("minute_bars", schemas.MINUTE_BAR, bar)
        drain(matching.start_tick_bar_match, topic.stream(spark), bar_stream, lake)
    assert matching.read_tick_bar_matches(spark, lake).count() == 3
    late_df = matching.read_late_rows(spark, lake).select("side", "time")
    assert_same_rows(late_df, [("tick", bar_start), ("bar", bar[-1])])
    assert "came too late" in caplog.text


def test_anchor_state_persists_across_crashes_and_batches_without_its_symbol(
    spark, lake, topic
):
    batches = [
        ("AAA", [100.0, 103.0]),
        ("BBB", [7.0]),
        ("AAA", [104.0, 100.0]),
        ("AAA", [101.0]),
    ]
    for symbol, closes in batches:
        publish_messages(
            spark, topic, [body(tick(symbol, close=close)) for close in closes]
        )
        drain(alerts.start_move_alerts, topic.stream(spark), lake)
        delete_last_commit(lake.progress("move_alerts"))
    alerts_df = alerts.read_move_alerts(spark, lake).select("close", "anchor_close")
    assert_same_rows(alerts_df, [(103.0, 100.0), (100.0, 103.0)])


def test_late_or_future_tick_does_not_replace_latest_quote(spark, lake, topic):
    for timestamp, close in [
        ("2025-03-04", 10.0),
        ("2025-03-03", 9.0),
        ("2035-01-01", 8.0),
    ]:
        publish_messages(spark, topic, [body(tick(timestamp=timestamp, close=close))])
        drain(latest.start_latest_quotes, topic.stream(spark), lake)
        assert collect_rows(latest.read_latest_quotes(spark, lake).select("close")) == [
            (10.0,)
        ]


@pytest.mark.parametrize(
    ("name", "count"),
    [("feed_sessions", 2), ("topic_health", 2), ("sliding_average", 6)],
)
def test_batch_replay_is_idempotent(spark, lake, topic, name, count):
    _, start_job, read_output = JOBS[name]
    for _ in range(2):
        publish_messages(spark, topic, [body(tick())])
        drain(start_job, topic.stream(spark), lake)
        delete_last_commit(lake.progress(name))
    assert sum(row.message_count for row in read_output(spark, lake).collect()) == count


def test_summary_is_published_after_each_batch_without_double_counting(
    spark, lake, arrive
):
    for expected_count, close in enumerate([10.0, 20.0], start=1):
        stream = arrive(
            "bronze_ticks",
            schemas.BRONZE,
            make_on_time_tick(3),
            make_on_time_tick(3, close=close),
        )
        drain(layers.start_summary, stream, lake)
        assert layers.read_summary(spark, lake).first().total_records == expected_count
        delete_last_commit(lake.progress("summary"))


def test_silver_stream_quarantines_untimely_rows_and_evicts_old_state(
    spark, lake, arrive
):
    untimely_ticks = [
        tick(timestamp="2035-01-01"),
        tick(timestamp="1970-01-01"),
        tick(timestamp=None),
    ]
    initial_ticks = [make_on_time_tick(1, volume=volume) for volume in range(20)]
    for rows in (
        [*initial_ticks, *untimely_ticks],
        [make_on_time_tick(20)],
        [make_on_time_tick(20), make_on_time_tick(21)],
    ):
        silver_query, _ = drain(
            layers.start_silver, arrive("bronze_ticks", schemas.BRONZE, *rows), lake
        )
    assert layers.read_silver(spark, lake).count() == 22
    assert_same_rows(layers.read_untimely(spark, lake), untimely_ticks)
    assert count_state_rows(silver_query) == 2


def test_daily_window_is_emitted_and_evicted_five_days_after_it_ends(
    spark, lake, arrive
):
    drain(
        layers.start_daily,
        arrive(
            "bronze_ticks", schemas.BRONZE, make_on_time_tick(1), make_on_time_tick(6)
        ),
        lake,
    )
    assert layers.read_daily(spark, lake).isEmpty()
    (daily_query,) = drain(
        layers.start_daily,
        arrive("bronze_ticks", schemas.BRONZE, make_on_time_tick(7)),
        lake,
    )
    assert collect_rows(layers.read_daily(spark, lake).select("date")) == [
        (date(2025, 3, 1),)
    ]
    assert count_state_rows(daily_query) == 2


def test_tick_bar_join_evicts_state_that_can_no_longer_match(
    spark, lake, topic, arrive
):
    state_sizes = []
    for day, tick_count in [(1, 20), (10, 1), (20, 1)]:
        bar_start = utc_timestamp(f"2025-03-{day:02d} 15:00")
        publish_messages(
            spark, topic, [body(tick())] * tick_count, [bar_start] * tick_count
        )
        bar = ("AAA", bar_start, *[10.0] * 5, bar_start + timedelta(minutes=2))
        bar_stream = arrive("minute_bars", schemas.MINUTE_BAR, bar)
        query, _ = drain(
            matching.start_tick_bar_match, topic.stream(spark), bar_stream, lake
        )
        state_sizes.append(count_state_rows(query))
    assert matching.read_tick_bar_matches(spark, lake).count() == 22
    assert state_sizes[-1] < state_sizes[0] / 2


def test_tick_bar_join_buffers_each_row_once_until_expiry(spark, lake, topic, arrive):
    for day, tick_count, expected_pending in [(1, 300, 301), (10, 1, 303), (20, 1, 4)]:
        bar_start = utc_timestamp(f"2025-03-{day:02d} 15:00")
        publish_messages(
            spark, topic, [body(tick())] * tick_count, [bar_start] * tick_count
        )
        bar = ("AAA", bar_start, *[10.0] * 5, bar_start + timedelta(minutes=2))
        bar_stream = arrive("minute_bars", schemas.MINUTE_BAR, bar)
        query, _ = drain(
            matching.start_tick_bar_match, topic.stream(spark), bar_stream, lake
        )
        assert count_state_rows(query) == expected_pending
        assert matching.read_pending_rows(spark, lake).count() == expected_pending
    assert matching.read_tick_bar_matches(spark, lake).count() == 302


def test_tick_bar_join_handles_either_arrival_order_and_is_idempotent(
    spark, lake, topic, arrive
):
    bar_start = utc_timestamp("2025-03-04 10:00:30")
    first_fetch, last_fetch = (
        ("AAA", bar_start, *[10.0] * 5, bar_start + timedelta(minutes=n))
        for n in (1, 1440)
    )
    for close, fetches in [(1.0, [first_fetch]), (2.0, [first_fetch, last_fetch])]:
        publish_messages(
            spark,
            topic,
            [body(tick(close=close))],
            [bar_start + timedelta(seconds=20 * close)],
        )
        bar_stream = arrive("minute_bars", schemas.MINUTE_BAR, *fetches)
        drain(matching.start_tick_bar_match, topic.stream(spark), bar_stream, lake)
        delete_last_commit(lake.progress("bar_matches"))
    matches_df = matching.read_tick_bar_matches(spark, lake).select(
        "tick_close", "fetched_at"
    )
    assert_same_rows(
        matches_df,
        [(close, bar[-1]) for close in (1.0, 2.0) for bar in (first_fetch, last_fetch)],
    )
