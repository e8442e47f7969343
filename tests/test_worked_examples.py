"""Test named queries on small synthetic datasets against hand-calculated results."""

from datetime import date, timedelta
from math import nan

import pytest

from tests.support import (
    FIRST_DAY,
    assert_same_rows,
    utc_timestamp,
    body,
    make_daily_bar_rows,
    message_rows,
    tick,
    write_tables,
)
from ticklake.plans.catalog import named_queries


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: named_queries()[name](
        spark, write_tables(tmp_path, **tables)
    )


def nth_day(offset):
    return FIRST_DAY + timedelta(offset)


def clock(text):
    return utc_timestamp(f"2025-03-04 {text}")


def make_listing(symbol, zone="UTC"):
    return (symbol, symbol, "X", zone, "Tools", None)


def make_trading_session(session_date):
    return (
        "X",
        session_date,
        utc_timestamp(f"{session_date} 10:00"),
        utc_timestamp(f"{session_date} 11:00"),
    )


def make_minute_bar(symbol, start, price, volume):
    return (symbol, start, *[price] * 4, volume, start + timedelta(minutes=1))


def test_macd(run):
    result_df = run("macd", daily_bars=make_daily_bar_rows("A", [100, 451]))
    expected = [
        (nth_day(0), 100.0, 100.0, 0.0, 0.0),
        (nth_day(1), 154.0, 126.0, 28.0, 5.6),
    ]
    assert_same_rows(result_df.drop("symbol"), expected)


def test_relative_strength(run):
    closes = [10, 13, 12, 15, 14, 17, 16, 19, 18, 21, 20, 23, 22, 25, 24, 11]
    assert_same_rows(
        run("relative_strength", daily_bars=make_daily_bar_rows("A", closes)),
        [
            ("A", nth_day(14), 1.5, 0.5, 75.0),
            ("A", nth_day(15), 19.5 / 14, 19.5 / 14, 50.0),
        ],
    )


def test_adjusted_closes(run):
    actions = [
        ("A", nth_day(1), 0.0, 2.0),
        ("A", nth_day(1), 0.0, 2.0),
        ("A", nth_day(2), 5.0, 0.0),
    ]
    bars = make_daily_bar_rows("A", [100, 50, 45])
    result_df = run("adjusted_closes", daily_bars=bars, corporate_actions=actions)
    expected = [(100.0, 0.45, 45.0), (50.0, 0.9, 45.0), (45.0, 1.0, 45.0)]
    assert_same_rows(result_df.drop("symbol", "bar_date"), expected)


def test_sector_index(run):
    result_df = run(
        "sector_index",
        daily_bars=make_daily_bar_rows("A", [100, 60, 30])
        + make_daily_bar_rows("B", [10, 10]),
        listings=[make_listing("A"), make_listing("B")],
        corporate_actions=[("A", nth_day(1), 0.0, 2.0)],
    )
    assert_same_rows(
        result_df,
        [("Tools", nth_day(1), 2, 1.1, 110.0), ("Tools", nth_day(2), 1, 0.5, 55.0)],
    )


def test_max_drawdown(run):
    result_df = run(
        "max_drawdown", daily_bars=make_daily_bar_rows("A", [8, 10, 10, 6, 9, 6, 10, 7])
    )
    assert_same_rows(result_df, [("A", 0.4, nth_day(1), nth_day(3), nth_day(6))])


def test_weekly_candles(run):
    result_df = run(
        "period_candles",
        daily_bars=make_daily_bar_rows("A", [5, 9, 2, 4, 4, 4, 8, 7, 10]),
    )
    assert_same_rows(
        result_df.filter("period = 'week'").drop("symbol", "period"),
        [
            (nth_day(0), 5.0, 9.0, 2.0, 8.0, 7000.0, None),
            (nth_day(7), 7.0, 10.0, 7.0, 10.0, 2000.0, 0.25),
        ],
    )


def test_running_vwap(run):
    trades = [("10:00", 7.0, nan), ("10:01", 10.0, 100.0), ("10:02", 14.0, 300.0)]
    bars = [make_minute_bar("A", clock(time), *trade) for time, *trade in trades]
    result_df = run("running_vwap", minute_bars=bars).select("running_volume", "vwap")
    assert_same_rows(result_df, [(0.0, None), (100.0, 10.0), (400.0, 13.0)])


def test_missing_sessions(run):
    result_df = run(
        "missing_sessions",
        daily_bars=make_daily_bar_rows("A", [1, 1, 1, 1])
        + make_daily_bar_rows("A", [0, 1], nth_day(7)),
        listings=[make_listing("A")],
        market_sessions=[
            make_trading_session(nth_day(offset)) for offset in (0, 1, 2, 3, 4, 7, 8, 9)
        ],
    )
    assert_same_rows(result_df, [("A", nth_day(4), nth_day(7), 2)])


def test_feed_outages(run):
    arrivals = [("A", time) for time in ("09:00", "10:15", "10:50", "12:00")]
    arrivals += [("UNLISTED", "10:30")]
    result_df = run(
        "feed_outages",
        bronze_ticks=[tick(symbol, arrival=clock(time)) for symbol, time in arrivals],
        listings=[make_listing("A")],
        market_sessions=[
            make_trading_session(date(2025, 3, 4)),
            make_trading_session(date(2025, 3, 5)),
        ],
    )
    assert_same_rows(
        result_df, [("X", date(2025, 3, 4), clock("10:15"), clock("10:50"), 2100.0)]
    )


def test_archive_reconciliation(run):
    publish_times = {"KEPT": "10:00", "TWICE": "10:01", "LOST": "10:02", "NEW": "10:09"}
    archived = [
        ("LOST", "09:00"),
        ("KEPT", "10:00"),
        ("TWICE", "10:01"),
        ("TWICE", "10:05"),
    ]
    tables = {
        "tick_messages": message_rows(
            map(body, map(tick, publish_times)),
            list(map(clock, publish_times.values())),
        ),
        "bronze_ticks": [
            tick(symbol, arrival=clock(time)) for symbol, time in archived
        ],
    }
    assert_same_rows(
        run("archive_reconciliation", **tables).select(
            "symbol", "status", "stored_count"
        ),
        [
            ("KEPT", "matched", 1),
            ("TWICE", "replayed", 2),
            ("LOST", "lost", 0),
            ("NEW", "pending", 0),
        ],
    )
    assert_same_rows(
        run("unarchived_ticks", **tables), [tick("LOST", arrival=clock("10:02"))]
    )


def test_gold_summary_distortion(run):
    rows = [
        tick(close=10.0),
        tick(close=20.0),
        tick(close=20.0),
        tick(close=0.0),
        tick("SOUND"),
    ]
    result_df = run("gold_summary_distortion", bronze_ticks=rows)
    assert_same_rows(result_df, [("AAA", 3, 1, 10.0, 15.0, 20.0, 20.0, 0.0, 10.0)])


def test_watchlist_audit(run):
    start = clock("10:00")
    bars = [
        make_minute_bar("A", start, 1.0, 5.0),
        make_minute_bar("B", start, 1.0, nan),
    ]
    assert_same_rows(
        run(
            "watchlist_audit",
            minute_bars=bars,
            watchlist=list(zip(["A", "A", " a", "B"])),
        ),
        [
            ("A", 2, "published", start, None),
            (" a", 1, "no_bars", None, "A"),
            ("B", 1, "unusable_bar", start, None),
        ],
    )


def test_silver_schema_evolution(run):
    objects = [
        (
            "bronze/A/2025-02-11_1.json",
            body(tick("A", close=1.0), Venue="X", quote={"bid": 2}),
        ),
        (
            "bronze/A/2025-02-12_2.json",
            body(tick("A", close=3.0), venue="Y", quote={"bid": "9"}),
        ),
        ("bronze/B/2025-02-11_3.json", body(tick("B"), quote={"bid": nan}, note=None)),
        ("bronze/B/2025-02-12_4.json", body(tick("B"), halted=True)),
    ]
    assert_same_rows(
        run("silver_schema_evolution", bronze_objects=objects, watchlist=[("A",)]),
        [("A", 2, 1, 2.0, 2.0, "Venue,quote,venue"), ("B", 1, 0, 10.0, nan, "quote")],
    )


def test_consolidated_daily_bars(run):
    minute_prices = [("09-02 01:00", 2.0), ("09-02 23:00", 3.0), ("09-03 01:00", 4.0)]
    polls = [
        ("09-03", 5.0, 9),
        ("09-04", 7.0, 10),
        ("09-04", 6.0, 20),
        ("09-07", 8.0, 30),
    ]
    result_df = run(
        "consolidated_daily_bars",
        daily_bars=make_daily_bar_rows("A", [1, 0]),
        minute_bars=[
            make_minute_bar("A", utc_timestamp(f"2024-{time}"), price, 50.0)
            for time, price in minute_prices
        ],
        bronze_ticks=[
            tick("A", f"2024-{d} 00:00:00+09:00", *values) for d, *values in polls
        ],
        listings=[make_listing("A", "Asia/Tokyo")],
        market_sessions=[make_trading_session(nth_day(offset)) for offset in range(5)],
    )
    assert_same_rows(
        result_df,
        [
            ("A", nth_day(0), 1.0, 1.0, 1.0, 1.0, 1000.0, "daily", 2),
            ("A", nth_day(1), 3.0, 4.0, 3.0, 4.0, 100.0, "minute", 2),
            ("A", nth_day(2), 6.0, 6.0, 6.0, 6.0, 20.0, "tick", 1),
        ],
    )


def test_momentum_backtest(run):
    closes = {
        "A": {(1, 2): 10, (2, 1): 10, (3, 1): 10, (4, 1): 20, (4, 2): 15, (5, 1): 5},
        "B": {(1, 2): 10, (4, 1): 20, (4, 3): 1, (5, 1): 40, (5, 2): 60},
        "C": {(6, 3): 1},
    }
    bars = [
        bar
        for symbol, history in closes.items()
        for month_and_day, close in history.items()
        for bar in make_daily_bar_rows(symbol, [close], date(2024, *month_and_day))
    ]
    split = ("A", date(2024, 4, 2), 0.0, 2.0)
    result_df = run(
        "momentum_backtest", daily_bars=bars, corporate_actions=[split]
    ).orderBy("bar_date")
    in_cash = [(1.0, 0)] * 3
    holding_a = [(1.0, 1), (1.5, 1), (1.5, 1)]
    holding_b = [(0.5, 1), (0.75, 1)]
    assert [row[1:] for row in result_df.collect()] == [
        *in_cash,
        *holding_a,
        *holding_b,
        (0.75, 0),
    ]


def test_portfolio_value_at_risk(run):
    volatile_closes = [100] * 90 + [
        90,
        100,
        80,
        100,
        70,
        100,
        60,
        100,
        50,
        100,
        100,
        25,
    ]
    bars = make_daily_bar_rows("A", volatile_closes) + make_daily_bar_rows(
        "B", [10] * 101
    )
    bars += make_daily_bar_rows("UNWATCHED", range(1, 200))
    assert_same_rows(
        run("portfolio_value_at_risk", daily_bars=bars, watchlist=[("A",), ("B",)]),
        [
            (nth_day(100), 2, 0.05, 0.15, 0.375, True),
            (nth_day(101), 1, 0.2, 0.43, None, None),
        ],
    )
