"""Edge-case input tables. All rows, including the corrupted text, are synthetic.

Values come from short lists and times from a coarse grid, so ties and exact boundaries are common.
"""

import json
import random
from datetime import UTC, date, datetime, time, timedelta
from math import exp, inf, nan

from tests.support import FIRST_DAY, utc_timestamp, body
from ticklake.schemas import TICK_FIELDS

LISTINGS = [
    ("ZMKT", "Market fund", "WEST", "America/New_York", None, None),
    ("00417", "Digits", "EAST", "Asia/Tokyo", "Tech", 1),
    ("MKRAG/W", "Slash", "EAST", "Asia/Kolkata", "Tech", 1),
    ("AAA", "Plain", "WEST", "America/Santiago", "Tech", 1),
    ("aaa", "Lower case", "WEST", "Nowhere/Land", "Tech", 1),
    (" AAA ", "Padded", "WEST", None, "tech", 2),
    ('Q"U,O\\TE', "Punctuation", "NIGHT", "", "Energy", 2),
    ("%41=*?", "Escapes", "NIGHT", "Australia/Lord_Howe", "Energy", 2),
    ("Ünï😀", "Astral", "WEST", "Europe/Berlin", "Energy", 2),
    ("Ünï\uffee", "Sorts first by code point", "WEST", "Europe/Berlin", "Energy", 2),
    ("FLAT", "Never moves", "WEST", "UTC", "Energy", 2),
    ("IDLE", "Never trades", "CLOSED", "UTC", "Energy", None),
    ("", "Nameless", "EAST", "Asia/Tokyo", "", None),
]
UNLISTED = ["UNKNOWN", "NaN", "null", "_x", "..", "#1", "two\nlines"]
TRADED_SYMBOLS = [listing[0] for listing in LISTINGS if listing[0] != "IDLE"] + UNLISTED

# Symbols whose daily history duplicates that of another symbol.
DUPLICATE_SERIES_SYMBOLS = ["AAA.A", "AAA.B"]

EDGE_CASE_PRICES = [None, nan, inf, -inf, 0.0, -0.0, -5.0, 0.001, 1e6]
EDGE_CASE_BAR_VOLUMES = [None, nan, inf, 0.0, -2.5, 0.75, 2.0**63, 2.0**63 - 1024]
MALFORMED_TIMESTAMPS = [
    None,
    "",
    "NaT",
    "n/a",
    "1741000000",
    "04/03/2025 10:00",
    "2025-02-30 10:00:00",
]
OUT_OF_RANGE_TIMESTAMPS = [
    "1969-12-31 20:00:00-04:00",
    "1969-12-31 23:59:59.5",
    "2035-03-04T00:00:00Z",
]
EDGE_CASE_PAYLOADS = [
    "",
    " ",
    "plain text",
    "null",
    "42",
    '"AAA"',
    "{}",
    '[{"symbol": "AAA"}]',
    '{"symbol": "AAA", "clo',
    '{"symbol": "AAA"} trailing',
    '{"symbol": "AAA"}{"symbol": "AAA"}',
    '{"symbol": "AAA"},{"symbol": "AAA"}',
    '{"symbol": "AAA"}]',
    '{"symbol": "AAA"},null]}',
    '{}],"items":[{"symbol": "AAA"}',
    '{"symbol": "AAA",}',
    "{'symbol': 'AAA'}",
    '{"symbol": 417}',
    '{"symbol": ["AAA"]}',
    '{"symbol": "AAA", "timestamp": 1741000000}',
    '{"symbol": "AAA", "close": "1.5"}',
    '{"symbol": "AAA", "close": ""}',
    '{"symbol": "AAA", "close": "Infinity"}',
    '{"symbol": "AAA", "close": "NaN"}',
    '{"symbol": "AAA", "close": true}',
    '{"symbol": "AAA", "close": {"last": 1}}',
    '{"symbol": "AAA", "close": 7, "volume": -9223372036854775808}',
    '{"symbol": "AAA", "volume": 9223372036854775808}',
    '{"symbol": "AAA", "volume": 2.5}',
    '{"symbol": "AAA", "volume": "2"}',
    ' {\n  "symbol": "\\u0041AA",\n  "close": 1e1, "corrupt": 1, "items": []\n}\n',
]
NON_UTF8_PAYLOADS = [
    None,
    b"\xff\xfe\x00",
    b'{"symbol": "\xe9"}',
    '{"symbol": "AAA"}'.encode("utf-16"),
]


def generate_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    live_ticks = _generate_ticks(rng, 900, utc_timestamp("2025-03-28"), days=5)
    archived_ticks = [
        row
        for row in live_ticks
        if row[-1] < utc_timestamp("2025-03-31")
        for _ in range(rng.randrange(3))
    ]
    return {
        "bronze_ticks": _generate_ticks(rng, 2500, utc_timestamp("2025-02-20"), days=36)
        + archived_ticks,
        "bronze_objects": _generate_objects(rng),
        "tick_messages": _generate_messages(rng, live_ticks),
        "minute_bars": _generate_minute_bars(rng),
        "daily_bars": _generate_daily_bars(rng),
        "corporate_actions": _generate_corporate_actions(rng),
        "listings": LISTINGS,
        "watchlist": [
            (symbol,)
            for symbol in [*TRADED_SYMBOLS[:9], "AAA", "", "IDLE", "NaN", "zmkt"]
        ],
        "market_sessions": _generate_sessions(rng),
    }


def _maybe_edge_case(rng, default, edge_cases, probability=0.06):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _random_timestamp(rng, start: datetime, days: int) -> datetime:
    hour = rng.choice([0, 2, 14, 14, 15, 23])
    minute = rng.choice([0, 1, 5, 15, 30, 45])
    micros = _maybe_edge_case(rng, 0, [-1, 1, 500_000], 0.2)
    return start + timedelta(
        rng.randrange(days), hours=hour, minutes=minute, microseconds=micros
    )


def _random_timestamp_text(rng, timestamp: datetime) -> str | None:
    naive_ts = timestamp.replace(tzinfo=None)
    format_variants = [
        str(naive_ts),
        f"{naive_ts.isoformat()}Z",
        f"{naive_ts + timedelta(hours=5, minutes=30)}+05:30",
        f" {naive_ts - timedelta(hours=5)}-05:00 ",
        f"{naive_ts:%Y-%m-%dT%H:%M}+0000",
        str(naive_ts.date()),
    ]
    return _maybe_edge_case(
        rng, rng.choice(format_variants), MALFORMED_TIMESTAMPS + OUT_OF_RANGE_TIMESTAMPS
    )


def _generate_ticks(rng, min_rows: int, start: datetime, days: int) -> list[tuple]:
    five_days = timedelta(5)
    epsilon = timedelta(microseconds=1)
    rows = []
    while len(rows) < min_rows:
        event_time = _random_timestamp(rng, start, days)
        symbol = rng.choice(["ZMKT"] * 14 + ["AAA"] * 8 + TRADED_SYMBOLS + [None])
        close = rng.choice([100.0, 100.0, 101.0, 102.0, 98.0, 104.5, 80.0, 125.0])
        prices = [
            _maybe_edge_case(rng, price, EDGE_CASE_PRICES)
            for price in (100.0, 125.0, 98.0, close)
        ]
        volume = _maybe_edge_case(rng, rng.randrange(5) * 100, [None, -1, 2**62])
        fields = (symbol, _random_timestamp_text(rng, event_time), *prices, volume)
        arrival_time = event_time + _maybe_edge_case(
            rng, timedelta(0), [five_days, five_days + epsilon, -epsilon], 0.1
        )
        resend_interval = timedelta(seconds=rng.choice([0, 2, 2, 100, 1800]))
        n_copies = rng.choice([1, 1, 1, 2, 7])
        rows += [(*fields, arrival_time + i * resend_interval) for i in range(n_copies)]
        if rng.random() < 0.2:
            zero_signs_flipped = [-price if price == 0 else price for price in prices]
            timestamp_text = rng.choice(
                [fields[1], _random_timestamp_text(rng, event_time)]
            )
            rows.append(
                (
                    symbol or None,
                    timestamp_text,
                    *zero_signs_flipped,
                    volume,
                    arrival_time,
                )
            )
    return rows


def _generate_payload(rng, row: tuple) -> str:
    extra_fields = {
        "venue": rng.choice(["WEST", "", None]),
        "quote": {"ask": rng.choice([2, 2.0, None]), "bid": rng.choice([1, 1.5, None])},
        "halted": rng.choice([True, "true", None]),
        "flags": rng.choice([[], ["odd", "late"], ["late", "odd"]]),
        "note": 'é "close": "Infinity" 😀',
    }
    fields = dict(zip(TICK_FIELDS, row)) | dict(
        rng.sample(list(extra_fields.items()), rng.randrange(3))
    )
    items = [
        item for item in fields.items() if item[1] is not None or rng.random() < 0.5
    ]
    rng.shuffle(items)
    json_options = {"ensure_ascii": rng.random() < 0.5, "indent": rng.choice([None, 1])}
    return rng.choice([json.dumps(dict(items), **json_options), body(row)])


def _generate_messages(rng, ticks: list[tuple]) -> list[tuple]:
    edge_cases = [text.encode() for text in EDGE_CASE_PAYLOADS] + NON_UTF8_PAYLOADS
    messages = [(row[-1], _generate_payload(rng, row).encode()) for row in ticks]
    messages += [
        (_random_timestamp(rng, utc_timestamp("2025-03-28"), 5), value)
        for value in edge_cases
    ]
    messages.sort(key=lambda message: message[0])
    return [(i % 3, 2**40 + i // 3, *message) for i, message in enumerate(messages)]


def _generate_objects(rng) -> list[tuple]:
    symbol_payloads = [
        (str(row[0]), _generate_payload(rng, row))
        for row in _generate_ticks(rng, 500, utc_timestamp("2025-02-10"), days=3)
    ]
    rows = []
    for i, (prefix, payload) in enumerate(
        symbol_payloads + [("AAA", payload) for payload in EDGE_CASE_PAYLOADS]
    ):
        prefix = _maybe_edge_case(
            rng, f"{prefix}/", ["", "/", "UNKNOWN/", "AAA/", "A/B/"], 0.1
        )
        day = _maybe_edge_case(
            rng, f"2025-02-1{i % 3}", ["2025-02-30", "2025-2-1", "undated"]
        )
        suffix = _maybe_edge_case(rng, ".json", [".json.tmp", ".JSON", ".json\n"])
        rows.append((f"bronze/{prefix}{day}_{i}{suffix}", payload))
    return rows


def _generate_fetches(
    rng, key: tuple, close: float, first_fetched_at: datetime, fetch_interval: timedelta
) -> list[tuple]:
    half_range = close * rng.uniform(0.005, 0.03)
    open_price = close + half_range * rng.choice([-1, 0, 0.5, 1])
    volume = rng.choice([100.0, 100.0, 120.5, 200.0, 300.0, 900.0])
    rows = []
    for i in range(rng.choice([1, 1, 1, 2, 4])):
        prices = [open_price, close + half_range, close - half_range, close]
        prices = [
            _maybe_edge_case(rng, price, EDGE_CASE_PRICES[:7], 0.04) for price in prices
        ]
        fetch = (
            *prices,
            _maybe_edge_case(rng, volume, EDGE_CASE_BAR_VOLUMES),
            first_fetched_at + i * fetch_interval,
        )
        rows += [(*key, *fetch)] * rng.choice([1, 1, 1, 2])
    return rows


def _generate_minute_bars(rng) -> list[tuple]:
    rows = []
    for symbol in TRADED_SYMBOLS:
        days = rng.choice([2, 5])
        for start in sorted(
            {
                _random_timestamp(rng, utc_timestamp("2025-03-28"), days)
                for _ in range(70)
            }
        ):
            fetch_delay = timedelta(
                minutes=rng.choice([0, 1, 1, 1440, 60 - start.minute])
            )
            close = rng.choice([100.0, 102.0])
            rows += _generate_fetches(
                rng, (symbol, start), close, start + fetch_delay, timedelta(hours=8)
            )
    return rows


def _calendar_dates() -> list[date]:
    return [FIRST_DAY + timedelta(offset) for offset in range(215)]


def _generate_daily_bars(rng) -> list[tuple]:
    market_returns = {day: rng.gauss(0, 0.012) for day in _calendar_dates()}
    rows = []
    for symbol in TRADED_SYMBOLS:
        close = 100.0
        noise_stddev = rng.choice([0.004, 0.01, 0.03])
        history_days = {"_x": 1, "..": 15, "#1": 45}.get(symbol, len(market_returns))
        for day in _calendar_dates()[-history_days:]:
            if symbol != "FLAT":
                close *= exp(market_returns[day] + rng.gauss(0, noise_stddev))
            if rng.random() < (0.9 if day.weekday() < 5 else 0.2):
                fetched_at = datetime.combine(day, time(22), UTC)
                rows += _generate_fetches(
                    rng, (symbol, day), round(close, 1), fetched_at, timedelta(2)
                )
    return rows + [
        (duplicate_symbol, *row[1:])
        for duplicate_symbol in DUPLICATE_SERIES_SYMBOLS
        for row in rows
        if row[0] == "AAA"
    ]


def _generate_corporate_actions(rng) -> list[tuple]:
    dividends = [None, nan, 0.0, -1.0, 0.5, 2.0, 1e6]
    splits = [None, nan, inf, 0.0, -2.0, 0.1, 2.0, 3.0]
    rows = []
    for symbol in [*TRADED_SYMBOLS[::2], "IDLE"]:
        day = rng.choice(_calendar_dates())
        for ex_date in sorted({FIRST_DAY, day, day + timedelta(1), date(2025, 6, 1)}):
            action = (symbol, ex_date, rng.choice(dividends), rng.choice(splits))
            rows += [action] * rng.choice([1, 2])
    return rows


def _generate_sessions(rng) -> list[tuple]:
    trading_hours = {
        "WEST": (14, 21),
        "EAST": (0.25, 2.5),
        "NIGHT": (14.1, 39),
        "CLOSED": (9, 9),
    }
    rows = []
    for exchange, (open_hour, close_hour) in trading_hours.items():
        for day in _calendar_dates():
            if day.weekday() < 5 and rng.random() < 0.95:
                midnight = datetime.combine(day, time(), UTC)
                session_bounds = midnight + timedelta(
                    hours=open_hour
                ), midnight + timedelta(hours=close_hour)
                rows.append((exchange, day, *session_bounds))
    return rows
