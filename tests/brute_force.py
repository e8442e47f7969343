"""Unoptimized pure-Python reference implementations of the library's core steps, for testing."""

import json
import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import UTC, date, datetime
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq

from ticklake.schemas import PRICE_FIELDS, TICK_FIELDS


def read_records(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def group_by(rows: Iterable[dict], key: Callable) -> dict[object, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def is_finite(value) -> bool:
    return value is not None and math.isfinite(value)


def is_positive(value) -> bool:
    return is_finite(value) and value > 0


def is_sound(quote: dict) -> bool:
    return all(is_positive(quote[field]) for field in PRICE_FIELDS) and all(
        quote["low"] <= quote[field] <= quote["high"] for field in ("open", "close")
    )


def comparable(value):
    """Return a hashable key where NaNs are equal, missing fields equal nulls, and True is not 1."""
    match value:
        case dict():
            return frozenset(
                (k, comparable(v)) for k, v in value.items() if v is not None
            )
        case list() | tuple():
            return tuple(map(comparable, value))
        case bool():
            return "boolean", value
        case float() if math.isnan(value):
            return ("not a number",)
    return value


def decode(payload: bytes | str | None) -> dict | None:
    """Parse a JSON payload, filling missing tick fields with None. Return None if it is invalid."""
    try:
        text = payload.decode() if isinstance(payload, bytes) else payload or ""
        document = json.loads(text, parse_constant={"NaN": math.nan}.__getitem__)
    except (ValueError, KeyError):
        return None
    if not isinstance(document, dict):
        return None
    fields = dict.fromkeys(TICK_FIELDS) | document
    prices = {name: fields[name] for name in PRICE_FIELDS if fields[name] is not None}
    volume = fields["volume"]
    is_valid = (
        all(isinstance(fields[name], str | None) for name in ("symbol", "timestamp"))
        and all(
            type(price) in (int, float) or price == "NaN" for price in prices.values()
        )
        and (volume is None or (type(volume) is int and -(2**63) <= volume < 2**63))
    )
    return (
        fields | {name: float(price) for name, price in prices.items()}
        if is_valid
        else None
    )


def parse_event_time(text: str | None) -> datetime | None:
    if not re.match(r"\s*\d{4}-\d\d-\d\d", text or ""):
        return None
    try:
        parsed = datetime.fromisoformat(text.strip())
    except ValueError:
        return None
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def read_valid_messages(data_dir: str) -> list[dict]:
    """Return valid messages with their tick fields, ordered by send time, partition and offset."""
    decoded = [
        (row, decode(row["value"])) for row in read_records(data_dir, "tick_messages")
    ]
    valid = [fields | row for row, fields in decoded if fields]
    return sorted(
        valid, key=lambda m: (m["sent_at"], m["topic_partition"], m["topic_offset"])
    )


def tick_identity(row: dict) -> tuple:
    return comparable([row[field] for field in TICK_FIELDS])


def read_bar_histories(
    data_dir: str,
    predicate: Callable[[dict], bool] = lambda bar: is_positive(bar["close"]),
) -> dict[str, list[dict]]:
    """Deduplicate daily bars by latest fetch, filter them, and group by symbol in date order."""
    fetches = sorted(
        read_records(data_dir, "daily_bars"), key=lambda bar: bar["fetched_at"]
    )
    latest = {(bar["symbol"], bar["bar_date"]): bar for bar in fetches}
    return group_by(
        filter(predicate, map(latest.get, sorted(latest))), lambda bar: bar["symbol"]
    )


def daily_returns(data_dir: str) -> dict[str, dict[date, float]]:
    return {
        symbol: {
            bar["bar_date"]: bar["close"] / prev["close"] - 1
            for prev, bar in pairwise(bars)
        }
        for symbol, bars in read_bar_histories(data_dir).items()
    }


def normalized_return_vectors(
    data_dir: str,
) -> tuple[list[str], list[date], np.ndarray]:
    """Return symbols, dates and centred unit vectors for non-constant series of 30+ returns."""
    eligible = {
        symbol: returns
        for symbol, returns in daily_returns(data_dir).items()
        if len(returns) >= 30 and len(set(returns.values())) > 1
    }
    days = sorted({day for returns in eligible.values() for day in returns})
    matrix = np.array(
        [[returns.get(day, np.nan) for day in days] for returns in eligible.values()]
    )
    centred = np.nan_to_num(matrix - np.nanmean(matrix, axis=1, keepdims=True))
    return (
        list(eligible),
        days,
        centred / np.linalg.norm(centred, axis=1, keepdims=True),
    )
