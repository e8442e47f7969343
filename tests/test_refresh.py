"""Tests for rebuilding the silver and gold layers. Ticks and malformed payloads are synthetic."""

import csv
import re
from collections import Counter
from datetime import date
from math import nan

import pytest

from tests import brute_force
from tests.support import (
    assert_same_rows,
    body,
    drain,
)
from ticklake import schemas
from ticklake.operators.ticks import clean_ticks
from ticklake.plans.upkeep import silver_schema_evolution

# Covers a duplicate, a revision, the same instant in two timestamp formats, a null volume,
# an invalid timestamp and a null symbol.
TICKS = [
    ("AAA", "2024-03-04 00:00:00-05:00", 100.0, 103.0, 99.0, 102.5, 1000),
    ("AAA", "2024-03-04 00:00:00-05:00", 100.0, 103.0, 99.0, 102.5, 1000),
    ("AAA", "2024-03-04 00:00:00-05:00", 100.0, 103.0, 98.0, 102.0, 2500),
    ("AAA", "2024-03-04T05:00:00Z", 100.0, 103.0, 98.0, 102.0, 2500),
    ("AAA", "2024-03-05 00:00:00-05:00", 102.0, 105.0, 101.0, 104.0, 1800),
    ("AAA", "2024-03-11 00:00:00-04:00", 104.0, 111.0, 103.0, 110.0, 2200),
    ("BBB", "2024-03-04 10:30:00", 200.0, 202.0, 199.0, 201.0, 500),
    ("BBB", "2024-03-05 10:30:00", 201.0, 206.0, 200.0, 205.0, None),
    ("BBB", "not-a-time", 205.0, 210.0, 204.0, 209.0, 700),
    (None, "2024-03-04 10:30:00", 10.0, 11.0, 9.0, 10.0, 50),
]
EXPECTED_SUMMARY = [
    ("AAA", 104.1, 111.0, 98.0, 5),
    ("BBB", 205.0, 210.0, 199.0, 2),
    (None, 10.0, 11.0, 9.0, 1),
]
OBJECTS = {f"bronze/{row[0]}/{i}.json": body(row) for i, row in enumerate(TICKS)}


def valid_documents(data_dir):
    """Yield (file name, document) for each valid bronze object matching the silver input path."""
    for row in brute_force.read_records(data_dir, "bronze_objects"):
        key_match = re.fullmatch(r"bronze/[^/]+/([^/]+\.json)", row["object_key"])
        if key_match and (document := brute_force.decode(row["body"])):
            yield key_match[1], document


def test_schema_evolution_matches_brute_force(spark, data_dir):
    def mean(values):
        non_null = [value for value in values if value is not None]
        return sum(non_null) / len(non_null) if non_null else None

    watchlist_symbols = {
        row["symbol"] for row in brute_force.read_records(data_dir, "watchlist")
    } - {""}
    distinct_documents = {
        brute_force.comparable(document): document
        for file_name, document in valid_documents(data_dir)
        if file_name < "2025-02-12" or document["symbol"] in watchlist_symbols
    }
    expected = []
    by_symbol = brute_force.group_by(
        distinct_documents.values(), lambda document: document["symbol"] or None
    )
    for symbol, documents in by_symbol.items():
        non_null_counts = Counter(
            field for d in documents for field, value in d.items() if value is not None
        )
        closes = [d["close"] for d in documents]
        bids = [(d.get("quote") or {}).get("bid") for d in documents]
        extra_fields = ",".join(sorted(non_null_counts.keys() - schemas.TICK_FIELDS))
        counts = non_null_counts["volume"], non_null_counts["venue"]
        expected.append((symbol, *counts, mean(closes), mean(bids), extra_fields))
    assert_same_rows(silver_schema_evolution(spark, data_dir), expected)
