"""Tests for message encoding, decoding and rejection. All payloads, valid or not, are synthetic."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.support import assert_same_rows, make_df, message_rows, collect_rows
from ticklake import schemas
from ticklake.operators import messages
from ticklake.schemas import TICK_FIELDS

REJECTION_CASES = [
    ('{"symbol": "AAA", "close": 1, "volume": 2}', None),
    ('{"close": NaN, "open": "NaN"}', None),
    ('{"symbol": null, "timestamp": "n/a", "quote": {"volume": 1.5}}', None),
    ('{"volume": 9223372036854775807}', None),
    ("{}", None),
    ('{"close": 1e999, "quote": {"close": "Infinity"}}', None),
    ('{"symbol": "INF", "note": "\\" -INF \\\\"}', None),
    ('{"symbol": "A", "x": -INF}', "not_object"),
    ('{"close": +INF}', "not_object"),
    ('{"close": Infinity}', "not_object"),
    ('{"quote": {"bid": [-Infinity]}}', "not_object"),
    ('{"\\u0063lose": "\\u0049nfinity"}', "wrong_type"),
    (None, "empty"),
    ("", "empty"),
    (" ", "not_object"),
    ("null", "not_object"),
    ('[{"symbol": "AAA"}]', "not_object"),
    ('{"symbol": "AAA"', "not_object"),
    ('{"symbol": "AAA"} {}', "not_object"),
    ('{"symbol": "AAA"},null],"x":[1', "not_object"),
    ('{"close": "1.5", ', "not_object"),
    (b'{"symbol": "\xff"}', "not_object"),
    ('{"symbol": 417}', "wrong_type"),
    ('{"timestamp": 1741000000}', "wrong_type"),
    ('{"close": "1.5"}', "wrong_type"),
    ('{"close": "Infinity"}', "wrong_type"),
    ('{"close": false}', "wrong_type"),
    ('{"volume": 2.5}', "wrong_type"),
    ('{"volume": NaN}', "wrong_type"),
    ('{"volume": 9223372036854775808}', "wrong_type"),
]

TEXTS = st.none() | st.text(max_size=12) | st.just('"close":"NaN"')
PRICES = st.none() | st.floats()
VOLUMES = st.none() | st.integers(-(2**63), 2**63 - 1)
TICKS = st.tuples(TEXTS, TEXTS, PRICES, PRICES, PRICES, PRICES, VOLUMES)

JSON_VALUES = st.one_of(
    TEXTS,
    st.booleans(),
    st.integers(),
    st.floats(allow_infinity=False),
    st.lists(st.integers()),
)
DOCUMENTS = st.dictionaries(
    st.sampled_from([*TICK_FIELDS, "venue"]), JSON_VALUES, max_size=3
)
PAYLOADS = st.binary(max_size=8) | st.builds(
    lambda document, max_bytes: json.dumps(document).encode()[:max_bytes],
    DOCUMENTS,
    st.integers(0, 400),
)

# Each example is a Spark job over many rows, so a few are enough.
HYPOTHESIS_SETTINGS = settings(
    max_examples=5, deadline=None, derandomize=True, database=None
)


def test_assigns_expected_rejection_reasons(spark):
    messages_df = make_df(
        spark, message_rows(payload for payload, _ in REJECTION_CASES), schemas.MESSAGE
    )
    expected = [(offset, reason) for offset, (_, reason) in enumerate(REJECTION_CASES)]
    assert_same_rows(
        messages.decode(messages_df).select("topic_offset", "reason"), expected
    )
    expected_rejections = [row for row in expected if row[1]]
    assert_same_rows(
        messages.get_rejected_messages(messages_df).select("topic_offset", "reason"),
        expected_rejections,
    )


@HYPOTHESIS_SETTINGS
@given(st.lists(TICKS, min_size=30, max_size=30))
def test_encode_decode_round_trip(spark, ticks):
    encoded_df = messages.encode(make_df(spark, ticks, schemas.TICK))
    assert_same_rows(
        messages.parse_valid_messages(encoded_df).select(*TICK_FIELDS),
        ticks,
        tolerance=0,
    )
    documents = [json.loads(value) for (value,) in collect_rows(encoded_df)]
    assert all(tuple(document) == TICK_FIELDS for document in documents)
    assert_same_rows([document.values() for document in documents], ticks, tolerance=0)


@HYPOTHESIS_SETTINGS
@given(st.lists(PAYLOADS, min_size=60, max_size=60))
def test_every_message_is_either_accepted_or_rejected(spark, payloads):
    messages_df = make_df(spark, message_rows(payloads), schemas.MESSAGE)
    valid = [(payload,) for payload in payloads if brute_force.decode(payload)]
    invalid = [(payload,) for payload in payloads if not brute_force.decode(payload)]
    assert_same_rows(messages.parse_valid_messages(messages_df).select("value"), valid)
    assert_same_rows(
        messages.get_rejected_messages(messages_df).select("value"), invalid
    )
