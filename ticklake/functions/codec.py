"""Strict JSON encoding and decoding of tick messages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticklake.schemas import PRICE_TYPES, PRICE_FIELDS, TICK_FIELDS

# Parse string fields as VARIANT because Spark coerces any JSON value to STRING.
TICK_JSON_SCHEMA = (
    f"STRUCT<symbol VARIANT, timestamp VARIANT, {PRICE_TYPES}, volume BIGINT>"
)

_PRICE_KEY_PATTERN = f'"(?:{"|".join(PRICE_FIELDS)})"'

# Setting the corrupt-record column also stops Spark from pruning unused fields during parsing,
# which would hide their type errors.
_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "corrupt",
    "allowSingleQuotes": "false",
}

_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'

_CANONICAL_TEXT_PATTERN = r'(?:"[ !#-\[\]-~]{0,100}+"|null)'
_CANONICAL_INTEGER_PATTERN = r"-?(?:0|[1-9]\d{0,17}+)"
_CANONICAL_VALUE_PATTERNS = {
    "symbol": _CANONICAL_TEXT_PATTERN,
    "timestamp": _CANONICAL_TEXT_PATTERN,
    **dict.fromkeys(
        PRICE_FIELDS, rf"(?:{_CANONICAL_INTEGER_PATTERN}(?:\.\d{{1,30}}+)?|NaN|null)"
    ),
    "volume": f"(?:{_CANONICAL_INTEGER_PATTERN}|null)",
}


def encode_tick() -> Column:
    """Serialize the seven tick fields as a JSON object, including null fields.

    Spark quotes NaN and infinities, which consumers would read as strings. Write NaN unquoted
    and infinities as numbers that overflow a double.
    """
    text = F.to_json(F.struct(*TICK_FIELDS), {"ignoreNullFields": "false"})
    text = F.regexp_replace(text, f'({_PRICE_KEY_PATTERN}):"NaN"', "$1:NaN")
    return F.regexp_replace(
        text, f'({_PRICE_KEY_PATTERN}):"(?<sign>-?)Infinity"', "$1:${sign}1e999"
    )


def is_canonical_tick(column: str) -> Column:
    """Check that a message has exactly the seven tick fields, in order, well typed and unescaped.

    A matching message is always valid, and the regex is much cheaper than JSON parsing.
    """
    fields_pattern = ", ?".join(
        f'"{name}": ?{pattern}' for name, pattern in _CANONICAL_VALUE_PATTERNS.items()
    )
    return F.col(column).cast("string").rlike(rf"^\{{{fields_pattern}\}}\z")


def parse_document(column: str, data_type: str) -> Column:
    """Parse a string or binary column as one JSON document; unwrap it with `document_value`.

    ``from_json`` ignores trailing content, so the text is wrapped as the first element of a
    two-element array, where trailing content is detectable. Text containing ``]`` could close
    that array early, so it must also parse as an object field value. Only a single JSON value
    passes both checks.
    """
    text = F.col(column).cast("string")
    object_wrapped = F.concat(F.lit('{"member":'), text, F.lit("}"))
    array_wrapped = F.concat(F.lit('{"items":['), text, F.lit(",null]}"))
    is_valid_field_value = F.from_json(
        object_wrapped, "corrupt STRING", _STRICT_JSON_OPTIONS
    )["corrupt"].isNull()
    passes_prechecks = F.is_valid_utf8(text) & ~_has_unquoted_infinity(text)
    checked_json = F.when(
        passes_prechecks & (~text.contains("]") | is_valid_field_value), array_wrapped
    )
    return F.from_json(
        checked_json, f"items ARRAY<{data_type}>, corrupt STRING", _STRICT_JSON_OPTIONS
    )


def document_value(parsed: Column) -> Column:
    """Extract the parsed value; null unless the input was one UTF-8 value of the expected type."""
    items = parsed["items"]
    return F.when(parsed["corrupt"].isNull() & (F.size(items) == 2), items[0])


def is_json_object(column: str) -> Column:
    """Check that the column contains a single JSON object, regardless of its fields."""
    return document_value(parse_document(column, "STRUCT<>")).isNotNull()


def is_well_typed(tick: str, payload: str) -> Column:
    """Check that a tick parsed as `TICK_JSON_SCHEMA` and passes the type checks Spark skips.

    Spark's parser accepts any value as a VARIANT, and a quoted infinity as a number.
    """
    abs_prices_sql = ", ".join(f"abs({tick}.{price})" for price in PRICE_FIELDS)
    has_quoted_infinity_sql = " OR ".join(
        f"schema_of_variant(from_json(string(`{payload}`), '{price} VARIANT').{price}) <=> 'STRING'"
        f" AND abs({tick}.{price}) = double('inf')"
        for price in PRICE_FIELDS
    )
    return F.expr(f"""
        {tick} IS NOT NULL
        AND coalesce(schema_of_variant({tick}.symbol), 'VOID') IN ('STRING', 'VOID')
        AND coalesce(schema_of_variant({tick}.timestamp), 'VOID') IN ('STRING', 'VOID')
        AND IF(
            double('inf') IN ({abs_prices_sql}),
            NOT ({has_quoted_infinity_sql}),
            TRUE
        )
    """)


def prefix_json_strings(column: str) -> Column:
    """Prefix every JSON string, including object keys, with ``s``.

    Spark coerces any value to a string, so the prefix is needed to distinguish ``"1"`` from ``1``.
    """
    return F.regexp_replace(column, f'"({_STRING_CONTENT_PATTERN})"', '"s$1"')


def json_type(prefixed_value: Column) -> Column:
    """Infer the JSON type of a value read as a string from `prefix_json_strings` output."""
    first_char = F.left(prefixed_value, F.lit(1))
    return (
        F.when(first_char.isNull(), "null")
        .when(first_char == "s", "string")
        .when(first_char.isin("t", "f"), "boolean")
        .when(first_char == "[", "array")
        .when(first_char == "{", "object")
        .otherwise("number")
    )


def may_have_extra_fields(column: str) -> Column:
    """Check for possible extra fields; false if every JSON key literally matches a tick field."""
    non_tick_field_pattern = "".join(rf'(?<![^\\]"{name}")' for name in TICK_FIELDS)
    return F.col(column).rlike(rf'"(?=\s*:){non_tick_field_pattern}')


def _has_unquoted_infinity(text: Column) -> Column:
    """Detect unquoted ``Infinity`` or ``INF``, which Spark's parser accepts along with NaN.

    Valid JSON never contains an ``I`` outside a string.
    """
    unquoted_i_pattern = rf'^(?:[^"I]++|"{_STRING_CONTENT_PATTERN}")*+I'
    return (text.contains("INF") | text.contains("Infinity")) & text.rlike(
        unquoted_i_pattern
    )
