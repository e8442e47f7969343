"""Predicates and conversions for symbols, prices and volumes."""

from collections.abc import Iterable
from functools import reduce
from math import inf
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticklake.schemas import PRICE_FIELDS

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND; true if there are none."""
    return reduce(and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def is_finite(value: ColumnOrName) -> Column:
    """Check that the value is finite.

    Spark orders NaN above infinity, so one range check excludes both.
    """
    value = as_column(value)
    return (value > -inf) & (value < inf)


def is_positive(value: ColumnOrName) -> Column:
    """Check that the value is finite and greater than zero."""
    value = as_column(value)
    return (value > 0) & (value < inf)


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinities with null so that aggregates skip them."""
    return F.when(is_finite(value), as_column(value))


def has_valid_prices() -> Column:
    """Check that all four OHLC prices are finite and positive."""
    return all_of(is_positive(price) for price in PRICE_FIELDS)


def has_consistent_range() -> Column:
    """Check that open and close are between low and high, inclusive."""
    return all_of(
        F.col(price).between(F.col("low"), F.col("high")) for price in ("open", "close")
    )


def has_symbol() -> Column:
    """Check that the symbol is neither null nor empty."""
    return F.col("symbol") != ""


def symbol_or_null() -> Column:
    """Normalize empty symbols to null, as silver's partition paths cannot distinguish the two."""
    return F.when(has_symbol(), F.col("symbol")).alias("symbol")


def truncate_volume(volume: ColumnOrName) -> Column:
    """Truncate a volume toward zero; null if it is NaN or overflows a 64-bit integer."""
    volume = as_column(volume)
    return F.when((volume >= -(2.0**63)) & (volume < 2.0**63), volume.try_cast("long"))
