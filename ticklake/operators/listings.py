"""Filter and enrich rows with reference data: watchlists, exchanges, time zones and sessions."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.functions.times import is_known_zone, utc_date
from ticklake.operators.joins import fits_broadcast, lookup_join

Watchlist = DataFrame | Sequence[str]


def filter_by_watchlist(df: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Keep rows whose symbol is on the watchlist, given as a DataFrame or a list of symbols."""
    return make_watchlist_filter(watchlist)(df)


def make_watchlist_filter(watchlist: Watchlist) -> Callable[[DataFrame], DataFrame]:
    """Build a `filter_by_watchlist` for reuse across batches, checking the watchlist size only once."""
    if not isinstance(watchlist, DataFrame):
        return lambda df: df.filter(F.col("symbol").isin(list(watchlist)))
    symbols = watchlist.select("symbol")
    is_small = fits_broadcast(symbols)
    return lambda df: lookup_join(
        df, symbols, ["symbol"], "left_semi", is_small=is_small
    )


def with_time_zone(df: DataFrame, listings: DataFrame) -> DataFrame:
    """Add the ``time_zone`` of each symbol's exchange, defaulting to UTC if unlisted, null or unknown."""
    time_zones = listings.filter(is_known_zone("time_zone")).select(
        "symbol", "time_zone"
    )
    return lookup_join(df, time_zones, ["symbol"], "left").fillna({"time_zone": "UTC"})


def with_exchange(df: DataFrame, listings: DataFrame) -> DataFrame:
    """Keep the rows of listed symbols and add their ``exchange_code``."""
    return lookup_join(df, listings.select("symbol", "exchange_code"), ["symbol"])


def join_sessions(df: DataFrame, timestamp_col: str, sessions: DataFrame) -> DataFrame:
    """Join each row to the sessions of its exchange that contain its timestamp, bounds inclusive.

    Sessions are exploded to one row per UTC date they span, turning the range join into an equi-join.
    """
    session_dates = F.explode(F.sequence(utc_date("open_ts"), utc_date("close_ts")))
    calendar = sessions.filter(F.col("open_ts") < F.col("close_ts")).withColumn(
        "_day", session_dates
    )
    with_date = df.withColumn("_day", utc_date(timestamp_col))
    joined = lookup_join(with_date, calendar, ["exchange_code", "_day"]).drop("_day")
    return joined.filter(
        F.col(timestamp_col).between(F.col("open_ts"), F.col("close_ts"))
    )
