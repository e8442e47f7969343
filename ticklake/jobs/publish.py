"""Publish the provider's bars to the tick topic."""

from pyspark.sql import DataFrame

from ticklake.operators import quotes
from ticklake.operators.listings import Watchlist, filter_by_watchlist
from ticklake.operators.messages import encode
from ticklake.sources.topics import Topic


def publish_latest(minute_bars: DataFrame, watchlist: Watchlist, topic: Topic) -> None:
    """Publish the latest tick per watchlist symbol, skipping symbols whose last bar is invalid."""
    topic.publish(
        encode(quotes.get_latest_ticks(filter_by_watchlist(minute_bars, watchlist)))
    )


def publish_history(
    daily_bars: DataFrame, watchlist: Watchlist, listings: DataFrame, topic: Topic
) -> None:
    """Publish one tick per day of history for each watchlist symbol."""
    topic.publish(
        encode(
            quotes.build_history_ticks(
                filter_by_watchlist(daily_bars, watchlist), listings
            )
        )
    )
