"""Detect and fill data gaps using the trading calendar."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions.times import MINUTE, seconds_between, time_slice
from ticklake.operators.bars import get_daily_closes, history_window
from ticklake.operators.joins import lookup_join
from ticklake.operators.listings import join_sessions, with_exchange

_SESSION_KEYS = ["exchange_code", "session_date"]


def feed_outages(
    bronze: DataFrame,
    listings: DataFrame,
    sessions: DataFrame,
    max_gap_seconds: int = 15 * MINUTE,
) -> DataFrame:
    """Find in-session gaps longer than ``max_gap_seconds`` with no data from an entire exchange.

    An outage cannot fit inside a time bucket of ``max_gap_seconds``, so only each bucket's first
    and last arrivals need to be sorted. Sessions only partially covered by bronze are skipped.
    """
    buckets = (
        with_exchange(bronze.select("symbol", "ingest_ts"), listings)
        .groupBy("exchange_code", time_slice("ingest_ts", max_gap_seconds))
        .agg(F.array(F.min("ingest_ts"), F.max("ingest_ts")).alias("ends"))
    )
    arrivals = buckets.select("exchange_code", F.explode("ends").alias("mark"))
    ingest_range = bronze.agg(F.array(F.min("ingest_ts"), F.max("ingest_ts"))).scalar()
    session_bounds = sessions.withColumn(
        "mark", F.explode(F.array("open_ts", "close_ts"))
    )
    events = (
        join_sessions(arrivals, "mark", sessions)
        .unionByName(session_bounds)
        .filter(
            (ingest_range[0] <= F.col("open_ts"))
            & (F.col("open_ts") < F.col("close_ts"))
            & (F.col("close_ts") <= ingest_range[1])
        )
    )
    next_ts = F.lead("mark").over(Window.partitionBy(*_SESSION_KEYS).orderBy("mark"))
    return (
        events.select(
            *_SESSION_KEYS, F.col("mark").alias("gap_start"), next_ts.alias("gap_end")
        )
        .withColumn("gap_seconds", seconds_between("gap_start", "gap_end"))
        .filter(F.col("gap_seconds") > max_gap_seconds)
    )


def missing_sessions(
    daily_bars: DataFrame, listings: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Find runs of consecutive trading days with no valid bar within each listed symbol's history."""
    observed_dates = (
        get_daily_closes(daily_bars)
        .groupBy("symbol")
        .agg(
            F.collect_list("bar_date").alias("held"),
            F.min("bar_date").alias("first_held"),
            F.max("bar_date").alias("last_held"),
        )
    )
    calendars = sessions.groupBy("exchange_code").agg(
        F.sort_array(F.collect_set("session_date")).alias("calendar")
    )
    symbols = lookup_join(
        with_exchange(observed_dates, listings), calendars, ["exchange_code"]
    )
    missing_dates = F.posexplode(
        F.sort_array(F.array_except("calendar", "held"))
    ).alias("place", "day")
    missing_sessions = symbols.select("*", missing_dates).filter(
        F.col("day").between(F.col("first_held"), F.col("last_held"))
    )
    # Gaps and islands: calendar position minus position among missing dates is constant within a run.
    run_id = F.array_position("calendar", F.col("day")) - F.col("place")
    runs = missing_sessions.groupBy("symbol", run_id.alias("run")).agg(
        F.min("day").alias("first_missing"),
        F.max("day").alias("last_missing"),
        F.count("*").alias("session_count"),
    )
    return runs.drop("run")


def forward_fill_closes(daily_bars: DataFrame, sessions: DataFrame) -> DataFrame:
    """Forward-fill closes within each symbol's history for every day on which any exchange traded."""
    valid_until = F.coalesce(
        F.date_sub(F.lead("bar_date").over(history_window()), 1), F.col("bar_date")
    )
    filled_closes = (
        get_daily_closes(daily_bars)
        .withColumn("holds_until", valid_until)
        .withColumn("date", F.explode(F.sequence("bar_date", "holds_until")))
    )
    calendar = sessions.select(F.col("session_date").alias("date"))
    return lookup_join(filled_closes, calendar, ["date"], "left_semi").select(
        "symbol",
        "date",
        "close",
        F.col("bar_date").alias("source_date"),
        (F.col("bar_date") < F.col("date")).alias("filled"),
    )
