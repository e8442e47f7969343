"""Operators that depend on the arrival order of ticks.

Each operator partitions ticks into `Slices` of arrival time and propagates state between slices
using one or two rows from each, so no task holds all ticks of a symbol. ``slice_count`` controls
parallelism and does not affect the result.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ticklake.functions.times import MINUTE, seconds_between, utc_date
from ticklake.functions.values import has_symbol, is_positive
from ticklake.operators.slices import Slices
from ticklake.operators.ticks import get_first_arrivals, filter_valid_event_time


def stale_runs(
    bronze: DataFrame, min_deliveries: int = 5, slice_count: int | None = None
) -> DataFrame:
    """Find runs of consecutive deliveries in which a symbol's close and volume did not change."""
    slices = Slices.of(bronze, "ingest_ts", F.col("close"), slice_count)
    deliveries = bronze.filter(has_symbol()).select(
        "symbol", "ingest_ts", "close", "volume"
    )
    partial_runs = _find_runs_within_slices(
        slices.assign(deliveries.distinct(), "ingest_ts")
    )
    is_boundary = F.col("opens_slice") | F.col("closes_slice")
    # Runs at slice boundaries may need merging, so they share one window partition per symbol.
    candidates = partial_runs.filter(
        is_boundary | (F.col("delivery_count") >= min_deliveries)
    )
    candidates = candidates.withColumn("lane", F.when(~is_boundary, F.col("slice")))
    merge_window = Window.partitionBy("symbol", "lane").orderBy("slice", "place")
    continues_run = F.col("opens_slice") & _quote_struct().eqNullSafe(
        F.lag(_quote_struct()).over(merge_window)
    )
    runs = (
        candidates.withColumn("starts_run", ~continues_run)
        .withColumn("run", F.count_if("starts_run").over(merge_window))
        .groupBy("symbol", "lane", "run")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.max("close").alias("close"),
            F.max("volume").alias("volume"),
            F.sum("delivery_count").alias("delivery_count"),
        )
    )
    return runs.filter(F.col("delivery_count") >= min_deliveries).drop("lane", "run")


def volume_regressions(bronze: DataFrame, slice_count: int | None = None) -> DataFrame:
    """Find ticks whose cumulative volume is below that of a strictly earlier arrival for the day."""
    slices = Slices.of(bronze, "ingest_ts", F.col("volume"), slice_count)
    arrivals = filter_valid_event_time(
        get_first_arrivals(bronze.filter(has_symbol() & F.col("volume").isNotNull()))
    )
    volumes = arrivals.select(
        "symbol", utc_date("event_timestamp").alias("date"), "arrival", "volume"
    )
    ticks = slices.assign(volumes, "arrival")

    def max_preceding_volume(window: WindowSpec) -> Column:
        return F.max("volume").over(window.rowsBetween(Window.unboundedPreceding, -1))

    # Seed each slice with the max volume of earlier slices. Seeds have a null arrival and sort first.
    seed_rows = (
        ticks.groupBy("symbol", "date", "slice")
        .agg(F.max("volume").alias("volume"))
        .withColumn(
            "volume",
            max_preceding_volume(Window.partitionBy("symbol", "date").orderBy("slice")),
        )
    )
    # Break ties by ascending volume so simultaneous ticks are not flagged against each other.
    slice_window = Window.partitionBy("symbol", "date", "slice").orderBy(
        "arrival", "volume"
    )
    return (
        ticks.unionByName(seed_rows, allowMissingColumns=True)
        .withColumn("earlier_volume", max_preceding_volume(slice_window))
        .filter(F.col("volume") < F.col("earlier_volume"))
        .drop("slice")
    )


def time_weighted_close(bronze: DataFrame, slice_count: int | None = None) -> DataFrame:
    """Compute each symbol's mean close, weighting each close by the time until the next tick."""
    slices = Slices.of(bronze, "ingest_ts", F.col("close"), slice_count)
    ticks = slices.assign(_get_first_arrival_closes(bronze), "arrival")
    slice_window = Window.partitionBy("symbol", "slice").orderBy("arrival", "close")
    duration = seconds_between("arrival", F.lead("arrival").over(slice_window))
    slice_stats = (
        ticks.withColumn("stood", duration)
        .groupBy("symbol", "slice")
        .agg(
            F.count("*").alias("ticks"),
            F.min("arrival").alias("first_arrival"),
            F.max("arrival").alias("last_arrival"),
            F.sum(F.col("close") * F.zeroifnull("stood")).alias("area"),
            F.max(F.when(F.col("stood").isNull(), F.col("close"))).alias("last_close"),
        )
    )
    next_arrival = F.lead("first_arrival").over(
        Window.partitionBy("symbol").orderBy("slice")
    )
    boundary_area = F.col("last_close") * F.zeroifnull(
        seconds_between("last_arrival", next_arrival)
    )
    span = seconds_between(F.min("first_arrival"), F.max("last_arrival"))
    return (
        slice_stats.withColumn("area", F.col("area") + boundary_area)
        .groupBy("symbol")
        .agg(
            F.sum("ticks").alias("tick_count"),
            span.alias("span_seconds"),
            F.try_divide(F.sum("area"), span).alias("weighted_close"),
        )
    )


def with_index_as_of(
    bronze: DataFrame,
    index_symbol: str,
    max_age_seconds: int = 30 * MINUTE,
    slice_count: int | None = None,
) -> DataFrame:
    """As-of join each non-index tick to the latest index close received within ``max_age_seconds``.

    Uses a union and a window instead of a join: ticks and index quotes are sorted together within
    each slice, and every slice is seeded with the last index quote before it.
    """
    is_index = F.col("symbol") == index_symbol
    # On equal timestamps, index quotes sort first and each side sorts by its (positive) close.
    tie_break = F.when(is_index, F.try_divide(F.lit(-1.0), "close")).otherwise(
        F.col("close")
    )
    slices = Slices.of(bronze, "ingest_ts", tie_break, slice_count)
    ticks = slices.assign(_get_first_arrival_closes(bronze), "arrival")
    events = ticks.withColumn("symbol", F.when(~is_index, F.col("symbol")))
    seed_rows = _forward_fill_last_quote(ticks.filter(is_index), slices)
    is_tick = F.col("symbol").isNotNull()
    slice_window = (
        Window.partitionBy("slice")
        .orderBy("arrival", is_tick, "close")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    latest = F.last(
        F.when(~is_tick, F.struct("arrival", "close")), ignorenulls=True
    ).over(slice_window)
    is_fresh = seconds_between("latest.arrival", "arrival") <= max_age_seconds
    index_quote = F.when(is_fresh, F.col("latest"))
    return (
        events.unionByName(seed_rows, allowMissingColumns=True)
        .withColumn("latest", latest)
        .filter(is_tick)
        .select(
            "symbol",
            "arrival",
            "close",
            index_quote["arrival"].alias("index_arrival"),
            index_quote["close"].alias("index_close"),
            (F.col("close") / index_quote["close"]).alias("relative_price"),
        )
    )


def _get_first_arrival_closes(bronze: DataFrame) -> DataFrame:
    valid_ticks = bronze.filter(has_symbol() & is_positive("close"))
    return get_first_arrivals(valid_ticks).select("symbol", "arrival", "close")


def _quote_struct() -> Column:
    return F.struct("close", "volume")


def _find_runs_within_slices(deliveries: DataFrame) -> DataFrame:
    """Return one row per run of equal quotes in a slice, taken from the run's last delivery."""
    slice_window = Window.partitionBy("symbol", "slice").orderBy(
        "ingest_ts", "close", "volume"
    )
    flagged = deliveries.withColumns(
        {
            "place": F.row_number().over(slice_window),
            "starts": ~_quote_struct().eqNullSafe(
                F.lag(_quote_struct()).over(slice_window)
            ),
            "next_quote": F.lead(_quote_struct()).over(slice_window),
        }
    )
    run_start = F.last(
        F.when(F.col("starts"), F.struct("place", "ingest_ts")), ignorenulls=True
    )
    return (
        flagged.withColumn(
            "start",
            run_start.over(slice_window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .filter(~_quote_struct().eqNullSafe(F.col("next_quote")))
        .select(
            "symbol",
            "slice",
            "place",
            "close",
            "volume",
            F.col("start.ingest_ts").alias("first_seen"),
            F.col("ingest_ts").alias("last_seen"),
            (F.col("place") - F.col("start.place") + 1).alias("delivery_count"),
            (F.col("start.place") == 1).alias("opens_slice"),
            F.col("next_quote").isNull().alias("closes_slice"),
        )
    )


def _forward_fill_last_quote(index_ticks: DataFrame, slices: Slices) -> DataFrame:
    """Forward-fill each slice's last quote up to and including the next slice that has a quote."""
    last_quotes = index_ticks.groupBy("symbol", "slice").agg(
        F.max(F.struct("arrival", "close")).alias("quote")
    )
    window = Window.partitionBy("symbol").orderBy("slice")
    target_slice = F.explode(F.sequence(F.col("slice") + 1, "until")).alias("slice")
    fill_ranges = last_quotes.withColumn(
        "until", F.lead("slice", 1, slices.last + 1).over(window)
    )
    return fill_ranges.select(target_slice, "quote.*")
