"""CLI command handlers. Each delegates to the library, and its docstring is used as help text."""

from argparse import Namespace
from collections.abc import Callable
from datetime import UTC

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.cli import options
from ticklake.cli.options import (
    BARS,
    LAKE,
    TRIGGER,
    OUTPUT,
    TOPIC,
    WATCHLIST,
    mutually_exclusive,
    option,
)
from ticklake.jobs import (
    backtest,
    housekeeping,
    incremental,
    publish,
    refresh,
    validation,
)
from ticklake.models import anomalies, direction, large_moves, ranges
from ticklake.operators import versions
from ticklake.operators.listings import filter_by_watchlist
from ticklake.plans.catalog import named_queries
from ticklake.sources import bronze, gold, objects, silver
from ticklake.sources.tables import read_input, stream_input
from ticklake.streaming import (
    alerts,
    ingest,
    latest,
    layers,
    matching,
    scoring,
    sessions,
    windows,
)
from ticklake.streaming.control import (
    ARCHIVE_INTERVAL,
    WATERMARK_DELAY_SECONDS,
    await_queries,
)

Command = Callable[[SparkSession, Namespace], None]

COMMANDS: dict[Command, tuple[options.Options, ...]] = {}

BRONZE_STREAMS = {
    "live-silver": layers.start_silver,
    "live-summary": layers.start_summary,
    "live-daily": layers.start_daily,
}
TOPIC_STREAMS = {
    "sliding-average": windows.start_sliding_average,
    "topic-health": windows.start_topic_health,
    "feed-sessions": sessions.start_feed_sessions,
    "latest-quotes": latest.start_latest_quotes,
    "move-alerts": alerts.start_move_alerts,
    "scores": scoring.start_scoring,
}
TABLES = {
    "bronze": refresh.read_bronze,
    "silver": silver.read,
    "summary": gold.read_summary,
    "daily-report": gold.read_daily_report,
    "daily": incremental.read_daily,
    "bar-versions": incremental.read_versions,
    "holdings": backtest.read_holdings,
    "tiers": housekeeping.read_tiers,
    "checked": validation.read_checked,
    "quarantined": validation.read_quarantined,
    "rejected-messages": ingest.read_rejects,
    "rejected-objects": refresh.read_rejected_objects,
    "rejected-merges": incremental.read_merge_rejects,
    "untimely": layers.read_untimely,
    "live-silver": layers.read_silver,
    "live-summary": layers.read_summary,
    "live-daily": layers.read_daily,
    "sliding-average": windows.read_sliding_average,
    "topic-health": windows.read_topic_health,
    "feed-sessions": sessions.read_feed_sessions,
    "latest-quotes": latest.read_latest_quotes,
    "move-alerts": alerts.read_move_alerts,
    "late-quotes": alerts.read_late_quotes,
    "scores": scoring.read_scores,
    "bar-matches": matching.read_tick_bar_matches,
    "late-for-matching": matching.read_late_rows,
}


def command(*command_options: options.Options) -> Callable[[Command], Command]:
    """Register the decorated function as a subcommand named after it, with the given options."""

    def register(handler: Command) -> Command:
        COMMANDS[handler] = command_options
        return handler

    return register


@command(BARS, WATCHLIST, TOPIC)
def poll(spark: SparkSession, args: Namespace) -> None:
    """Publish the latest minute bar for each watchlist symbol."""
    bars_df = read_input(spark, args.bars, "minute_bars", args.format)
    publish.publish_latest(bars_df, options.watchlist(spark, args), options.topic(args))


@command(BARS, WATCHLIST, TOPIC, LAKE, TRIGGER)
def publisher(spark: SparkSession, args: Namespace) -> None:
    """Stream minute bars from a directory and publish a tick for each poll."""
    bars_df = stream_input(spark, args.bars, "minute_bars", args.format)
    symbols = options.watchlist(spark, args)
    topic = options.topic(args)
    await_queries(
        ingest.start_publisher(
            bars_df, symbols, topic, args.lake, options.get_trigger_interval(args)
        )
    )


@command(
    BARS,
    WATCHLIST,
    TOPIC,
    option("--listings", "the symbols' time zones", required=True),
)
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Publish the full daily history for the watchlist symbols."""
    bars_df = read_input(spark, args.bars, "daily_bars", args.format)
    listings_df = read_input(spark, args.listings, "listings", args.format)
    publish.publish_history(
        bars_df, options.watchlist(spark, args), listings_df, options.topic(args)
    )


@command(TOPIC, LAKE, options.trigger_options(ARCHIVE_INTERVAL))
def archiver(spark: SparkSession, args: Namespace) -> None:
    """Stream the topic into bronze, writing invalid messages to a rejects table."""
    messages_df = options.topic(args).stream(spark)
    await_queries(
        ingest.start_archiver(
            messages_df, args.lake, options.get_trigger_interval(args)
        )
    )


@command(
    LAKE, option("--ticks", "ticks with their ingest_ts", required=True), options.FORMAT
)
def import_ticks(spark: SparkSession, args: Namespace) -> None:
    """Import recorded ticks into bronze."""
    bronze.import_ticks(
        read_input(spark, args.ticks, "bronze_ticks", args.format), args.lake
    )


@command(LAKE, options.OBJECTS, options.SILVER_KIND)
def daily_refresh(spark: SparkSession, args: Namespace) -> None:
    """Rebuild silver from bronze, then the per-symbol report from silver."""
    refresh.refresh(spark, args.lake, options.objects(spark, args), args.kind)


@command(LAKE, options.OBJECTS, options.SILVER_KIND)
def rebuild_silver(spark: SparkSession, args: Namespace) -> None:
    """Overwrite silver with deduplicated bronze ticks."""
    refresh.rebuild_silver(spark, args.lake, options.objects(spark, args), args.kind)


@command(LAKE)
def describe_silver(spark: SparkSession, args: Namespace) -> None:
    """Print the silver schema, including extra fields."""
    silver.read(spark, args.lake).printSchema()


@command(LAKE, options.LIVE)
def rebuild_gold(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the per-symbol CSV report."""
    live_silver_df = layers.read_silver(spark, args.lake) if args.live else None
    refresh.rebuild_gold(spark, args.lake, live_silver_df)


@command(
    LAKE,
    option("--time-zone", "the zone whose dates count (default: UTC)"),
    option("--volume", "how the feed counts", choices=("cumulative", "incremental")),
    option("--basis", "which days the average counts", choices=("calendar", "trading")),
)
def rebuild_daily(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the daily report and its seven-day moving average."""
    report_options = {
        name: getattr(args, name) for name in ("time_zone", "volume", "basis")
    }
    overrides = {name: value for name, value in report_options.items() if value}
    refresh.rebuild_daily_report(
        silver.read_complete(spark, args.lake), args.lake, **overrides
    )


@command(
    LAKE, option("symbols", "the symbols to fetch", nargs="+"), options.LIVE, OUTPUT
)
def lookup(spark: SparkSession, args: Namespace) -> None:
    """Fetch cleaned ticks for the given symbols."""
    if args.live:
        options.output_result(
            filter_by_watchlist(layers.read_silver(spark, args.lake), args.symbols),
            args,
        )
    else:
        options.output_result(silver.lookup(spark, args.lake, args.symbols), args)


@command(TOPIC, LAKE)
def merge_messages(spark: SparkSession, args: Namespace) -> None:
    """Insert missing ticks from the topic into a mergeable silver table."""
    incremental.merge_messages(options.topic(args).read(spark), args.lake)


@command(
    LAKE,
    mutually_exclusive(options.SYMBOL_LIST, options.SYMBOL_TABLE, required=True),
    options.FORMAT,
    options.OBJECTS,
)
def refresh_symbols(spark: SparkSession, args: Namespace) -> None:
    """Rebuild silver for the given symbols only."""
    symbols = options.watchlist(spark, args)
    objects_df = options.objects(spark, args)
    refresh.rebuild_symbols(spark, args.lake, symbols, objects_df)


@command(LAKE, options.SINCE, OUTPUT)
def upsert_daily(spark: SparkSession, args: Namespace) -> None:
    """Upsert daily aggregates from new and late ticks, and show the days that changed."""
    options.output_result(
        incremental.upsert_daily(_read_bronze_since(spark, args), args.lake), args
    )


@command(LAKE, BARS)
def merge_bars(spark: SparkSession, args: Namespace) -> None:
    """Merge fetched daily bars into their version history."""
    incremental.merge_fetches(
        read_input(spark, args.bars, "daily_bars", args.format), args.lake
    )


@command(
    LAKE, option("instant", "the time to look back to", type=options.instant), OUTPUT
)
def bars_as_of(spark: SparkSession, args: Namespace) -> None:
    """Show a point-in-time snapshot of the daily bars."""
    snapshot_df = versions.get_versions_as_of(
        incremental.read_versions(spark, args.lake), F.lit(args.instant)
    )
    options.output_result(snapshot_df, args)


@command(LAKE)
def validate(spark: SparkSession, args: Namespace) -> None:
    """Validate bronze ticks and split them into the checked and quarantined tables."""
    validation.validate(refresh.read_bronze(spark, args.lake), args.lake)


@command(LAKE, options.OBJECTS)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact single-message bronze objects and previous days' batches into large files."""
    objects_df = options.objects(spark, args) or objects.read_loose(spark, args.lake)
    housekeeping.compact(objects_df, args.lake)
    housekeeping.compact_deliveries(spark, args.lake)


@command(
    LAKE,
    option("--days", "days to keep", type=int, default=housekeeping.RETENTION_DAYS),
)
def retain(spark: SparkSession, args: Namespace) -> None:
    """Refresh the active tier and move expired days to the archive tier."""
    housekeeping.apply_retention(spark, args.lake, args.days)


@command(LAKE)
def list_redundant(spark: SparkSession, args: Namespace) -> None:
    """Print the directories made redundant by compaction and retention."""
    print(*housekeeping.list_redundant_folders(spark, args.lake), sep="\n")


@command(option("table", "the table to keep", choices=BRONZE_STREAMS), LAKE, TRIGGER)
def follow_bronze(spark: SparkSession, args: Namespace) -> None:
    """Stream the archiver's bronze output into a live silver or gold table."""
    bronze_df = bronze.stream_archived(spark, args.lake)
    await_queries(
        BRONZE_STREAMS[args.table](
            bronze_df, args.lake, options.get_trigger_interval(args)
        )
    )


@command(
    option("table", "the table to keep", choices=TOPIC_STREAMS), TOPIC, LAKE, TRIGGER
)
def follow_topic(spark: SparkSession, args: Namespace) -> None:
    """Stream the topic into a live table."""
    messages_df = options.topic(args).stream(spark)
    await_queries(
        TOPIC_STREAMS[args.table](
            messages_df, args.lake, options.get_trigger_interval(args)
        )
    )


@command(
    TOPIC,
    BARS,
    LAKE,
    TRIGGER,
    option(
        "--lanes",
        "lanes for ticks and for bars",
        nargs=2,
        type=int,
        default=matching.SALT_BUCKETS,
    ),
    option(
        "--disorder",
        "seconds that rows may be late",
        type=int,
        default=WATERMARK_DELAY_SECONDS,
    ),
)
def match_bars(spark: SparkSession, args: Namespace) -> None:
    """Continuously match the topic's ticks against minute bars streamed from a directory."""
    messages_df = options.topic(args).stream(spark)
    bars_df = stream_input(spark, args.bars, "minute_bars", args.format)
    stream_args = options.get_trigger_interval(args), args.disorder, tuple(args.lanes)
    await_queries(
        matching.start_tick_bar_match(messages_df, bars_df, args.lake, *stream_args)
    )


@command(LAKE, BARS, options.CUTOFF)
def train_direction(spark: SparkSession, args: Namespace) -> None:
    """Train the direction model for live scoring, unless one already exists in the lake."""
    bars_df = read_input(spark, args.bars, "daily_bars", args.format)
    direction.train_if_missing(bars_df, args.before, args.lake)


@command(LAKE, BARS, options.CUTOFF, OUTPUT)
def forecast_ranges(spark: SparkSession, args: Namespace) -> None:
    """Train and save the daily price range model, and show its out-of-sample forecasts."""
    bars_df = read_input(spark, args.bars, "daily_bars", args.format)
    options.output_result(ranges.forecast_ranges(bars_df, args.before, args.lake), args)


@command(LAKE, BARS, options.CUTOFF, OUTPUT)
def classify_moves(spark: SparkSession, args: Namespace) -> None:
    """Show the probability of a large move on each out-of-sample day, retraining monthly."""
    bars_df = read_input(spark, args.bars, "daily_bars", args.format)
    options.output_result(
        large_moves.classify_large_moves(bars_df, args.before, args.lake), args
    )


@command(
    LAKE,
    option(
        "--suspicious",
        "the score to flag",
        type=float,
        default=anomalies.ANOMALY_SCORE_THRESHOLD,
    ),
    OUTPUT,
)
def rank_anomalies(spark: SparkSession, args: Namespace) -> None:
    """Fit and save a baseline for each symbol, and show the most anomalous ticks."""
    bronze_df = refresh.read_bronze(spark, args.lake)
    ranked_df = anomalies.rank_anomalies(bronze_df, args.lake, args.suspicious)
    options.output_result(ranked_df.orderBy("place"), args)


@command(
    LAKE, BARS, option("--actions", "the splits", required=True, metavar="URI"), OUTPUT
)
def backtest_momentum(spark: SparkSession, args: Namespace) -> None:
    """Backtest a momentum strategy, save its holdings and show its daily equity curve."""
    bars_df = read_input(spark, args.bars, "daily_bars", args.format)
    actions_df = read_input(spark, args.actions, "corporate_actions", args.format)
    options.output_result(
        backtest.run_momentum_backtest(bars_df, actions_df, args.lake).orderBy(
            "bar_date"
        ),
        args,
    )


@command(
    option("table", "one of: %(choices)s", choices=TABLES, metavar="TABLE"),
    LAKE,
    OUTPUT,
)
def show(spark: SparkSession, args: Namespace) -> None:
    """Print or export one of the lake's tables."""
    options.output_result(TABLES[args.table](spark, args.lake), args)


@command(
    option("name", "one of: %(choices)s", choices=named_queries(), metavar="NAME"),
    option(
        "--data",
        "a folder with the inputs as TABLE.parquet",
        required=True,
        metavar="URI",
    ),
    OUTPUT,
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a directory of input tables."""
    options.output_result(named_queries()[args.name](spark, args.data), args)


def _read_bronze_since(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read bronze from ``--since`` on. Keep rows with a null ``ingest_ts``, as they may be new."""
    if not args.since:
        return refresh.read_bronze(spark, args.lake)
    recent_df = housekeeping.read_recent(
        spark, args.lake, args.since.astimezone(UTC).date()
    )
    return recent_df.filter(
        F.col("ingest_ts").isNull() | (F.col("ingest_ts") >= args.since)
    )
