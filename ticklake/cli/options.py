"""Shared CLI options and helpers that convert parsed arguments to library objects."""

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from ticklake.operators.listings import Watchlist
from ticklake.operators.summaries import PREVIEW_ROWS
from ticklake.sources.lake import Lake
from ticklake.sources.tables import FORMATS, read_input
from ticklake.sources.topics import (
    DEFAULT_SERVERS,
    DEFAULT_TOPIC,
    FolderTopic,
    KafkaTopic,
    Topic,
)
from ticklake.streaming.control import POLL_INTERVAL, AVAILABLE_NOW, TriggerInterval

Options = Callable[[ArgumentParser], object]

# Symbols to poll when none are specified.
DEFAULT_SYMBOLS = ("AAPL", "GOOGL", "MSFT", "AMZN")


def option(name: str, description: str, **kwargs) -> Options:
    """Define a CLI option, forwarding ``kwargs`` to ``add_argument``."""
    return lambda parser: parser.add_argument(name, help=description, **kwargs)


def combine_options(*options: Options) -> Options:
    """Combine several options into one callable that adds them all to a parser."""
    return lambda parser: [add_option(parser) for add_option in options]


def mutually_exclusive(*options: Options, required: bool = False) -> Options:
    """Combine options into a mutually exclusive group."""
    return lambda parser: combine_options(*options)(
        parser.add_mutually_exclusive_group(required=required)
    )


def trigger_options(default_interval: str) -> Options:
    """Define the streaming trigger options with the given default interval."""
    return mutually_exclusive(
        option(
            "--every",
            "the pause between batches (default: %(default)s)",
            default=default_interval,
        ),
        option("--drain", "process what is available, then stop", action="store_true"),
    )


def key_value(text: str) -> tuple[str, str]:
    """Parse a ``KEY=VALUE`` setting."""
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def instant(text: str) -> datetime:
    """Parse an ISO 8601 date or datetime, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


_KEY_VALUE_KWARGS = {
    "type": key_value,
    "action": "append",
    "default": [],
    "metavar": "KEY=VALUE",
}

SPARK_SETTINGS = option("--conf", "a Spark setting", **_KEY_VALUE_KWARGS)
LAKE = option(
    "--root", "the lake's root", dest="lake", type=Lake, required=True, metavar="URI"
)
FORMAT = option(
    "--format", "the format of input files", choices=FORMATS, default=FORMATS[0]
)
BARS = combine_options(
    option("--bars", "the provider's bars", required=True, metavar="URI"), FORMAT
)
OBJECTS = option(
    "--objects", "a Parquet table to read instead of bronze's files", metavar="URI"
)
_KIND_KWARGS = {"dest": "kind", "action": "store_const", "default": "plain"}
SILVER_KIND = mutually_exclusive(
    option(
        "--mergeable", "keep what later merges need", const="mergeable", **_KIND_KWARGS
    ),
    option(
        "--open-schema",
        "keep the fields that publishers add",
        const="open",
        **_KIND_KWARGS,
    ),
)
LIVE = option(
    "--live", "read live silver instead of the rebuilt table", action="store_true"
)
SYMBOL_LIST = option("--symbols", "the symbols", nargs="+", default=DEFAULT_SYMBOLS)
SYMBOL_TABLE = option("--watchlist", "a table of symbols", metavar="URI")
WATCHLIST = mutually_exclusive(SYMBOL_LIST, SYMBOL_TABLE)
SINCE = option("--since", "use only what arrived from this time on", type=instant)
CUTOFF = option(
    "--before", "train on days before this", type=date.fromisoformat, required=True
)
TOPIC = combine_options(
    mutually_exclusive(
        option(
            "--topic", "the Kafka topic (default: %(default)s)", default=DEFAULT_TOPIC
        ),
        option("--topic-folder", "a folder to use instead of Kafka", metavar="URI"),
    ),
    option(
        "--servers", "the Kafka brokers (default: %(default)s)", default=DEFAULT_SERVERS
    ),
    option(
        "--kafka-option", "an option of Spark's Kafka connector", **_KEY_VALUE_KWARGS
    ),
)
TRIGGER = trigger_options(POLL_INTERVAL)
OUTPUT = mutually_exclusive(
    option("--rows", "how many rows to print", type=int, default=PREVIEW_ROWS),
    option("--output", "a new folder for the whole result, as Parquet", metavar="URI"),
)


def topic(args: Namespace) -> Topic:
    """Build the topic specified by the `TOPIC` options."""
    if args.topic_folder:
        return FolderTopic(args.topic_folder)
    return KafkaTopic(args.topic, args.servers, options=dict(args.kafka_option))


def watchlist(spark: SparkSession, args: Namespace) -> Watchlist:
    """Return the symbols specified by the `WATCHLIST` options."""
    if args.watchlist:
        return read_input(spark, args.watchlist, "watchlist", args.format)
    return args.symbols


def objects(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Read the bronze objects table specified by `OBJECTS`, or return None if unset."""
    return read_input(spark, args.objects, "bronze_objects") if args.objects else None


def get_trigger_interval(args: Namespace) -> TriggerInterval:
    """Return the trigger interval specified by the `TRIGGER` options."""
    return AVAILABLE_NOW if args.drain else args.every


def output_result(result_df: DataFrame, args: Namespace) -> None:
    """Print or write a result according to the `OUTPUT` options. Fail if the path exists."""
    if args.output:
        result_df.write.parquet(args.output, mode="errorifexists")
    else:
        result_df.show(args.rows, truncate=False)
