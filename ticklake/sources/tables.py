"""Readers that load the market data input tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from ticklake import schemas

INPUT_SCHEMAS = {
    "bronze_ticks": schemas.BRONZE,
    "bronze_objects": schemas.BRONZE_OBJECT,
    "tick_messages": schemas.MESSAGE,
    "minute_bars": schemas.MINUTE_BAR,
    "daily_bars": schemas.DAILY_BAR,
    "corporate_actions": schemas.CORPORATE_ACTION,
    "listings": schemas.LISTING,
    "watchlist": schemas.WATCHLIST,
    "market_sessions": schemas.MARKET_SESSION,
}

FORMATS = ("parquet", "orc", "json", "csv")

_FORMAT_OPTIONS = {"csv": {"header": "true", "enforceSchema": "false"}}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``<data_dir>/<name>.parquet``."""
    return read_input(spark, f"{data_dir.rstrip('/')}/{name}.parquet", name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables from ``data_dir``, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_input(
    spark: SparkSession, path: str, name: str, fmt: str = "parquet"
) -> DataFrame:
    """Read input table ``name`` from Parquet, ORC, JSON or CSV files at any Hadoop URI."""
    options = _FORMAT_OPTIONS.get(fmt, {})
    return spark.read.load(path, format=fmt, schema=INPUT_SCHEMAS[name], **options)


def stream_input(
    spark: SparkSession, path: str, name: str, fmt: str = "parquet"
) -> DataFrame:
    """Stream input table ``name`` from files as they arrive in a directory."""
    options = _FORMAT_OPTIONS.get(fmt, {})
    return spark.readStream.load(
        path, format=fmt, schema=INPUT_SCHEMAS[name], **options
    )
