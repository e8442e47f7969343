"""Helpers for building small test inputs and comparing results."""

import io
import json
import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ticklake import schemas
from ticklake.sources.lake import Lake
from ticklake.sources.tables import INPUT_SCHEMAS
from ticklake.sources.topics import Topic
from ticklake.streaming.control import AVAILABLE_NOW, await_queries

_ARROW_TYPES = {
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "DOUBLE": pa.float64(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}

FIRST_DAY = date(2024, 9, 2)


def utc_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    columns = [column.split() for column in schema.split(",")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[sql_type]) for name, sql_type in columns]
    )
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_tables(folder, **tables: Iterable[Sequence]) -> str:
    """Write every input table to the folder as Parquet; omitted tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        table = make_arrow_table(tables.get(name, ()), schema)
        pq.write_table(table, f"{folder}/{name}.parquet")
    return str(folder)


def tick(
    symbol="AAA", timestamp="2025-03-04 10:00:00", close=10.0, volume=100, arrival=None
):
    """Build a bronze row with all OHLC prices set to the close."""
    return (
        symbol,
        timestamp,
        *[close] * 4,
        volume,
        arrival or utc_timestamp("2025-03-04 10:00:05"),
    )


def body(row: Sequence, **extras) -> str:
    """Serialize a row's tick fields and any extra fields as JSON."""
    return json.dumps(dict(zip(schemas.TICK_FIELDS, row)) | extras)


def message_rows(
    payloads: Iterable, timestamps: Sequence[datetime] | None = None
) -> list[tuple]:
    """Build message rows for a single partition, one second apart unless timestamps are given."""
    start = utc_timestamp("2025-03-04 10:00:05")
    return [
        (
            0,
            offset,
            timestamps[offset] if timestamps else start + timedelta(seconds=offset),
            payload.encode() if isinstance(payload, str) else payload,
        )
        for offset, payload in enumerate(payloads)
    ]


def publish_messages(
    spark: SparkSession, topic: Topic, payloads: Iterable, timestamps=None
) -> None:
    topic.publish(make_df(spark, message_rows(payloads, timestamps), schemas.MESSAGE))


def drain(start_job: Callable, *args, **kwargs) -> list[StreamingQuery]:
    """Run a streaming job until it has processed all available data."""
    queries = start_job(*args, every=AVAILABLE_NOW, **kwargs)
    await_queries(queries)
    return queries


def delete_last_commit(checkpoint_dir: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after the last batch write."""
    commits_dir = Path(checkpoint_dir, "commits")
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda commit: int(commit.name))
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


def store_objects(lake: Lake, objects: Mapping[str, str]) -> None:
    """Write each message to its own file in the lake, at its object key."""
    for key, text in objects.items():
        path = Path(lake.path(key))
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text, encoding="utf-8")


def get_data_file_mtimes(folder: str) -> dict[str, int]:
    """Map the relative path of each data file under a folder to its modification time."""
    paths = Path(folder).rglob("part-*")
    return {str(path.relative_to(folder)): path.stat().st_mtime_ns for path in paths}


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def make_daily_bar_rows(
    symbol: str, closes: Iterable[float], start_date: date = FIRST_DAY
) -> list[tuple]:
    """Build daily bars for consecutive days with all OHLC prices set to the close."""
    return [
        (
            symbol,
            start_date + timedelta(day),
            *[float(close)] * 4,
            1000.0,
            utc_timestamp("2025-06-01"),
        )
        for day, close in enumerate(closes)
    ]


def collect_rows(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Collect rows as plain tuples with timestamps normalized to UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*[column.to_pylist() for column in result.columns])
    return [tuple(map(_normalize_value, row)) for row in result]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two multisets of rows match, with NaNs equal and floats within tolerance."""
    actual, expected = (
        sorted(collect_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _values_match(a, b, tolerance) for a, b in pairs
        ), f"{actual_row} != {expected_row}"
    unmatched_rows = actual[len(expected) :] or expected[len(actual) :]
    assert (
        not unmatched_rows
    ), f"{len(actual)} rows instead of {len(expected)}, such as {unmatched_rows[:3]}"


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB with the input tables registered as views."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _sort_key(row: tuple) -> tuple:
    exact_keys = [repr(value) if not isinstance(value, float) else "" for value in row]
    float_keys = [f"{value + 0.0:.9e}" for value in row if isinstance(value, float)]
    return exact_keys, float_keys


def _values_match(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float | int):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(
            a, b, rel_tol=tolerance, abs_tol=tolerance / 100
        )
    return a == b
