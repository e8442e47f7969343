"""Readers and writers for the lake's Parquet tables.

Partitioned writes first rebalance by the partition column, which coalesces a small partition into
one file and splits a large one across many tasks. Pass ``rebalance=False`` to skip that shuffle
when it is acceptable for every task to write to every partition.
"""

from collections.abc import Iterator
from datetime import date
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticklake.session import many_partitions_settings, settings
from ticklake.sources import files
from ticklake.sources.folders import write as write_folders

_WRITE_SETTINGS = {
    # Unlike the default INT96, this encoding has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Numeric pages never exceed this size, and a page-sized buffer is allocated for every file.
    "parquet.page.size": str(256 * 1024),
    # `is_complete` relies on the _SUCCESS marker, which some clusters disable.
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}

_ARROW_CODECS = {"uncompressed": "none", "lz4_raw": "lz4"}
_ROW_GROUP_BYTES = 32 * 1024 * 1024
_TASKS_PER_CORE = 8


def replace_table(
    rows: DataFrame, path: str, partition_by: str | None = None, rebalance: bool = True
) -> None:
    """Overwrite the entire table, removing any partitions not present in ``rows``."""
    _write(
        rows,
        path,
        partition_by,
        rebalance,
        "overwrite",
        partitionOverwriteMode="static",
    )


def replace_partitions(
    rows: DataFrame, path: str, partition_by: str, rebalance: bool = True
) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite).

    Spark replaces the partition directories one at a time, so a crash midway can lose some. Use
    a `JournaledTable` when the rows are derived from the partitions being overwritten.
    """
    _write(
        rows,
        path,
        partition_by,
        rebalance,
        "overwrite",
        partitionOverwriteMode="dynamic",
    )


def append(
    rows: DataFrame, path: str, partition_by: str | None = None, rebalance: bool = True
) -> None:
    """Append the rows to the table as new files."""
    _write(rows, path, partition_by, rebalance, "append")


def append_sorted(rows: DataFrame, path: str, partition_by: str) -> None:
    """Like `append`, but for a high-cardinality string partition column.

    Each task's rows must already be sorted by ``partition_by``.
    """
    _write_sorted(rows, path, partition_by, overwrite=False)


def overwrite_sorted(rows: DataFrame, path: str, partition_by: str) -> None:
    """Like `replace_table`, but for rows sorted as `append_sorted` requires."""
    _write_sorted(rows, path, partition_by, overwrite=True)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return True if the table exists and its last overwrite completed."""
    return files.exists(spark, f"{path}/_SUCCESS")


def read(
    spark: SparkSession, path: str, schema: StructType | str, *folders: str
) -> DataFrame:
    """Read the table, or only the given partition directories, with columns in schema order."""
    schema = _to_struct_type(schema)
    paths = [f"{path}/{files.escape_glob(folder)}" for folder in folders] or [path]
    reader = spark.read.schema(schema).option(
        "parquet.page.verify-checksum.enabled", "true"
    )
    with many_partitions_settings(spark):
        df = (reader.option("basePath", path) if folders else reader).parquet(*paths)
    return df.select(*map(_quote_identifier, schema.names))


def coalesce_scan(df: DataFrame) -> DataFrame:
    """Coalesce a scan of many small files so the task count does not grow with the file count."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.coalesce(
        max(shuffle_partitions, _TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
    )


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the table, or return an empty DataFrame if it does not exist yet."""
    return (
        read(spark, path, schema) if files.exists(spark, path) else empty(spark, schema)
    )


def read_arrival_partitions(
    spark: SparkSession,
    path: str,
    schema: str,
    since: date | None,
    before: date | None = None,
) -> DataFrame:
    """Read the partitions with an arrival date in ``[since, before)``.

    Files in other partitions are not listed. An unknown date sorts after all known dates.
    """
    partitions = (
        name.partition("arrival_date=") for name in files.list_names(spark, path)
    )
    selected_dirs = [
        prefix + day
        for _, prefix, day in partitions
        if prefix
        and not is_before(day, since)
        and (before is None or is_before(day, before))
    ]
    return (
        read(spark, path, schema, *selected_dirs)
        if selected_dirs
        else empty(spark, schema)
    )


def is_before(partition_date: str, day: date | None) -> bool:
    """Return True if the partition date is known to be earlier than ``day``.

    Years after 9999 have a ``+`` prefix and are never treated as earlier.
    """
    return (
        day is not None
        and not partition_date.startswith("+")
        and partition_date < day.isoformat()
    )


def empty(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    null_cols = [
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in _to_struct_type(schema)
    ]
    return spark.range(1).select(*null_cols).limit(0)


def _write(
    rows: DataFrame,
    path: str,
    partition_by: str | None,
    rebalance: bool,
    mode: str,
    **options: str,
) -> None:
    spark = rows.sparkSession
    if partition_by is not None and rebalance:
        rows = rows.hint("rebalance", partition_by)
    with many_partitions_settings(spark), settings(spark, _WRITE_SETTINGS):
        rows.write.options(**options).parquet(path, mode=mode, partitionBy=partition_by)


def _write_sorted(
    rows: DataFrame, path: str, partition_by: str, overwrite: bool
) -> None:
    spark = rows.sparkSession
    if not files.is_local(spark, path):
        write = replace_table if overwrite else append
        write(rows, path, partition_by, rebalance=False)
        return
    codec = spark.conf.get("spark.sql.parquet.compression.codec").lower()
    write_file = partial(_write_file, codec=_ARROW_CODECS.get(codec, codec))
    with many_partitions_settings(spark):
        write_folders(rows, path, [partition_by], write_file, overwrite)
    files.touch(spark, f"{path}/_SUCCESS")


def _write_file(batches: Iterator[pa.RecordBatch], path: Path, codec: str) -> None:
    row_groups = _iter_row_groups(batches)
    first_group = next(row_groups)
    options = {"compression": codec, "store_schema": False, "write_page_checksum": True}
    with (
        open(f"{path}.parquet", "wb") as file,
        pq.ParquetWriter(file, first_group.schema, **options) as writer,
    ):
        writer.write_table(first_group)
        for row_group in row_groups:
            writer.write_table(row_group)


def _iter_row_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        if buffered_bytes >= _ROW_GROUP_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
        buffer.append(batch)
        buffered_bytes += batch.nbytes
    yield pa.Table.from_batches(buffer)


def _to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
