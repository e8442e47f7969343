"""Test that writes partitioned by symbol are cheap and readable by Spark. Ticks are synthetic."""

from math import nan
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    utc_timestamp,
    drain,
)
from ticklake.operators.ticks import clean_ticks
from ticklake.plans.upkeep import silver_incremental_merge
from ticklake.sources import files, parquet

SYMBOLS = ["AAA", "00417", "A/B", "^IDX", "EUR=X", " pad ", "é%41", "a\n*", "..", None]


def hadoop_checksums(folder, partition_glob):
    """List the .crc files Hadoop leaves next to each file it spawned subprocesses for."""
    return list(Path(folder).rglob(f"{partition_glob}/.*.crc"))


def read_contents_by_folder(lake):
    paths = Path(lake.deliveries).rglob("route=*/part-*")
    return {(path.parts[-4], path.parent.name): path.read_bytes() for path in paths}


def test_large_partition_is_split_into_bounded_row_groups(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(parquet, "_ROW_GROUP_BYTES", 1000)
    df = spark.range(25_000, numPartitions=1).selectExpr("id", "'AAA' AS symbol")
    parquet.append_sorted(df, str(tmp_path / "table"), "symbol")
    (file,) = tmp_path.glob("table/symbol=AAA/*.parquet")
    assert pq.read_metadata(file).num_row_groups == 3
    assert_same_rows(parquet.read(spark, str(tmp_path / "table"), df.schema), df)


def test_read_detects_corrupt_parquet_page(spark, tmp_path):
    df = spark.range(1000, numPartitions=1).selectExpr(
        "rand(1) AS close", "'AAA' AS symbol"
    )
    parquet.append_sorted(df, str(tmp_path / "table"), "symbol")
    (file,) = tmp_path.glob("table/symbol=AAA/*.parquet")
    # Simulate corruption by flipping one bit of one price.
    content = bytearray(file.read_bytes())
    content[4000] ^= 1
    file.write_bytes(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        parquet.read(spark, str(tmp_path / "table"), df.schema).collect()
