"""Index WARC records by URL key and timestamp using an external merge sort.

Each task sorts its CDXJ lines into a run. Shared splitters partition the runs into evenly sized
ranges, even within a heavily captured URL, and each range is merged with a loser tree. Runs are
shuffled as small blocks, sorted in the order the tree consumes them, so a merge holds one block
per run in memory.
"""

from bisect import bisect_right
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.llm.kernels import loser_tree
from ticklake.operators.joins import aggregate_for_skew_join
from ticklake.sources import scratch

_SAMPLES_PER_RANGE = 16
_ROWS_PER_BATCH = 1024
_BLOCK_SCHEMA = "range long, run long, number long, after string, lines array<string>, is_last boolean"


def url_key(url: Column) -> Column:
    """The sort-friendly form of a URL, like ``com,example)/path?a=1&b=2``; empty if it is null.

    Scheme, user, ``www``, default ports, fragment, case and the order of parameters do not count.
    """
    pattern = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?([^/?#]*?)(:\d+)?(/[^?#]*)?(?:\?([^#]*))?(#|$)"
    lower_url = F.lower(F.coalesce(url, F.lit("")))
    host, port, path, query = (
        F.regexp_extract(lower_url, pattern, group) for group in (1, 2, 3, 4)
    )
    labels = F.split(F.regexp_replace(host, r"^www\d*\.|\.$", ""), r"\.")
    sorted_query = F.array_join(F.sort_array(F.split(query, "&")), "&")
    key = F.concat_ws(
        "",
        F.array_join(F.reverse(labels), ","),
        F.when(~port.isin(":80", ":443"), port),
        F.lit(")"),
        F.when(path == "", "/").otherwise(path),
        F.when(query != "", F.concat(F.lit("?"), sorted_query)),
    )
    return F.when(lower_url == "", "").otherwise(key)


def build_index(records: DataFrame, block_lines: int = 64) -> DataFrame:
    """Sort the rows from `warc.read_archives`, using one range per shuffle partition.

    Adds ``url_key``, ``timestamp`` (the digits of the date), the ``cdxj`` line and its global
    ``position`` in the index. Ties are broken by the rest of the line.
    """
    spark = records.sparkSession
    records = records.drop("payload")
    timestamp = F.rpad(F.regexp_replace("date", r"\D", ""), 20, "0")
    line = F.concat_ws(" ", url_key(F.col("url")), timestamp, F.to_json(F.struct("*")))
    with scratch.staging(spark, "capture-runs") as stage:
        lines = stage(records.select(line.alias("cdxj")))
        splitters = _sample_range_boundaries(lines)
        split_run = partial(
            _split_run_into_blocks, splitters=splitters, block_lines=block_lines
        )
        blocks = stage(
            lines.sortWithinPartitions("cdxj").mapInArrow(split_run, _BLOCK_SCHEMA)
        )
        by_range = blocks.repartitionById(
            len(splitters) + 1, F.col("range").cast("int")
        )
        sorted_blocks = by_range.sortWithinPartitions("range", "after", "number")
        merge = partial(_merge_ranges, first_positions=_range_start_offsets(blocks))
        index = scratch.materialize(
            sorted_blocks.mapInArrow(merge, "position long, cdxj string"), "index"
        )

    parts = F.split("cdxj", " ", 3)
    fields = {"url_key": parts[0], "timestamp": parts[1]}
    parsed = index.withColumns(
        fields | {"record": F.from_json(parts[2], records.schema)}
    )
    return parsed.select("position", "url_key", "timestamp", "record.*", "cdxj")


def with_capture_numbers(index: DataFrame) -> DataFrame:
    """Add a 1-based ``capture_number`` and the total ``n_captures`` for each URL key."""
    url_stats = aggregate_for_skew_join(
        index, ["url_key"], earliest=F.min("position"), n_captures=F.count("*")
    )
    capture_number = F.col("position") - F.col("earliest") + 1
    return (
        index.join(url_stats, "url_key")
        .withColumn("capture_number", capture_number)
        .drop("earliest")
    )


def _sample_range_boundaries(lines: DataFrame) -> list[str]:
    """Sample boundaries for balanced ranges. They affect partitioning, not the final order."""
    num_ranges = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_interval = max(lines.count() // (num_ranges * _SAMPLES_PER_RANGE), 1)
    sample = (
        lines.filter(F.xxhash64("cdxj") % sample_interval == 0).distinct().collect()
    )
    return sorted(row.cdxj for row in sample)[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]


def _range_start_offsets(blocks: DataFrame) -> dict[int, int]:
    sizes = dict(sorted(blocks.groupBy("range").agg(F.sum(F.size("lines"))).collect()))
    return dict(zip(sizes, accumulate(sizes.values(), initial=0)))


def _split_run_into_blocks(
    batches: Iterable[pa.RecordBatch], splitters: list[str], block_lines: int
) -> Iterator[pa.RecordBatch]:
    lines = (line for batch in batches for line in batch["cdxj"].to_pylist())
    by_range = groupby(lines, partial(bisect_right, splitters))
    blocks = chain.from_iterable(
        _build_blocks(*group, block_lines) for group in by_range
    )
    return map(pa.RecordBatch.from_pylist, _chunks(blocks, _ROWS_PER_BATCH))


def _build_blocks(
    range_id: int, lines: Iterator[str], block_size: int
) -> Iterator[dict]:
    """Yield blocks tagged with the preceding line, ``after`` which the merge needs the block."""
    chunks = _chunks(lines, block_size)
    chunk = next(chunks)
    block_number = 0
    previous_line = ""
    metadata = {"range": range_id, "run": TaskContext.get().partitionId()}
    while chunk:
        next_chunk = next(chunks, None)
        yield metadata | dict(
            number=block_number,
            after=previous_line,
            lines=chunk,
            is_last=next_chunk is None,
        )
        chunk, block_number, previous_line = next_chunk, block_number + 1, chunk[-1]


def _merge_ranges(
    batches: Iterable[pa.RecordBatch], first_positions: dict[int, int]
) -> Iterator[pa.RecordBatch]:
    blocks = (row.as_py() for batch in batches for row in batch.to_struct_array())
    for range_id, range_blocks in groupby(blocks, itemgetter("range")):
        merged = enumerate(
            loser_tree.merge(_split_into_runs(range_blocks)), first_positions[range_id]
        )
        for chunk in _chunks(merged, _ROWS_PER_BATCH):
            yield pa.record_batch(list(zip(*chunk)), names=["position", "cdxj"])


def _split_into_runs(blocks: Iterator[dict]) -> list[Iterator[str]]:
    """Demultiplex blocks into one line iterator per run. All runs' first blocks must come first."""
    buffers = defaultdict(deque)

    def iter_run_lines(run_id: int) -> Iterator[str]:
        while True:
            while not buffers[run_id]:
                block = next(blocks)
                buffers[block["run"]].append(block)
            block = buffers[run_id].popleft()
            yield from block["lines"]
            if block["is_last"]:
                return

    for block in blocks:
        buffers[block["run"]].append(block)
        if block["number"]:
            break
    return [iter_run_lines(run_id) for run_id in buffers]


def _chunks(items: Iterator, size: int) -> Iterator[list]:
    return iter(lambda: list(islice(items, size)), [])
