"""Shuffle stages shared by the two substring deduplication operators.

Both must find every fixed-width window that occurs more than once, without shuffling each window.
Each selects a *core* from a window based only on its content, so identical windows have identical
cores. Consecutive windows with the same core form a *block*, and the text they span is its
*context*. There are three cases:

- A block with a unique core has no repeated windows. This covers most of a corpus.
- A block with a repeated context has only repeated windows. This covers any number of duplicates.
- Only distinct contexts that share a core are *ambiguous* (``is_contested``) and must be compared
  window by window.

Cores and contexts are compared by 64-bit fingerprints. A window is removed incorrectly only if two
different contexts with the same core have a hash collision.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake import ragged
from ticklake.llm.documents import KEY_TYPE
from ticklake.sources import scratch

RANGE_SCHEMA = f"key {KEY_TYPE}, first int, count int"
BLOCK_SCHEMA = f"{RANGE_SCHEMA}, core long, context long"
SPANS_TYPE = "array<struct<start: long, end: long>>"


def build_block_batches(
    keys: pa.Array,
    offsets: np.ndarray,
    block_starts: np.ndarray,
    counts: np.ndarray,
    **fields: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield block batches from flat positions and 64-bit ``fields``, including core and context.

    Two blocks are enough to show that a context is repeated. Any further blocks are merged into
    ranges with a null core, so periodic text produces a few rows instead of one per period.
    """

    def build_batch(
        starts: np.ndarray, lengths: np.ndarray, columns: dict
    ) -> pa.RecordBatch:
        doc_idx = ragged.sequence_index_at(offsets, starts)
        first = (starts - offsets[doc_idx]).astype(np.int32)
        count = lengths.astype(np.int32)
        return pa.record_batch(
            {"key": keys.take(doc_idx), "first": first, "count": count} | columns
        )

    order = np.argsort(fields["context"], kind="stable")
    _, run_lengths = ragged.find_runs(fields["context"][order], fields["core"][order])
    keep_mask = np.empty(len(order), bool)
    keep_mask[order] = ragged.concat_ranges(0, run_lengths) < 2
    filtered_fields = {
        name: values[keep_mask].view(np.int64) for name, values in fields.items()
    }
    yield build_batch(block_starts[keep_mask], counts[keep_mask], filtered_fields)
    if not keep_mask.all():
        starts, ends = block_starts[~keep_mask], (block_starts + counts)[~keep_mask]
        is_repeat = ragged.coverage_mask(starts, ends, ends.max())
        starts, ends = ragged.find_true_spans(
            is_repeat, offsets.clip(0, len(is_repeat))
        )
        yield build_batch(
            starts,
            ends - starts,
            dict.fromkeys(fields, pa.nulls(len(starts), pa.int64())),
        )


def find_repeat_markers(
    blocks: DataFrame, find_unique: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return ``key`` and the ``marks`` for `build_removal_mask` per document with a shared core.

    ``find_unique`` receives one block per ambiguous context, with its core's occurrence count
    (``uses``) and the context's ``is_repeated`` flag. It returns the ranges of unique windows.
    """
    with scratch.staging(blocks.sparkSession, "shared-blocks") as stage:
        shared_blocks = _find_shared_blocks(blocks, stage)
        unique_windows = stage(find_unique(_find_ambiguous_contexts(shared_blocks)))
        return scratch.materialize(
            _collect_markers_by_document(shared_blocks, unique_windows), "repeats"
        )


def build_removal_mask(
    marks: pa.ListArray, offsets: np.ndarray, width: int
) -> np.ndarray:
    """Return a boolean mask of the flat document positions covered by a repeated window."""
    first, count, sign = (field.to_numpy() for field in marks.flatten().flatten())
    first = first + np.repeat(
        offsets[:-1], marks.value_lengths().fill_null(0).to_numpy()
    )
    is_repeat_start = ragged.coverage_mask(first, first + count, offsets[-1], sign)
    starts, ends = ragged.find_true_spans(is_repeat_start, offsets)
    return ragged.coverage_mask(starts, ends + width - 1, offsets[-1])


def summarize_removals(
    is_removed: np.ndarray, offsets: np.ndarray
) -> dict[str, pa.Array]:
    """Return each document's removed position count ``n_removed`` and maximal ``removed_spans``."""
    starts, ends = ragged.find_true_spans(is_removed, offsets)
    doc_starts = offsets[ragged.sequence_index_at(offsets, starts)]
    span_offsets = np.searchsorted(starts, offsets)
    spans = ragged.to_struct_array(start=starts - doc_starts, end=ends - doc_starts)
    return {
        "n_removed": pa.array(
            np.diff(ragged.lengths_to_offsets(ends - starts)[span_offsets])
        ),
        "removed_spans": ragged.to_list_array(span_offsets, spans),
    }


def _find_shared_blocks(blocks: DataFrame, stage: scratch.Stage) -> DataFrame:
    with scratch.staging(blocks.sparkSession, "blocks") as stage_temp:
        blocks = stage_temp(blocks)
        with_core = blocks.filter("core IS NOT NULL")
        known_repeats = blocks.filter("core IS NULL")
        is_ambiguous = (F.min("context") != F.max("context")).alias("is_contested")
        core_stats = with_core.groupBy("core").agg(
            F.count("*").alias("uses"), is_ambiguous
        )
        shared_blocks = with_core.join(
            stage_temp(core_stats.filter("uses > 1")), "core"
        )
        return stage(shared_blocks.unionByName(known_repeats, allowMissingColumns=True))


def _find_ambiguous_contexts(shared_blocks: DataFrame) -> DataFrame:
    block_cols = shared_blocks.drop("core", "context", "uses", "is_contested").columns
    by_context = shared_blocks.filter("is_contested").groupBy("core", "context", "uses")
    representatives = by_context.agg(
        F.min(F.struct(*block_cols)).alias("example"),
        (F.count("*") > 1).alias("is_repeated"),
    )
    return representatives.select("example.*", "core", "uses", "is_repeated")


def _collect_markers_by_document(
    shared_blocks: DataFrame, unique_windows: DataFrame
) -> DataFrame:
    """Collect markers per document: +1 for shared blocks and -1 for unique windows.

    ``collect_set`` prevents duplicate rows from counting a shared block more than once.
    """
    positive, negative = (
        ranges.select("key.*", "first", "count", F.lit(sign).alias("sign"))
        for ranges, sign in ((shared_blocks, 1), (unique_windows, -1))
    )
    mark = F.struct("first", "count", "sign")
    is_shared = F.col("sign") > 0
    marks = F.concat(
        F.collect_set(F.when(is_shared, mark)), F.collect_list(F.when(~is_shared, mark))
    )
    by_document = (
        positive.union(negative).groupBy("id", "tag").agg(marks.alias("marks"))
    )
    return by_document.select(F.struct("id", "tag").alias("key"), "marks")
