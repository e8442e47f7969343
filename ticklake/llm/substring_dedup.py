"""Word-level substring deduplication using recompression.

Successive rounds of recompression assign each word window a high-level symbol as its anchor. Spark
counts anchors across the corpus, and only windows that share an anchor are compared.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake import ragged
from ticklake.functions.values import any_of
from ticklake.llm import documents, repeats
from ticklake.llm.batches import apply_text_kernel, chunk_by_text_size
from ticklake.llm.kernels import hashing, texts
from ticklake.llm.kernels.recompression import window_anchors
from ticklake.llm.kernels.texts import Words

_WINDOW_SCHEMA = f"key {documents.KEY_TYPE}, first int, core long, fingerprint long, is_repeated boolean"
_RESULT_SCHEMA = f"n_words long, n_removed long, removed_spans {repeats.SPANS_TYPE}, kept_text binary"


def remove_repeated_words(docs: DataFrame, window_words: int = 35) -> DataFrame:
    """Remove every word covered by a window of ``window_words`` words that occurs more than once.

    Words are split on ASCII whitespace and matched exactly. All occurrences are removed, including
    those within one document, so duplicate rows lose all their words unless they are shorter than
    a window. A null text has no words.

    Adds ``n_words``, ``n_removed``, ``removed_spans`` (word indices, end-exclusive) and
    ``kept_text``, which preserves the whitespace around the removed spans.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    keyed = documents.keyed_texts(docs)
    blocks = keyed.mapInArrow(
        partial(_build_anchor_blocks, width=window_words), repeats.BLOCK_SCHEMA
    )
    marks = repeats.find_repeat_markers(
        blocks, partial(_find_unique_windows, keyed=keyed, width=window_words)
    )

    joined, result_col = documents.join_results_by_key(docs, marks)
    remove_repeats = partial(_remove_repeated_words, width=window_words)
    result = apply_text_kernel(
        remove_repeats,
        _RESULT_SCHEMA,
        documents.text_bytes(),
        F.col(result_col)["marks"],
    )
    cleaned = documents.with_struct_fields(joined, result).drop(result_col)
    return cleaned.withColumn("kept_text", F.col("kept_text").cast("string"))


def _build_anchor_blocks(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Build one block per anchor, spanning the first to the last window with that anchor."""
    for batch in chunk_by_text_size(batches):
        words = Words.between_spaces(batch["text"])
        tokens = words.hashes()
        starts = ragged.window_starts(words.offsets, width)
        positions, symbols = (
            column[starts] for column in window_anchors(tokens, width)
        )

        # A longer symbol can replace an anchor for a few windows, splitting it into several runs.
        run_starts, run_lengths = ragged.find_runs(positions, symbols)
        order = np.lexsort((symbols[run_starts], positions[run_starts]))
        run_starts = run_starts[order]
        run_lengths = run_lengths[order]
        first_run, run_counts = ragged.find_runs(
            positions[run_starts], symbols[run_starts]
        )
        last_run = first_run + run_counts - 1
        block_starts = starts[run_starts[first_run]]
        block_ends = starts[run_starts[last_run]] + run_lengths[last_run]

        prefix_sums = np.cumulative_sum(
            hashing.hash_windows(tokens, width), include_initial=True
        )
        hashes = {
            "core": symbols[run_starts[first_run]],
            "context": prefix_sums[block_ends] - prefix_sums[block_starts],
        }
        yield from repeats.build_block_batches(
            batch["key"],
            words.offsets,
            block_starts,
            block_ends - block_starts,
            **hashes,
        )


def _find_unique_windows(
    contexts: DataFrame, keyed: DataFrame, width: int
) -> DataFrame:
    block = F.struct("first", "count", "core", "is_repeated")
    blocks_by_doc = contexts.groupBy("key").agg(F.collect_list(block).alias("blocks"))
    windows = keyed.join(blocks_by_doc, "key").mapInArrow(
        partial(_fingerprint_windows, width=width), _WINDOW_SCHEMA
    )
    return _filter_unique_fingerprints(windows)


def _fingerprint_windows(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_by_text_size(batches):
        words = Words.between_spaces(batch["text"])
        fingerprints = hashing.hash_windows(words.hashes(), width).view(np.int64)
        block_starts, counts, cores, is_repeated = batch["blocks"].flatten().flatten()
        block_idx = ragged.sequence_indices(counts.to_numpy())
        doc_idx = ragged.sequence_indices(batch["blocks"].value_lengths().to_numpy())[
            block_idx
        ]
        positions = ragged.concat_ranges(block_starts.to_numpy(), counts.to_numpy())
        yield pa.record_batch(
            {
                "key": batch["key"].take(doc_idx),
                "first": positions.astype(np.int32),
                "core": cores.take(block_idx),
                "fingerprint": fingerprints[words.offsets[doc_idx] + positions],
                "is_repeated": is_repeated.take(block_idx),
            }
        )


def _filter_unique_fingerprints(windows: DataFrame) -> DataFrame:
    """Return the windows whose (``core``, ``fingerprint``) pair occurs exactly once.

    Uses a single aggregation, so even a very frequent window is reduced to one row per task.
    """
    location_cols = {"id": "key.id", "tag": "key.tag", "first": "first"}
    has_multiple_locations = any_of(
        F.min(col) != F.max(col) for col in location_cols.values()
    )
    groups = windows.groupBy("core", "fingerprint").agg(
        (F.bool_or("is_repeated") | has_multiple_locations).alias("is_repeated"),
        *(F.min(col).alias(name) for name, col in location_cols.items()),
    )
    unique_windows = groups.filter("NOT is_repeated")
    return unique_windows.select(
        F.struct("id", "tag").alias("key"), "first", F.lit(1).alias("count")
    )


def _remove_repeated_words(
    column: pa.Array, marks: pa.ListArray, width: int
) -> pa.StructArray:
    words = Words.between_spaces(column)
    is_removed = repeats.build_removal_mask(marks, words.offsets, width)
    span_starts, span_ends = ragged.find_true_spans(is_removed, words.offsets)
    data, offsets = texts.to_flat_bytes(column)
    is_byte_removed = ragged.coverage_mask(
        words.starts[span_starts], words.ends[span_ends - 1], len(data)
    )
    return ragged.to_struct_array(
        n_words=np.diff(words.offsets),
        **repeats.summarize_removals(is_removed, words.offsets),
        kept_text=texts.remove_bytes(data, offsets, is_byte_removed),
    )
