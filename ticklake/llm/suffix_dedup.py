"""Exact substring deduplication using suffix arrays over a prefix-free parse.

The corpus is split into phrases at rolling-hash triggers. Suffixes that share their first
``min_bytes`` bytes reach the same trigger at the same offset and share the text adjacent to it,
called their core. The core splits the global suffix order into independent groups, and groups
containing a single phrase or only duplicates need no sorting. The remaining groups, which are highly
repetitive by construction, are partitioned across Spark tasks. Each task combines the suffix arrays
of their dictionary and parse, then compares adjacent suffixes in sorted order. Groups too large for
one task are first split by extending their cores.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake import ragged
from ticklake.llm import documents, repeats
from ticklake.llm.batches import chunk_by_group, apply_text_kernel, chunk_by_text_size
from ticklake.llm.kernels import hashing, prefix_free, texts
from ticklake.llm.kernels.prefix_free import TRIGGER_BYTES
from ticklake.operators.joins import aggregate_for_skew_join
from ticklake.sources import scratch

# ``lead`` is the distance from the first suffix of a block to the start of its core.
_BLOCK_SCHEMA = f"{repeats.BLOCK_SCHEMA}, lead long"
_RESULT_SCHEMA = f"n_bytes long, n_removed long, removed_spans {repeats.SPANS_TYPE}, kept_bytes binary"

_SUFFIX_BATCH_SIZE = 2**16
_CONTEXTS_PER_SORT = 1024
_SPLITS_PER_STEP = 5


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 200,
    whole_characters: bool = False,
    max_core_uses: int = 2048,
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that repeats in the corpus.

    Substrings never cross document boundaries. All occurrences are removed, including overlapping
    ones and those within one document, so duplicate rows are emptied unless they are shorter than
    ``min_bytes``. Null text is treated as empty. With ``whole_characters``, removing any byte of a
    character removes the whole character, keeping the output valid UTF-8. Cores used more than
    ``max_core_uses`` times are split across tasks, which does not affect the result.

    Adds ``n_bytes``, ``n_removed``, ``removed_spans`` (end-exclusive) and ``kept_bytes``.
    """
    if min_bytes < TRIGGER_BYTES:
        raise ValueError(f"min_bytes must be at least {TRIGGER_BYTES}")
    keyed = documents.keyed_texts(docs)
    blocks = keyed.mapInArrow(
        partial(_build_phrase_blocks, width=min_bytes), _BLOCK_SCHEMA
    )
    with scratch.staging(docs.sparkSession, "contexts") as stage:

        def find_unique_ranges(contexts: DataFrame) -> DataFrame:
            contexts = stage(_with_context_text(contexts, keyed, min_bytes))
            contexts = _split_hot_cores(contexts, min_bytes, max_core_uses, stage)
            # Suffix sorting is expensive per byte, so small partitions must not be coalesced.
            num_partitions = int(
                docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            by_core = contexts.repartition(num_partitions, "core").sortWithinPartitions(
                "core"
            )
            return by_core.mapInArrow(
                partial(_find_unique_suffixes, width=min_bytes), repeats.RANGE_SCHEMA
            )

        markers = repeats.find_repeat_markers(blocks, find_unique_ranges)

    joined, markers_col = documents.join_results_by_key(docs, markers)
    kernel = partial(
        _remove_repeated_bytes, width=min_bytes, whole_characters=whole_characters
    )
    result = apply_text_kernel(
        kernel, _RESULT_SCHEMA, documents.text_bytes(), F.col(markers_col)["marks"]
    )
    return documents.with_struct_fields(joined, result).drop(markers_col)


def _build_phrase_blocks(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Group the suffixes starting in each phrase into one block, or two if the phrase is long."""
    for batch in chunk_by_text_size(batches):
        data, offsets = texts.to_flat_bytes(batch["text"])
        for start in range(0, len(data), _SUFFIX_BATCH_SIZE):
            chunk = data[start : start + _SUFFIX_BATCH_SIZE + width - 1]
            yield from _build_chunk_blocks(chunk, batch["key"], offsets - start, width)


def _build_chunk_blocks(
    chunk: np.ndarray, keys: pa.Array, offsets: np.ndarray, width: int
) -> Iterator[pa.RecordBatch]:
    """Build the blocks for one chunk of text. Document ``offsets`` may fall outside the chunk.

    A core is about half of a ``width``-byte window. It starts with the trigger, or ends with it if
    the trigger is too close to the end of the window.
    """
    suffixes = ragged.window_starts(offsets.clip(0, len(chunk)), width)
    hashes = prefix_free.rolling_hashes(chunk)
    triggers = _find_first_triggers(hashes, suffixes, width)
    core_width = _core_width(width)
    exceeds_window = triggers + core_width > suffixes + width
    core_starts = triggers - exceeds_window * (core_width - TRIGGER_BYTES)

    core_hashes = hashing.hash_windows(hashes, core_width, TRIGGER_BYTES)
    window_hashes = hashing.hash_windows(core_hashes, width, core_width)
    prefix_sums = np.cumulative_sum(window_hashes, include_initial=True)
    run_starts, counts = ragged.find_runs(core_starts)
    starts = suffixes[run_starts]
    core_starts = core_starts[run_starts]
    columns = {
        "core": core_hashes[core_starts],
        "context": prefix_sums[starts + counts] - prefix_sums[starts],
    }
    return repeats.build_block_batches(
        keys, offsets, starts, counts, **columns, lead=core_starts - starts
    )


def _core_width(width: int) -> int:
    return (width + TRIGGER_BYTES) // 2


def _find_first_triggers(
    hashes: np.ndarray, suffixes: np.ndarray, width: int
) -> np.ndarray:
    """Find the first trigger in each window, retrying with smaller spacing where there is none."""
    triggers = suffixes.copy()
    pending = np.arange(len(suffixes))
    spacing = width // 3
    while spacing > 1 and len(pending):
        positions = np.flatnonzero(prefix_free.is_trigger(hashes, spacing))
        positions = np.append(positions, len(hashes))
        starts = suffixes[pending]
        next_triggers = np.repeat(positions, np.diff(positions, prepend=-1))[starts]
        is_inside = next_triggers + TRIGGER_BYTES <= starts + width
        triggers[pending] = np.where(is_inside, next_triggers, starts)
        pending = pending[~is_inside]
        spacing = spacing // 3
    return triggers


def _with_context_text(contexts: DataFrame, keyed: DataFrame, width: int) -> DataFrame:
    text = F.col("text").substr(F.col("first") + 1, F.col("count") + width - 1)
    return contexts.join(keyed, "key").withColumn("text", text)


def _split_hot_cores(
    contexts: DataFrame, width: int, max_uses: int, stage: scratch.Stage
) -> DataFrame:
    """Reduce skew by extending cores used more than ``max_uses`` times, up to the full window."""
    completed = []
    span = width - _core_width(width) + 1
    while (
        span > 1
        and not (hot_contexts := contexts.filter(F.col("uses") > max_uses)).isEmpty()
    ):
        completed.append(contexts.filter(F.col("uses") <= max_uses))
        span = math.ceil(span / _SPLITS_PER_STEP)
        splits = stage(_extend_cores(hot_contexts, width, span))
        contexts = stage(
            splits.join(
                aggregate_for_skew_join(splits, ["core"], uses=F.count("*")), "core"
            )
        )
    return reduce(DataFrame.unionByName, completed, contexts)


def _extend_cores(contexts: DataFrame, width: int, span: int) -> DataFrame:
    """Split blocks every ``span`` suffixes, counting backwards from their core.

    The windows in a sub-block share all but ``span - 1`` bytes, and the shared bytes become its
    core. Sub-blocks with identical text are deduplicated.
    """
    lead, text = F.col("lead"), F.col("text")
    last_lead = lead - F.col("count") + 1
    split_offsets = F.sequence(last_lead - last_lead % span, lead, F.lit(span))
    offset = F.col("back")
    max_lead = F.least(lead, offset + span - 1)
    min_lead = F.greatest(last_lead, offset)
    count = max_lead - min_lead + 1
    fields = {
        "first": F.col("first") + lead - max_lead,
        "count": count,
        "lead": max_lead - offset,
    }
    sub_block = F.struct("key", *(value.alias(name) for name, value in fields.items()))
    return (
        contexts.withColumn("back", F.explode(split_offsets))
        .groupBy(
            F.xxhash64(text.substr(lead - offset + 1, F.lit(width - span + 1))).alias(
                "core"
            ),
            text.substr(lead - max_lead + 1, count + width - 1).alias("text"),
        )
        .agg(
            F.min(sub_block).alias("piece"),
            (F.bool_or("is_repeated") | (F.min(sub_block) != F.max(sub_block))).alias(
                "is_repeated"
            ),
        )
        .select("piece.*", "core", "is_repeated", "text")
    )


def _find_unique_suffixes(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_by_group(batches, "core", _CONTEXTS_PER_SORT):
        data, offsets = texts.to_flat_bytes(batch["text"])
        suffixes = ragged.window_starts(offsets, width)
        suffix_array = suffixes[prefix_free.sort_suffixes(data, offsets, suffixes)]
        differs = np.concatenate(
            [[True], *_adjacent_suffixes_differ(data, suffix_array, width), [True]]
        )

        is_unique = np.zeros(len(data), bool)
        is_unique[suffix_array] = differs[:-1] & differs[1:]
        is_repeated = batch["is_repeated"].to_numpy(zero_copy_only=False)
        is_unique &= ~np.repeat(is_repeated, np.diff(offsets))
        starts, ends = ragged.find_true_spans(is_unique, offsets)
        row_indices = ragged.sequence_index_at(offsets, starts)
        starts_in_doc = (
            batch["first"].to_numpy()[row_indices] + starts - offsets[row_indices]
        )
        yield pa.record_batch(
            {
                "key": batch["key"].take(row_indices),
                "first": starts_in_doc.astype(np.int32),
                "count": (ends - starts).astype(np.int32),
            }
        )


def _adjacent_suffixes_differ(
    data: np.ndarray, suffix_array: np.ndarray, width: int
) -> Iterator[np.ndarray]:
    """Yield, in batches, whether each suffix differs from the next in its first ``width`` bytes."""
    windows = sliding_window_view(data, width)
    batch_size = max(2**20 // width, 1)
    for start in range(0, len(suffix_array), batch_size):
        sorted_windows = windows[suffix_array[start : start + batch_size + 1]]
        yield (sorted_windows[1:] != sorted_windows[:-1]).any(axis=1)


def _remove_repeated_bytes(
    column: pa.Array, marks: pa.ListArray, width: int, whole_characters: bool
) -> pa.StructArray:
    data, offsets = texts.to_flat_bytes(column)
    is_removed = repeats.build_removal_mask(marks, offsets, width)
    if whole_characters:
        is_removed = _expand_to_char_boundaries(is_removed, data, offsets)
    return ragged.to_struct_array(
        n_bytes=np.diff(offsets),
        **repeats.summarize_removals(is_removed, offsets),
        kept_bytes=texts.remove_bytes(data, offsets, is_removed),
    )


def _expand_to_char_boundaries(
    mask: np.ndarray, data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    is_continuation = np.append(data >> 6 == 0b10, False)
    is_continuation[offsets] = False
    starts, ends = ragged.find_true_spans(mask, offsets)
    for _ in range(3):
        starts = starts - is_continuation[starts]
        ends = ends + is_continuation[ends]
    return ragged.coverage_mask(starts, ends, len(data))
