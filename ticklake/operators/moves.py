"""Detect price moves: quotes that deviate from the anchor price by more than a threshold.

Each move becomes the new anchor, so moves form a sequential chain. A symbol with many quotes is
still split into slices that are processed in parallel. For any initial anchor, a slice's first
move is a running high or low of that slice, and it determines the rest of the chain. The steps are:

1. Summarize each slice as its running highs and lows, with the final anchor reached from each.
2. Propagate anchors through each symbol's summaries, using one search per slice, to get every
   slice's initial anchor.
3. Follow the chain from the initial anchor in each slice to emit its moves.

Only step 2 is sequential. It reads two numbers per running high or low, which is negligible
unless the price is nearly monotonic.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake import ragged
from ticklake.operators.slices import slice_large_groups
from ticklake.schemas import MESSAGE_ID_FIELDS, MESSAGE_ID_TYPES

QUOTE_FIELDS = (*MESSAGE_ID_FIELDS, "symbol", "sent_at", "close")
MOVE_SCHEMA = f"{MESSAGE_ID_TYPES}, symbol STRING, sent_at TIMESTAMP, close DOUBLE, anchor_close DOUBLE"

QUOTES_PER_SLICE = 100_000

_SLICE_SCHEMA = "symbol STRING, slice INT, sent_at TIMESTAMP"
_SLICE_SUMMARY_SCHEMA = f"{_SLICE_SCHEMA}, extremes ARRAY<DOUBLE>, exits ARRAY<DOUBLE>"
_SLICE_ANCHOR_SCHEMA = f"{_SLICE_SCHEMA}, entry DOUBLE, exit DOUBLE"

# Topic partition and offset are packed into one sort key, which distinguishes offsets up to this value.
_OFFSET_RANGE = 2.0**48


def collect_quote_slices(
    quotes: DataFrame, slice_quotes: int = QUOTES_PER_SLICE
) -> DataFrame:
    """Return one row per ``symbol`` and ``slice``, with its ``quotes`` as a sorted array."""
    offset = F.least(F.greatest("topic_offset", F.lit(0)), F.lit(_OFFSET_RANGE))
    position = F.col("topic_partition") * _OFFSET_RANGE + offset
    sliced = slice_large_groups(quotes, ["symbol"], "sent_at", slice_quotes, position)
    sorted_quotes = F.sort_array(
        F.collect_list(F.struct("sent_at", *MESSAGE_ID_FIELDS, "close"))
    )
    return (
        sliced.fillna({"slice": 0})
        .groupBy("symbol", "slice")
        .agg(sorted_quotes.alias("quotes"))
    )


def summarize_slices(slices: DataFrame, threshold: float) -> DataFrame:
    """Return each slice's running highs and lows (``extremes``) and their final anchors (``exits``)."""
    return slices.mapInArrow(
        partial(_summarize_slice_batches, threshold=threshold), _SLICE_SUMMARY_SCHEMA
    )


def find_moves_and_anchors(
    slices: DataFrame, anchors: DataFrame, threshold: float
) -> DataFrame:
    """Find the moves in the output of `collect_quote_slices`, each with its prior ``anchor_close``.

    ``anchors`` holds the initial state: ``symbol``, anchor ``close`` and last processed ``sent_at``.
    The updated anchors are also returned, as rows in which all other columns are null.
    """
    if not 0 < threshold < 1:
        raise ValueError("the threshold is a share between 0 and 1")
    # Seed anchors have a null slice, so they sort before their symbol's slices.
    close_array = F.array("close")
    seeds = anchors.select("symbol", F.lit(None), "sent_at", close_array, close_array)
    summaries = summarize_slices(slices, threshold).union(seeds).repartition("symbol")
    propagate = partial(_propagate_anchors, threshold=threshold)
    slice_anchors = summaries.sortWithinPartitions("symbol", "slice").mapInArrow(
        propagate, _SLICE_ANCHOR_SCHEMA
    )

    anchored_slices = slices.join(
        slice_anchors.select("symbol", "slice", "entry"), ["symbol", "slice"]
    )
    moves = anchored_slices.mapInArrow(
        partial(_detect_moves, threshold=threshold), MOVE_SCHEMA
    )
    latest = F.max(F.struct("slice", "sent_at", F.col("exit").alias("close"))).alias(
        "last"
    )
    final_anchors = (
        slice_anchors.groupBy("symbol")
        .agg(latest)
        .select("symbol", "last.sent_at", "last.close")
    )
    return moves.unionByName(final_anchors, allowMissingColumns=True)


def _summarize_slice_batches(
    batches: Iterable[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch, quotes, offsets in _iter_quote_chunks(batches):
        closes = quotes.field("close").to_numpy()
        chain_ends = _find_next_moves(closes, offsets, threshold)
        while not np.array_equal(next_ends := chain_ends[chain_ends], chain_ends):
            chain_ends = next_ends
        extreme_indices = _find_new_extremes(closes, offsets)
        list_offsets = np.searchsorted(extreme_indices, offsets)
        yield pa.record_batch(
            {
                "symbol": batch["symbol"],
                "slice": batch["slice"],
                "sent_at": quotes.field("sent_at").take(offsets[1:] - 1),
                "extremes": ragged.to_list_array(list_offsets, closes[extreme_indices]),
                "exits": ragged.to_list_array(
                    list_offsets, closes[chain_ends[extreme_indices]]
                ),
            }
        )


def _propagate_anchors(
    batches: Iterable[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    current_symbol = anchor = None
    for batch in filter(len, batches):
        offsets = ragged.lengths_to_offsets(batch["exits"].value_lengths().to_numpy())
        extremes, exits = (
            batch[name].flatten().to_numpy() for name in ("extremes", "exits")
        )
        entry_anchors, exit_anchors = [], []
        for symbol, start, end in zip(
            batch["symbol"].to_pylist(), offsets, offsets[1:]
        ):
            if symbol != current_symbol:
                current_symbol, anchor = symbol, extremes[start]
            entry_anchors.append(anchor)
            has_moved = _is_move(extremes[start:end], anchor, threshold)
            if has_moved.any():
                anchor = exits[start + has_moved.argmax()]
            exit_anchors.append(anchor)
        slices = batch.select(["symbol", "slice", "sent_at"])
        yield slices.append_column("entry", pa.array(entry_anchors)).append_column(
            "exit", pa.array(exit_anchors)
        )


def _detect_moves(
    batches: Iterable[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch, quotes, offsets in _iter_quote_chunks(batches):
        closes = quotes.field("close").to_numpy()
        slice_indices = ragged.sequence_indices(np.diff(offsets))
        anchors = batch["entry"].to_numpy()[slice_indices]
        breach_indices = np.flatnonzero(_is_move(closes, anchors, threshold))
        is_move = np.zeros(len(closes), bool)
        is_move[breach_indices[ragged.find_runs(slice_indices[breach_indices])[0]]] = (
            True
        )

        next_moves = jump_pointers = _find_next_moves(closes, offsets, threshold)
        for _ in range(int(np.diff(offsets).max()).bit_length()):
            is_move[jump_pointers[is_move]] = True
            jump_pointers = jump_pointers[jump_pointers]
        move_indices = np.flatnonzero(is_move)
        non_final_moves = move_indices[next_moves[move_indices] != move_indices]
        anchors[next_moves[non_final_moves]] = closes[non_final_moves]
        moves = pa.RecordBatch.from_struct_array(quotes.take(move_indices))
        moves = moves.append_column(
            "symbol", batch["symbol"].take(slice_indices[move_indices])
        )
        yield moves.select(QUOTE_FIELDS).append_column(
            "anchor_close", pa.array(anchors[move_indices])
        )


def _find_next_moves(
    closes: np.ndarray, offsets: np.ndarray, threshold: float
) -> np.ndarray:
    """For each quote as anchor, return the index of the next move in its slice, or its own if none.

    Uses vectorized binary lifting over a min/max sparse table, skipping blocks whose prices all
    stay within the threshold.
    """
    sparse_table = [(1, closes, closes)]
    while (block_size := sparse_table[-1][0]) < np.diff(offsets).max():
        _, low, high = sparse_table[-1]
        merged_bounds = np.minimum(low, np.roll(low, -block_size)), np.maximum(
            high, np.roll(high, -block_size)
        )
        sparse_table.append((2 * block_size, *merged_bounds))
    indices = np.arange(len(closes))
    next_indices = indices + 1
    for block_size, *bounds in reversed(sparse_table):
        low, high = (
            _is_move(bound.take(next_indices, mode="wrap"), closes, threshold)
            for bound in bounds
        )
        next_indices += block_size * ~(low | high)
    return np.where(
        next_indices < np.repeat(offsets[1:], np.diff(offsets)), next_indices, indices
    )


def _find_new_extremes(closes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the indices of quotes that set a new running high or low within their slice."""
    ranks = np.unique(closes, return_inverse=True)[1]
    rank_offsets = ragged.sequence_indices(np.diff(offsets)) * len(closes)
    highs, lows = (np.maximum.accumulate(rank_offsets + key) for key in (ranks, -ranks))
    return ragged.find_runs(highs, lows)[0]


def _iter_quote_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield (slice rows, flattened quotes, slice offsets) in chunks with a bounded quote count."""
    for batch in batches:
        lengths = batch["quotes"].value_lengths().to_numpy()
        for chunk in ragged.chunk_slices(lengths, QUOTES_PER_SLICE):
            yield batch[chunk], batch["quotes"][
                chunk
            ].flatten(), ragged.lengths_to_offsets(lengths[chunk])


def _is_move(
    close: np.ndarray, anchor: np.ndarray | float, threshold: float
) -> np.ndarray:
    with np.errstate(over="ignore"):
        ratio = close / anchor
    return (ratio > 1 + threshold) | (ratio < 1 - threshold)
