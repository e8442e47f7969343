"""Pass Spark's Arrow batches to vectorized kernels in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from ticklake import ragged

# Intermediate arrays are about 50x the size of the text; this limit keeps them in the CPU cache.
CHUNK_BYTES = 256 * 1024


def chunk_by_text_size(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield chunks with about ``limit`` bytes of ``text``. Individual texts are never split."""
    for batch in batches:
        for row_slice in ragged.chunk_slices(_row_sizes(batch), limit):
            yield batch[row_slice]


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by an integer column so that no group spans two batches."""
    pending = None
    for batch in filter(len, batches):
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        group_ids = pending[column].to_numpy()
        if last_group_start := int(np.searchsorted(group_ids, group_ids[-1])):
            yield pending[:last_group_start]
            pending = pending[last_group_start:]
    if pending is not None:
        yield pending


def chunk_by_group(
    batches: Iterable[pa.RecordBatch], column: str, rows_per_chunk: int = 1
) -> Iterator[pa.RecordBatch]:
    """Yield whole groups in chunks of about ``rows_per_chunk`` rows; by default one group each."""
    for batch in align_batches_to_groups(batches, column):
        _, group_sizes = ragged.find_runs(batch[column].to_numpy())
        offsets = ragged.lengths_to_offsets(group_sizes)
        for group_slice in ragged.chunk_slices(group_sizes, rows_per_chunk):
            yield batch[offsets[group_slice.start] : offsets[group_slice.stop]]


def apply_text_kernel(
    kernel: Callable[..., pa.Array],
    result_type: str,
    text: Column,
    *extra_columns: Column,
    limit: int = CHUNK_BYTES,
) -> Column:
    """Apply ``kernel`` to the text and any extra columns as an Arrow UDF."""
    return apply_text_kernel_with_setup(
        lambda: kernel, result_type, text, *extra_columns, limit=limit
    )


def apply_text_kernel_with_setup(
    kernel_factory: Callable[[], Callable[..., pa.Array]],
    result_type: str,
    text: Column,
    *extra_columns: Column,
    limit: int = CHUNK_BYTES,
) -> Column:
    """Like `apply_text_kernel`, but build the kernel once per task using ``kernel_factory``."""

    @F.arrow_udf(result_type)
    def run_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for chunk in chunk_by_text_size(
            map(pa.RecordBatch.from_struct_array, batches), limit
        ):
            yield kernel(*chunk.columns)

    # Kernels are deterministic; the flag only stops Spark from duplicating the UDF into filters.
    return run_kernel.asNondeterministic()(F.struct(text.alias("text"), *extra_columns))


def _row_sizes(batch: pa.RecordBatch) -> np.ndarray:
    """Return each text's length in bytes (or tokens, if tokenized) plus a per-row overhead."""
    length_fn = (
        pc.list_value_length
        if pa.types.is_list(batch["text"].type)
        else pc.binary_length
    )
    return length_fn(batch["text"]).to_numpy() + 64
