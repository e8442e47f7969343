"""Exponential smoothing, a recurrence that Spark's window functions cannot express."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from ticklake.functions.values import ColumnOrName


def exponential_moving_average(series: ColumnOrName, alpha: float) -> Column:
    """Compute the EMA of an array with smoothing factor ``alpha``, seeded with its first value."""

    @F.arrow_udf(ArrayType(DoubleType()))
    def exponential_smoothing(batch: pa.Array) -> pa.Array:
        values = batch.flatten().to_numpy(zero_copy_only=False, writable=True)
        lengths = batch.value_lengths().to_numpy()
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        # Vectorize across all series in the batch so the loop runs once per day, not per value.
        for step in range(1, lengths.max(initial=0)):
            indices = offsets[:-1][lengths > step] + step
            values[indices] = values[indices - 1] + alpha * (
                values[indices] - values[indices - 1]
            )
        return pa.ListArray.from_arrays(offsets, values)

    return exponential_smoothing(series)
