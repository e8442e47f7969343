"""Extract common statistical factors from the daily returns of all symbols."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.operators.series import (
    as_matrix,
    collect_return_series,
    center_and_normalize,
)

# Factors with an explained variance ratio below this are treated as rounding error.
_MIN_EXPLAINED_VARIANCE_RATIO = 1e-12


def compute_return_factors(
    daily_bars: DataFrame, num_factors: int = 3, min_returns: int = 30
) -> DataFrame:
    """Compute the top right singular vectors of the symbols-by-days matrix of unit return vectors.

    Each task computes a partial days-by-days Gram matrix for its symbols, and Spark sums them.
    Only the sum is decomposed on the driver; its size depends on the number of days, not symbols.
    """
    gram_entries = (
        collect_return_series(daily_bars, min_returns)
        .mapInArrow(
            _compute_partial_gram_matrices, "day INT, earlier_day INT, product DOUBLE"
        )
        .groupBy("day", "earlier_day")
        .agg(F.sum("product").alias("product"))
        .toArrow()
    )
    days = np.unique(gram_entries["day"].to_numpy())
    rows, columns = (
        np.searchsorted(days, gram_entries[name].to_numpy())
        for name in ("day", "earlier_day")
    )
    gram_matrix = np.zeros((len(days), len(days)))
    gram_matrix[rows, columns] = gram_entries["product"].to_numpy()
    variance_ratios, weights = _extract_leading_factors(gram_matrix, num_factors)
    table = pa.table(
        {
            "factor": np.repeat(
                np.arange(1, len(variance_ratios) + 1, dtype=np.int32), len(days)
            ),
            "bar_date": pa.array(np.tile(days, len(variance_ratios))).cast(pa.date32()),
            "weight": weights.ravel(),
            "explained_share": np.repeat(variance_ratios, len(days)),
        }
    )
    return daily_bars.sparkSession.createDataFrame(table)


def _compute_partial_gram_matrices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        days, values, present = as_matrix(batch)
        vectors = center_and_normalize(values, present)
        rows, columns = np.tril_indices(len(days))
        product = (vectors.T @ vectors)[rows, columns]
        yield pa.record_batch(
            {"day": days[rows], "earlier_day": days[columns], "product": product}
        )


def _extract_leading_factors(
    gram_matrix: np.ndarray, num_factors: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the explained variance ratios and one row of weights per factor.

    Each row's sign is chosen so that its largest-magnitude entry is positive.
    """
    if not gram_matrix.size:
        return np.empty(0), np.empty(0)
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix, UPLO="L")
    # Every return vector has unit norm, so the trace equals the number of symbols.
    variance_ratios = eigenvalues[::-1][:num_factors] / round(np.trace(gram_matrix))
    variance_ratios = variance_ratios[variance_ratios > _MIN_EXPLAINED_VARIANCE_RATIO]
    weights = eigenvectors.T[::-1][: len(variance_ratios)]
    dominant_weights = np.take_along_axis(
        weights, np.abs(weights).argmax(axis=1, keepdims=True), axis=1
    )
    return variance_ratios, weights * np.sign(dominant_weights)
