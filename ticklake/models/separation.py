"""Detect linearly separable classes, where logistic regression has no maximum-likelihood fit."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative tolerance within which a point is treated as lying on a line.
_ROUNDING_TOLERANCE = 1e-12


def is_separable(examples: DataFrame, x: str, y: str, label: str) -> bool:
    """Return True if a line separates the two classes, allowing points on the line itself.

    Both classes must be present and the points must not all be collinear. Only convex hull points
    matter, so a candidate line is found from a few extreme points, and Spark then finds the points
    that violate it most. This repeats until no line exists or no new points are found.
    """
    angles = np.arange(8) * np.pi / 4
    points = _find_extreme_points(
        examples, x, y, label, np.column_stack([np.cos(angles), np.sin(angles)])
    )
    while (normal := _find_separating_normal(np.array(list(points)))) is not None:
        extreme_points = _find_extreme_points(
            examples, x, y, label, np.array([normal, -normal])
        )
        if extreme_points <= points:
            return True
        points |= extreme_points
    return False


def _find_extreme_points(
    examples: DataFrame, x: str, y: str, label: str, directions: np.ndarray
) -> set:
    """Return the ``(x, y, label)`` of each class's extreme point in each direction."""
    projections = (a * F.col(x) + b * F.col(y) for a, b in directions.tolist())
    max_aggs = (F.max(F.struct(projection, x, y, label)) for projection in projections)
    class_extremes = examples.groupBy(label).agg(*max_aggs).drop(label).collect()
    return {point[1:] for points in class_extremes for point in points}


def _find_separating_normal(points: np.ndarray) -> np.ndarray | None:
    """Return the normal vector of a separating line, or None if there is none.

    Checking pairs is sufficient: if any line separates the points, so does one through two of them.
    """
    coords, labels = points[:, :2], points[:, 2] == 1
    pairwise_diffs = (coords[:, None] - coords).reshape(-1, 2)
    normals = pairwise_diffs[pairwise_diffs.any(axis=1), ::-1] * [1, -1]
    projections = normals @ coords.T
    overlap = projections[:, ~labels].max(axis=1) - projections[:, labels].min(axis=1)
    separating_normals = normals[
        overlap <= _ROUNDING_TOLERANCE * (np.abs(normals) @ np.abs(coords).max(axis=0))
    ]
    return separating_normals[0] if len(separating_normals) else None
