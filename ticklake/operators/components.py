"""Connected components, within one task and across a cluster."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.operators.joins import aggregate_for_skew_join
from ticklake.sources.scratch import checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """Tie every node, except the smallest of each component, to that smallest as its ``root``.

    ``links`` has the columns ``node`` and ``root``, the latter being the smaller. Alternating
    large-star and small-star steps (Kiveris et al., 2014) shorten chains geometrically.
    """
    links = checkpoint(links.distinct())
    while not _is_star_forest(links):
        links = checkpoint(_small_star(_large_star(links)))
    return links


def find_component_roots(
    node_count: int, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """For each of the nodes ``0..node_count-1``, the smallest node that the links lead to."""
    roots = np.arange(node_count)
    while len(first):
        np.minimum.at(roots, np.maximum(first, second), np.minimum(first, second))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        first, second = roots[first], roots[second]
        is_apart = first != second
        first, second = first[is_apart], second[is_apart]
    return roots


def _find_min_roots(links: DataFrame) -> DataFrame:
    return aggregate_for_skew_join(links, ["node"], smallest=F.min("root"))


def _large_star(links: DataFrame) -> DataFrame:
    """Move every link on to the smallest neighbour of its root."""
    onward = _find_min_roots(links).withColumnRenamed("node", "root")
    moved = links.join(onward, "root", "left")
    return moved.select("node", F.coalesce("smallest", "root").alias("root")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Tie every node, and all of its roots, to the smallest of those roots."""
    smallest = _find_min_roots(links)
    others = links.join(smallest, "node").filter(F.col("root") != F.col("smallest"))
    return (
        smallest.union(others.select("root", "smallest"))
        .toDF("node", "root")
        .distinct()
    )


def _is_star_forest(links: DataFrame) -> bool:
    """True if no node has two roots, and no root has a root of its own."""
    as_node = links.select("node", F.lit(True).alias("has_root"))
    as_root = links.select("root", F.lit(False))
    ends = as_node.union(as_root).groupBy("node")
    is_unsettled = F.bool_or("has_root") & (F.count("*") > 1)
    return ends.agg(is_unsettled.alias("is_unsettled")).filter("is_unsettled").isEmpty()
