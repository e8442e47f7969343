"""Skew-aware joins between a large table and a lookup table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.sources.scratch import checkpoint

BROADCAST_CONFIG_KEY = "spark.ticklake.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024**2

# A key is hot if it has more than this fraction of the rows, so there are fewer than 10,000 hot keys.
HOT_KEY_FRACTION = 0.0001

# Salt buckets are hash-partitioned, so each task needs many of them for the load to balance.
_SALT_BUCKETS_PER_TASK = 32


def aggregate_for_skew_join(
    df: DataFrame, keys: list[str], **aggregations: Column
) -> DataFrame:
    """Aggregate by ``keys`` so that the result can be joined back to a skewed table.

    Spark splits a skewed join only if both sides come directly from a shuffle. The output keys
    come from an aggregate function so that the join does not reuse the aggregation's partitioning.
    """
    grouped = df.groupBy(*(F.col(key).alias(f"grouped_{key}") for key in keys))
    columns = {key: F.first(key) for key in keys} | aggregations
    return grouped.agg(*(expr.alias(name) for name, expr in columns.items())).select(
        *columns
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot_share: float = HOT_KEY_FRACTION,
    is_small: bool | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key, spreading hot keys across tasks.

    The lookup table is broadcast if its estimated size is small enough. Otherwise the join uses
    one shuffle, with hot keys salted and their lookup rows replicated to every salt bucket.
    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. When joining the same table
    repeatedly, pass the result of `fits_broadcast` as ``is_small`` to skip the size check.
    """
    keys = list(keys)
    if fits_broadcast(lookup) if is_small is None else is_small:
        return df.join(F.broadcast(lookup), keys, how)

    if how in ("left_semi", "left_anti"):
        lookup = lookup.select(*keys).distinct()
    hot_keys = F.broadcast(checkpoint(_find_hot_keys(df, keys, hot_share)))
    left, right = (
        side.withColumn("_key", F.xxhash64(*keys))
        .join(hot_keys, "_key", "left")
        .fillna({"_lanes": 1})
        for side in (df, lookup.withColumns(_join_key_casts(df, keys)))
    )
    # The partition ID spreads even identical rows across buckets and is stable across task retries.
    salt_hash = F.hash(*df.columns).cast("long") + F.spark_partition_id()
    salted = left.select(*df.columns, F.pmod(salt_hash, "_lanes").alias("_lane"))
    salts = F.explode(F.sequence(F.lit(0), F.col("_lanes") - 1))
    replicated_lookup = right.select(*lookup.columns, salts.alias("_lane"))
    return salted.join(replicated_lookup, [*keys, "_lane"], how).drop("_lane")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the size of ``df``, serialized as JSON, is within the broadcast limit."""
    limit_bytes = int(
        df.sparkSession.conf.get(BROADCAST_CONFIG_KEY, str(DEFAULT_BROADCAST_BYTES))
    )
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (size_bytes or 0) <= limit_bytes


def _find_hot_keys(df: DataFrame, keys: list[str], hot_share: float) -> DataFrame:
    """Return the hash of each hot key and a salt bucket count proportional to its row count."""
    key_counts = df.groupBy(F.xxhash64(*keys).alias("_key")).count()
    key_fractions = key_counts.withColumn(
        "share", F.col("count") / key_counts.agg(F.sum("count")).scalar()
    )
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = F.ceil(
        F.col("share") * num_partitions * _SALT_BUCKETS_PER_TASK
    ).alias("_lanes")
    return key_fractions.filter(F.col("share") > hot_share).select("_key", num_buckets)


def _join_key_casts(df: DataFrame, keys: list[str]) -> dict[str, Column]:
    """Return casts to the join key types of ``df``, so equal keys hash identically on both sides."""
    return {key: F.col(key).cast(df.schema[key].dataType) for key in keys}
