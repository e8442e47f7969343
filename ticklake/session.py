"""Spark session builders for the CLI and for local development.

Results never depend on these settings, including the session time zone, so the library can be
used with any session.
"""

import sys
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Capturing the Python call site of every column expression makes plan building much slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Huge pages reduce the cost of heap growth. VFORK speeds up process launches for Hadoop, which
# without its native library spawns a process for every local file it creates.
_LINUX_JVM_OPTIONS = (
    "-XX:+UseTransparentHugePages -Djdk.lang.Process.launchMechanism=VFORK"
)


def create_job_session(
    name: str, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session that gets its master, resources and credentials from ``spark-submit``."""
    conf = {**SPARK_CONF, **(overrides or {})}
    return SparkSession.builder.appName(name).config(map=conf).getOrCreate()


def create_local_session(cores: int = 8, memory: str = "4g") -> SparkSession:
    """Create a local-mode session with one shuffle partition per core."""
    local_conf = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": (
            _LINUX_JVM_OPTIONS if sys.platform == "linux" else ""
        ),
    }
    return create_job_session("ticklake", local_conf)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def default_settings(
    spark: SparkSession, values: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Like `settings`, but apply only the keys that are not already set on the session."""
    defaults = {
        key: value for key, value in values.items() if spark.conf.get(key, None) is None
    }
    return settings(spark, defaults)


def many_partitions_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Tune the session for listing or writing a table partitioned by symbol or day.

    The cost scales with file count rather than data size. By default, Spark would launch one
    listing task per directory and write all the files of a small output from a single task.
    """
    cores = spark.sparkContext.defaultParallelism
    overrides = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    }
    return settings(spark, overrides)


def small_file_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Tune the session for scanning one small file per symbol.

    With the default open cost of 4 MB per file, Spark launches a task for every few symbols.
    """
    return default_settings(spark, {"spark.sql.files.openCostInBytes": "256k"})
