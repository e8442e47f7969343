"""Tick topics, backed by either Kafka or a directory.

Both implementations are read as ``topic_partition, topic_offset, sent_at, value`` and accept
messages with a binary ``value`` and an optional ``sent_at`` timestamp. Messages have no key, so a
high-volume symbol is spread across all partitions.

Each micro-batch consumes all available messages. Capping its size would cut off each partition
at a different timestamp and deliver a symbol's messages out of order.
"""

import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake import schemas
from ticklake.sources import files, parquet

# Default connection settings shared by the publisher and the archiver.
DEFAULT_SERVERS = "localhost:9093"
DEFAULT_TOPIC = "stock_ticks"

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_OFFSETS_PER_SEGMENT = 2**33
_SEGMENT_NAME = re.compile(r"segment-(?P<number>\d+)(?:-(?P<delivery>.+))?")


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's ``spark-sql-kafka`` package on the classpath."""

    name: str = DEFAULT_TOPIC
    servers: str = DEFAULT_SERVERS
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages retained by the topic."""
        return from_kafka_records(
            spark.read.load(format="kafka", **self.source_options())
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the topic from the earliest offset, or from the checkpoint when resuming."""
        return from_kafka_records(
            spark.readStream.load(format="kafka", **self.source_options())
        )

    def publish(self, messages: DataFrame, delivery_id: str | None = None) -> None:
        """Publish messages at least once. The broker timestamps them; silver deduplicates them."""
        messages.select("value").write.save(format="kafka", **self.sink_options())

    def source_options(self) -> dict[str, str]:
        """Return the options for Spark's Kafka reader."""
        return self._connection() | {
            "subscribe": self.name,
            "startingOffsets": "earliest",
        }

    def sink_options(self) -> dict[str, str]:
        """Return the options for Spark's Kafka writer."""
        return self._connection() | {"topic": self.name}

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


@dataclass(frozen=True)
class FolderTopic:
    """A directory of Parquet segments, one per publish call. Supports one publisher at a time."""

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages in the directory."""
        files.make_dirs(spark, self.path)
        return spark.read.schema(schemas.MESSAGE).parquet(
            self.path, recursiveFileLookup=True
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the messages in micro-batches of complete segments."""
        files.make_dirs(spark, self.path)
        return spark.readStream.schema(schemas.MESSAGE).parquet(
            self.path, recursiveFileLookup=True
        )

    def publish(self, messages: DataFrame, delivery_id: str | None = None) -> None:
        """Append a segment, unless ``delivery_id`` has already been fully published.

        Each task writes one topic partition to a staging directory, which is hidden from readers
        until all tasks finish. Offsets increase across segments but are not contiguous.
        """
        spark = messages.sparkSession
        matches = map(_SEGMENT_NAME.fullmatch, files.list_names(spark, self.path))
        segments = [match for match in matches if match]
        prior_attempts = [
            s.string for s in segments if delivery_id and s["delivery"] == delivery_id
        ]
        if any(
            parquet.is_complete(spark, f"{self.path}/{name}") for name in prior_attempts
        ):
            return
        segment_number = max(
            (int(segment["number"]) + 1 for segment in segments), default=0
        )
        row_index = F.monotonically_increasing_id() % _OFFSETS_PER_SEGMENT
        sent_at = (
            F.col("sent_at") if "sent_at" in messages.columns else F.current_timestamp()
        )
        name = f"segment-{segment_number:09d}" + (
            f"-{delivery_id}" if delivery_id else ""
        )
        segment = messages.select(
            F.spark_partition_id().cast("long").alias("topic_partition"),
            (row_index + segment_number * _OFFSETS_PER_SEGMENT).alias("topic_offset"),
            sent_at.alias("sent_at"),
            "value",
        )
        staging_dir = f"{self.path}/_unpublished-{uuid.uuid4().hex}"
        parquet.append(segment, staging_dir)
        files.rename(spark, staging_dir, f"{self.path}/{name}")


Topic = KafkaTopic | FolderTopic


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to the library's message schema."""
    return records.select(
        F.col("partition").cast("long").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        F.col("timestamp").alias("sent_at"),
        "value",
    )
