"""Streaming inference with the direction model on the live topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ticklake.models import direction
from ticklake.operators import messages
from ticklake.schemas import MESSAGE_ID_FIELDS, MESSAGE_ID_TYPES
from ticklake.sources import parquet
from ticklake.sources.lake import Lake
from ticklake.streaming.control import POLL_INTERVAL, TriggerInterval, start_queries
from ticklake.streaming.sinks import append_to

_SCORE_SCHEMA = f"{MESSAGE_ID_TYPES}, symbol STRING, up_probability DOUBLE"


def start_scoring(
    topic_messages: DataFrame, lake: Lake, every: TriggerInterval = POLL_INTERVAL
) -> list[StreamingQuery]:
    """Score each valid tick once with the model saved in the lake."""
    spark = topic_messages.sparkSession
    scored = direction.score(
        messages.parse_valid_messages(topic_messages), direction.load(spark, lake)
    )
    scores = scored.select(*MESSAGE_ID_FIELDS, "symbol", "up_probability")
    return start_queries(
        spark, lake, every, scores=append_to(scores, lake.live("scores"))
    )


def read_scores(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the scores written by `start_scoring`."""
    return parquet.read(spark, lake.live("scores"), _SCORE_SCHEMA)
