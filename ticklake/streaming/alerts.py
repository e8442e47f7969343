"""Streaming alerts on price moves."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticklake.operators import messages
from ticklake.operators.joins import lookup_join
from ticklake.operators.moves import (
    MOVE_SCHEMA,
    QUOTE_FIELDS,
    find_moves_and_anchors,
    collect_quote_slices,
)
from ticklake.sources.lake import Lake
from ticklake.sources.scratch import cached
from ticklake.streaming.control import POLL_INTERVAL, TriggerInterval, start_queries
from ticklake.streaming.sinks import LiveTable


def start_move_alerts(
    topic_messages: DataFrame,
    lake: Lake,
    every: TriggerInterval = POLL_INTERVAL,
    threshold: float = 0.02,
) -> list[StreamingQuery]:
    """Append an alert whenever a close moves more than ``threshold`` from the symbol's anchor.

    The anchor is the close at the last alert, or the symbol's first close if it has no alerts.
    Anchors are stored as the open (non-final) rows of the alert table. Using Spark's group state
    instead would route every message for a high-volume symbol through a single task.

    Alerts cannot be retracted, so a quote sent before one from an earlier micro-batch is not
    evaluated. It is stored for `read_late_quotes` instead.
    """
    table = _table(lake)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        anchors = table.open_rows(batch_df.sparkSession, batch_id)
        high_water_marks = anchors.select("symbol", F.col("sent_at").alias("reached"))
        is_late = F.coalesce(F.col("sent_at") < F.col("reached"), F.lit(False))
        with cached(
            lookup_join(batch_df, high_water_marks, ["symbol"], "left")
        ) as quotes:
            with cached(collect_quote_slices(quotes.filter(~is_late))) as slices:
                moves_and_anchors = find_moves_and_anchors(slices, anchors, threshold)
                late_quotes = quotes.filter(is_late).select(*QUOTE_FIELDS, F.lit(None))
                is_quote = F.col("topic_offset").isNotNull()
                table.write(
                    moves_and_anchors.union(late_quotes).withColumn(
                        "is_final", is_quote
                    ),
                    batch_id,
                )

    valid_quotes = messages.parse_valid_quotes(topic_messages).select(*QUOTE_FIELDS)
    sink = valid_quotes.writeStream.foreachBatch(process_batch)
    return start_queries(topic_messages.sparkSession, lake, every, move_alerts=sink)


def read_move_alerts(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the alerts from all completed micro-batches."""
    return _table(lake).read(spark).filter("anchor_close IS NOT NULL")


def read_late_quotes(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the quotes that arrived out of order and were not compared with an anchor."""
    late_quotes = (
        _table(lake)
        .read(spark)
        .filter("anchor_close IS NULL AND topic_offset IS NOT NULL")
    )
    return late_quotes.drop("anchor_close")


def _table(lake: Lake) -> LiveTable:
    return LiveTable(lake.live("alerts"), MOVE_SCHEMA)
