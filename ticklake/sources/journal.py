"""Crash-safe partition overwrites for tables that are rewritten from their own contents."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ticklake.sources import files, parquet

_APPLIED_MARKER = "_APPLIED"


@dataclass(frozen=True)
class JournaledTable:
    """A partitioned Parquet table that is updated through a write-ahead journal.

    The updated partitions are first written in full to a journal next to the table. The update is
    committed once that write completes: readers prefer the journal until it has been applied to
    the table, and the next writer replays it if applying it was interrupted.
    """

    path: str
    schema: str
    partition_by: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table as of the last committed update."""
        base_df = parquet.read_or_empty(spark, self.path, self.schema)
        if not self._is_pending(spark):
            return base_df
        journal_df = parquet.read(spark, self._journal, self.schema)
        partitions = journal_df.select(self.partition_by).distinct()
        return journal_df.unionByName(
            base_df.join(partitions, self.partition_by, "left_anti")
        )

    def read_for_change(self, spark: SparkSession) -> DataFrame:
        """Apply any pending journal so `replace_partitions` can reuse it, then read the table."""
        self._apply(spark)
        return self.read(spark)

    def replace_partitions(self, df: DataFrame) -> None:
        """Atomically overwrite the partitions present in ``df``."""
        self._apply(df.sparkSession)
        parquet.replace_table(df, self._journal)
        self._apply(df.sparkSession)

    @property
    def _journal(self) -> str:
        return f"{self.path}_journal"

    def _is_pending(self, spark: SparkSession) -> bool:
        is_applied = files.exists(spark, f"{self._journal}/{_APPLIED_MARKER}")
        return parquet.is_complete(spark, self._journal) and not is_applied

    def _apply(self, spark: SparkSession) -> None:
        if self._is_pending(spark):
            journal_df = spark.read.parquet(self._journal)
            parquet.replace_partitions(journal_df, self.path, self.partition_by)
            files.touch(spark, f"{self._journal}/{_APPLIED_MARKER}")
