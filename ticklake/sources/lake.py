"""Data lake directory layout. All tables share one root, either local or on an object store."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from ticklake.sources import scratch


@dataclass(frozen=True)
class Lake:
    """Table paths under a root such as ``/data/quotes`` or ``s3a://bucket/quotes``."""

    root: str

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "Lake":
        """Return a new, empty lake in the session's shared scratch directory."""
        return cls(scratch.new_scratch_path(spark, "lake"))

    def path(self, *parts: str) -> str:
        """Join path components onto the lake root."""
        return "/".join((self.root.rstrip("/"), *parts))

    @property
    def bronze(self) -> str:
        """Raw ticks as JSON, one directory per symbol."""
        return self.path("bronze")

    @property
    def deliveries(self) -> str:
        """Bronze data written by the archiver and by imports."""
        return self.path("bronze", "deliveries")

    @property
    def ledger(self) -> str:
        """Ledger of completed and compacted bronze deliveries, by arrival date."""
        return self.path("bronze_ledger")

    @property
    def packs(self) -> str:
        """Deliveries from past arrival dates, compacted into Parquet."""
        return self.path("bronze_packs")

    @property
    def compacted(self) -> str:
        """Single-message bronze objects, compacted into Parquet by arrival date."""
        return self.path("bronze_compacted")

    @property
    def silver(self) -> str:
        """Deduplicated ticks with parsed timestamps, as Parquet partitioned by symbol."""
        return self.path("silver")

    @property
    def summary(self) -> str:
        """Summary statistics as a single CSV file with one row per symbol."""
        return self.path("gold", "summary_stats")

    @property
    def daily_report(self) -> str:
        """Daily summaries with their moving average, rebuilt from silver."""
        return self.path("gold", "daily_report")

    @property
    def daily(self) -> str:
        """Daily summaries that new and late ticks are upserted into."""
        return self.path("gold", "daily")

    @property
    def bar_history(self) -> str:
        """History of all daily bar fetches and the versions they introduce."""
        return self.path("bar_history")

    @property
    def holdings(self) -> str:
        """Backtest holdings after each rebalance."""
        return self.path("backtest_holdings")

    @property
    def validation(self) -> str:
        """Ticks split by data quality check result."""
        return self.path("validation")

    def tier(self, name: str) -> str:
        """Return the path of a bronze retention tier, or of the tier boundary log."""
        return self.path("bronze_tiers", name)

    def rejects(self, job: str) -> str:
        """Return the path of a job's rejected input records."""
        return self.path("rejects", job)

    def live(self, table: str) -> str:
        """Return the path of a table maintained by a streaming query."""
        return self.path("live", table)

    def progress(self, query_name: str) -> str:
        """Return the checkpoint location (offsets and state) of a streaming query."""
        return self.path("progress", query_name)

    def model(self, name: str) -> str:
        """Return the path of a trained model or its evaluation results."""
        return self.path("models", name)
