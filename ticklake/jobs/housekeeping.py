"""Bronze storage maintenance: small-file compaction and archival of old partitions.

Neither job deletes data. `list_redundant_folders` lists the folders that storage lifecycle rules
can safely remove.
"""

import logging
import uuid
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake import schemas
from ticklake.functions import keys
from ticklake.functions.times import utc_date
from ticklake.jobs.refresh import read_bronze
from ticklake.operators.objects import reachable
from ticklake.sources import bronze, files, ledger, parquet, scratch
from ticklake.sources.lake import Lake
from ticklake.sources.objects import read_compacted

log = logging.getLogger(__name__)

RETENTION_DAYS = 30

_TIER_SCHEMA = f"{schemas.BRONZE}, arrival_date DATE"


class IncompleteCopyError(RuntimeError):
    """Raised when a copy's row count or checksum does not match its source."""


def compact(objects: DataFrame, lake: Lake) -> None:
    """Compact reachable objects into large files partitioned by arrival date, and verify the copy.

    Keys that are already compacted are skipped, so reruns do not create duplicates.
    """
    spark = objects.sparkSession
    dated = reachable(objects).select(
        "object_key", "body", keys.key_date().alias("arrival_date")
    )
    # Staging reads each small file once and excludes objects that arrive mid-run from verification.
    with scratch.staging(spark, "compaction") as stage:
        source = stage(dated)
        uncompacted = source.join(
            read_compacted(spark, lake), "object_key", "left_anti"
        )
        parquet.append(uncompacted, lake.compacted, "arrival_date")
        compacted = read_compacted(spark, lake).join(source, "object_key", "left_semi")
        log.info("compacted %d objects", _verify_copy(source, compacted))


def compact_deliveries(spark: SparkSession, lake: Lake) -> None:
    """Compact deliveries into Parquet for every day except the latest, and verify each copy."""
    days = ledger.read_days(spark, lake)
    latest_date = max(filter(_is_date, (day.date for day in days)), default=None)
    for day in days:
        if day.loose and day.date != latest_date:
            records = bronze.read_loose(spark, lake, [day])
            pack_entry = ledger.Entry(
                ledger.PACK, day.loose[-1].number, uuid.uuid4().hex
            )
            path = bronze.pack_path(lake, day, pack_entry)
            parquet.append(records.hint("rebalance"), path)
            count = _verify_copy(records, parquet.read(spark, path, records.schema))
            ledger.commit(spark, lake, day, pack_entry)
            log.info("packed %d records of %s", count, day.date)


def apply_retention(
    spark: SparkSession, lake: Lake, days: int = RETENTION_DAYS
) -> None:
    """Load new bronze data into the active tier and archive expired partitions."""
    ledger_days = ledger.read_days(spark, lake, _read_archive_cutoff(spark, lake))
    load_active_tier(read_bronze(spark, lake, _first_unloaded_day(spark, lake)), lake)
    for day in ledger_days:
        files.touch(spark, f"{lake.tier('loaded')}/{_load_marker(day)}")
    archive_expired(spark, lake, days)


def read_recent(spark: SparkSession, lake: Lake, since: date) -> DataFrame:
    """Read bronze ticks that arrived on or after ``since``, from the active tier where possible."""
    cutoff = _read_archive_cutoff(spark, lake)
    first_unloaded = _first_unloaded_day(spark, lake)
    if first_unloaded is None or not (cutoff or since) <= since < first_unloaded:
        return read_bronze(spark, lake, since)
    loaded = parquet.read_arrival_partitions(
        spark, lake.tier("active"), _TIER_SCHEMA, since, before=first_unloaded
    )
    return loaded.drop("arrival_date").union(read_bronze(spark, lake, first_unloaded))


def list_redundant_folders(spark: SparkSession, lake: Lake) -> list[str]:
    """List folders safe to delete: compacted delivery days and archived active-tier partitions."""
    cutoff = _read_archive_cutoff(spark, lake)
    active_path = lake.tier("active")
    compacted_days = (day for day in ledger.read_days(spark, lake) if not day.loose)
    folders = [bronze.day_path(lake, day.date) for day in compacted_days]
    for name in files.list_names(spark, active_path):
        if "=" in name and parquet.is_before(name.partition("=")[2], cutoff):
            folders.append(f"{active_path}/{name}")
    return [folder for folder in folders if files.exists(spark, folder)]


def load_active_tier(bronze_df: DataFrame, lake: Lake) -> None:
    """Write complete arrival days to the active tier, overwriting their existing partitions.

    Days that are already archived are skipped.
    """
    dated = bronze_df.select(
        *schemas.TICK_FIELDS, "ingest_ts", utc_date("ingest_ts").alias("arrival_date")
    )
    active = dated.filter(_is_active(bronze_df.sparkSession, lake))
    parquet.replace_partitions(active, lake.tier("active"), "arrival_date")


def archive_expired(
    spark: SparkSession, lake: Lake, days: int = RETENTION_DAYS
) -> date | None:
    """Archive rows over ``days`` older than the latest arrival; return the first retained date.

    A logged cutoff date separates the tiers. It advances only after the expired partitions are
    written and verified, so every row belongs to exactly one tier even if the job is interrupted.
    """
    active = _read_tier(spark, lake, "active").filter(_is_active(spark, lake))
    first_day, last_day = active.agg(
        F.min("arrival_date"), F.max("arrival_date")
    ).first()
    if last_day is None or first_day >= last_day - timedelta(days):
        return first_day

    cutoff = last_day - timedelta(days)
    is_expired = (F.col("arrival_date") >= first_day) & (F.col("arrival_date") < cutoff)
    expired = active.filter(is_expired)
    parquet.replace_partitions(expired, lake.tier("archive"), "arrival_date")
    archived_count = _verify_copy(
        expired, _read_tier(spark, lake, "archive").filter(is_expired)
    )
    log_entry = spark.range(1, numPartitions=1).select(F.lit(cutoff).alias("horizon"))
    parquet.append(log_entry, lake.tier("log"))
    log.info(
        "archived %d rows; active files from before %s are no longer read",
        archived_count,
        cutoff,
    )
    return cutoff


def read_tiers(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read both tiers without overlap, adding a ``tier`` column: ``active`` or ``archive``."""
    is_active = _is_active(spark, lake)
    active = _read_tier(spark, lake, "active").filter(is_active)
    archived = _read_tier(spark, lake, "archive").filter(~is_active)
    tier = F.when(is_active, "active").otherwise("archive")
    return active.union(archived).withColumn("tier", tier)


def _read_tier(spark: SparkSession, lake: Lake, tier: str) -> DataFrame:
    return parquet.read_or_empty(spark, lake.tier(tier), _TIER_SCHEMA)


def _is_active(spark: SparkSession, lake: Lake) -> Column:
    """Match rows on or after the archive cutoff. Rows with a null arrival date never expire."""
    cutoff = _read_archive_cutoff(spark, lake)
    arrival_date = F.col("arrival_date")
    return (
        F.lit(True)
        if cutoff is None
        else arrival_date.isNull() | (arrival_date >= cutoff)
    )


def _read_archive_cutoff(spark: SparkSession, lake: Lake) -> date | None:
    archive_log = parquet.read_or_empty(spark, lake.tier("log"), "horizon DATE")
    return archive_log.agg(F.max("horizon")).first()[0]


def _first_unloaded_day(spark: SparkSession, lake: Lake) -> date | None:
    """Return the last active day, or an earlier one with new deliveries; None means a full load."""
    partition_values = [
        name.partition("=")[2] for name in files.list_names(spark, lake.tier("active"))
    ]
    latest_date = max(filter(_is_date, partition_values), default="")
    markers = set(files.list_names(spark, lake.tier("loaded")))
    days = ledger.read_days(spark, lake, _read_archive_cutoff(spark, lake))
    dates_to_load = [
        latest_date,
        *(day.date for day in days if _load_marker(day) not in markers),
    ]
    return (
        date.fromisoformat(min(dates_to_load))
        if all(map(_is_date, dates_to_load))
        else None
    )


def _is_date(partition_value: str) -> bool:
    return partition_value[:1].isdigit()


def _load_marker(day: ledger.Day) -> str:
    return f"{day.date}.{len(day.deliveries)}"


def _verify_copy(source: DataFrame, target: DataFrame) -> int:
    """Compare row counts and an order-independent checksum of all columns; return the count."""
    checksum = F.sum(F.xxhash64(*source.columns).cast("decimal(38,0)"))
    expected, actual = (
        df.agg(F.count("*"), checksum).first() for df in (source, target)
    )
    if expected != actual:
        raise IncompleteCopyError(
            f"expected {expected[0]} rows with checksum {expected[1]}, "
            f"found {actual[0]} with {actual[1]}"
        )
    return actual[0]
