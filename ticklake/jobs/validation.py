"""Validate bronze ticks and split them into checked and quarantined tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake import schemas
from ticklake.operators import rules
from ticklake.sources import parquet
from ticklake.sources.lake import Lake

log = logging.getLogger(__name__)

_VALIDATED_TICK_SCHEMA = f"{schemas.TICK}, arrival TIMESTAMP, event_timestamp TIMESTAMP"


def validate(bronze_df: DataFrame, lake: Lake) -> dict[str, int]:
    """Overwrite both tables in a single write and return the violation count for each rule."""
    verdict = F.when(rules.passes_all_rules(), "checked").otherwise("quarantined")
    validated = rules.validate_ticks(bronze_df).withColumn("verdict", verdict)
    parquet.replace_table(validated, lake.validation, "verdict", rebalance=False)

    violations = F.split("broken_rules", ",")
    rule_names = rules.violation_conditions().keys()
    count_exprs = [
        F.count_if(F.array_contains(violations, name)).alias(name)
        for name in rule_names
    ]
    counts = (
        read_quarantined(bronze_df.sparkSession, lake)
        .agg(*count_exprs)
        .first()
        .asDict()
    )
    log.info("ticks that break each rule: %s", counts)
    return counts


def read_checked(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the ticks that passed all validation rules."""
    return parquet.read_or_empty(
        spark, f"{lake.validation}/verdict=checked", _VALIDATED_TICK_SCHEMA
    )


def read_quarantined(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the ticks that failed validation, with their ``broken_rules``."""
    schema = f"{_VALIDATED_TICK_SCHEMA}, broken_rules STRING"
    return parquet.read_or_empty(
        spark, f"{lake.validation}/verdict=quarantined", schema
    )
