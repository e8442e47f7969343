"""Track provider revisions of daily bars as versions with validity periods (SCD Type 2)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.operators.joins import lookup_join
from ticklake.operators.slices import slice_large_groups
from ticklake.schemas import DAILY_BAR, MEASURE_FIELDS
from ticklake.sources.scratch import checkpoint

FETCH_FIELDS = ("symbol", "bar_date", *MEASURE_FIELDS, "fetched_at")
FETCH_HISTORY_SCHEMA = (
    f"{DAILY_BAR}, opens_version BOOLEAN, version INT, valid_to TIMESTAMP"
)

_BAR_KEYS = ["symbol", "bar_date"]


def build_fetch_history(
    daily_bars: DataFrame, slice_fetches: int = 100_000
) -> DataFrame:
    """Return each distinct fetch with its ``version``, ``opens_version`` flag and ``valid_to``.

    Unchanged fetches are kept because a late-arriving revision between two of them makes the
    later one start a new version. Bars with over ``slice_fetches`` fetches are sorted per slice.
    """
    fetches = daily_bars.select(*FETCH_FIELDS).distinct()
    slice_window = Window.partitionBy(*_BAR_KEYS, "slice").orderBy("fetched_at")
    measures = F.struct(*MEASURE_FIELDS)
    changed_at = F.when(
        measures != F.lag(measures).over(slice_window), F.col("fetched_at")
    )
    sliced_df = (
        slice_large_groups(fetches, _BAR_KEYS, "fetched_at", slice_fetches)
        .withColumns(
            {
                "changed_at": changed_at,
                "is_first": F.row_number().over(slice_window) == 1,
            }
        )
        .withColumn("changes", F.count("changed_at").over(slice_window))
        .withColumn(
            "next_change", F.expr("lead(changed_at) IGNORE NULLS").over(slice_window)
        )
    )
    boundary_state = checkpoint(
        _compute_slice_boundary_state(sliced_df.filter(F.col("slice").isNotNull()))
    )
    is_boundary_change = F.col("is_first") & F.coalesce("differs", F.lit(True))
    return lookup_join(sliced_df, boundary_state, [*_BAR_KEYS, "slice"], "left").select(
        *FETCH_FIELDS,
        (is_boundary_change | F.col("changed_at").isNotNull()).alias("opens_version"),
        (F.coalesce("first_version", F.lit(1)) + F.col("changes"))
        .cast("int")
        .alias("version"),
        F.coalesce("next_change", "later_opening").alias("valid_to"),
    )


def extract_versions(history: DataFrame) -> DataFrame:
    """Return one row per version from the output of `build_fetch_history`.

    ``valid_to`` is null for the current version.
    """
    valid_from = F.col("fetched_at").alias("valid_from")
    version_starts = history.filter("opens_version")
    return version_starts.select(
        "symbol", "bar_date", "version", *MEASURE_FIELDS, valid_from, "valid_to"
    )


def get_versions_as_of(bar_versions: DataFrame, as_of: Column) -> DataFrame:
    """Return the version of each bar that was valid at ``as_of``."""
    is_superseded = F.coalesce(F.col("valid_to") <= as_of, F.lit(False))
    return bar_versions.filter((F.col("valid_from") <= as_of) & ~is_superseded)


def _compute_slice_boundary_state(sliced_df: DataFrame) -> DataFrame:
    """Compute the state that carries version numbers and validity periods across a bar's slices."""
    measures = F.struct(*MEASURE_FIELDS)
    bar_window = Window.partitionBy(*_BAR_KEYS).orderBy("slice")
    differs_from_previous = ~F.col("first").eqNullSafe(F.lag("last").over(bar_window))
    running_version_count = F.sum(F.col("changes") + F.col("differs").cast("int")).over(
        bar_window
    )
    next_version_start = F.expr(
        "lead(IF(differs, start, first_change)) IGNORE NULLS"
    ).over(bar_window)
    return (
        sliced_df.groupBy(*_BAR_KEYS, "slice")
        .agg(
            F.min_by(measures, "fetched_at").alias("first"),
            F.max_by(measures, "fetched_at").alias("last"),
            F.min("fetched_at").alias("start"),
            F.min("changed_at").alias("first_change"),
            F.count("changed_at").alias("changes"),
        )
        .withColumn("differs", differs_from_previous)
        .withColumn("first_version", running_version_count - F.col("changes"))
        .select(
            *_BAR_KEYS,
            "slice",
            "differs",
            "first_version",
            next_version_start.alias("later_opening"),
        )
    )
