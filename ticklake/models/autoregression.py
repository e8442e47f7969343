"""Per-symbol second-order autoregressive, or AR(2), models of log returns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.models.linear import are_linearly_independent
from ticklake.operators.bars import get_daily_closes, history_window


def forecast_next_close(daily_bars: DataFrame, min_samples: int = 30) -> DataFrame:
    """Regress log returns on their first two lags and forecast each symbol's next close.

    With two regressors, least squares has a closed form in means and covariances, so a single
    aggregation fits all the models. Symbols without a unique solution are excluded.
    """
    samples = (
        get_daily_closes(daily_bars)
        .withColumn("y", F.log(F.col("close") / F.lag("close").over(history_window())))
        .withColumns(
            {
                "x1": F.lag("y").over(history_window()),
                "x2": F.lag("y", 2).over(history_window()),
            }
        )
        .filter(F.col("x2").isNotNull())
    )
    var_x1 = F.var_pop("x1")
    var_x2 = F.var_pop("x2")
    cov_x1_x2 = F.covar_pop("x1", "x2")
    cov_x1_y = F.covar_pop("x1", "y")
    cov_x2_y = F.covar_pop("x2", "y")
    determinant = var_x1 * var_x2 - cov_x1_x2 * cov_x1_x2
    coef_1 = F.try_divide(cov_x1_y * var_x2 - cov_x2_y * cov_x1_x2, determinant)
    coef_2 = F.try_divide(cov_x2_y * var_x1 - cov_x1_y * cov_x1_x2, determinant)
    intercept = F.avg("y") - coef_1 * F.avg("x1") - coef_2 * F.avg("x2")
    next_return = (
        intercept
        + coef_1 * F.max_by("y", "bar_date")
        + coef_2 * F.max_by("x1", "bar_date")
    )
    models = samples.groupBy("symbol").agg(
        F.count("*").alias("sample_count"),
        intercept.alias("intercept"),
        coef_1.alias("lag_1"),
        coef_2.alias("lag_2"),
        F.max("bar_date").alias("last_date"),
        (F.max_by("close", "bar_date") * F.exp(next_return)).alias("forecast_close"),
        are_linearly_independent("x1", "x2").alias("is_unique"),
    )
    has_enough_samples = F.col("sample_count") >= min_samples
    return models.filter(has_enough_samples & F.col("is_unique")).drop("is_unique")
