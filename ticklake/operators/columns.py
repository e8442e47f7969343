"""Helpers for columns that are expensive to compute, such as parsed JSON."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, however many downstream filters reference it.

    With ``withColumn``, predicate pushdown inlines the expression into every filter on the column.
    Spark does not inline generator output, and filters on other columns are still pushed down.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))
