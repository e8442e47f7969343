"""Test that each named query with a reference SQL definition returns the same rows as that SQL."""

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tests.support import assert_same_rows, get_query_plan, run_sql
from ticklake.operators.joins import BROADCAST_CONFIG_KEY
from ticklake.plans.catalog import defining_sql, named_queries
from ticklake.session import settings

QUERIES = named_queries()
SQL = defining_sql()

# Disable size-based broadcast joins and use a time zone with a UTC offset and daylight saving.
ADVERSE_SPARK_CONF = {
    BROADCAST_CONFIG_KEY: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/St_Johns",
}

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def check_plan(df):
    plan = get_query_plan(df)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    return df


@pytest.fixture(autouse=True)
def plans_are_checked_before_rows_are_stored(monkeypatch):
    original_write = DataFrame.write.fget
    original_checkpoint = DataFrame.checkpoint
    monkeypatch.setattr(
        DataFrame, "write", property(lambda df: original_write(check_plan(df)))
    )
    monkeypatch.setattr(
        DataFrame, "checkpoint", lambda df: original_checkpoint(check_plan(df))
    )


def check_query_matches_sql(spark, name, data_dir):
    result_df = check_plan(QUERIES[name](spark, data_dir))
    expected = run_sql(SQL[name], data_dir)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)
    return expected.num_rows


@pytest.mark.parametrize("name", SQL)
def test_query_matches_sql_on_realistic_data(spark, market_dir, name):
    assert check_query_matches_sql(spark, name, market_dir) > 0


@pytest.mark.parametrize("name", SQL)
def test_query_matches_sql_on_edge_cases_with_adverse_config(spark, awkward_dir, name):
    with settings(spark, ADVERSE_SPARK_CONF):
        assert check_query_matches_sql(spark, name, awkward_dir) > 0
