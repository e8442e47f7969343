"""Test corpus queries against their reference SQL, where one is defined."""

import duckdb
import pytest

from tests.support import assert_same_rows
from ticklake.llm import queries


@pytest.mark.parametrize("name", queries.defining_sql())
def test_query_matches_sql_on_sample_corpus(spark, market_dir, name):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{market_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.defining_sql()[name])
        actual_df = getattr(queries, name)(spark, market_dir)
        assert actual_df.columns == expected.columns
        assert_same_rows(actual_df, expected.fetchall())
