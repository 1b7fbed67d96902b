"""Check that the exact (non-approximate) queries match their reference SQL statements."""

import duckdb
import pytest

from tests.support import assert_same_rows, shared_tables_dir
from vulnsift.llm import queries, statements


@pytest.mark.parametrize(
    "name", [name.lower() for name in vars(statements) if name.isupper()]
)
def test_query_matches_reference_sql(spark, name):
    data_dir = shared_tables_dir("sf0.001")
    connection = duckdb.connect()
    for table_name in ("documents", "benchmark", "embeddings", "pages"):
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
    expected = connection.sql(getattr(statements, name.upper()))
    result_df = getattr(queries, name)(spark, data_dir)
    assert result_df.columns == expected.columns
    assert_same_rows(result_df.collect(), expected.fetchall())
