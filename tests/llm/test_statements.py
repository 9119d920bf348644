"""Check that corpus queries match their reference SQL statements, where one exists."""

import pytest

from holdback.llm.queries import benchmark_overlap, nearest_vectors
from holdback.statements import load_statement
from tests.compare import connect_duckdb, rows


@pytest.mark.parametrize("query", [benchmark_overlap, nearest_vectors])
def test_query_matches_reference_sql(spark, sample_ledgers, query):
    data_dir = sample_ledgers / "sf0.001"
    with connect_duckdb() as connection:
        for name in ("documents", "benchmark", "embeddings"):
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        expected = connection.sql(load_statement(query.__name__)).to_arrow_table()
    actual = query(spark, str(data_dir)).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert rows(actual) == rows(expected)
