from collections.abc import Callable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


@pytest.fixture(scope="session")
def table(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., DataFrame]:
    """Return a factory for Parquet-backed DataFrames. The default schema is (doc_id, text)."""

    def create_df(
        rows: Sequence[tuple], ddl: str = "doc_id bigint, text string"
    ) -> DataFrame:
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        path = str(tmp_path_factory.mktemp("table") / "rows.parquet")
        pq.write_table(
            pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema),
            path,
        )
        return spark.read.schema(ddl).parquet(path)

    return create_df


@pytest.fixture(scope="session")
def sample_rows(sample: str) -> Callable[..., list[tuple]]:
    """Return a function that reads the given columns of a sample corpus table as tuples."""

    def read_rows(table_name: str, *columns: str) -> list[tuple]:
        arrow_table = pq.read_table(f"{sample}/{table_name}.parquet")
        return list(zip(*(arrow_table[column].to_pylist() for column in columns)))

    return read_rows
