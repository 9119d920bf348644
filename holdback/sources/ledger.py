"""Read the ledger tables with their declared schemas."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, NumericType, StringType, StructField, StructType

from holdback.errors import InputError
from holdback.schemas import OPTIONAL_COLUMNS, TABLE_SCHEMAS
from holdback.storage.files import SharedPath


class Ledger:
    """Exposes the tables in ``schemas.TABLE_SCHEMAS`` as lazily loaded attributes.

    Each table is read from ``<location>/<name>.parquet``, a file or a folder, unless a DataFrame is
    passed under its name. This lets a database extract or a folder of workbooks override a table.
    """

    movements: DataFrame
    balances: DataFrame
    companies: DataFrame
    parties: DataFrame
    accounts: DataFrame
    tax_rules: DataFrame
    payables: DataFrame
    inbox_files: DataFrame
    party_updates: DataFrame
    party_tax_forms: DataFrame

    def __init__(
        self, spark: SparkSession, location: str | None = None, **tables: DataFrame
    ):
        unknown_tables = sorted(tables.keys() - TABLE_SCHEMAS.keys())
        if unknown_tables:
            raise InputError(f"a ledger has no table named {', '.join(unknown_tables)}")
        self.spark = spark
        self.location = location
        self._given = tables
        self._opened: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        if name in self._given:
            return self._given[name]
        if self.location is None:
            raise InputError(
                f"the ledger was given neither a location nor a table {name}"
            )
        if name not in self._opened:
            self._opened[name] = read_table(
                self.spark, f"{self.location}/{name}.parquet", name
            )
        return self._opened[name]

    def replace(self, **tables: DataFrame) -> Ledger:
        """Return a copy with some tables overridden. Loaded tables are shared, not listed again."""
        new_ledger = Ledger(self.spark, self.location, **(self._given | tables))
        new_ledger._opened = self._opened
        return new_ledger


Source = str | Ledger


def open_ledger(spark: SparkSession, source: Source) -> Ledger:
    """Open the ledger at a path, or return ``source`` unchanged if it is already a ledger."""
    return source if isinstance(source, Ledger) else Ledger(spark, str(source))


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one table. Raise on a missing required column, which Spark would fill with nulls."""
    table_path = SharedPath(spark, path)
    if not table_path.exists():
        raise InputError(f"table {name} is missing: there is nothing at {path}")
    schema, matches_declared = _resolve_read_schema(
        spark, path, name, table_path.modified()
    )
    df = spark.read.schema(schema).parquet(path)
    return df if matches_declared else conform_to_schema(df, name)


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Select and cast a table's declared columns, raising if required ones are missing.

    Keys may be strings or any numeric type. A numeric tax id or account code is converted to its
    integer digits, so that 900000001.0000000000 equals '900000001'.
    """
    declared_schema = StructType.fromDDL(TABLE_SCHEMAS[name])
    missing_columns = [
        c
        for c in declared_schema.names
        if c not in df.columns and c not in OPTIONAL_COLUMNS
    ]
    if missing_columns:
        raise InputError(f"table {name} lacks the columns {', '.join(missing_columns)}")
    present_fields = (field for field in declared_schema if field.name in df.columns)
    return df.select(
        *(cast_to_field_type(f, df.schema[f.name].dataType) for f in present_fields)
    )


def cast_to_field_type(field: StructField, source_type: DataType) -> Column:
    """Cast a column to the field's type. Numbers cast to strings are truncated to integers."""
    column = col(field.name)
    # Even a string-to-string cast would block predicate pushdown to a database on this column.
    if source_type == field.dataType:
        return column
    if isinstance(source_type, NumericType) and isinstance(field.dataType, StringType):
        column = (column - column % 1).try_cast("decimal(38,0)")
    return column.cast(field.dataType).alias(field.name)


@lru_cache(maxsize=256)
def _resolve_read_schema(
    spark: SparkSession, path: str, name: str, modified: int
) -> tuple[StructType, bool]:
    """Return the read schema and whether it exactly matches the declared schema.

    The read schema has the declared columns found in the files. Numeric and string columns keep
    their stored type. Schema inference triggers a Spark job, so the result is cached per table and
    modification time.
    """
    stored_types = {
        field.name.lower(): field.dataType for field in spark.read.parquet(path).schema
    }
    declared_schema = StructType.fromDDL(TABLE_SCHEMAS[name])
    read_schema = StructType()
    for field in declared_schema:
        if stored_type := stored_types.get(field.name):
            is_numeric_or_string = isinstance(stored_type, NumericType | StringType)
            read_schema.add(
                field.name, stored_type if is_numeric_or_string else field.dataType
            )
    return read_schema, read_schema == declared_schema
