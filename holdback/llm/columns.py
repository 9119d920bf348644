"""Column helpers shared by the corpus operators. All of them run in the JVM."""

import json
import string
from collections.abc import Callable, Iterable, Mapping
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    from_json,
    greatest,
    inline,
    lit,
    log2,
    sequence,
    size,
    struct,
    transform,
    translate,
    when,
)


def temp_column_name() -> str:
    """Generate a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any existing column of the same name."""
    temp_col = temp_column_name()
    df_with_struct = df.withColumn(temp_col, struct_col)
    fields = df_with_struct.schema[temp_col].dataType.names
    return df_with_struct.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def make_struct(**fields: Column) -> Column:
    """Build a struct column with the given field names."""
    return struct(*(value.alias(name) for name, value in fields.items()))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Inside higher-order array functions, Spark would otherwise re-evaluate it at every reference.
    """
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array in O(log n) passes (Hillis-Steele)."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        offset = call_function("shiftleft", lit(1), exponent)

        def combine_at_offset(element: Column, index: Column) -> Column:
            return when(index < offset, element).otherwise(
                combine(acc[index - offset], element)
            )

        return transform(acc, combine_at_offset)

    def scan_array(array: Column) -> Column:
        max_exponent = log2(greatest(size(array) - 1, lit(1))).cast("int")
        return aggregate(sequence(lit(0), max_exponent), array, scan_step)

    return let(values, scan_array)


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def text_or_empty(column: str) -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def nested_literal(value: object, data_type: str) -> Column:
    """Build a literal column from nested lists and dicts."""
    return from_json(lit(json.dumps(value)), data_type)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame inlined in the query plan, so reading it starts no Python worker."""
    return spark.range(1, numPartitions=1).select(
        inline(nested_literal(list(rows), f"array<struct<{schema_ddl}>>"))
    )
