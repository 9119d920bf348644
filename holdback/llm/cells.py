"""Skew-resistant ordering of wide rows with a single shuffle.

Rows are first counted per cell, a bucket defined by the sort keys and a range of a tie-breaker
hash. Running totals are computed over this narrow table of counts, so each row only needs its index
within its own cell. The resulting order is independent of the number of hash ranges.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, row_number, shiftright, struct

from holdback.llm.columns import make_struct, temp_column_name, with_struct_fields
from holdback.operators.sizing import get_shuffle_partitions
from holdback.storage.scratch import materialize


class Cells:
    """Buckets rows by sort keys and ``tie_range``; ``counts`` materializes ``rows`` per cell."""

    def __init__(self, df: DataFrame, tie_hash: Column, **sort_keys: Column) -> None:
        range_bits = get_shuffle_partitions(df.sparkSession).bit_length()
        self._df = df
        self._tie_hash = tie_hash
        self._values = sort_keys | {"tie_range": shiftright(tie_hash, 64 - range_bits)}
        cell_keys = df.select(
            *(value.alias(name) for name, value in self._values.items())
        )
        self.counts = materialize(
            cell_keys.groupBy(*self._values).agg(count("*").alias("rows"))
        )

    def describe_rows(
        self, cell_stats: DataFrame, build_fields: Callable[[Column, Column], Column]
    ) -> DataFrame:
        """Add the fields of the struct ``build_fields(cell, index)`` to each row.

        ``cell`` is the matching ``cell_stats`` row; ``index`` is the 0-based position in the cell.
        """
        key_col, tie_col, cell_col, index_col = (temp_column_name() for _ in range(4))
        lookup = cell_stats.select(
            struct(*self._values).alias(key_col), struct("*").alias(cell_col)
        )
        # Identical join key types on both sides let the join reuse the window's partitioning.
        cell_key = make_struct(**self._values).cast(lookup.schema[key_col].dataType)
        indexed_rows = (
            self._df.withColumns({key_col: cell_key, tie_col: self._tie_hash})
            .withColumn(
                index_col,
                row_number().over(Window.partitionBy(key_col).orderBy(tie_col)) - 1,
            )
            .join(lookup, key_col)
        )
        return with_struct_fields(
            indexed_rows, build_fields(col(cell_col), col(index_col))
        ).drop(key_col, tie_col, cell_col, index_col)
