"""Write workbooks in parallel, each from the task that holds its rows."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, explode, format_string, lit, posexplode
from pyspark.sql.types import NumericType, StructType

from holdback.errors import SheetLimitError
from holdback.operators.sizing import repartition_across_cores
from holdback.storage.files import SharedPath
from holdback.storage.publish import replacing
from holdback.storage.scratch import materialize
from holdback.storage.task_files import TaskFiles
from holdback.xlsx import MAX_ROWS, write_workbook


@dataclass(frozen=True)
class Sheet:
    """A worksheet to write. ``headers`` maps the output columns, in order, to their headers."""

    name: str
    rows: DataFrame
    headers: Mapping[str, str]

    @property
    def schema(self) -> StructType:
        return self.rows.select(*self.headers).schema


def write_workbooks(
    sheets: Sequence[Sheet],
    key_col: str,
    folder: str,
    file_prefix: str,
    *,
    always: Sequence[int] = (),
    known_to_fit: bool = False,
) -> DataFrame:
    """Write ``<file_prefix>-<key>.xlsx`` for each integer key in ``key_col`` or in ``always``.

    Every workbook contains all sheets, each with a header row even if it has no data. Files are
    written under a temporary name and renamed when complete, so failed tasks are safe to retry.
    Once all files are written, they replace the previous ``folder`` as a set.

    Rows are materialized and counted first to fail fast if a sheet exceeds the row limit. Set
    ``known_to_fit`` to skip this when the rows are already materialized and within the limit.

    Returns ``key_col``, ``file_name`` and ``file_path`` for each workbook written.
    """
    spark = sheets[0].rows.sparkSession
    rows = reduce(
        DataFrame.union,
        (_to_cell_rows(sheet, i, key_col) for i, sheet in enumerate(sheets)),
    )
    if not known_to_fit:
        rows = materialize(rows)
        if (
            oversized := rows.groupBy("book", "sheet")
            .count()
            .where(col("count") >= MAX_ROWS)
            .first()
        ):
            raise SheetLimitError(
                f"sheet {sheets[oversized['sheet']].name} for {key_col} {oversized['book']} needs"
                f" {oversized['count'] + 1:,} rows, but a sheet holds {MAX_ROWS:,}"
            )

    required_keys = spark.range(1, numPartitions=1).select(
        explode(lit(list(always)).cast("array<long>"))
    )
    workbook_keys = rows.select("book").union(required_keys).distinct()
    headers = posexplode(lit([list(sheet.headers.values()) for sheet in sheets]))
    file_name = format_string("%s-%d.xlsx", lit(file_prefix), "book").alias("file_name")
    sorted_rows = (
        repartition_across_cores(
            rows.union(workbook_keys.select("book", headers, lit(False))), "book"
        )
        .sortWithinPartitions("book", "sheet", "is_data", "cells")
        .select(file_name, "sheet", "is_data", "cells")
    )
    with replacing(spark, folder) as staging_path:
        staging_folder = SharedPath(spark, staging_path)
        staging_folder.make_folder()
        _write_partitions(sorted_rows, sheets, staging_folder.address())
    file_path = concat(lit(f"{SharedPath(spark, folder).address()}/"), file_name).alias(
        "file_path"
    )
    return workbook_keys.select(col("book").alias(key_col), file_name, file_path)


def _to_cell_rows(sheet: Sheet, sheet_index: int, key_col: str) -> DataFrame:
    cell_exprs = ", ".join(f"CAST(`{column}` AS STRING)" for column in sheet.headers)
    return sheet.rows.selectExpr(
        f"CAST(`{key_col}` AS BIGINT) AS book",
        f"{sheet_index} AS sheet",
        f"array({cell_exprs}) AS cells",
        "true AS is_data",
    )


def _write_partitions(
    sorted_rows: DataFrame, sheets: Sequence[Sheet], folder_uri: str
) -> None:
    """Stream each partition's sorted rows to workbooks, one per ``file_name``."""
    sheet_names = [sheet.name for sheet in sheets]
    numeric_flags = [
        [isinstance(f.dataType, NumericType) for f in sheet.schema] for sheet in sheets
    ]

    def to_typed_cells(row: dict) -> Iterator[tuple]:
        return zip(
            row["cells"],
            (row["is_data"] and flag for flag in numeric_flags[row["sheet"]]),
        )

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, folder = TaskFiles().locate(folder_uri)
        rows = (row for batch in batches for row in batch.to_pylist())
        for file_name, workbook_rows in groupby(rows, itemgetter("file_name")):
            temp_path = f"{folder}/.{file_name}.{uuid4().hex}.tmp"
            with fs.open_output_stream(temp_path, buffer_size=2**16) as stream:
                by_sheet = groupby(workbook_rows, itemgetter("sheet"))
                write_workbook(
                    stream,
                    (
                        (sheet_names[i], map(to_typed_cells, group))
                        for i, group in by_sheet
                    ),
                )
            fs.move(temp_path, f"{folder}/{file_name}")
        return iter(())

    result_df = sorted_rows.mapInArrow(write_files, "file_name string")
    result_df.write.format("noop").mode("append").save()
