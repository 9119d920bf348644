"""Read workbooks in parallel into a single DataFrame."""

from collections.abc import Iterator, Mapping, Sequence
from itertools import batched, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when
from pyspark.sql.types import StructType

from holdback.sources.inbox import repartition_files
from holdback.storage.task_files import iter_file_contents
from holdback.xlsx import SheetNotFoundError, read_sheet

_ROWS_PER_BATCH = 10_000


def workbook_scan(
    files: DataFrame, sheet_name: str, skip_rows: int, columns: Mapping[str, str]
) -> DataFrame:
    """Read one sheet from every file, selecting columns by the header row after ``skip_rows`` rows.

    ``columns`` maps each column name to its header; for duplicate headers the leftmost is used.
    The result has ``file_path``, ``problem``, ``row_no`` and, for each column, a struct with the
    cell's ``text`` and an ``is_number`` flag. Rows whose selected cells are all blank or empty
    strings are dropped.

    A file that yields no data produces one row with a null ``row_no`` and ``problem`` set to
    'unreadable', 'no_sheet', 'missing_header' or 'empty'. Malformed files never fail the job.
    """
    headers = list(columns.values())
    arrow_schema = pa.schema(
        {
            "file_path": pa.string(),
            "problem": pa.string(),
            "row_no": pa.int32(),
            "texts": pa.list_(pa.string()),
            "numbers": pa.list_(pa.bool_()),
        }
    )

    def read_file(path: str, content: bytes) -> list[pa.RecordBatch]:
        positions = [None]

        def iter_nonempty_rows() -> Iterator[tuple]:
            for row_no, cells in read_sheet(content, sheet_name):
                if row_no == skip_rows + 1:
                    header_positions = {
                        cells[column][0]: column
                        for column in sorted(cells, reverse=True)
                    }
                    positions[:] = [header_positions.get(header) for header in headers]
                else:
                    texts, numeric_flags = zip(
                        *[cells.get(pos, (None, False)) for pos in positions]
                    )
                    if any(texts):
                        yield path, None, row_no, texts, numeric_flags

        try:
            # Corruption may only surface at the end of a file, so buffer its batches until then.
            file_batches = [
                to_record_batch(rows)
                for rows in batched(iter_nonempty_rows(), _ROWS_PER_BATCH)
            ]
            problem = (
                "missing_header"
                if None in positions
                else None if file_batches else "empty"
            )
        except SheetNotFoundError:
            problem = "no_sheet"
        except MemoryError:
            raise
        except Exception:
            problem = "unreadable"
        return (
            [to_record_batch([(path, problem, None, None, None)])]
            if problem
            else file_batches
        )

    def to_record_batch(rows: Sequence[tuple]) -> pa.RecordBatch:
        return pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, content in iter_file_contents(batches):
            yield from read_file(path, content)

    rows = repartition_files(files).mapInArrow(
        read_files,
        "file_path string, problem string, row_no int, texts array<string>, numbers array<boolean>",
    )
    cell_exprs = (
        f"named_struct('text', texts[{index}], 'is_number', numbers[{index}]) AS `{name}`"
        for index, name in enumerate(columns)
    )
    return rows.selectExpr("file_path", "problem", "row_no", *cell_exprs)


def read_saved_sheets(
    files: DataFrame, sheet_schemas: Mapping[str, StructType]
) -> DataFrame:
    """Read typed rows from workbooks written by this library, opening each file once.

    ``sheet_schemas`` gives each sheet's columns in order. The result has ``file_path`` and one
    struct column per sheet, which is null for rows from other sheets. A corrupt file fails the job.
    """
    column_counts = {name: len(schema) for name, schema in sheet_schemas.items()}
    arrow_schema = pa.schema(
        {"file_path": pa.string(), "sheet": pa.string(), "cells": pa.list_(pa.string())}
    )

    def iter_data_rows(path: str, content: bytes) -> Iterator[tuple]:
        try:
            for name, column_count in column_counts.items():
                for _, cells in islice(read_sheet(content, name), 1, None):
                    yield path, name, [
                        cells.get(i + 1, (None,))[0] for i in range(column_count)
                    ]
        except Exception as error:
            raise OSError(f"saved workbook {path}: unreadable") from error

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row for file in iter_file_contents(batches) for row in iter_data_rows(*file)
        )
        for chunk in batched(rows, _ROWS_PER_BATCH):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    def to_sheet_struct(name: str, schema: StructType) -> Column:
        cells = (
            col("cells")[i].cast(f.dataType).alias(f.name) for i, f in enumerate(schema)
        )
        return when(col("sheet") == name, struct(*cells)).alias(name)

    rows = repartition_files(files).mapInArrow(
        read_files, "file_path string, sheet string, cells array<string>"
    )
    return rows.select(
        "file_path",
        *(to_sheet_struct(name, schema) for name, schema in sheet_schemas.items()),
    )
