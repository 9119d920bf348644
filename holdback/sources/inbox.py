"""File listings as DataFrames: path, modification time and, for table inputs, file content.

Folder listings have no ``file_bytes`` column. Tasks open those files lazily, so a file that a job
does not select is never opened.
"""

import hashlib
import posixpath
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit, substring_index

from holdback.errors import InputError
from holdback.operators.sizing import reads_little, repartition_across_cores
from holdback.storage.files import SharedPath
from holdback.storage.scratch import materialize
from holdback.storage.task_files import TaskFiles, iter_file_contents

_ENTRY_SCHEMA = "file_path string, modified_at timestamp, is_folder boolean"


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list every file in a folder, regardless of name or size.

    The result can be used in place of ``inbox_files``. The listing runs breadth-first on executors.
    """
    root = SharedPath(spark, folder)
    if not root.exists():
        raise InputError(f"there is no folder {folder}")
    levels = []
    folders = spark.range(1, numPartitions=1).select(lit(root.address()))
    while not levels or not folders.isEmpty():
        levels.append(materialize(_list_entries(folders.toDF("file_path"))))
        folders = repartition_across_cores(
            levels[-1].where("is_folder").select("file_path"), "file_path"
        )
    return reduce(DataFrame.union, levels).where("NOT is_folder").drop("is_folder")


def _list_entries(folders: DataFrame) -> DataFrame:
    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_files = TaskFiles()
        for uri in (
            path for batch in batches for path in batch["file_path"].to_pylist()
        ):
            fs, path = task_files.locate(uri)
            if entries := fs.get_file_info(FileSelector(path)):
                mtimes = pa.array(
                    [entry.mtime for entry in entries], pa.timestamp("us", "UTC")
                )
                yield pa.record_batch(
                    {
                        "file_path": [
                            posixpath.join(uri, entry.base_name) for entry in entries
                        ],
                        "modified_at": mtimes,
                        "is_folder": [
                            entry.type == FileType.Directory for entry in entries
                        ],
                    }
                )

    return folders.mapInArrow(list_folders, _ENTRY_SCHEMA)


def has_content_column(files: DataFrame) -> bool:
    return "file_bytes" in files.columns


def repartition_files(files: DataFrame) -> DataFrame:
    """Repartition files across all cores, unless that would shuffle a large table's content."""
    if not has_content_column(files):
        return repartition_across_cores(files.select("file_path"), "file_path")
    table = files.select("file_path", "file_bytes")
    return (
        repartition_across_cores(table, "file_path") if reads_little(table) else table
    )


def describe_files(files: DataFrame) -> DataFrame:
    """Return each file's ``file_path``, ``modified_at``, ``size_bytes`` and SHA-256 ``digest``."""
    if has_content_column(files):
        size_expr = "bigint(length(file_bytes)) AS size_bytes"
        digest_expr = "sha2(file_bytes, 256) AS digest"
        return files.selectExpr("file_path", "modified_at", size_expr, digest_expr)

    @arrow_udf("size_bytes bigint, digest string")
    def compute_stats(paths: pa.Array) -> pa.Array:
        contents = iter_file_contents([pa.record_batch({"file_path": paths})])
        stats = [
            (len(content), hashlib.sha256(content).hexdigest())
            for _, content in contents
        ]
        return pa.array(
            stats, pa.struct({"size_bytes": pa.int64(), "digest": pa.string()})
        )

    stats_df = repartition_across_cores(files, "file_path").withColumn(
        "content", compute_stats("file_path")
    )
    return stats_df.select("file_path", "modified_at", "content.*")


def file_name(path: Column | str = "file_path") -> Column:
    """Return the base name of a path."""
    return substring_index(path, "/", -1)


def select_files(files: DataFrame, name_contains: str) -> DataFrame:
    """Filter to files whose base name contains the exact substring. Folder names are ignored."""
    return files.where(file_name().contains(name_contains))
