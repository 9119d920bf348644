"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Intermediate results are written there as tables, so losing an executor never loses them.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from holdback.errors import SettingsError
from holdback.storage.files import ScratchFolder

_block_scratch: ContextVar[ScratchFolder | None] = ContextVar(
    "block_scratch", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder. If unset, create a temporary one in local mode only."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise SettingsError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(ScratchFolder(spark, f"file:{tempfile.gettempdir()}").path)
    return sc.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, output: str | None, job_name: str
) -> str:
    """Return ``output`` if given, otherwise a unique path under the checkpoint folder."""
    return output or f"{get_checkpoint_folder(spark)}/{job_name}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame and read it back, truncating lineage and giving accurate size stats."""
    return _store(df, _block_scratch.get())


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete all tables materialized within the block on exit. Long-running jobs need this cleanup.

    Yields a function that materializes a DataFrame in the enclosing scope so it outlives the block.
    """
    folder = ScratchFolder(spark, get_checkpoint_folder(spark))
    outer_folder = _block_scratch.get()
    token = _block_scratch.set(folder)
    try:
        yield lambda df: _store(df, outer_folder)
    finally:
        _block_scratch.reset(token)
        folder.discard()


def _store(df: DataFrame, folder: ScratchFolder | None) -> DataFrame:
    spark = df.sparkSession
    path = f"{(folder or _get_application_scratch(spark)).path}/{uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@cache
def _get_application_scratch(spark: SparkSession) -> ScratchFolder:
    return ScratchFolder(spark, get_checkpoint_folder(spark))
