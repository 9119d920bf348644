"""Fault injection helpers that simulate a process crash during a write."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter


@contextmanager
def dying_before_commit(root: object) -> Iterator[None]:
    """Fail the first write under ``root`` before the job commit, and assert that the block raises.

    The committed task files remain in the Hadoop committer's staging directory, so the next write
    to the same path would publish them along with its own output.
    """
    original_write = DataFrameWriter.parquet

    def write_and_fail(writer: DataFrameWriter, path: str, **options: object) -> None:
        if not path.startswith(str(root)):
            return original_write(writer, path, **options)
        original_write(
            writer, f"{path}/_temporary/0/task_202501010000_0001_m_000000", **options
        )
        raise OSError("the process died")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="the process died"
    ):
        patch.setattr(DataFrameWriter, "parquet", write_and_fail)
        yield
