"""Publish job output without exposing partial writes or deleting the previous version.

New output is written to a staging path and renamed once complete. The previous version is archived
in a sibling ``_replaced`` folder, since it may be the one that was filed. Spark ignores folders
that start with an underscore, so readers see only the current output.
"""

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import SparkSession

from holdback.storage.files import SharedPath


def new_staging_path(parent: str) -> str:
    """Return a unique staging path for output that will be published under ``parent``."""
    return f"{parent}/_drafts/{uuid4().hex}"


def publish(spark: SparkSession, staging_path: str, path: str) -> None:
    """Move staged output to ``path``, archiving any existing output first."""
    existing = SharedPath(spark, path)
    if existing.exists():
        parent, name = posixpath.split(path)
        existing.move_to(
            f"{parent}/_replaced/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}/{name}"
        )
    SharedPath(spark, staging_path).move_to(path)


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path to write to, and publish it as ``path`` if the block succeeds."""
    staging_path = new_staging_path(posixpath.dirname(path))
    yield staging_path
    publish(spark, staging_path, path)
