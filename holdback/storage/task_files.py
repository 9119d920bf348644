"""File access from Python tasks, where the Hadoop FileSystem API is unavailable."""

import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class TaskFiles:
    """Resolves URIs from ``SharedPath.address``, caching one connection per file system."""

    def __init__(self) -> None:
        self._stores: dict[str, tuple[FileSystem, str]] = {}

    def locate(self, uri: str) -> tuple[FileSystem, str]:
        """Return the file system for a URI and the path within it."""
        scheme, _, authority, path = uri.split("/", 3)
        base_uri = f"{scheme.replace('s3a:', 's3:')}//{authority}/"
        if base_uri not in self._stores:
            self._stores[base_uri] = FileSystem.from_uri(base_uri)
        fs, root = self._stores[base_uri]
        return fs, f"{root.rstrip('/')}/{path}"


def iter_file_contents(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, bytes]]:
    """Yield each row's ``file_path`` and content, from ``file_bytes`` if present, else storage."""
    resolver = TaskFiles()
    for batch in batches:
        for row_index, uri in enumerate(batch["file_path"].to_pylist()):
            if "file_bytes" in batch.column_names:
                yield uri, batch["file_bytes"][row_index].as_py()
            else:
                fs, path = resolver.locate(uri)
                # Read the whole file up front so a storage error is not mistaken for corruption.
                with fs.open_input_file(path) as stream:
                    yield uri, stream.read()
