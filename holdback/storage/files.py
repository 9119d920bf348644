"""Path operations on any file system that Spark is configured for."""

from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A file or folder accessed through the same Hadoop FileSystem that Spark uses."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def modified(self) -> int:
        """Return the modification time in epoch milliseconds."""
        return self._fs.getFileStatus(self._path).getModificationTime()

    def address(self) -> str:
        """Return the fully qualified URI, which is valid on every node. It is not URL-encoded."""
        uri = self._fs.makeQualified(self._path).toUri()
        return f"{uri.getScheme()}://{uri.getAuthority() or ''}{uri.getPath()}"

    def names(self) -> list[str]:
        """Return the sorted names of the folder's direct children."""
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def move_to(self, path: str) -> None:
        """Rename this file or folder to ``path``, which must not already exist."""
        target = SharedPath(self._spark, path)
        if target.exists():
            raise FileExistsError(path)
        self._fs.mkdirs(target._path.getParent())
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"{self.path} could not be renamed to {path}")

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str = "") -> None:
        """Atomically create a small file. It must not already exist."""
        temp_file = SharedPath(self._spark, f"{self.path}.{uuid4().hex}.tmp")
        stream = self._fs.create(temp_file._path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self.path)


class ScratchFolder(SharedPath):
    """A new, randomly named temporary folder, deleted by ``discard`` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent}/scratch-{uuid4().hex}")
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    def discard(self) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)
