"""Shared sources, base classes and result storage for the streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from holdback.schemas import TABLE_SCHEMAS
from holdback.session import session_options
from holdback.settings import DEFAULTS, Settings
from holdback.sinks.datasets import store_table
from holdback.sources.ledger import Ledger
from holdback.storage.files import SharedPath
from holdback.storage.tables import KeyedTable, Step

# RocksDB keeps state on disk, off the heap; changelog checkpointing uploads only a batch's changes.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# By default Spark ignores files over a week older than the newest, which can drop copied-in files.
_FILE_SOURCE_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "36500d"}


def watch_table(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files arriving under ``folder``, using the table's declared schema."""
    reader = spark.readStream.options(
        **_FILE_SOURCE_OPTIONS, maxFilesPerTrigger=files_per_batch
    )
    return reader.schema(TABLE_SCHEMAS[table]).parquet(folder)


def watch_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return a stream that emits one row per micro-batch with the ``folder`` for the job to poll.

    Spark's built-in file source would skip empty files and names that start with a dot or an
    underscore, and would load every file before it could be filtered by name.
    """
    rate_df = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    return rate_df.select(lit(folder).alias("folder"))


class StreamJob(ABC):
    """Base class for streaming jobs that store their result and checkpoint under ``output``.

    ``ledger`` supplies the static tables.
    """

    name: str
    input_table: str

    def __init__(
        self, ledger: Ledger, output: str, settings: Settings = DEFAULTS
    ) -> None:
        self.spark = ledger.spark
        self.ledger = ledger
        self.settings = settings
        self.root = f"{output}/{self.name}"

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process the available data and stop, or run on an interval, e.g. ``every='1 minute'``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self._writer(stream_df).option(
            "checkpointLocation", f"{self.root}/checkpoint"
        )
        with session_options(self.spark, STATE_STORE_CONFIG):
            return writer.trigger(**trigger).start()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the job's streaming query and configure its sink."""


class RunningAggregate(StreamJob):
    """A job backed by a streaming aggregation. Each micro-batch upserts only the changed rows."""

    keys: Sequence[str]
    remove_if = "false"

    @abstractmethod
    def _aggregate(self, stream_df: DataFrame) -> DataFrame:
        """Aggregate the stream to one row per combination of ``keys``."""

    def read(self) -> DataFrame:
        return self._table().read()

    def _table(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.root}/table", self.keys)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            self._aggregate(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._store)
        )

    def _store(self, changes_df: DataFrame, batch_id: int) -> None:
        table = self._table()
        step = Step(self.name, batch_id)
        if table.has_applied(step):
            # A replayed batch is already stored, but must still run for Spark to commit its state.
            changes_df.write.format("noop").mode("append").save()
        else:
            table.upsert(changes_df, step, self.remove_if)


class BatchLog:
    """An append-only table partitioned by batch ID, so a replayed batch overwrites its own output.

    Each batch is staged and then committed with a single rename, so partial writes are never read.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: StructType | str
    ) -> None:
        self._spark = spark
        self._root = root
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def write(
        self, df: DataFrame, batch_id: int, partition_by: str | None = None
    ) -> DataFrame:
        """Write a batch and return it as read back from storage."""
        df = df.select(*self._schema.names)
        return store_table(df, self._root, f"batch={batch_id}", partition_by)

    def has(self, batch_id: int) -> bool:
        return SharedPath(self._spark, f"{self._root}/batch={batch_id}").exists()

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with a batch ID less than ``before``."""
        SharedPath(self._spark, self._root).make_folder()
        schema = StructType([*self._schema, StructField("batch", LongType())])
        df = self._spark.read.schema(schema).parquet(self._root)
        df = df if before is None else df.where(f"batch < {before}")
        return df.select(*self._schema.names)
