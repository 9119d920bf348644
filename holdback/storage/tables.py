"""Versioned Parquet tables with atomic commits, for jobs that update their previous output.

Each commit writes its rows to a new directory, then adds a small numbered manifest listing the
directories that make up the table. Readers use the latest manifest, so partial writes are never
visible and a job can read the table it is overwriting. Nothing is ever deleted. Concurrent writers
are not supported.
"""

import json
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct
from pyspark.sql.types import StructType

from holdback.errors import InputError
from holdback.operators.sizing import estimate_input_bytes
from holdback.storage.files import SharedPath


@dataclass(frozen=True)
class Step:
    """Idempotency key for a commit: a delivery name, or a stream name and its batch ID."""

    origin: str
    number: int = 0


class VersionedTable:
    """A table of named parts, where a commit can replace some parts without rewriting the rest."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self.version = self._last_version()
        self._state = self._state_at(self.version)

    @property
    def parts(self) -> dict[str, str]:
        """Map each part to its directory relative to the root. Other data directories are stale."""
        return dict(self._state["parts"])

    def last_applied(self, origin: str) -> int:
        """Return the last step number committed for ``origin``, or -1 if there is none."""
        return self._state["applied"].get(origin, -1)

    def has_applied(self, step: Step) -> bool:
        return self.last_applied(step.origin) >= step.number

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given parts."""
        if not self.version:
            raise InputError(f"nothing has been stored at {self.root} yet")
        part_dirs = self.parts
        names = part_dirs if parts is None else parts
        schema = StructType.fromJson(self._state["schema"])
        return self.spark.read.schema(schema).parquet(
            *(f"{self.root}/{part_dirs[n]}" for n in names)
        )

    def replace(self, df: DataFrame, step: Step | None = None) -> None:
        """Overwrite the table with ``df``."""
        self._commit({"all": self._write(df)}, df, step)

    def append(
        self,
        df: DataFrame,
        step: Step | None = None,
        divide_by: str | None = None,
        outdated: Sequence[str] = (),
    ) -> None:
        """Append ``df`` as a part named ``<partition>@<version>``, dropping the ``outdated`` parts.

        If ``divide_by`` is set, partition by that integer column and write one part per value.
        """
        if divide_by:
            rebalanced_df = df.withColumn("part", col(divide_by)).hint(
                "rebalance", "part"
            )
            data_dir = self._write(rebalanced_df, partition_by="part")
            partition_dirs = {
                name.removeprefix("part="): f"{data_dir}/{name}"
                for name in SharedPath(self.spark, f"{self.root}/{data_dir}").names()
                if name.startswith("part=")
            }
        else:
            partition_dirs = {"all": self._write(df)}
        retained_parts = {
            name: path for name, path in self.parts.items() if name not in outdated
        }
        new_parts = {
            f"{partition}@{self.version + 1}": path
            for partition, path in partition_dirs.items()
        }
        self._commit(retained_parts | new_parts, df, step)

    def _write(self, df: DataFrame, partition_by: str | None = None) -> str:
        data_dir = f"data/{self.version + 1}-{uuid4().hex}"
        df.write.parquet(f"{self.root}/{data_dir}", partitionBy=partition_by)
        return data_dir

    def _commit(self, parts: dict[str, str], df: DataFrame, step: Step | None) -> None:
        applied_steps = self._state["applied"] | (
            {step.origin: step.number} if step else {}
        )
        manifest = {
            "parts": parts,
            "applied": applied_steps,
            "schema": df.schema.jsonValue(),
        }
        self._listing(self.version + 1).create(json.dumps(manifest))
        self.version, self._state = self.version + 1, manifest

    def _state_at(self, version: int) -> dict:
        if version < 1:
            return {"parts": {}, "applied": {}}
        return json.loads(self._listing(version).read_text())

    def _listing(self, version: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.root}/versions/{version}.json")

    def _last_version(self) -> int:
        """Find the latest version by exponential search.

        Versions are contiguous, so a few existence checks avoid listing a long history.
        """
        version, stride = 0, 1
        while stride:
            if self._listing(version + stride).exists():
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        return version


class KeyedTable:
    """A merge-on-read table with one row per key, where write cost scales with the changed rows.

    Changes are appended, and reads return the latest version of each key. Parts are compacted once
    there are more than ``max_parts``, which keeps reads cheap. The base (oldest) part is rewritten
    only once the deltas have outgrown it. ``divide_by`` names an integer partition column that must
    never change for a key; each partition is stored, read and compacted independently.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        max_parts: int = 16,
        divide_by: str | None = None,
    ) -> None:
        self.log = VersionedTable(spark, root)
        self._keys = list(keys)
        self._max_parts = max_parts
        self._divide_by = divide_by

    def exists(self) -> bool:
        return self.log.version > 0

    def has_applied(self, step: Step) -> bool:
        return self.log.has_applied(step)

    def upsert(
        self, changes_df: DataFrame, step: Step, remove_if: str = "false"
    ) -> None:
        """Upsert one row per key, deleting keys whose row matches the ``remove_if`` predicate."""
        if self.has_applied(step):
            return
        versioned_df = changes_df.selectExpr(
            "*",
            f"({remove_if}) <=> true AS _removed",
            f"{self.log.version + 1}L AS _version",
        )
        self.log.append(versioned_df, step, self._divide_by)
        for parts in self._divisions().values():
            if len(parts) > self._max_parts:
                self._fold(*parts)

    def read(
        self, matching: DataFrame | None = None, partitions: Iterable[int] | None = None
    ) -> DataFrame:
        """Read the current rows, optionally semi-joined to the key columns in ``matching``.

        The join is null-safe. If ``partitions`` is given, only those partitions are scanned.
        """
        parts_by_partition = self._divisions()
        partition_names = (
            parts_by_partition if partitions is None else map(str, partitions)
        )
        log_df = self.log.read(
            [part for name in partition_names for part in parts_by_partition[name]]
        )
        if matching is not None:
            keys_df = matching.select(struct("*").alias("_wanted"))
            log_df = log_df.join(
                keys_df, struct(*matching.columns) == col("_wanted"), "left_semi"
            )
        return self._current(log_df)

    def changed_since(self, version: int) -> DataFrame:
        """Return the current rows that were inserted or updated after the given log version."""
        newer_parts = [
            name for name in self.log.parts if int(name.partition("@")[2]) > version
        ]
        changes_df = self.log.read(newer_parts).where(col("_version") > version)
        return self._current(changes_df)

    def _fold(self, base_part: str, *delta_parts: str) -> None:
        if estimate_input_bytes(self.log.read(delta_parts)) < estimate_input_bytes(
            self.log.read([base_part])
        ):
            parts = delta_parts
            compacted_df = self._newest(self.log.read(delta_parts))
        else:
            parts = (base_part, *delta_parts)
            compacted_df = self._newest(self.log.read(parts)).where("NOT _removed")
        self.log.append(compacted_df, divide_by=self._divide_by, outdated=parts)

    def _divisions(self) -> defaultdict[str, list[str]]:
        parts_by_partition = defaultdict(list)
        for name in self.log.parts:
            parts_by_partition[name.partition("@")[0]].append(name)
        return parts_by_partition

    def _current(self, log_df: DataFrame) -> DataFrame:
        return self._newest(log_df).where("NOT _removed").drop("_removed", "_version")

    def _newest(self, log_df: DataFrame) -> DataFrame:
        values = struct(
            *(column for column in log_df.columns if column not in self._keys)
        )
        latest_df = log_df.groupBy(*self._keys).agg(
            max_by(values, "_version").alias("newest")
        )
        return latest_df.select(*self._keys, "newest.*").select(*log_df.columns)
