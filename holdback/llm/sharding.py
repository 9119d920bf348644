"""Balance shards by byte size with Karmarkar-Karp differencing, co-locating identical texts.

Each group of identical texts starts as a partial partition with one non-empty part. The two partial
partitions with the largest spread are merged, pairing the largest part with the smallest, until
one remains.

If there are too many groups for one task, they are hashed into buckets that are partitioned
independently, and the resulting parts become indivisible items at the next level. Large groups are
promoted to the next level unchanged, so that whole parts can offset them. The groups in two of the
buckets are also promoted unchanged, to even out the remaining imbalance.
"""

import heapq
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, octet_length, pmod, xxhash64

from holdback.llm.cells import Cells
from holdback.llm.columns import make_struct, text_or_empty
from holdback.operators.ordered import with_sliced_window_measures, running_sum
from holdback.storage.scratch import materialize


def assign_shards(
    docs: DataFrame, num_shards: int = 8, groups_per_task: int = 20_000
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot``, a contiguous 0-based position within the shard.

    ``docs`` must have ``doc_id`` and ``text``. The size is the text's UTF-8 byte length plus one
    for a separator. Identical texts go to the same shard, so a group larger than the average shard
    gets a shard to itself. Null texts form one group and empty texts another, with size 1 per row.
    Every row gets a unique slot, including duplicates and rows with a null id. Ties are broken by
    text hash, so results are deterministic under any partitioning. Existing columns with the output
    names are overwritten. Empty input produces an empty result.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    cells = Cells(
        docs,
        xxhash64("doc_id"),
        # Hash collisions are harmless: the colliding texts just land in the same shard.
        item=xxhash64("text"),
        size=octet_length(text_or_empty("text")).cast("long") + 1,
    )
    groups = cells.counts.groupBy("item").agg(expr("sum(size * rows) AS bytes"))
    # Enforce a minimum number of items per task, or a level might not reduce the item count.
    assignments = _balance_shards(
        groups, num_shards, max(groups_per_task, 32 * num_shards)
    )
    cumulative_counts = with_sliced_window_measures(
        materialize(cells.counts.join(assignments, "item")),
        ["shard"],
        ["item", "size", "tie_range"],
        through=running_sum("rows"),
    )

    def build_assignment(cell: Column, index: Column) -> Column:
        slot = cell["through"] - cell["rows"] + index
        return make_struct(size=cell["size"], shard=cell["shard"], slot=slot)

    return cells.describe_rows(cumulative_counts, build_assignment)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write rows to a new directory as Parquet, partitioned by ``shard`` and sorted by ``slot``."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def partition_by_differencing(sizes: list[int], num_parts: int) -> np.ndarray:
    """Return the part index assigned to each size by the largest differencing method."""
    # A part is (total, representative item); ``merges`` links its other items to that one.
    padding = [(0, -1)] * (num_parts - 1)
    heap = [(-size, item, [(size, item)]) for item, size in enumerate(sizes)]
    merges = []
    heapq.heapify(heap)
    while len(heap) > 1:
        _, tiebreaker, left = heapq.heappop(heap)
        _, _, right = heapq.heappop(heap)
        combined = []
        for (sum_a, rep_a), (sum_b, rep_b) in zip(
            (left + padding)[:num_parts], (right + padding)[num_parts - 1 :: -1]
        ):
            if rep_a >= 0 and rep_b >= 0:
                merges.append((min(rep_a, rep_b), max(rep_a, rep_b)))
            combined.append((sum_a + sum_b, max(rep_a, rep_b)))
        combined.sort(reverse=True)
        heapq.heappush(heap, (combined[-1][0] - combined[0][0], tiebreaker, combined))

    assignments = np.zeros(len(sizes), np.int32)
    for _, _, final_partition in heap:
        for part, (_, member) in enumerate(final_partition):
            if member >= 0:
                assignments[member] = part
    for member, parent in reversed(merges):
        assignments[member] = assignments[parent]
    return assignments


def _balance_shards(
    items: DataFrame, num_shards: int, items_per_task: int, level: int = 0
) -> DataFrame:
    """Assign each ``item`` to a ``shard``, balancing total ``bytes`` across shards."""
    items = materialize(items)
    item_count, total_bytes = items.agg(count("*"), F.sum("bytes")).first()
    if item_count <= items_per_task:
        parts = _split_buckets(items.withColumn("bucket", lit(0)), num_shards)
        return parts.select("item", col("part").alias("shard"))

    num_buckets = ceil(4 * item_count / items_per_task)
    bucketed = items.withColumn(
        "bucket", pmod(xxhash64(lit(level), "item"), num_buckets)
    )
    is_promoted = (col("bucket") < 2) | (
        col("bytes") > total_bytes / (num_buckets * num_shards)
    )
    parts = _split_buckets(bucketed.where(~is_promoted), num_shards)
    packed = materialize(
        parts.withColumn("pack", xxhash64(lit(level), "bucket", "part"))
    )
    pack_members = packed.select("item", "pack", "bytes").union(
        bucketed.where(is_promoted).select("item", "item", "bytes")
    )
    packs = pack_members.groupBy("pack").agg(F.sum("bytes")).toDF("item", "bytes")
    pack_shards = _balance_shards(packs, num_shards, items_per_task, level + 1).toDF(
        "pack", "shard"
    )
    return pack_members.join(pack_shards, "pack").select("item", "shard")


def _split_buckets(items: DataFrame, num_parts: int) -> DataFrame:
    def partition_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("item")
        return bucket.append_column(
            "part", [partition_by_differencing(bucket["bytes"].to_pylist(), num_parts)]
        )

    schema = items.withColumn("part", lit(0)).schema
    return items.groupBy("bucket").applyInArrow(partition_bucket, schema)
