"""Joins and aggregations for skewed data, where one key may hold a large share of all rows.

Adaptive execution detects skew by compressed size, so it misses hot keys whose rows compress well.
This module detects hot keys by row count instead.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from holdback.operators.sizing import (
    estimate_input_bytes,
    reads_little,
    get_max_rows_per_task,
    get_shuffle_partitions,
    estimate_num_tasks,
)
from holdback.storage.scratch import materialize

Transform = Callable[[DataFrame], DataFrame]

_SAMPLES_PER_HOT_KEY = 200
_MAX_HOT_KEY_BROADCAST_BYTES = 32 * 2**20


@dataclass(frozen=True)
class KeySample:
    """The key columns of ``size`` rows sampled from a table."""

    rows: DataFrame
    size: int


def sample_keys(df: DataFrame, columns: Sequence[str]) -> KeySample:
    """Sample the given columns in one scan, to detect hot keys in a join on any of them.

    The sample is empty if the input is small enough for a single task.
    """
    keys_df = df.select(*columns)
    if reads_little(df):
        return KeySample(keys_df.limit(0), 0)
    fraction = min(_SAMPLES_PER_HOT_KEY / get_max_rows_per_task(df.sparkSession), 1.0)
    sampled_df = materialize(keys_df.sample(fraction, seed=0))
    return KeySample(sampled_df, sampled_df.count())


def join_skewed(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sample: KeySample | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join without shuffling the hot-key rows of ``left``.

    The ``right`` rows for those few keys are broadcast if they pass a size check; otherwise
    adaptive execution splits the join. The result is the same as that of a plain join.
    Both sides are read more than once, so materialize any side that is expensive to compute.

    Given a ``sample`` of the left keys, each side is read only once, so joins can be chained
    without materializing in between. Hot keys are then salted and shuffled across many tasks.
    """
    is_hot = build_hot_key_predicate(left, keys, sample=sample)
    if sample is not None and is_hot is not None:
        return _join_salted(left, right, list(keys), how, is_hot)
    return _join_broadcast_hot_keys(left, right, list(keys), how, is_hot)


def filter_duplicate_keys(
    df: DataFrame, keys: Sequence[str], total_rows: int, how: str = "inner"
) -> DataFrame:
    """Keep rows whose key occurs more than once, adding that ``count`` unless it is a semi join.

    Hot keys are detected by comparing the same counts with ``total_rows``. This avoids the two
    extra passes that :func:`join_skewed` would make to count and sample the input.
    """
    counts = materialize(df.groupBy(*keys).count().where("count > 1"))
    is_hot = None
    if not reads_little(df):
        key_hash = _hash_keys(df, keys)
        max_keys = 2 * get_shuffle_partitions(df.sparkSession)
        is_hot = _build_top_keys_predicate(
            key_hash, counts.select(key_hash, "count"), total_rows / max_keys, max_keys
        )
    return _join_broadcast_hot_keys(df, counts, list(keys), how, is_hot)


def _join_broadcast_hot_keys(
    left: DataFrame, right: DataFrame, keys: list[str], how: str, is_hot: Column | None
) -> DataFrame:
    if is_hot is None:
        return left.join(right, keys, how)
    hot_right = materialize(right.dropna(subset=keys).where(is_hot))
    if estimate_input_bytes(hot_right) <= _MAX_HOT_KEY_BROADCAST_BYTES:
        hot_right = broadcast(hot_right)
    regular_df = left.where(~is_hot).join(right.where(~is_hot), keys, how)
    return regular_df.union(left.where(is_hot).join(hot_right, keys, how))


def _join_salted(
    left: DataFrame, right: DataFrame, keys: list[str], how: str, is_hot: Column
) -> DataFrame:
    """Salt the hot keys of ``left`` by partition id, and replicate ``right`` for each salt value.

    Unlike a row hash, the partition id spreads out duplicate rows. Unlike a random salt, it is
    deterministic across task retries.
    """
    num_salts = when(is_hot, get_shuffle_partitions(left.sparkSession)).otherwise(1)
    salted = left.withColumn("_salt", spark_partition_id() % num_salts)
    replicated = right.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def group_in_sized_partitions(
    df: DataFrame, keys: Sequence[str], together: Transform, scattered: Transform
) -> DataFrame:
    """Run a per-key aggregation, scaling the partition count so that partition size stays bounded.

    Adaptive execution sizes partitions by compressed bytes, which greatly underestimates the memory
    needed for a hash table of mostly distinct rows. ``together`` receives rows partitioned by key,
    about :func:`get_max_rows_per_task` per partition. ``scattered`` must produce the same result
    under any partitioning: it receives the keys too large for one task, and all of a small input.
    """
    if reads_little(df):
        return scattered(df)
    key_hash = _hash_keys(df, keys)
    max_rows = get_max_rows_per_task(df.sparkSession)
    fraction = min(_SAMPLES_PER_HOT_KEY / max_rows, 1.0)
    counts = df.sample(fraction, seed=0).groupBy(key_hash.alias("key")).count()
    key_if_hot = when(col("count") > fraction * max_rows, col("key"))
    sample_size, hot_keys = counts.agg(F.sum("count"), collect_list(key_if_hot)).first()
    num_partitions = estimate_num_tasks(df.sparkSession, (sample_size or 0) / fraction)
    if not hot_keys:
        return together(df.repartition(num_partitions, *keys))
    regular_df = together(
        df.where(~key_hash.isin(hot_keys)).repartition(num_partitions, *keys)
    )
    return regular_df.unionByName(scattered(df.where(key_hash.isin(hot_keys))))


def build_hot_key_predicate(
    df: DataFrame,
    keys: Sequence[str],
    threshold: float | None = None,
    sample: KeySample | None = None,
) -> Column | None:
    """Build a predicate that matches the hot keys of ``df`` in any table with the same key columns.

    A key, null or not, is hot if it has more than ``threshold`` rows; by default, half the rows of
    an average shuffle partition. Only the largest are selected, up to twice the partition count.
    Returns None if there are no hot keys or the input is small enough for a single task. If
    ``sample`` is given, it is counted instead and ``df`` is not scanned.
    """
    if reads_little(df):
        return None
    key_hash = _hash_keys(df, keys)
    max_keys = 2 * get_shuffle_partitions(df.sparkSession)
    if sample is not None:
        counts = sample.rows.groupBy(key_hash).count()
        return _build_top_keys_predicate(
            key_hash, counts, threshold or max(sample.size / max_keys, 1), max_keys
        )
    threshold = threshold or max(df.count() / max_keys, 1)
    # Sampling is sufficient, since the predicate only selects the join strategy for each key.
    fraction = min(_SAMPLES_PER_HOT_KEY / threshold, 1.0)
    counts = df.sample(fraction, seed=0).groupBy(key_hash).count()
    return _build_top_keys_predicate(key_hash, counts, fraction * threshold, max_keys)


def _hash_keys(df: DataFrame, keys: Sequence[str]) -> Column:
    return xxhash64(*(col(name).try_cast(df.schema[name].dataType) for name in keys))


def _build_top_keys_predicate(
    key_hash: Column, counts: DataFrame, threshold: float, max_keys: int
) -> Column | None:
    hot_key_counts = (
        counts.where(col("count") > threshold).orderBy(desc("count")).take(max_keys)
    )
    return (
        key_hash.isin([value for value, _ in hot_key_counts])
        if hot_key_counts
        else None
    )
