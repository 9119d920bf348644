"""Size checks that choose between a cheap plan for small inputs and one that scales to any size."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

SMALL_INPUT_BYTES = "spark.holdback.smallInputBytes"
ROWS_PER_TASK = "spark.holdback.rowsPerTask"

_MAX_HASHED_BYTES_PER_TASK = 4 * 2**20


def get_max_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows of one group that a single task may process."""
    return int(spark.conf.get(ROWS_PER_TASK, "500000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_tasks(spark: SparkSession, num_rows: float) -> int:
    """Return enough tasks to use every core and average at most :func:`get_max_rows_per_task`."""
    return max(
        spark.sparkContext.defaultParallelism,
        ceil(num_rows / get_max_rows_per_task(spark)),
    )


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of a DataFrame's input files without running a job.

    A source of unknown size, such as a database, is treated as very large.
    """
    scans = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(scans.apply(i).stats().sizeInBytes()) for i in range(scans.size()))


def reads_little(df: DataFrame) -> bool:
    """Return whether the input is small enough for a single task to process."""
    return estimate_input_bytes(df) <= int(
        df.sparkSession.conf.get(SMALL_INPUT_BYTES, str(16 * 2**20))
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a lookup table if its input files are small; otherwise defer to Spark's planner."""
    return broadcast(df) if reads_little(df) else df


def is_auto_broadcastable(df: DataFrame) -> bool:
    """Return whether a table's input files are within Spark's auto-broadcast join threshold."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_input_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def hint_shuffle_hash_if_small(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a table with unique keys, to avoid sorting the other side.

    The hash table cannot spill, so each partition must be small. No hint is added if the table is
    too large, or if Spark would broadcast it.
    """
    fits_in_memory = estimate_input_bytes(
        df
    ) <= _MAX_HASHED_BYTES_PER_TASK * get_shuffle_partitions(df.sparkSession)
    return (
        df.hint("shuffle_hash")
        if fits_in_memory and not is_auto_broadcastable(df)
        else df
    )


def prepare_skew_join_lookup(aggregated_df: DataFrame) -> DataFrame:
    """Prepare an aggregate to be joined on its grouping key to a table that may be skewed.

    Adaptive execution splits a skewed partition only if both sides of the join come directly from
    a shuffle. An aggregate is already partitioned by its key and would not be shuffled again, so it
    is rebalanced. This also gives Spark its actual size when deciding whether to broadcast it.
    """
    return (
        aggregated_df
        if reads_little(aggregated_df)
        else aggregated_df.hint("rebalance")
    )


def repartition_across_cores(df: DataFrame, column: str) -> DataFrame:
    """Repartition by a column across all cores, for rows that are small but costly to process.

    Adaptive execution sizes partitions by bytes, and would coalesce such rows into a few tasks.
    """
    spark = df.sparkSession
    num_partitions = spark.sparkContext.defaultParallelism
    if not reads_little(df):
        num_partitions = max(num_partitions, get_shuffle_partitions(spark))
    return df.repartition(num_partitions, column)


def repartition_by_source_size(
    df: DataFrame, *keys: str, source: DataFrame
) -> DataFrame:
    """Repartition by key, with the partition count sized for the ``source`` being aggregated."""
    if reads_little(source):
        return df.repartition(*keys)
    return df.repartition(estimate_num_tasks(df.sparkSession, source.count()), *keys)
