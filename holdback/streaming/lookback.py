"""Range pruning that limits scans of a large log to the rows relevant to a micro-batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from holdback.operators.ordered import with_sliced_window_measures, preceding_max
from holdback.operators.sizing import reads_little

MAX_GAPS = 48


def prune_to_ranges(
    log_df: DataFrame, column: str, ranges_df: DataFrame, grain: int = 1
) -> DataFrame:
    """Return a superset of the rows whose integer ``column`` is in any ``[since, until]`` range.

    The filter excludes values outside the overall bounds and in the widest gaps between ranges, so
    a very late line adds only its own range. It is pushed down to the scan, which can skip files
    and pages if the log was written sorted by that column. A small log is returned unfiltered, as
    finding the gaps is not worth the cost.

    Ranges that start in the same bucket of ``grain`` values are merged, so the gap search processes
    one row per bucket rather than one per range.
    """
    if reads_little(log_df):
        return log_df
    buckets_df = (
        ranges_df.groupBy(expr(f"since div {grain}"))
        .agg(F.min("since").alias("since"), F.max("until").alias("until"))
        .select("since", "until")
    )
    windowed_df = with_sliced_window_measures(
        buckets_df, [], ["since"], reach=preceding_max("until")
    )
    lower_bound, upper_bound = windowed_df.agg(F.min("since"), F.max("until")).first()
    gaps = (
        windowed_df.where("since > reach")
        .orderBy(expr("double(reach) - double(since)"))
        .take(MAX_GAPS)
    )
    gap_predicates = (
        f"({column} <= {gap.reach}L OR {column} >= {gap.since}L)" for gap in gaps
    )
    in_range = col(column).between(lit(lower_bound), lit(upper_bound))
    return log_df.where(in_range).where(" AND ".join(gap_predicates) or "true")
