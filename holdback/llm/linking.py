"""Cluster near-duplicate texts from candidate buckets without an all-pairs comparison.

A bucket's members are compared only with its pivots, which are then removed from the bucket.
Verified links merge groups by union-find, and a bucket is resolved once its remaining members are
all in one group. This handles a bucket of any number of near-duplicates in linear time.

Texts that only share a passage also collide in buckets, and would leave them unresolved. Texts
still unresolved after one pass over the LSH band buckets are therefore rebucketed by their rarest
shingles (prefix filtering). The rarest shingle shared by two similar sets is in the prefix of both,
whereas the shared passage's shingles are not. Further passes use more and more pivots until every
bucket is resolved. Bucket sizes, comparisons and passes are not capped.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    size,
    struct,
    when,
    xxhash64,
)

from holdback.llm.shingles import SimilarityConfig
from holdback.operators.graphs import compute_component_labels
from holdback.operators.skew import filter_duplicate_keys, join_skewed
from holdback.storage.scratch import materialize

# A bucket with at most this many unresolved pairs is resolved in a single pass.
_SMALL_BUCKET_THRESHOLD = 16
# The comparison budget per member grows by this factor with each pass.
_GROWTH_FACTOR = 16


def cluster_similar_texts(
    members_df: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``node`` and ``group`` for every text that has a near-duplicate.

    ``members_df`` has a ``node``, its shingle set ``size`` and a ``bucket`` shared with other
    nodes. ``texts`` has the ``text`` of each such ``node``. Both inputs should be materialized.
    """
    state = _ClusteringState(texts, similarity)
    band_buckets_df = materialize(
        state.open_buckets(members_df.withColumn("rarer", lit(0)))
    )
    unresolved_nodes_df = state.open_buckets(
        state.compare(band_buckets_df, effort=0)
    ).select("node")
    members_df = _build_prefix_filter_buckets(
        texts.join(unresolved_nodes_df, "node", "semi"), similarity
    )
    effort = 0
    while not (unresolved_df := materialize(state.open_buckets(members_df))).isEmpty():
        members_df = state.compare(unresolved_df, effort)
        effort = _GROWTH_FACTOR * max(effort, 1)
        if members_df.isEmpty():
            break
    return state.groups


def _build_prefix_filter_buckets(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build a bucket for each shingle that could be the rarest one shared by two similar texts.

    ``rarer`` counts the text's shingles ranked before it, none of which such a pair would share.
    """
    sets_df = texts.select("node", similarity.shingles("text").alias("shingles"))
    sets_df = materialize(sets_df.withColumn("size", size("shingles").cast("long")))
    shingles_df = sets_df.select("node", "size", explode("shingles").alias("bucket"))
    shingle_count = sets_df.agg(F.sum("size")).first()[0] or 0
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "bucket")
    return (
        filter_duplicate_keys(shingles_df, ["bucket"], shingle_count)
        .withColumn("rest", row_number().over(frequency_window).cast("long"))
        .where(100 * col("rest") >= similarity.percent * col("size"))
        .select("bucket", "node", "size", (col("size") - col("rest")).alias("rarer"))
    )


class _ClusteringState:
    """Tracks the links verified so far and their connected components, ``groups``."""

    def __init__(self, texts: DataFrame, similarity: SimilarityConfig) -> None:
        self._texts = texts
        self._similarity = similarity
        self._links = []
        self.groups = texts.select("node", col("node").alias("group")).limit(0)

    def open_buckets(self, members_df: DataFrame) -> DataFrame:
        """Return members of buckets spanning multiple groups, excluding those that cannot match."""
        max_partner_size = self._similarity.largest_partner(
            col("size"), col("size") - col("rarer")
        )
        labelled_df = members_df.join(self.groups, "node", "left").withColumns(
            {"group": coalesce("group", "node"), "reach": max_partner_size}
        )
        if self._links:
            labelled_df = materialize(labelled_df)
        group_stats_df = labelled_df.groupBy("bucket", "group").agg(
            count("*").cast("double").alias("n"),
            F.min("size").alias("smallest"),
            F.min(struct("rarer", "size", "node")).alias("plainest"),
        )
        bucket_stats_df = group_stats_df.groupBy("bucket").agg(
            count("*").alias("groups"),
            F.sum("n").alias("members"),
            expr("greatest((sum(n) * sum(n) - sum(n * n)) / 2, 1) AS undecided"),
            F.max(struct("n", "group"))["group"].alias("majority"),
            F.min("smallest").alias("smallest"),
            # The member with the least unique content is the most likely to match the others.
            F.min("plainest")["node"].alias("plainest"),
        )
        unresolved_df = join_skewed(
            labelled_df, materialize(bucket_stats_df.where("groups > 1")), ["bucket"]
        )
        return unresolved_df.where("reach >= smallest")

    def compare(self, unresolved_df: DataFrame, effort: int) -> DataFrame:
        """Compare pivots with members of other groups, merge matches and return the non-pivots.

        The ``plainest`` member is always a pivot. Additional pivots are sampled to give about
        ``effort`` comparisons per member.
        """
        sample_value = pmod(xxhash64("node", lit(len(self._links))), 2**40) / 2**40
        sample_rate = (_SMALL_BUCKET_THRESHOLD + float(effort) * col("members")) / col(
            "undecided"
        )
        is_pivot = (col("node") == col("plainest")) | (sample_value < sample_rate)
        in_majority = col("group") == col("majority")
        member = struct("node", "group", "size", "reach")

        # A pivot from the bucket's largest group is never joined to that group's other members.
        sides = when(in_majority, lit([False])).otherwise(lit([False, True]))
        pivots_df = unresolved_df.where(is_pivot).select(
            "bucket", explode(sides).alias("side"), member.alias("pivot")
        )
        candidates_df = unresolved_df.select(
            "bucket",
            in_majority.alias("side"),
            member.alias("other"),
            is_pivot.alias("mutual"),
        )
        pairs_df = (
            join_skewed(candidates_df, pivots_df, ["bucket", "side"])
            .where(
                "other.group <> pivot.group AND (NOT mutual OR pivot.node < other.node)"
            )
            .where("other.size <= pivot.reach AND pivot.size <= other.reach")
            .selectExpr("pivot.node AS pivot", "other.node AS other")
        )
        self._merge(self._verify(materialize(pairs_df.distinct())))
        return unresolved_df.where(~is_pivot).select("bucket", "node", "size", "rarer")

    def _verify(self, pairs_df: DataFrame) -> DataFrame:
        return materialize(
            join_skewed(pairs_df, self._texts.toDF("pivot", "pivot_text"), ["pivot"])
            .join(self._texts.toDF("other", "other_text"), "other")
            .where(self._similarity.holds("pivot_text", "other_text"))
            .select("pivot", "other")
        )

    def _merge(self, links_df: DataFrame) -> None:
        self._links.append(links_df)
        if not links_df.isEmpty():
            links_df = reduce(DataFrame.union, self._links)
            self.groups = compute_component_labels(links_df).toDF("node", "group")
