"""Cluster near-duplicate documents.

A single scan computes a SuperMinHash sketch of every text. Exact duplicates collapse into one node,
and nodes whose signatures match in an LSH band share a bucket. Only the texts of those candidate
nodes are read again, to be verified and clustered by :mod:`holdback.llm.linking`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    first,
    monotonically_increasing_id,
    struct,
)

from holdback.llm.columns import make_struct, temp_column_name
from holdback.llm.linking import cluster_similar_texts
from holdback.llm.shingles import SimilarityConfig
from holdback.llm.text_keys import join_to_corpus, text_digest
from holdback.operators.skew import filter_duplicate_keys, join_skewed
from holdback.session import session_options
from holdback.storage.scratch import materialize, temporary_tables

# Every step is materialized, so its shuffle files can be deleted as soon as it finishes.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``text_sha256`` per row.

    ``docs`` must have ``doc_id`` and ``text``; other columns are ignored. Two documents are linked
    if their full texts are similar. ``component_id`` is the smallest id in the connected component,
    and the document with that id is marked ``kept``.

    Null or blank text has no shingles and no links. Each row is evaluated on its own text, so
    duplicate rows get the same result. A row with a null id is kept only if every id in its
    component is null. Empty input returns an empty result.
    """
    spark = docs.sparkSession
    with session_options(spark, _SHUFFLE_CLEANUP_CONF), temporary_tables(
        spark
    ) as persist_result:
        nested_sketches = docs.select(
            _document_key().alias("row"), similarity.sketch("text").alias("sketch")
        )
        sketches = materialize(nested_sketches.select("row.*", "sketch.*"))
        nodes = _deduplicate_texts(sketches)
        bucket_members = _find_shared_buckets(nodes, similarity)
        texts = _lookup_node_texts(
            nodes.join(bucket_members.select("node").distinct(), "node", "semi"), docs
        )
        components = _assign_component_ids(
            nodes, cluster_similar_texts(bucket_members, texts, similarity)
        )
        result_df = persist_result(
            join_skewed(sketches.drop("bands"), components, ["digest"], "left")
        )

    component_id = coalesce("component_id", "doc_id")
    return result_df.select(
        "doc_id",
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
        col("digest").alias("text_sha256"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows marked ``kept`` by :func:`find_near_duplicate_groups`, columns unchanged.

    Kept rows with the same id and text are deduplicated to a single row.
    """
    key_col = temp_column_name()
    doc_key = make_struct(doc_id=col("doc_id"), digest=col("text_sha256")).alias(
        key_col
    )
    key_counts = (
        find_near_duplicate_groups(docs, similarity).groupBy(doc_key, "kept").count()
    )
    duplicates = materialize(key_counts.where("NOT kept OR count > 1"))
    keyed_df = docs.withColumn(key_col, _document_key())
    result_df = join_to_corpus(keyed_df, duplicates.select(key_col), key_col, "anti")
    if not (repeated_keys := duplicates.where("kept").select(key_col)).isEmpty():
        result_df = result_df.union(
            join_to_corpus(keyed_df, repeated_keys, key_col, "semi").dropDuplicates(
                [key_col]
            )
        )
    return result_df.drop(key_col)


def _document_key() -> Column:
    return make_struct(doc_id=col("doc_id"), digest=text_digest())


def _deduplicate_texts(sketches: DataFrame) -> DataFrame:
    return materialize(
        sketches.where("size > 0")
        .groupBy("digest", "size")
        .agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("copies"),
            first("bands").alias("bands"),
        )
        .withColumn("node", monotonically_increasing_id())
    )


def _find_shared_buckets(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    bucket_members = nodes.select("node", "size", explode("bands").alias("bucket"))
    return materialize(
        filter_duplicate_keys(
            bucket_members, ["bucket"], nodes.count() * similarity.bands, "semi"
        )
    )


def _lookup_node_texts(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    node_keys = materialize(
        nodes.select(struct("doc_id", "digest").alias("row"), "node")
    )
    matched_df = join_to_corpus(
        docs.select(_document_key().alias("row"), "text"), node_keys, "row", "inner"
    )
    return materialize(matched_df.select("node", "text").distinct())


def _assign_component_ids(nodes: DataFrame, clusters: DataFrame) -> DataFrame:
    """Map ``digest`` to ``component_id`` for every text that has exact or near duplicates."""
    clustered_nodes = materialize(
        nodes.join(clusters, "node", "left")
        .where("copies > 1 OR group IS NOT NULL")
        .select("digest", "doc_id", coalesce("group", "node").alias("group"))
    )
    component_ids = materialize(
        clustered_nodes.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    )
    return materialize(
        join_skewed(clustered_nodes, component_ids, ["group"]).select(
            "digest", "component_id"
        )
    )
