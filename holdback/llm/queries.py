"""Queries that run each operator with production parameters on full Parquet tables in a folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, length, lit, sha2, size

from holdback.llm import personal_data, secret_scan
from holdback.llm.columns import text_or_empty
from holdback.llm.decontamination import find_contamination
from holdback.llm.examples.pages import generate_page_examples
from holdback.llm.examples.personal_data import generate_personal_data_examples
from holdback.llm.examples.urls import generate_url_examples
from holdback.llm.main_text import extract_main_text, train_block_tree
from holdback.llm.mixing import plan_mix
from holdback.llm.near_duplicates import find_near_duplicate_groups
from holdback.llm.quality import QualityModel, score_quality, train_quality_model
from holdback.llm.sharding import assign_shards
from holdback.llm.spans import format_spans
from holdback.llm.url_filter import Rule, classify_urls, train_url_model
from holdback.llm.vector_search import top_k_search

SOURCE_WEIGHTS = (5, 2, 1)
NUM_SHARDS = 8
URL_RULES = (
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document for the source mix."""
    plan_df = plan_mix(read_table(spark, folder, "documents"), SOURCE_WEIGHTS)
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the allow or block verdict and the matching rule for each page."""
    model = train_url_model(
        generate_url_examples(spark), read_table(spark, folder, "documents")
    )
    urls = read_table(spark, folder, "pages").select("page_id", "url")
    classified_df = classify_urls(urls, model, URL_RULES)
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return benchmark contamination metrics for each document."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate component and whether the document is kept."""
    return find_near_duplicate_groups(read_table(spark, folder, "documents")).drop(
        "text_sha256"
    )


def build_quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Train the quality model on the ``labels`` table, holding out a third for evaluation."""
    train_labels = read_table(spark, folder, "labels").where(~_is_held_out())
    return train_quality_model(read_table(spark, folder, "documents"), train_labels)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out."""
    scored_df = score_quality(
        read_table(spark, folder, "documents"), build_quality_model(spark, folder)
    )
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the top 10 matches of each vector whose id is a multiple of 100."""
    vectors = read_table(spark, folder, "embeddings")
    return top_k_search(vectors, vectors.where(col("vec_id") % 100 == 0), k=10)


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the PII spans detected in each document."""
    model = personal_data.train_personal_data_model(
        generate_personal_data_examples(spark)
    )
    spans_df = personal_data.find_personal_data(
        read_table(spark, folder, "documents"), model
    )
    return _build_span_report(spans_df, personal_data.PII_KINDS)


def secrets_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the secret spans detected in each document."""
    spans_df = secret_scan.find_secrets(read_table(spark, folder, "documents"))
    return _build_span_report(spans_df, ("assign", "access", "hex"))


def shard_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard, slot and text checksum, treating null text as zero bytes.

    ``law`` names the metric that shards are balanced on. ``grown_shard`` is always null, because
    adding a shard would trigger a full rebalance.
    """
    docs = read_table(spark, folder, "documents")
    checksummed_df = docs.withColumn(
        "text_crc32", crc32(text_or_empty("text").cast("binary"))
    )
    return assign_shards(checksummed_df, NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    tree = train_block_tree(generate_page_examples(spark))
    texts = extract_main_text(read_table(spark, folder, "pages"), tree)
    return texts.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def _build_span_report(spans_df: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    def count_rule_spans(kind: str) -> Column:
        return size(F.filter("rule_spans", lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return spans_df.select(
        "doc_id",
        *(count_rule_spans(kind).alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(col("rule_spans")), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
