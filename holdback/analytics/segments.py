"""Clustering of companies by their distribution of withholding concepts."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, broadcast, col, count, count_if

from holdback.operators.aggregates import distinct_keys
from holdback.operators.filters import filter_present
from holdback.operators.lines import deduplicate_lines, get_withholdings_with_rules
from holdback.settings import DEFAULTS, Settings
from holdback.sources.ledger import Source, open_ledger
from holdback.storage.scratch import materialize

PROFILES_PER_PARTITION = 50_000
MIN_PARTITIONS = 8
SEED = 1


def company_segments(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    segments: int = 8,
) -> DataFrame:
    """Assign each company to a segment using k-means on its share of lines per concept.

    ``distance`` is the Euclidean distance from the company's shares to its segment's centroid, so
    the largest distances identify the outliers in each segment.
    """
    ledger = open_ledger(spark, source)
    concepts = sorted(
        row.concept for row in distinct_keys(ledger.tax_rules, "concept").collect()
    )
    lines = filter_present(get_withholdings_with_rules(ledger, settings), "company_id")
    shares = (count_if(col("concept") == concept) / count("*") for concept in concepts)
    profiles = materialize(
        deduplicate_lines(lines, "company_id", "concept")
        .groupBy("company_id")
        .agg(
            count("*").alias("line_count"),
            array(*shares).cast("array<double>").alias("mix"),
        )
    )
    num_companies = profiles.count()
    if not num_companies:
        return profiles.selectExpr(
            "company_id", "line_count", "0 AS segment", "0D AS distance"
        )

    # Initial centroids are sampled per partition. Partitioning and sorting based only on the
    # data keeps the initialization reproducible across runs and Spark clusters.
    vectors = profiles.withColumn("features", array_to_vector("mix"))
    num_partitions = max(num_companies // PROFILES_PER_PARTITION, MIN_PARTITIONS)
    repartitioned = vectors.repartition(
        num_partitions, "company_id"
    ).sortWithinPartitions("company_id")
    model = KMeans(k=segments, seed=SEED, tol=1e-3, predictionCol="segment").fit(
        repartitioned
    )

    assignments = model.transform(vectors)
    centroid = array(*(avg(col("mix")[index]) for index in range(len(concepts))))
    centroids = assignments.groupBy("segment").agg(centroid.alias("mean"))
    squared_diffs = "zip_with(mix, mean, (share, usual) -> pow(share - usual, 2))"
    # Safe to broadcast: there is only one centroid per segment.
    return assignments.join(broadcast(centroids), "segment").selectExpr(
        "company_id",
        "line_count",
        "segment",
        f"round(sqrt(aggregate({squared_diffs}, 0D, (sum, square) -> sum + square)), 12) AS distance",
    )
