"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Every stage except the last preserves its input columns. See each stage's operator for how it
handles nulls, duplicate rows, extra columns and empty input.

``python corpus_pipeline.py TABLES OUTPUT`` writes the shards to the new directory ``OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from holdback.llm.decontamination import drop_contaminated
from holdback.llm.mixing import mix_sources
from holdback.llm.near_duplicates import drop_near_duplicates
from holdback.llm.quality import drop_low_quality
from holdback.llm.queries import (
    NUM_SHARDS,
    SOURCE_WEIGHTS,
    build_quality_model,
    read_table,
)
from holdback.llm.sharding import assign_shards, write_shards
from holdback.session import build_session
from holdback.storage.scratch import materialize


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop blank and low-quality documents, using a classifier trained on ``sf_dir``'s labels."""
    return drop_low_quality(docs, build_quality_model(spark, sf_dir))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per cluster."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose overlap with the benchmark table in ``sf_dir`` is 5% or more."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times so per-source word counts match the source weights."""
    return mix_sources(docs, SOURCE_WEIGHTS)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard``, ``slot`` and ``size`` columns to every row, including duplicates."""
    return assign_shards(docs, NUM_SHARDS)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder of documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the shards")
    options = parser.parse_args()
    write_shards(
        run_pipeline(build_session("corpus pipeline"), options.tables), options.output
    )


if __name__ == "__main__":
    main()
