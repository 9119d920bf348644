"""Validate raw ledger extracts and load them into clean and quarantine tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, when

from holdback.functions.money import total
from holdback.settings import DEFAULTS, Settings
from holdback.sources.ledger import Source, open_ledger
from holdback.storage.files import SharedPath
from holdback.storage.publish import new_staging_path
from holdback.storage.scratch import resolve_output_folder


def movements_validated_load(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Append an extract's new lines and return totals for all stored lines by period and status.

    Valid lines go to ``movements/outcome=clean`` and the rest to ``movements/outcome=quarantine``,
    both partitioned by load and period. Each line gains a validation ``status`` and ``repeats``,
    the number of duplicates removed from its extract.

    Each load is written to a staging directory and committed with one rename per table, so readers
    never see files from a failed write. Lines already stored are skipped, making the load
    idempotent: a rerun adds no duplicates and completes an interrupted attempt.
    """
    ledger = open_ledger(spark, source)
    path = f"{resolve_output_folder(spark, output, 'load')}/movements"
    has_null_key = (
        "company_id IS NULL OR chart_id IS NULL OR account IS NULL OR period IS NULL"
    )
    status = (
        when(expr(has_null_key), "missing_key")
        .when(
            ~col("account").rlike(rf"^[0-9]{{1,{settings.leaf_length}}}\z"),
            "bad_account",
        )
        .when(isnull("amount"), "missing_amount")
        .when(isnull("known"), "unknown_company")
        .otherwise("loaded")
    )
    columns = ledger.movements.columns
    lines = (
        ledger.movements.groupBy(*columns)
        .agg((count("*") - 1).alias("repeats"))
        .join(
            ledger.companies.selectExpr("company_id", "true AS known"),
            "company_id",
            "left",
        )
        .select(*columns, "repeats", status.alias("status"))
        .withColumn("outcome", expr("if(status = 'loaded', 'clean', 'quarantine')"))
    )
    reader = spark.read.schema(lines.schema)
    SharedPath(spark, path).make_folder()
    new_lines = lines.join(reader.parquet(path), "movement_id", "left_anti")
    staging_path = new_staging_path(path)
    partition_cols = ["outcome", "period"]
    new_lines.hint("rebalance", *partition_cols).write.parquet(
        staging_path, partitionBy=partition_cols
    )
    load_partition = f"load={datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
    for name in SharedPath(spark, staging_path).names():
        if name.startswith("outcome="):
            SharedPath(spark, f"{staging_path}/{name}").move_to(
                f"{path}/{name}/{load_partition}"
            )
    return (
        reader.parquet(path)
        .groupBy("period", "status")
        .agg(
            count("*").alias("line_count"),
            F.sum("repeats").alias("repeats"),
            total("amount").alias("amount"),
        )
    )
