"""Vendor controls that detect duplicate payables lines and unregistered tax ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    regexp_replace,
    struct,
    upper,
)

from holdback.functions.money import to_money
from holdback.functions.parties import comparable_name, to_integer_string
from holdback.operators.aggregates import distinct_keys
from holdback.operators.filters import filter_present
from holdback.operators.joins import lookup_party_types
from holdback.operators.similarity import fuzzy_match_names
from holdback.operators.sizing import prepare_skew_join_lookup
from holdback.plans.payables import normalize_payables
from holdback.schemas import TOTAL_TYPE
from holdback.settings import DEFAULTS, Settings
from holdback.sources.ledger import Source, open_ledger
from holdback.storage.scratch import materialize


def duplicate_payables_invoices(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find duplicate lines by vendor, invoice, account and amount, with their ``excess`` amount.

    Invoice numbers are normalized to uppercase alphanumerics, so 'fv 12' matches 'FV-12'.
    """
    key_cols = ("party_tax_id", "invoice_key", "account", "amount")
    lines = open_ledger(spark, source).payables.withColumns(
        {
            "party_tax_id": to_integer_string(col("party_tax_id")),
            "invoice_key": upper(regexp_replace("invoice_no", "[^A-Za-z0-9]", "")),
            "account": to_integer_string(col("account")),
            "amount": to_money(col("amount")),
        }
    )
    # Count only complete lines. A filter would make Spark evaluate the four key expressions twice.
    is_complete = expr(
        "invoice_key <> '' AND " + " AND ".join(f"{c} IS NOT NULL" for c in key_cols)
    )
    return (
        lines.groupBy(*key_cols)
        .agg(
            count_if(is_complete).alias("line_count"),
            count_distinct("party_name").alias("name_count"),
        )
        .where("line_count > 1")
        .withColumn("excess", expr("amount * (line_count - 1)").cast(TOTAL_TYPE))
    )


def unmatched_vendor_candidates(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fuzzy-match vendors with an unregistered tax id to parties by name, within edit distance 2.

    Returns each vendor's candidate count and closest match. Case and whitespace are normalized.
    """
    ledger = open_ledger(spark, source)
    registered_tax_ids = distinct_keys(
        lookup_party_types(ledger.parties), "party_tax_id"
    )
    unmatched_vendors = materialize(
        filter_present(normalize_payables(ledger.payables), "party_name")
        .select("party_tax_id", "party_name")
        .distinct()
        .join(prepare_skew_join_lookup(registered_tax_ids), "party_tax_id", "left_anti")
        .withColumn("name", comparable_name("party_name"))
    )
    # Group parties by normalized name so that each distinct name is compared only once.
    party_names = materialize(
        ledger.parties.groupBy(comparable_name("party_name").alias("match")).agg(
            count("*").alias("parties"), F.min("party_id").alias("party_id")
        )
    )
    candidates = (
        fuzzy_match_names(
            distinct_keys(unmatched_vendors, "name"), party_names.select("match")
        )
        .join(party_names, "match")
        .groupBy("name")
        .agg(
            F.sum("parties").alias("candidate_count"),
            F.min(struct("distance", "party_id")).alias("nearest"),
        )
    )
    return unmatched_vendors.join(
        prepare_skew_join_lookup(candidates), "name", "left"
    ).selectExpr(
        "party_tax_id",
        "party_name",
        "nvl(candidate_count, 0) AS candidate_count",
        "nearest.party_id",
        "nearest.distance",
    )
