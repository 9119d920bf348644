"""The detail report for the company whose withholding comes from accounts-payable lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, max_by, when

from holdback.functions.money import net_balance, to_money
from holdback.functions.parties import normalize_id
from holdback.operators.aggregates import sum_payables
from holdback.operators.filters import drop_zero_balances, with_constants
from holdback.operators.joins import (
    attach_rules,
    enrich_with_latest,
    lookup_descriptions,
    lookup_party_types,
)
from holdback.operators.lines import filter_tax_rows
from holdback.operators.sizing import broadcast_if_small
from holdback.plans.detail import with_return_line, with_tax_columns, withholding_detail
from holdback.schemas import MONEY_TYPE, PAYABLES_HEADERS, TOTAL_TYPE
from holdback.settings import DEFAULTS, Settings
from holdback.sources.ledger import Ledger, Source, open_ledger


def normalize_payables(
    payables_df: DataFrame, money_type: str = TOTAL_TYPE
) -> DataFrame:
    """Convert spreadsheet numbers to ledger types: digit-string ids and amounts exact to the cent."""
    return payables_df.withColumns(
        {
            "party_tax_id": normalize_id(col("party_tax_id")),
            "account": normalize_id(col("account")),
            "amount": to_money(col("amount"), money_type),
        }
    )


def get_payables_constants(settings: Settings) -> dict[str, tuple[object, str]]:
    """Return the constant value and type of each detail column missing from payables lines."""
    company = settings.require_payables_company()
    return {
        "company_id": (company.company_id, "bigint"),
        "company_name": (company.company_name, "string"),
        "opening": (0, MONEY_TYPE),
        "period": (settings.period, "int"),
        "chart_id": (company.chart_id, "bigint"),
    }


def _join_account_descriptions(
    lines_df: DataFrame, ledger: Ledger, settings: Settings
) -> DataFrame:
    descriptions_df = lookup_descriptions(
        ledger.accounts, settings.require_payables_company().chart_id
    )
    return lines_df.join(broadcast_if_small(descriptions_df), "account", "left")


def payables_detail(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return tax withheld, base and concept per account and vendor from the month's payables.

    Unlike in the ledger detail, there is no opening balance, amounts keep their sign, and party
    type P is reported as J. A duplicate tax id resolves to the type of the highest party id.
    """
    ledger = open_ledger(spark, source)
    totals_df = sum_payables(
        filter_tax_rows(normalize_payables(ledger.payables), settings)
    )
    totals_df = with_constants(totals_df, get_payables_constants(settings))
    totals_df = totals_df.withColumn(
        "balance", net_balance(col("amount"), col("opening"))
    )
    with_rules_df = attach_rules(
        _join_account_descriptions(drop_zero_balances(totals_df), ledger, settings),
        ledger.tax_rules,
    )
    party_types_df = lookup_party_types(ledger.parties)
    enriched_df = enrich_with_latest(
        with_rules_df, party_types_df, "party_tax_id", "party_type", order_by="party_id"
    )
    return with_tax_columns(enriched_df).select(*PAYABLES_HEADERS)


def combined_detail(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the union of the filer's ledger detail and payables detail, tagged by ``source``."""
    ledger = open_ledger(spark, source)
    ledger_detail_df = withholding_detail(spark, ledger, settings)
    payables_detail_df = with_return_line(payables_detail(spark, ledger, settings))
    return ledger_detail_df.selectExpr("'ledger' AS source", "*").unionByName(
        payables_detail_df.selectExpr("'payables' AS source", "*")
    )


def payables_line_status(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Label each normalized payables line as 'kept' or with the first reason it is excluded."""
    ledger = open_ledger(spark, source)
    with_descriptions_df = _join_account_descriptions(
        normalize_payables(ledger.payables, MONEY_TYPE), ledger, settings
    )
    status = (
        when(~col("account").startswith(settings.account_prefix), "other_account")
        .when(isnull("party_name"), "no_name")
        .when(isnull("description"), "no_description")
        .when(isnull("rule_no"), "no_rule")
        .when(isnull("amount"), "no_amount")
        .otherwise("kept")
        .alias("status")
    )
    return attach_rules(with_descriptions_df, ledger.tax_rules, "left").select(
        "party_tax_id",
        "party_name",
        "invoice_no",
        "account",
        "amount",
        "description",
        status,
    )


def payables_party_types(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each vendor tax id's count of matching parties and the party whose type is reported."""
    ledger = open_ledger(spark, source)
    vendors_df = (
        normalize_payables(ledger.payables)
        .groupBy("party_tax_id")
        .agg(count("*").alias("line_count"))
    )
    matches_df = (
        lookup_party_types(ledger.parties)
        .groupBy("party_tax_id")
        .agg(
            count("*").alias("match_count"),
            F.max("party_id").alias("party_id"),
            max_by("party_type", "party_id").alias("party_type"),
        )
    )
    return vendors_df.join(matches_df, "party_tax_id", "left").fillna(
        {"match_count": 0}
    )
