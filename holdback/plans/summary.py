"""Summary report: withholding owed by each company, based on its stored balances."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from holdback.functions.accounts import account_number
from holdback.functions.money import round_to_thousand, total
from holdback.operators.aggregates import sum_closing_balances
from holdback.operators.filters import (
    exclude_companies,
    filter_equal,
    filter_present,
    filter_range,
    filter_nonzero_totals,
)
from holdback.operators.joins import join_companies
from holdback.operators.lines import filter_tax_rows
from holdback.operators.merges import merge_companies
from holdback.operators.sizing import prepare_skew_join_lookup
from holdback.schemas import SUMMARY_HEADERS
from holdback.settings import DEFAULTS, Settings
from holdback.sources.ledger import Ledger, Source, open_ledger


def filter_summary_accounts(balances: DataFrame, settings: Settings) -> DataFrame:
    """Filter balances to the tax accounts included in the summary.

    Codes are compared numerically, so the range can match both a parent account's shorter code and
    its leaf accounts.
    """
    account_num = account_number(col("account"))
    return filter_range(
        filter_tax_rows(balances, settings),
        account_num,
        *settings.summary_account_range
    )


def company_summary(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each company's withholding balance for the configured filer and month.

    Balances are rounded to the nearest thousand. A company whose exact balance is zero is excluded,
    but one whose balance only rounds to zero is included.
    """
    period_range = settings.period, settings.period
    return build_summary_for_periods(
        open_ledger(spark, source), settings, period_range
    ).drop("period")


def build_summary_for_periods(
    ledger: Ledger, settings: Settings, period_range: tuple[int, int]
) -> DataFrame:
    """Build the filer's summary for each period in a range, with ``period`` as the last column."""
    balances = filter_summary_accounts(
        filter_range(ledger.balances, "period", *period_range), settings
    )
    balances = exclude_companies(balances, settings.summary_excluded)
    nonzero_totals = filter_nonzero_totals(
        sum_closing_balances(balances, settings.group_length)
    )
    companies = filter_equal(
        ledger.companies, {"filer_tax_id": settings.require_filer()}
    )
    return (
        join_companies(nonzero_totals, companies, "inner")
        .withColumn("balance", round_to_thousand(col("balance")))
        .select(*SUMMARY_HEADERS, "period")
    )


def company_merges_in_order(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Preview ``trial_merges``: return each company's own and merged balance per period."""
    ledger = open_ledger(spark, source)
    companies = ledger.companies.selectExpr(
        "company_id AS original", "company_id", "company_name"
    )
    merge_mapping = merge_companies(companies, settings.trial_merges)
    company_totals = (
        filter_present(filter_tax_rows(ledger.balances, settings), "period", "closing")
        .groupBy("company_id", "period")
        .agg(total("closing").alias("closing"))
        .join(
            merge_mapping.toDF("company_id", "merged_id", "merged_name"), "company_id"
        )
    )
    merged_totals = company_totals.groupBy("merged_id", "period").agg(
        total("closing").alias("merged_closing")
    )
    return company_totals.join(
        prepare_skew_join_lookup(merged_totals), ["merged_id", "period"]
    ).select(
        "company_id", "period", "merged_id", "merged_name", "closing", "merged_closing"
    )
