"""Detection of invoices that may have been split to stay below the withholding threshold."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, unix_date, when

from holdback.functions.money import total
from holdback.functions.periods import utc_date
from holdback.operators.filters import filter_account_prefix, filter_present
from holdback.operators.lines import deduplicate_lines, find_vouchers_by_account_prefix
from holdback.schemas import TOTAL_TYPE
from holdback.settings import DEFAULTS, Settings
from holdback.sources.ledger import Source, open_ledger

COMPANY_PARTY_KEY = ("company_id", "party_id")


def split_invoices(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    minimum_base: Decimal = Decimal(1_000_000),
    days: int = 7,
) -> DataFrame:
    """Return rolling windows in which a party's small invoices add up to at least ``minimum_base``.

    Only windows with at least one untaxed invoice are returned. An invoice is a voucher's total
    expense for one party, dated by its earliest line, and is small if it is below ``minimum_base``.
    Each day with a small invoice ends a window of ``days`` days, so windows may overlap. Invoices
    are pre-aggregated by day, which limits even a high-volume party to one row per company and day.
    """
    movements = open_ledger(spark, source).movements
    expenses = filter_present(
        filter_account_prefix(movements, settings.expense_prefix),
        *COMPANY_PARTY_KEY,
        "amount",
    )
    taxed_vouchers = find_vouchers_by_account_prefix(
        movements.where("amount < 0"), settings.account_prefix
    )
    untaxed_value = when(isnull("taxed"), col("value"))
    daily_totals = (
        deduplicate_lines(
            expenses, "voucher_id", *COMPANY_PARTY_KEY, "amount", "posted_at"
        )
        .groupBy("voucher_id", *COMPANY_PARTY_KEY)
        .agg(
            F.sum("amount").alias("value"),
            F.min(utc_date("posted_at")).alias("last_day"),
        )
        .where((col("value") > 0) & (col("value") < lit(minimum_base)))
        .join(taxed_vouchers.withColumn("taxed", lit(True)), "voucher_id", "left")
        .groupBy(*COMPANY_PARTY_KEY, "last_day")
        .agg(
            count("*").alias("invoice_count"),
            total("value").alias("expense"),
            count(untaxed_value).alias("untaxed_count"),
            total(untaxed_value).alias("untaxed_expense"),
        )
    )
    window = (
        Window.partitionBy(*COMPANY_PARTY_KEY)
        .orderBy(unix_date("last_day"))
        .rangeBetween(1 - days, 0)
    )
    return daily_totals.select(
        *COMPANY_PARTY_KEY,
        "last_day",
        F.min("last_day").over(window).alias("first_day"),
        F.sum("invoice_count").over(window).alias("invoice_count"),
        F.sum("expense").over(window).cast(TOTAL_TYPE).alias("expense"),
        F.sum("untaxed_count").over(window).alias("untaxed_count"),
        F.sum("untaxed_expense").over(window).cast(TOTAL_TYPE).alias("untaxed_expense"),
    ).where((col("expense") >= lit(minimum_base)) & (col("untaxed_count") > 0))
