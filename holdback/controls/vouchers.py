"""Voucher controls that detect incorrect entries, late postings and missing withholding tax."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    expr,
    isnull,
    length,
    lit,
    when,
)

from holdback.functions.money import tax_on, total
from holdback.functions.periods import is_calendar_month, last_day_of_period, utc_date
from holdback.operators.filters import filter_account_prefix, filter_present
from holdback.operators.joins import attach_account_rules
from holdback.operators.lines import (
    deduplicate_lines,
    deduplicate_excluding_vouchers,
    get_withholdings_with_rules,
    aggregate_distinct_lines,
    filter_tax_rows,
    find_vouchers_by_account_prefix,
)
from holdback.operators.ordered import with_window_measures, last_preceding_value
from holdback.schemas import TOTAL_TYPE
from holdback.settings import DEFAULTS, Settings
from holdback.sources.ledger import Source, open_ledger


def unbalanced_vouchers(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return vouchers whose debits and credits differ, or that have a line with a null amount."""
    is_tax = col("account").startswith(settings.account_prefix).eqNullSafe(True)
    lines = open_ledger(spark, source).movements.withColumn("is_tax", is_tax)
    vouchers = aggregate_distinct_lines(
        lines,
        ["voucher_id"],
        ["company_id", "amount", "is_tax"],
        F.min("company_id").alias("company_id"),
        count("*").alias("line_count"),
        count_if(isnull("amount")).alias("null_amounts"),
        total(expr("if(amount > 0, amount, NULL)")).alias("debits"),
        total(expr("if(amount < 0, -amount, NULL)")).alias("credits"),
        expr("debits - credits").cast(TOTAL_TYPE).alias("difference"),
        bool_or("is_tax").alias("has_tax"),
    )
    return vouchers.where("difference <> 0 OR null_amounts > 0")


def voucher_rate_check(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    tolerance: Decimal = Decimal("1.00"),
) -> DataFrame:
    """Return vouchers whose tax differs from rate times expense by more than ``tolerance``.

    A mismatch misstates the taxable base. Only vouchers with a single withholding line are checked,
    because the expense cannot be allocated across multiple lines.
    """
    ledger = open_ledger(spark, source)
    account = col("account")
    is_tax = col("is_tax")
    lines = ledger.movements.withColumn(
        "is_tax", account.startswith(settings.account_prefix)
    )
    lines = lines.where(is_tax | account.startswith(settings.expense_prefix))
    lines = attach_account_rules(
        lines, ledger.accounts, ledger.tax_rules, "left"
    ).withColumn("rate", when(length(account) == settings.leaf_length, col("rate")))
    tax_line_cols = ("company_id", "party_id", "rule_no", "rate", "amount")
    return (
        deduplicate_lines(lines, "voucher_id", "is_tax", *tax_line_cols)
        .groupBy("voucher_id")
        .agg(
            count_if(is_tax).alias("tax_lines"),
            total(when(~is_tax, col("amount"))).alias("expense"),
            *(F.max(when(is_tax, col(name))).alias(name) for name in tax_line_cols),
        )
        .where("tax_lines = 1 AND rate <> 0 AND expense <> 0")
        .withColumn("expected", tax_on(col("expense"), col("rate")))
        .selectExpr(
            "voucher_id",
            "company_id",
            "party_id",
            "rule_no",
            "expense",
            "-amount AS withheld",
            "expected",
            f"CAST(withheld - expected AS {TOTAL_TYPE}) AS difference",
        )
        .where(F.abs("difference") > tolerance)
    )


def payments_without_withholding(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return expenses with no tax withheld where the company has withheld from the party before.

    ``missed`` estimates the tax using the rate of the latest prior withholding (the precedent).
    """
    ledger = open_ledger(spark, source)
    key_cols = ("company_id", "party_id")
    expenses = filter_account_prefix(ledger.movements, settings.expense_prefix).where(
        "amount > 0"
    )
    expenses = filter_present(expenses, *key_cols)
    taxed_vouchers = find_vouchers_by_account_prefix(
        ledger.movements, settings.account_prefix
    )
    withholdings = filter_present(
        get_withholdings_with_rules(ledger, settings), *key_cols
    )
    # As-of join via union and window, which avoids joining each expense to a party's full history.
    # Expenses sort first on equal timestamps because a precedent must be strictly earlier.
    timeline = (
        deduplicate_excluding_vouchers(
            expenses, taxed_vouchers, *key_cols, "posted_at", "amount"
        )
        .withColumn("is_tax", lit(False))
        .unionByName(
            deduplicate_lines(withholdings, *key_cols, "posted_at", "rule_no", "rate")
            .selectExpr(
                "*",
                "true AS is_tax",
                "struct(movement_id, rule_no, rate) AS withholding",
            )
            .drop("rule_no", "rate"),
            allowMissingColumns=True,
        )
    )
    order_cols = ("posted_at", "is_tax", "movement_id")
    return (
        with_window_measures(
            timeline,
            key_cols,
            order_cols,
            precedent=last_preceding_value("withholding"),
        )
        .where("NOT is_tax AND precedent IS NOT NULL")
        .select(
            "movement_id",
            *key_cols,
            col("amount").alias("expense"),
            col("precedent.movement_id").alias("precedent_id"),
            "precedent.rule_no",
            tax_on(col("amount"), col("precedent.rate")).alias("missed"),
        )
    )


def late_postings(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize withholding lines posted after month end, per company and period."""
    period = col("period")
    lines = (
        filter_present(
            filter_tax_rows(open_ledger(spark, source).movements, settings),
            "company_id",
        )
        .where(is_calendar_month(period))
        .withColumn(
            "delay", datediff(utc_date("posted_at"), last_day_of_period(period))
        )
    )
    is_late = col("delay") > 0
    return (
        deduplicate_lines(lines, "company_id", "period", "amount", "delay")
        .groupBy("company_id", "period")
        .agg(
            count("*").alias("line_count"),
            count_if(is_late).alias("late_lines"),
            total(when(is_late, col("amount"))).alias("late_amount"),
            F.max("delay").alias("max_days_late"),
        )
        .where("late_lines > 0")
    )
