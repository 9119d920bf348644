"""Rollups over the chart of accounts and the company hierarchy."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, left, lit

from holdback.functions.money import total
from holdback.operators.filters import filter_equal, filter_present
from holdback.operators.graphs import roll_up
from holdback.operators.joins import join_accounts
from holdback.operators.lines import filter_leaf_tax_rows, aggregate_distinct_lines
from holdback.operators.sizing import repartition_by_source_size
from holdback.schemas import TOTAL_TYPE
from holdback.settings import DEFAULTS, Settings
from holdback.sources.ledger import Source, open_ledger


def trial_balance_by_level(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    levels: Sequence[int] = (1, 2, 4, 6, 8, 12),
) -> DataFrame:
    """Sum debits and credits per company and period at each level of the chart of accounts.

    A level is an account code prefix length. Lines are pre-aggregated by account, so only those
    totals are exploded to the parent levels.
    """
    ledger = open_ledger(spark, source)
    group_cols = ("company_id", "period", "chart_id", "account")
    account_totals = aggregate_distinct_lines(
        filter_present(ledger.movements, *group_cols, "amount"),
        group_cols,
        ["amount"],
        count("*").alias("lines"),
        expr("sum(if(amount > 0, amount, NULL)) AS debits"),
        expr("sum(if(amount < 0, -amount, NULL)) AS credits"),
    )
    # Repartition by company and period first to avoid a much larger shuffle of the exploded rows.
    level_totals = (
        repartition_by_source_size(
            account_totals, "company_id", "period", "chart_id", source=ledger.movements
        )
        .withColumn("level", explode(lit(list(levels))))
        .where("level <= length(account)")
        .withColumn("account", left("account", "level"))
        .groupBy(*group_cols, "level")
        .agg(
            F.sum("lines").alias("line_count"),
            total("debits").alias("debits"),
            total("credits").alias("credits"),
        )
    )
    return join_accounts(level_totals, ledger.accounts).selectExpr(
        *group_cols,
        "level",
        "description",
        "line_count",
        "debits",
        "credits",
        f"CAST(debits - credits AS {TOTAL_TYPE}) AS net",
    )


def company_group_balances(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each company's own withholding balance and the total including its descendants.

    A company with no known parent is a root. ``root_id`` and ``depth`` are null when the parent
    chain leads into a cycle, which indicates a master data error.
    """
    ledger = open_ledger(spark, source)
    closing_balances = (
        filter_equal(
            filter_leaf_tax_rows(ledger.balances, settings), {"period": settings.period}
        )
        .groupBy("company_id")
        .agg(total("closing").alias("closing"))
    )
    parent_ids = ledger.companies.selectExpr("company_id AS parent")
    hierarchy = (
        ledger.companies.join(parent_ids, expr("parent_company_id = parent"), "left")
        .join(closing_balances, "company_id", "left")
        .selectExpr("company_id AS node", "parent", "nvl(closing, 0) AS amount")
    )
    return roll_up(hierarchy).selectExpr(
        "node AS company_id",
        "root AS root_id",
        "int(depth) AS depth",
        "amount AS own_closing",
        "size AS group_size",
        f"CAST(total AS {TOTAL_TYPE}) AS group_closing",
    )
