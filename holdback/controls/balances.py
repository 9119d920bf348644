"""Consistency checks of stored balances against movements, other balances and the chart of accounts.

Windows and collected lists operate on data already aggregated to one row per subaccount and month,
so their size is bounded by the period range regardless of the subaccount's row count.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    lead,
    left,
    length,
    lit,
    map_from_entries,
    struct,
    when,
)

from holdback.functions.money import total
from holdback.functions.periods import calendar_months, next_month
from holdback.operators.filters import filter_present
from holdback.operators.lines import deduplicate_lines, filter_tax_rows
from holdback.schemas import LEDGER_KEY, SUBACCOUNT_KEY, TOTAL_TYPE, WIDE_TOTAL_TYPE
from holdback.settings import DEFAULTS, Settings
from holdback.sources.ledger import Source, open_ledger


def aggregate_monthly_balances(
    balances: DataFrame, months: list[int], settings: Settings
) -> DataFrame:
    """Return the maximum opening and closing balance per withholding subaccount and month."""
    return (
        filter_present(filter_tax_rows(balances, settings), *SUBACCOUNT_KEY)
        .where(col("period").isin(months))
        .groupBy(*LEDGER_KEY)
        .agg(F.max("opening").alias("opening"), F.max("closing").alias("closing"))
    )


def balance_rollforward_breaks(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return withholding balances where opening plus the month's movements does not equal closing.

    ``problem`` is 'differs', 'incomplete' (a balance is null) or 'no_balance' (no row is stored).
    """
    ledger = open_ledger(spark, source)
    lines = filter_present(filter_tax_rows(ledger.movements, settings), *LEDGER_KEY)
    movement_totals = (
        deduplicate_lines(lines, *LEDGER_KEY, "amount")
        .groupBy(*LEDGER_KEY)
        .agg(total("amount").alias("moved"))
    )
    stored_balances = (
        filter_present(filter_tax_rows(ledger.balances, settings), *LEDGER_KEY)
        .distinct()
        .withColumn("stored", lit(True))
    )
    return (
        stored_balances.join(movement_totals, list(LEDGER_KEY), "full")
        .selectExpr(
            *LEDGER_KEY,
            "opening",
            "closing",
            "nvl(moved, 0) AS moved",
            f"CAST(closing - opening - nvl(moved, 0) AS {TOTAL_TYPE}) AS difference",
            """CASE WHEN stored IS NULL THEN 'no_balance'
                    WHEN difference IS NULL THEN 'incomplete'
                    WHEN difference <> 0 THEN 'differs' END AS problem""",
        )
        .where("problem IS NOT NULL")
    )


def balance_continuity_breaks(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return closing balances that do not carry forward to the next month's opening.

    ``problem`` is 'differs' or 'dropped' (a nonzero closing has no row in the next month).
    """
    months = calendar_months(*settings.period_range)
    period_window = Window.partitionBy(*SUBACCOUNT_KEY).orderBy("period")
    has_next_month = (
        lead("period").over(period_window).eqNullSafe(next_month(col("period")))
    )
    return (
        aggregate_monthly_balances(
            open_ledger(spark, source).balances, months, settings
        )
        .withColumns(
            {
                "continues": has_next_month,
                "later_opening": lead("opening").over(period_window),
            }
        )
        .where(col("period").isin(months[:-1]))
        .selectExpr(
            *LEDGER_KEY,
            "closing",
            "if(continues, later_opening, NULL) AS next_opening",
            f"CAST(nvl(next_opening, 0) - closing AS {TOTAL_TYPE}) AS difference",
            """CASE WHEN NOT continues AND closing <> 0 THEN 'dropped'
                    WHEN next_opening <> closing THEN 'differs' END AS problem""",
        )
        .where("problem IS NOT NULL")
    )


def dormant_balances(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return nonzero balances with no movement in the period, and how long each has been unchanged.

    The detail report omits these balances.
    """
    ledger = open_ledger(spark, source)
    months = calendar_months(
        min(settings.period_range[0], settings.period), settings.period
    )
    closing_by_period = map_from_entries(collect_list(struct("period", "closing")))
    nonzero_balances = (
        aggregate_monthly_balances(ledger.balances, months, settings)
        .groupBy(*SUBACCOUNT_KEY)
        .agg(closing_by_period.alias("history"), lit(months[::-1]).alias("months_back"))
        .withColumn("closing", col("history")[settings.period])
        .where("closing <> 0")
    )
    last_activity = (
        filter_present(filter_tax_rows(ledger.movements, settings), *SUBACCOUNT_KEY)
        .where(col("period") <= settings.period)
        .groupBy(*SUBACCOUNT_KEY)
        .agg(F.max("period").alias("last_moved"))
    )
    unchanged_flags_sql = (
        "transform(months_back, month -> history[month] <=> closing) || array(false)"
    )
    return (
        nonzero_balances.join(last_activity, list(SUBACCOUNT_KEY), "left")
        .where(~col("last_moved").eqNullSafe(settings.period))
        .withColumn(
            "months_unchanged",
            expr(f"int(array_position({unchanged_flags_sql}, false)) - 1"),
        )
        .withColumn(
            "unchanged_since", expr("element_at(months_back, months_unchanged)")
        )
        .select(
            *SUBACCOUNT_KEY,
            "closing",
            "unchanged_since",
            "months_unchanged",
            "last_moved",
        )
    )


def parent_balance_double_counts(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return parent accounts that have a stored balance in addition to their leaf accounts'.

    The summary report counts both.
    """
    group_keys = ["company_id", "chart_id", "period"]
    tax_balances = filter_tax_rows(open_ledger(spark, source).balances, settings)
    account_length = length("account")
    is_leaf = col("is_leaf")
    # Roll each leaf up to its prefix at every parent code length in the same company, chart and
    # period. Groups without parents drop out, and no parent-to-leaf join is needed.
    parent_lengths = collect_set(when(~is_leaf, account_length)).over(
        Window.partitionBy(*group_keys)
    )
    return (
        filter_present(tax_balances, *group_keys, "closing")
        .where(account_length <= settings.leaf_length)
        .groupBy(*group_keys, "account")
        .agg(total("closing").alias("closing"))
        .withColumn("is_leaf", account_length == settings.leaf_length)
        .withColumn(
            "levels", when(is_leaf, parent_lengths).otherwise(array(account_length))
        )
        .withColumn("level", explode("levels"))
        .groupBy(*group_keys, left("account", "level").alias("account"))
        .agg(
            F.sum(when(~is_leaf, col("closing"))).cast(TOTAL_TYPE).alias("own_closing"),
            total(when(is_leaf, col("closing"))).alias("leaf_closing"),
            count_if(is_leaf).alias("leaf_count"),
        )
        .where("own_closing IS NOT NULL AND leaf_count > 0")
        .withColumn("is_total", expr("own_closing = leaf_closing"))
    )


def repeated_balance_keys(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return duplicate balance keys. The detail report counts their movements once per balance row."""
    ledger = open_ledger(spark, source)
    duplicate_keys = (
        filter_present(ledger.balances, *LEDGER_KEY)
        .groupBy(*LEDGER_KEY, "opening", "closing")
        .count()
        .groupBy(*LEDGER_KEY)
        .agg(F.sum("count").alias("row_count"), count("*").alias("version_count"))
        .where("row_count > 1")
    )
    movement_totals = ledger.movements.groupBy(*LEDGER_KEY).agg(
        count("*").alias("line_count"), total("amount").alias("moved")
    )
    return (
        duplicate_keys.join(movement_totals, list(LEDGER_KEY), "left")
        .fillna({"line_count": 0, "moved": 0})
        .withColumn(
            "counted_again", expr("moved * (row_count - 1)").cast(WIDE_TOTAL_TYPE)
        )
    )
