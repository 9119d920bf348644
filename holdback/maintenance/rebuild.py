"""Recompute balances from movements, for use when stored balances are missing or incorrect."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    map_from_entries,
    struct,
)

from holdback.functions.money import total
from holdback.functions.periods import calendar_months, fold_year_end
from holdback.operators.filters import filter_present
from holdback.operators.lines import deduplicate_lines, filter_tax_rows
from holdback.schemas import LEDGER_KEY, SUBACCOUNT_KEY, TOTAL_TYPE
from holdback.settings import DEFAULTS, Settings
from holdback.sources.ledger import Source, open_ledger


def rebuild_monthly_balances(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return monthly opening balance, net movement and closing balance per withholding subaccount.

    Each series starts in the month of the subaccount's first movement, using the opening balance
    stored for that month. Later months with no movements are gap-filled.
    """
    ledger = open_ledger(spark, source)
    months = calendar_months(*settings.period_range)

    def filter_to_scope(facts: DataFrame) -> DataFrame:
        tax_rows = filter_present(filter_tax_rows(facts, settings), *SUBACCOUNT_KEY)
        return tax_rows.where(col("period").isin(months))

    lines = filter_to_scope(
        ledger.movements.withColumn("period", fold_year_end(col("period")))
    )
    active_months = (
        deduplicate_lines(lines, *LEDGER_KEY, "amount")
        .unionByName(filter_to_scope(ledger.balances), allowMissingColumns=True)
        .groupBy(*LEDGER_KEY)
        .agg(
            count("movement_id").alias("lines"),
            total("amount").alias("moved"),
            F.max("opening").alias("stored"),
        )
        .where("lines > 0")
    )
    # Each subaccount now has at most one row per month, so its map and window partition stay small.
    movements_by_month = map_from_entries(collect_list(struct("period", "moved")))
    running_window = Window.partitionBy(*SUBACCOUNT_KEY).orderBy("period")
    return (
        active_months.groupBy(*SUBACCOUNT_KEY)
        .agg(
            F.min("period").alias("first_month"),
            expr("nvl(min_by(stored, period), 0) AS start"),
            movements_by_month.alias("by_month"),
        )
        .withColumn("period", explode(lit(months)))
        .where("period >= first_month")
        .selectExpr(*LEDGER_KEY, "start", "nvl(by_month[period], 0) AS moved")
        .withColumn(
            "closing",
            (col("start") + F.sum("moved").over(running_window)).cast(TOTAL_TYPE),
        )
        .selectExpr(
            *LEDGER_KEY,
            f"CAST(closing - moved AS {TOTAL_TYPE}) AS opening",
            "moved",
            "closing",
        )
    )
