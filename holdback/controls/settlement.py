"""Settlement status of withheld amounts: reversed, remitted or outstanding."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    expr,
    isnotnull,
    least,
    lit,
    when,
)

from holdback.functions.money import total
from holdback.functions.periods import (
    calendar_months,
    fold_year_end,
    period_end,
    previous_month,
    utc_date,
)
from holdback.operators.filters import filter_equal, filter_present
from holdback.operators.lines import (
    deduplicate_lines,
    deduplicate_excluding_vouchers,
    find_remittance_vouchers,
    filter_tax_rows,
)
from holdback.operators.ordered import (
    with_window_measures,
    last_preceding_value,
    running_sum,
)
from holdback.operators.sizing import prepare_skew_join_lookup
from holdback.schemas import MONEY_TYPE, SUBACCOUNT_KEY
from holdback.settings import DEFAULTS, Settings
from holdback.sources.ledger import Source, open_ledger


def reversal_pairs(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pair each reversal with the latest unreversed withholding of the same subaccount and amount.

    Matching is LIFO, as in bracket matching: withholdings open and reversals close. A running sum
    assigns each line a nesting level, and the two kinds alternate within a level. Each reversal
    therefore matches the previous line on its level, or stays unmatched if there is none.
    """
    movements = open_ledger(spark, source).movements
    lines = filter_present(filter_tax_rows(movements, settings), *SUBACCOUNT_KEY).where(
        "amount <> 0"
    )
    columns = (*SUBACCOUNT_KEY, "amount", "period", "posted_at")
    lines = deduplicate_excluding_vouchers(
        lines, find_remittance_vouchers(movements, settings), *columns
    ).withColumns({"step": expr("if(amount < 0, 1, -1)"), "amount": F.abs("amount")})
    match_keys = (*SUBACCOUNT_KEY, "amount")
    order_cols = ("posted_at", "movement_id")
    # Reversals are rare, so filter to the amounts that have one before sorting.
    reversed_amounts = lines.where("step < 0").select(*match_keys).distinct()
    lines = lines.join(
        prepare_skew_join_lookup(reversed_amounts), list(match_keys), "left_semi"
    )
    lines_with_level = with_window_measures(
        lines, match_keys, order_cols, depth=running_sum("step")
    ).selectExpr(
        *match_keys,
        *order_cols,
        "step",
        "if(step > 0, depth, depth + 1) AS level",
        "struct(movement_id, posted_at, period) AS line",
    )
    return (
        with_window_measures(
            lines_with_level,
            (*match_keys, "level"),
            order_cols,
            original=last_preceding_value("line"),
        )
        .where("step < 0 AND original IS NOT NULL")
        .select(
            col("movement_id").alias("reversal_id"),
            col("original.movement_id").alias("original_id"),
            *match_keys,
            datediff(utc_date("posted_at"), utc_date("original.posted_at")).alias(
                "days_apart"
            ),
            expr("line.period IS DISTINCT FROM original.period").alias("other_period"),
        )
    )


def unremitted_tax_ageing(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return the withheld amounts outstanding at ``as_of``, with their age in days.

    ``as_of`` defaults to the end of the period range. A subaccount's debits are allocated FIFO:
    first to what it owed at the start of the range, then to its withholdings, oldest first. A line
    is outstanding to the extent that its running total exceeds those debits.
    """
    ledger = open_ledger(spark, source)
    first_period, last_period = settings.period_range
    cutoff = lit(as_of or period_end(last_period))
    lines = filter_present(filter_tax_rows(ledger.movements, settings), *SUBACCOUNT_KEY)
    lines = lines.where(col("posted_at") < cutoff)
    openings = filter_equal(
        filter_tax_rows(ledger.balances, settings), {"period": first_period}
    )
    net_debit = total("amount") + coalesce(F.max("opening"), lit(0))
    # Aggregate each subaccount's debits into one negative row. Its posted_at is null, so it sorts first.
    debit_totals = (
        deduplicate_lines(lines.where("amount > 0"), *SUBACCOUNT_KEY, "amount")
        .unionByName(
            filter_present(openings, *SUBACCOUNT_KEY), allowMissingColumns=True
        )
        .groupBy(*SUBACCOUNT_KEY)
        .agg((-net_debit).alias("withheld"))
        .where("withheld < 0")
    )
    credits = lines.where("amount < 0").withColumn("withheld", -col("amount"))
    timeline = deduplicate_lines(
        credits, *SUBACCOUNT_KEY, "withheld", "posted_at"
    ).unionByName(debit_totals, allowMissingColumns=True)
    order_cols = ("posted_at", "movement_id")
    return (
        with_window_measures(
            timeline, SUBACCOUNT_KEY, order_cols, uncovered=running_sum("withheld")
        )
        .where("uncovered > 0")
        .select(
            "movement_id",
            *SUBACCOUNT_KEY,
            col("withheld").cast(MONEY_TYPE),
            least("withheld", "uncovered").cast(MONEY_TYPE).alias("open_amount"),
            datediff(utc_date(cutoff), utc_date("posted_at")).alias("age_days"),
        )
    )


def remittance_shortfalls(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return company-months whose tax, net of reversals, differs from the next month's remittance.

    A negative ``shortfall`` is an overpayment. The last month of the period range is excluded
    because it is not due yet.
    """
    movements = open_ledger(spark, source).movements
    remittance_vouchers = find_remittance_vouchers(movements, settings).withColumn(
        "pays", lit(True)
    )
    lines = filter_present(filter_tax_rows(movements, settings), "company_id")
    is_remittance = isnotnull("pays")
    posting_month = fold_year_end(col("period"))
    return (
        deduplicate_lines(lines, "voucher_id", "company_id", "period", "amount")
        .join(remittance_vouchers, "voucher_id", "left")
        .withColumn(
            "period",
            when(is_remittance, previous_month(posting_month)).otherwise(posting_month),
        )
        .where(col("period").isin(calendar_months(*settings.period_range)[:-1]))
        .groupBy("company_id", "period")
        .agg(
            total(when(~is_remittance, -col("amount"))).alias("withheld"),
            total(when(is_remittance, col("amount"))).alias("remitted"),
            total(-col("amount")).alias("shortfall"),
        )
        .where("shortfall <> 0")
    )
