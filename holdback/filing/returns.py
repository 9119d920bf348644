"""Monthly tax return lines, subtotals, payment allocation and amendments."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    greatest,
    grouping_id,
    isnull,
    lag,
    lit,
    when,
)

from holdback.functions.money import round_to_thousand, total
from holdback.functions.parties import party_class
from holdback.functions.periods import period_end
from holdback.operators.filters import filter_present
from holdback.operators.joins import join_filers
from holdback.operators.lines import (
    filter_leaf_tax_rows,
    deduplicate_excluding_vouchers,
    find_remittance_vouchers,
    filter_tax_rows,
)
from holdback.operators.merges import merge_companies
from holdback.operators.ordered import group_sum, with_window_measures, running_count
from holdback.plans.detail import (
    apply_rules,
    detail_all_periods,
    aggregate_detail_groups,
    filter_to_filer_scope,
    withholding_detail,
)
from holdback.schemas import TOTAL_TYPE, WIDE_TOTAL_TYPE
from holdback.settings import DEFAULTS, Settings
from holdback.sources.ledger import Source, open_ledger

FILING_DELAY = timedelta(days=4)


def tax_return_lines(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum base and tax per filer, period, concept and party class, then round to thousands.

    ``open_rows`` counts the detail rows with a null balance, which are excluded from the totals.
    """
    party_class_col = coalesce(party_class(col("party_type")), lit("OTHER")).alias(
        "party_class"
    )
    return (
        detail_all_periods(spark, source, settings)
        .groupBy("filer_tax_id", "period", "concept", party_class_col)
        .agg(
            count("*").alias("row_count"),
            count_if(isnull("balance")).alias("open_rows"),
            round_to_thousand(total("base", WIDE_TOTAL_TYPE)).alias("base"),
            round_to_thousand(total("withheld")).alias("withheld"),
        )
    )


def withholding_subtotals(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum the month's tax by party type per company and concept, with subtotals and grand total."""
    party_type = col("party_type")
    type_conditions = {
        "withheld_entities": party_type == "J",
        "withheld_individuals": party_type == "N",
        "withheld_undetermined": party_type == "F",
        "withheld_other": party_class(party_type).isNull(),
    }
    level = get(lit(["line", "company", "concept", "total"]), grouping_id().cast("int"))
    totals = (
        withholding_detail(spark, source, settings)
        .cube("company_id", "concept")
        .agg(
            level.alias("level"),
            count("*").alias("row_count"),
            total("base", WIDE_TOTAL_TYPE).alias("base"),
            total("withheld").alias("withheld"),
            *(
                total(when(condition, col("withheld"))).alias(name)
                for name, condition in type_conditions.items()
            ),
        )
    )
    return totals.select("level", *totals.drop("level").columns)


def detail_amendments(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    filed_at: datetime | None = None,
) -> DataFrame:
    """Return the month's detail rows that were added, removed or changed by postings since filing.

    ``filed_at`` defaults to four days after month end.
    """
    scoped_ledger = filter_to_filer_scope(open_ledger(spark, source), settings)
    posted_before_filing = col("posted_at") < (
        filed_at or period_end(settings.period) + FILING_DELAY
    )
    # Tag each line with the versions it belongs to, so both are computed in a single pass.
    versions = when(posted_before_filing, lit(["filed", "current"])).otherwise(
        lit(["current"])
    )
    scoped_ledger = scoped_ledger.replace(
        movements=scoped_ledger.movements.withColumn("version", explode(versions))
    )
    detail_rows = merge_companies(
        apply_rules(aggregate_detail_groups(scoped_ledger, ["version"]), scoped_ledger),
        settings.merges,
    )
    return (
        detail_rows.groupBy("company_id", "account", "party_tax_id")
        .agg(
            *(
                expr(f"sum(coalesce(withheld, 0)) FILTER (WHERE version = '{version}')")
                .cast(TOTAL_TYPE)
                .alias(f"{version}_withheld")
                for version in ("filed", "current")
            )
        )
        .where("filed_withheld IS DISTINCT FROM current_withheld")
        .selectExpr(
            "company_id",
            "account",
            "party_tax_id",
            """CASE WHEN filed_withheld IS NULL THEN 'added'
                    WHEN current_withheld IS NULL THEN 'removed'
                    ELSE 'changed' END AS change""",
            "filed_withheld",
            "current_withheld",
            f"CAST(nvl(current_withheld, 0) - nvl(filed_withheld, 0) AS {TOTAL_TYPE}) AS difference",
        )
    )


def rounding_allocation(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Allocate each filer's rounded payment across its companies in whole thousands.

    Independently rounded balances may not sum to the filer's total, so this uses the largest
    remainder method: round every balance down, then assign the remaining thousands to the
    companies with the largest remainders.
    """
    ledger = open_ledger(spark, source)
    balances = (
        filter_present(
            filter_leaf_tax_rows(ledger.balances, settings), "period", "closing"
        )
        .groupBy("period", "company_id")
        .agg(total("closing").alias("exact_balance"))
        .selectExpr(
            "*", "pmod(exact_balance, 1000) AS remainder", "-remainder AS largest_first"
        )
    )
    ranked = with_window_measures(
        join_filers(balances, ledger.companies),
        ["filer_tax_id", "period"],
        ["largest_first", "company_id"],
        position=running_count(),
        filer_exact=group_sum("exact_balance"),
        filer_remainder=group_sum("remainder"),
    ).withColumn("filer_total", round_to_thousand(col("filer_exact")))
    round_up_condition = (
        "position * 1000 <= filer_total - (filer_exact - filer_remainder)"
    )
    allocated = expr(f"exact_balance - remainder + if({round_up_condition}, 1000, 0)")
    return ranked.select(
        "filer_tax_id",
        "period",
        "company_id",
        "exact_balance",
        round_to_thousand(col("exact_balance")).alias("rounded"),
        allocated.cast("long").alias("allocated"),
        "filer_total",
    )


def excess_credit_carryforward(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the tax payable per company, party and period, carrying refunds forward as credit.

    Payments cannot be negative, so the cumulative amount paid is the running maximum of the running
    total, floored at 0. The credit is that amount minus the current running total.
    """
    movements = open_ledger(spark, source).movements
    required_cols = ("company_id", "party_id", "period", "amount")
    lines = filter_present(filter_tax_rows(movements, settings), *required_cols)
    monthly_totals = (
        deduplicate_excluding_vouchers(
            lines, find_remittance_vouchers(movements, settings), *required_cols
        )
        .groupBy("company_id", "party_id", "period")
        .agg(total(-col("amount")).alias("net_withheld"))
    )
    # Aggregation leaves one row per period, so window partitions stay small even for skewed keys.
    period_window = Window.partitionBy("company_id", "party_id").orderBy("period")
    zero = lit(0)
    cumulative_paid = greatest(F.max("running").over(period_window), zero)
    return (
        monthly_totals.withColumn("running", F.sum("net_withheld").over(period_window))
        .withColumn("credit_out", (cumulative_paid - col("running")).cast(TOTAL_TYPE))
        .withColumn("credit_in", coalesce(lag("credit_out").over(period_window), zero))
        .withColumn(
            "payable", expr("greatest(net_withheld - credit_in, 0)").cast(TOTAL_TYPE)
        )
        .select(*monthly_totals.columns, "credit_in", "payable", "credit_out")
    )
