"""Reconciliation of the reports against each other and against the ledger."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    length,
    when,
)

from holdback.functions.accounts import account_number
from holdback.functions.money import round_to_thousand, total
from holdback.operators.aggregates import DETAIL_GROUP_KEYS
from holdback.operators.filters import filter_equal
from holdback.operators.joins import (
    attach_account_rules,
    join_accounts,
    join_companies,
    filter_matching_rules,
)
from holdback.operators.lines import filter_tax_rows
from holdback.operators.merges import merge_companies
from holdback.plans.detail import (
    filter_to_filer_scope,
    join_movements_to_balances,
    withholding_detail,
)
from holdback.plans.payables import normalize_payables
from holdback.plans.summary import company_summary
from holdback.schemas import TOTAL_TYPE
from holdback.settings import DEFAULTS, Settings
from holdback.sources.ledger import Ledger, Source, open_ledger

# The summary is rounded to thousands, so it may differ from an exact total by this much.
ROUNDING_TOLERANCE = 500

BRIDGE_CAUSES = (
    "rounding",
    "summary_exclusions",
    "detail_exclusions",
    "parent_accounts",
    "unruled_labels",
    "idle_balances",
    "missing_balances",
    "rollforward_breaks",
    "repeated_balances",
    "merges",
)


def _null_safe_diff(left_col: str, right_col: str) -> Column:
    return F.expr(f"nvl({left_col}, 0) - nvl({right_col}, 0)").cast(TOTAL_TYPE)


def _is_false_or_null(condition: Column) -> Column:
    """Return true where ``condition`` is false or null, i.e. where a filter would drop the row."""
    return ~condition.eqNullSafe(True)


def summary_detail_reconciliation(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each company's summary balance with its detail total."""
    ledger = open_ledger(spark, source)
    summary = company_summary(spark, ledger, settings)
    detail_totals = (
        withholding_detail(spark, ledger, settings)
        .groupBy("company_id")
        .agg(
            total("balance").alias("detail_balance"),
            count("*").alias("detail_rows"),
            count_if(isnull("balance")).alias("open_rows"),
        )
    )
    status = (
        when(isnull("detail_balance"), "summary_only")
        .when(isnull("summary_balance"), "detail_only")
        .when(F.abs("difference") <= ROUNDING_TOLERANCE, "agrees")
        .otherwise("differs")
    )
    return (
        summary.selectExpr("company_id", "balance AS summary_balance")
        .join(detail_totals, "company_id", "full")
        .fillna({"detail_rows": 0, "open_rows": 0})
        .withColumn("difference", _null_safe_diff("summary_balance", "detail_balance"))
        .withColumn("status", status)
    )


def summary_detail_bridge(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down the difference between each company's summary balance and detail total by cause.

    ``summary_balance`` plus the cause columns equals ``detail_balance`` exactly. A company missing
    from a report counts as 0 there. The causes, in order:

    - ``rounding``: reverses the summary's rounding.
    - ``summary_exclusions``: adds the companies and accounts excluded only from the summary.
    - ``detail_exclusions``: removes the companies excluded only from the detail.
    - ``parent_accounts``: removes balances on non-leaf accounts.
    - ``unruled_labels``: removes balances on accounts without a rule.
    - ``idle_balances``: removes balances with no matching movement in the month.
    - ``missing_balances``: adjusts for rows where the opening, the closing or every amount is null.
    - ``rollforward_breaks``: adjusts for closings that differ from opening plus movements.
    - ``repeated_balances``: removes duplicate openings, which the detail counts only once.
    - ``merges``: transfers the totals of merged companies to their target.

    ``unreported_movement`` is not part of the bridge. It sums the movements missing from both
    reports because their key has no stored opening.
    """
    ledger = open_ledger(spark, source)
    bridge = (
        _build_summary_bridge(ledger, settings)
        .unionByName(_build_detail_bridge(ledger, settings), allowMissingColumns=True)
        .groupBy("company_id")
        .agg(
            *(
                total(name).alias(name)
                for name in (
                    "summed",
                    *BRIDGE_CAUSES[1:],
                    "detail_balance",
                    "unreported_movement",
                )
            )
        )
        .withColumn("summary_balance", round_to_thousand(col("summed")))
        .withColumn("rounding", _null_safe_diff("summed", "summary_balance"))
    )
    amount_cols = (
        "summary_balance",
        *BRIDGE_CAUSES,
        "detail_balance",
        "unreported_movement",
    )
    has_nonzero_amount = " OR ".join(f"{name} <> 0" for name in amount_cols)
    return bridge.where(has_nonzero_amount).select("company_id", *amount_cols)


def _build_summary_bridge(ledger: Ledger, settings: Settings) -> DataFrame:
    """Compute the adjustments from the summary's closing balances to those in the detail's scope.

    All in-scope closings are subtracted as ``idle_balances`` here, and :func:`_build_detail_bridge`
    adds back those that have movements.
    """
    period_balances = filter_equal(
        filter_tax_rows(ledger.balances, settings), {"period": settings.period}
    )
    closings = period_balances.groupBy("company_id", "chart_id", "account").agg(
        total("closing").alias("closing")
    )
    companies = filter_equal(
        ledger.companies, {"filer_tax_id": settings.require_filer()}
    )
    enriched_closings = attach_account_rules(
        join_companies(closings, companies, "inner"),
        ledger.accounts,
        ledger.tax_rules,
        "left",
    )
    company_id = col("company_id")
    closing = col("closing")
    in_account_range = account_number(col("account")).between(
        *settings.summary_account_range
    )
    in_summary = ~(
        _is_false_or_null(in_account_range)
        | company_id.isin(list(settings.summary_excluded))
    )
    is_detail_excluded = company_id.isin(list(settings.detail_excluded))
    exclusion_reason = (
        when(
            is_detail_excluded | ~company_id.between(*settings.detail_company_range),
            "detail_exclusions",
        )
        .when(length("account") != settings.leaf_length, "parent_accounts")
        .when(isnull("rule_no"), "unruled_labels")
    )
    return enriched_closings.select(
        "company_id",
        when(in_summary, closing).alias("summed"),
        when(~in_summary & exclusion_reason.isNull(), closing).alias(
            "summary_exclusions"
        ),
        *(
            when(in_summary & (exclusion_reason == cause), -closing).alias(cause)
            for cause in ("detail_exclusions", "parent_accounts", "unruled_labels")
        ),
        when(exclusion_reason.isNull(), -closing).alias("idle_balances"),
    )


def _build_detail_bridge(ledger: Ledger, settings: Settings) -> DataFrame:
    """Compute the adjustments from the closing balances the detail joins to the balances it reports."""
    movement_totals = (
        join_movements_to_balances(filter_to_filer_scope(ledger, settings))
        .groupBy(*DETAIL_GROUP_KEYS)
        .agg(
            F.sum("amount").cast(TOTAL_TYPE).alias("moved"),
            F.sum("copies").alias("copies"),
        )
    )
    detail_rows = filter_matching_rules(
        join_accounts(movement_totals, ledger.accounts), ledger.tax_rules
    ).selectExpr(
        "*",
        "moved + opening AS balance",
        f"CAST(opening * copies AS {TOTAL_TYPE}) AS openings",
        f"CAST(closing * copies AS {TOTAL_TYPE}) AS closings",
        "balance IS NOT NULL AND closings IS NOT NULL AS complete",
    )
    amount_exprs = {
        "idle_balances": "closings",
        "missing_balances": "if(complete, 0, nvl(balance, 0) - nvl(closings, 0))",
        "rollforward_breaks": "openings + moved - closings",
        "repeated_balances": "if(complete, opening - openings, 0)",
        "unreported_movement": "if(opening IS NULL, moved, 0)",
    }
    company_totals = detail_rows.groupBy("company_id", "company_name").agg(
        *(total(F.expr(expr)).alias(name) for name, expr in amount_exprs.items()),
        total("balance").alias("balance"),
    )
    # Transfer each company's total to its merge target. An unmerged company is its own target.
    return (
        merge_companies(
            company_totals.withColumn("own_id", col("company_id")), settings.merges
        )
        .selectExpr("*", "explode(array(true, false)) AS gives")
        .selectExpr(
            "if(gives, own_id, company_id) AS company_id",
            *(f"if(gives, {name}, 0) AS {name}" for name in amount_exprs),
            "if(gives, -balance, balance) AS merges",
            "if(gives, 0, balance) AS detail_balance",
        )
    )


def payables_ledger_reconciliation(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the payables total with the amount owed in the ledger for each withholding account."""
    ledger = open_ledger(spark, source)
    payables_totals = (
        filter_tax_rows(normalize_payables(ledger.payables), settings)
        .groupBy("account")
        .agg(total("amount").alias("payables_amount"))
    )
    company = settings.require_payables_company()
    balance_filters = {
        "company_id": company.company_id,
        "chart_id": company.chart_id,
        "period": settings.period,
    }
    ledger_totals = (
        filter_equal(filter_tax_rows(ledger.balances, settings), balance_filters)
        .groupBy("account")
        .agg(total(-col("closing")).alias("ledger_amount"))
    )
    status = (
        when(isnull("ledger_amount"), "payables_only")
        .when(isnull("payables_amount"), "ledger_only")
        .when(col("difference") == 0, "agrees")
        .otherwise("differs")
    )
    return (
        payables_totals.join(ledger_totals, "account", "full")
        .withColumn("difference", _null_safe_diff("payables_amount", "ledger_amount"))
        .withColumn("status", status)
    )


def detail_exclusion_funnel(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count lines by the first detail report filter that drops them, or as 'kept' if none does."""
    ledger = open_ledger(spark, source)
    company_id = col("company_id")
    account = col("account")
    pre_join_reason = (
        when(_is_false_or_null(col("period") == settings.period), "period")
        .when(_is_false_or_null(account.startswith(settings.account_prefix)), "prefix")
        .when(length(account) != settings.leaf_length, "not_leaf")
        .when(
            _is_false_or_null(company_id.between(*settings.detail_company_range)),
            "company_range",
        )
    )
    # Most lines can be classified without a join, so pre-aggregate those per company, not account.
    is_unclassified = isnull("own_reason")
    line_totals = (
        ledger.movements.withColumn("own_reason", pre_join_reason)
        .groupBy(
            "own_reason",
            "company_id",
            when(is_unclassified, account).alias("account"),
            when(is_unclassified, col("chart_id")).alias("chart_id"),
        )
        .agg(count("*").alias("lines"), F.sum("amount").alias("amount"))
    )
    reason = (
        when(~is_unclassified, col("own_reason"))
        .when(
            _is_false_or_null(col("filer_tax_id") == settings.require_filer()), "filer"
        )
        .when(isnull("description"), "no_description")
        .when(isnull("rule_no"), "no_rule")
        .when(company_id.isin(list(settings.detail_excluded)), "excluded")
        .otherwise("kept")
    )
    joined = join_companies(line_totals, ledger.companies)
    return (
        attach_account_rules(joined, ledger.accounts, ledger.tax_rules, "left")
        .groupBy(reason.alias("reason"))
        .agg(
            F.sum("lines").alias("line_count"),
            count_distinct("company_id").alias("company_count"),
            total("amount").alias("amount"),
        )
    )
