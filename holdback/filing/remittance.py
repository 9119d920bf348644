"""Journal entries that record the monthly tax remittance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, expr, lit

from holdback.filing.returns import rounding_allocation
from holdback.operators.filters import filter_equal
from holdback.operators.lines import filter_leaf_tax_rows
from holdback.operators.ordered import with_window_measures, running_count
from holdback.operators.skew import join_skewed
from holdback.schemas import SUBACCOUNT_KEY, TOTAL_TYPE
from holdback.settings import DEFAULTS, Settings
from holdback.sinks.datasets import read_report, write_reports
from holdback.sources.ledger import Source, open_ledger
from holdback.storage.scratch import materialize, resolve_output_folder

LINE_KINDS = ["tax", "bank", "rounding"]


def remittance_entries(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Write a balanced journal entry for each company's share of the monthly payment.

    Each entry clears the company's withholding balances per party and credits the bank with its
    share in whole thousands. A final line records the rounding difference. Debits are positive.
    """
    ledger = open_ledger(spark, source)
    period_balances = filter_equal(
        filter_leaf_tax_rows(ledger.balances, settings), {"period": settings.period}
    )
    # Materialize so that debits and credits come from the same snapshot of the balances.
    closing_balances = materialize(
        period_balances.groupBy("period", *SUBACCOUNT_KEY).agg(
            F.sum("closing").alias("closing")
        )
    )
    allocations = rounding_allocation(
        spark, ledger.replace(balances=closing_balances), settings
    )
    paying_companies = materialize(allocations.where("allocated < 0"))

    balances_to_clear = join_skewed(
        closing_balances, paying_companies.select("company_id"), ["company_id"], "semi"
    )
    settlement_lines = paying_companies.withColumns(
        {
            "bank": col("allocated").cast(TOTAL_TYPE),
            "rounding": expr("exact_balance - allocated").cast(TOTAL_TYPE),
        }
    ).unpivot("company_id", ["bank", "rounding"], "kind", "amount")
    lines = (
        balances_to_clear.selectExpr(
            *SUBACCOUNT_KEY,
            "'tax' AS kind",
            f"CAST(-closing AS {TOTAL_TYPE}) AS amount",
        )
        .unionByName(settlement_lines, allowMissingColumns=True)
        .where("amount <> 0")
        .withColumn("kind_no", array_position(lit(LINE_KINDS), col("kind")))
    )
    company_col, *subaccount_cols = SUBACCOUNT_KEY
    entries = with_window_measures(
        lines, [company_col], ["kind_no", *subaccount_cols], line_no=running_count()
    ).select(company_col, "line_no", "kind", *subaccount_cols, "amount")
    output_dir = resolve_output_folder(spark, output, "remittance")
    write_reports({"remittance_entries": entries}, output_dir, settings.period)
    return read_report(
        spark, output_dir, "remittance_entries", settings.period, entries.schema
    )
