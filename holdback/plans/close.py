"""Monthly close jobs that compute and write the detail and summary reports.

Every job is idempotent and returns its output as read back from storage.
"""

from dataclasses import replace
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit

from holdback.functions.money import total
from holdback.functions.periods import calendar_months
from holdback.operators.filters import project
from holdback.plans.detail import build_detail_for_periods, withholding_detail
from holdback.plans.summary import company_summary, build_summary_for_periods
from holdback.schemas import (
    DETAIL_HEADERS,
    SUMMARY_HEADERS,
    TOTAL_TYPE,
    WIDE_TOTAL_TYPE,
)
from holdback.settings import DEFAULTS, Settings
from holdback.sinks.datasets import (
    PERIOD_COLUMN,
    is_complete,
    read_report,
    report_folder,
    write_report_periods,
    write_reports,
)
from holdback.sinks.workbooks import Sheet, write_workbooks
from holdback.sources.ledger import Source, open_ledger
from holdback.sources.workbooks import read_saved_sheets
from holdback.storage.scratch import materialize, resolve_output_folder

DETAIL_SHEET = "Generico_Datos"
SUMMARY_SHEET = "Generico_Consolidado"


def monthly_close(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Write the month's detail and summary as Parquet; return their union, tagged by ``report``."""
    ledger = open_ledger(spark, source)
    reports = {
        "detail": withholding_detail(spark, ledger, settings),
        "summary": company_summary(spark, ledger, settings),
    }
    root = resolve_output_folder(spark, output, "close")
    write_reports(reports, root, settings.period)
    detail_df, summary_df = (
        read_report(spark, root, name, settings.period, report_df.schema).select(
            lit(name).alias("report"), "*"
        )
        for name, report_df in reports.items()
    )
    return detail_df.unionByName(summary_df, allowMissingColumns=True)


def detail_csv_export(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Write the month's detail as CSV with the report headers, preserving values exactly."""
    export_df = project(withholding_detail(spark, source, settings), DETAIL_HEADERS)
    root = resolve_output_folder(spark, output, "close")
    write_reports({"detail_csv": export_df}, root, settings.period, "csv")
    saved_df = read_report(
        spark, root, "detail_csv", settings.period, export_df.schema, "csv"
    )
    return saved_df.toDF(*DETAIL_HEADERS)


def monthly_close_workbooks(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Write a detail and summary workbook per company and return each one's control totals."""
    ledger = open_ledger(spark, source)
    reports = withholding_detail(spark, ledger, settings), company_summary(
        spark, ledger, settings
    )
    folder = report_folder(
        resolve_output_folder(spark, output, "close"), "workbooks", settings.period
    )
    workbooks_df, detail_df, summary_df = save_company_workbooks(*reports, folder)
    totals_df = _compute_control_totals(
        "file_path", workbooks_df, detail_df, summary_df
    )
    return workbooks_df.join(totals_df, "file_path").drop("file_path")


def save_company_workbooks(
    detail_df: DataFrame, summary_df: DataFrame, folder: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write a two-sheet workbook per company; return the file list and both reports read back."""
    sheets = [
        Sheet(DETAIL_SHEET, detail_df, DETAIL_HEADERS),
        Sheet(SUMMARY_SHEET, summary_df, SUMMARY_HEADERS),
    ]
    workbooks_df = write_workbooks(sheets, "company_id", folder, "company")
    saved_df = materialize(
        read_saved_sheets(workbooks_df, {sheet.name: sheet.schema for sheet in sheets})
    )
    sheet_names = (sheet.name for sheet in sheets)
    return workbooks_df, *(
        saved_df.dropna(subset=name).select("file_path", f"{name}.*")
        for name in sheet_names
    )


def close_backfill(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    months_per_pass: int = 12,
) -> DataFrame:
    """Backfill the incomplete months in the period range and return control totals per month.

    Complete months are skipped, so rerunning resumes an interrupted job. Each batch of months
    shares one pass over the ledger; a failure loses at most ``months_per_pass`` months of work.
    """
    ledger = open_ledger(spark, source)
    root = resolve_output_folder(spark, output, "close")
    months = calendar_months(*settings.period_range)
    pending_months = [
        month
        for month in months
        if not all(
            is_complete(spark, root, report_name, month)
            for report_name in ("detail", "summary")
        )
    ]
    for batch in batched(pending_months, months_per_pass):
        batch_range = batch[0], batch[-1]
        detail_df = build_detail_for_periods(ledger, settings, batch_range)
        summary_df = build_summary_for_periods(ledger, settings, batch_range)
        reports = {
            "detail": detail_df.withColumn(PERIOD_COLUMN, col("period")),
            "summary": summary_df.withColumnRenamed("period", PERIOD_COLUMN),
        }
        write_report_periods(reports, root, batch)

    def read_saved_report(report_name: str, schema_ddl: str) -> DataFrame:
        df = spark.read.schema(f"{schema_ddl}, {PERIOD_COLUMN} int").parquet(
            f"{root}/{report_name}"
        )
        return df.where(df[PERIOD_COLUMN].isin(months))

    totals_df = _compute_control_totals(
        PERIOD_COLUMN,
        spark.range(1).select(explode(lit(months)).alias(PERIOD_COLUMN)),
        read_saved_report("detail", f"base {WIDE_TOTAL_TYPE}, withheld {TOTAL_TYPE}"),
        read_saved_report("summary", "balance bigint"),
    )
    return totals_df.withColumnRenamed(PERIOD_COLUMN, "period").fillna(
        {"summary_balance": 0}
    )


def close_backfill_resume(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    first_run_months: int = 6,
) -> DataFrame:
    """Backfill the first ``first_run_months`` months, then resume with the rest in a second run.

    The second run determines the pending months from storage alone, as it would after a failure.
    """
    root = resolve_output_folder(spark, output, "close")
    months = calendar_months(*settings.period_range)[:first_run_months]
    close_backfill(
        spark, source, replace(settings, period_range=(months[0], months[-1])), root
    )
    return close_backfill(spark, source, settings, root)


def _compute_control_totals(
    key_col: str,
    expected_keys_df: DataFrame,
    detail_df: DataFrame,
    summary_df: DataFrame,
) -> DataFrame:
    """Return both reports' row counts and totals per expected key, including keys with no rows."""
    combined_df = (
        detail_df.selectExpr(key_col, "true AS in_detail", "base", "withheld")
        .unionByName(
            summary_df.selectExpr(key_col, "true AS in_summary", "balance"), True
        )
        .unionByName(expected_keys_df.select(key_col), True)
    )
    return combined_df.groupBy(key_col).agg(
        count("in_detail").alias("detail_rows"),
        count("in_summary").alias("summary_rows"),
        total("base", WIDE_TOTAL_TYPE).alias("base"),
        total("withheld").alias("withheld"),
        F.sum("balance").alias("summary_balance"),
    )
