"""The close package: both reports, computed once and written in multiple formats."""

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from holdback.errors import SettingsError
from holdback.functions.money import total
from holdback.plans.close import save_company_workbooks
from holdback.plans.detail import build_detail_for_periods
from holdback.plans.summary import company_summary
from holdback.schemas import DETAIL_HEADERS, SUMMARY_HEADERS, WIDE_TOTAL_TYPE
from holdback.settings import DEFAULTS, Settings
from holdback.sinks.datasets import PERIOD_COLUMN, write_by_period
from holdback.sources.ledger import Source, open_ledger
from holdback.storage.publish import replacing
from holdback.storage.scratch import materialize, resolve_output_folder

FORMATS = ("parquet", "csv", "xlsx")
_HEADERS = {"detail": DETAIL_HEADERS, "summary": SUMMARY_HEADERS}


def close_package(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    formats: Sequence[str] = FORMATS,
) -> DataFrame:
    """Write the detail for a period range and the last period's summary in each requested format.

    Each report is materialized once, so the formats stay consistent even if lines are posted
    during the run. All output goes to the ``package`` folder, fully replacing the previous one.
    Returns its ``contents`` table: row counts and totals per format, report, period and company,
    computed by reading back the saved files.
    """
    start_period, end_period = settings.package_range
    if start_period > end_period:
        raise SettingsError(
            f"the package ends before it starts: {start_period} to {end_period}"
        )
    if not formats or not set(formats) <= set(FORMATS):
        raise SettingsError(
            f"a package has one or more of the formats {', '.join(FORMATS)}"
        )
    ledger = open_ledger(spark, source)
    reports = {
        "detail": materialize(
            build_detail_for_periods(ledger, settings, (start_period, end_period))
        ),
        "summary": materialize(company_summary(spark, ledger, settings)),
    }
    folder = f"{resolve_output_folder(spark, output, 'close')}/package"
    with replacing(spark, folder) as staging_folder:
        saved_dfs = (
            df.withColumns({"format": lit(fmt), "report": lit(name)})
            for fmt in dict.fromkeys(formats)
            for name, df in zip(
                reports,
                _save_reports(reports, f"{staging_folder}/{fmt}", fmt, end_period),
            )
        )
        contents_df = _compute_control_totals(
            reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), saved_dfs)
        )
        contents_df.write.parquet(f"{staging_folder}/contents")
    return spark.read.schema(contents_df.schema).parquet(f"{folder}/contents")


def _save_reports(
    reports: dict[str, DataFrame], folder: str, fmt: str, end_period: int
) -> Iterator[DataFrame]:
    """Write the reports in one format and yield each as read back, with its ``close_period``."""

    def with_close_period(df: DataFrame) -> DataFrame:
        period = col("period") if "period" in df.columns else lit(end_period)
        return df.withColumn(PERIOD_COLUMN, period)

    if fmt == "xlsx":
        _, *saved_dfs = save_company_workbooks(*reports.values(), folder)
        yield from map(with_close_period, saved_dfs)
        return
    for name, report_df in reports.items():
        headers = _HEADERS[name].values() if fmt == "csv" else report_df.columns
        export_df = with_close_period(report_df).toDF(*headers, PERIOD_COLUMN)
        saved_df = write_by_period(export_df, f"{folder}/{name}", fmt)
        yield saved_df.toDF(*report_df.columns, PERIOD_COLUMN)


def _compute_control_totals(saved_df: DataFrame) -> DataFrame:
    is_detail = col("report") == "detail"
    period = col(PERIOD_COLUMN).alias("period")
    return saved_df.groupBy("format", "report", period, "company_id").agg(
        count("*").alias("row_count"),
        count_if(isnull("balance")).alias("open_rows"),
        total("balance").alias("balance"),
        when(is_detail, total("base", WIDE_TOTAL_TYPE)).alias("base"),
        when(is_detail, total("withheld")).alias("withheld"),
    )
