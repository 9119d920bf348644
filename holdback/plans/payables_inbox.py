"""The end-to-end payables job: ingest workbooks from an inbox and write a report workbook.

The inbox is the ledger's ``inbox_files`` table. To use a real folder instead, pass
``Ledger(spark, location, inbox_files=read_folder(spark, folder))`` as the source.
"""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, nullif, struct, when

from holdback.errors import InputError
from holdback.operators.ordered import with_window_measures, running_count
from holdback.operators.sizing import prepare_skew_join_lookup
from holdback.plans.payables import payables_detail
from holdback.schemas import PAYABLES_HEADERS
from holdback.settings import DEFAULTS, Settings
from holdback.sinks.datasets import report_folder, write_reports
from holdback.sinks.workbooks import Sheet, write_workbooks
from holdback.sources.inbox import describe_files, file_name, select_files
from holdback.sources.ledger import Source, open_ledger
from holdback.sources.workbooks import workbook_scan
from holdback.storage.scratch import materialize, resolve_output_folder
from holdback.xlsx import MAX_ROWS

# Column headers of the payables sheet. They are in the second row, below a title row.
INPUT_HEADERS = {
    "party_tax_id": "NIT",
    "party_name": "VENDOR_NAME",
    "amount": "VALOR_DIST",
    "account": "CUENTA",
}
TITLE_ROWS = 1
REPORT_SHEET = "Sheet1"


def scan_payables(files_df: DataFrame, settings: Settings) -> DataFrame:
    """Parse workbooks into typed lines, with a ``problem`` row for each file that yields none.

    Text in a numeric column is parsed if it is a plain decimal number. Other text becomes null and
    increments the line's ``bad_cells``. Empty strings, which formulas can produce, count as blank.
    """
    cells_df = workbook_scan(
        files_df, settings.payables_sheet, TITLE_ROWS, INPUT_HEADERS
    )
    numeric_cols = {
        name: _parse_number(col(name)) for name in ("party_tax_id", "amount", "account")
    }
    bad_cell_count = sum(
        when((col(name)["text"] != "") & parsed_col.isNull(), 1).otherwise(0)
        for name, parsed_col in numeric_cols.items()
    )
    party_name = col("party_name")["text"]
    return cells_df.withColumns(
        {**numeric_cols, "party_name": party_name, "bad_cells": bad_cell_count}
    )


def _parse_number(cell: Column) -> Column:
    is_number = cell["is_number"] | cell["text"].rlike(r"^-?[0-9]+(\.[0-9]+)?\z")
    return when(is_number, cell["text"].try_cast("double"))


def get_rejected_records(scan_df: DataFrame) -> DataFrame:
    """Return the scanned files and lines excluded from the report, with the rejection reason."""
    return scan_df.where("problem IS NOT NULL OR bad_cells > 0").selectExpr(
        "file_path", "row_no", "coalesce(problem, 'bad_line') AS reason"
    )


def get_valid_lines(scan_df: DataFrame) -> DataFrame:
    """Return the scanned lines that passed validation."""
    return scan_df.where("problem IS NULL AND bad_cells = 0").select(*INPUT_HEADERS)


def deduplicate_files(files_df: DataFrame) -> DataFrame:
    """Return the oldest file's path per ``digest`` as ``original``, breaking ties by path."""
    oldest_path = F.min(struct("modified_at", "file_path"))["file_path"]
    return files_df.groupBy("digest").agg(oldest_path.alias("original"))


def select_payables_files(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the inbox's payables workbooks. ``copy_of`` flags duplicates that would double-count."""
    selected_df = select_files(
        open_ledger(spark, source).inbox_files, settings.payables_file_marker
    )
    metadata_df = materialize(describe_files(selected_df))
    return metadata_df.join(
        prepare_skew_join_lookup(deduplicate_files(metadata_df)), "digest"
    ).select(
        "file_path",
        file_name().alias("file_name"),
        "modified_at",
        "size_bytes",
        nullif("original", "file_path").alias("copy_of"),
    )


def payables_workbook_validation(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each inbox file's status: 'ok', 'bad_lines', or the reason it was skipped."""
    files_df = open_ledger(spark, source).inbox_files
    marker = settings.payables_file_marker
    status_df = (
        scan_payables(select_files(files_df, marker), settings)
        .groupBy("file_path", "problem")
        .agg(count("row_no").alias("lines"), expr("count_if(bad_cells > 0) AS bad"))
        .selectExpr(
            "file_path",
            "coalesce(problem, if(bad > 0, 'bad_lines', 'ok')) AS status",
            "if(problem <> 'empty', NULL, lines) AS line_count",
            "if(problem <> 'empty', NULL, bad) AS bad_lines",
        )
    )
    unmatched_df = files_df.where(~file_name().contains(marker))
    ignored_df = unmatched_df.selectExpr("file_path", "'ignored' AS status")
    return status_df.unionByName(ignored_df, allowMissingColumns=True)


def payables_workbook_lines(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Return the lines of all payables workbooks, each with its file path and row number.

    Unusable files and invalid lines are recorded in the ``payables_set_aside`` report.
    """
    selected_df = select_files(
        open_ledger(spark, source).inbox_files, settings.payables_file_marker
    )
    scan_df = materialize(scan_payables(selected_df, settings))
    root = resolve_output_folder(spark, output, "payables")
    write_reports(
        {"payables_set_aside": get_rejected_records(scan_df)}, root, settings.period
    )
    return scan_df.where("problem IS NULL").drop("problem")


def payables_workbook_report(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    max_rows: int = MAX_ROWS,
) -> DataFrame:
    """Compute the payables detail from the inbox, write it as workbooks and return its rows.

    Rows are sorted and roll over to a new workbook whenever a sheet is full. Unusable files and
    invalid lines are excluded and recorded in the ``payables_set_aside`` report.
    """
    ledger = open_ledger(spark, source)
    selected_df = select_files(ledger.inbox_files, settings.payables_file_marker)
    observation = Observation()
    scan_df = materialize(
        scan_payables(selected_df, settings).observe(observation, expr("count(*) AS n"))
    )
    scan_count = observation.get.get("n")
    if not scan_count:
        raise InputError(
            f"no file in the inbox has '{settings.payables_file_marker}' in its name"
        )
    root = resolve_output_folder(spark, output, "payables")
    write_reports(
        {"payables_set_aside": get_rejected_records(scan_df)}, root, settings.period
    )

    inbox_ledger = ledger.replace(payables=get_valid_lines(scan_df))
    detail_df = materialize(payables_detail(spark, inbox_ledger, settings))
    # The report has at most one row per input line, so skip row numbering if those fit one sheet.
    with_parts_df = (
        detail_df.withColumn("part", lit(1))
        if scan_count < max_rows
        else _assign_sheet_parts(detail_df, max_rows)
    )
    folder = report_folder(root, "payables_workbooks", settings.period)
    sheet = Sheet(REPORT_SHEET, with_parts_df, PAYABLES_HEADERS)
    within_row_limit = max_rows <= MAX_ROWS
    write_workbooks(
        [sheet], "part", folder, "payables", always=[1], known_to_fit=within_row_limit
    )
    return detail_df


def _assign_sheet_parts(detail_df: DataFrame, max_rows: int) -> DataFrame:
    """Assign a 1-based ``part`` in sort order so that each part and its header fit one sheet."""
    sort_cols = ["account", "party_tax_id", "party_name"]
    numbered_df = with_window_measures(
        detail_df, [], sort_cols, position=running_count()
    )
    return numbered_df.withColumn(
        "part", expr(f"(position - 1) DIV {max_rows - 1} + 1")
    )
