"""Check the output written by the monthly close after reruns, failures and empty input."""

import csv
import random
from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit

from holdback import DEFAULTS, Ledger
from holdback.errors import SheetLimitError
from holdback.plans.close import (
    close_backfill,
    detail_csv_export,
    monthly_close,
    monthly_close_workbooks,
)
from holdback.plans.package import close_package
from holdback.schemas import DETAIL_HEADERS, SUMMARY_HEADERS
from holdback.sinks.datasets import (
    is_complete,
    read_report,
    report_folder,
    write_reports,
)
from holdback.sinks.workbooks import Sheet, write_workbooks
from holdback.sources.inbox import read_folder
from holdback.sources.workbooks import read_saved_sheets
from holdback.statements import load_statement
from tests.compare import assert_matches_sql, collect_records, rows, run_sql
from tests.spreadsheets import parse_sheets


def get_file_mtimes(directory) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


@pytest.fixture(scope="module")
def awkward_texts(spark):
    """Generate random synthetic strings from characters that often break escaping or encoding."""
    rng = random.Random(2)
    tokens = [*" \t\r\n,;\"'\\#<&=ñ😀\x00\x01\ufeff\u2028"]
    tokens += ["\r\n", "_x000D_", "_x", "0041", "_", "null"]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(4000)] + [
        None
    ] * 50
    columns = {
        "first": rng.sample(texts, len(texts)),
        "id": range(len(texts)),
        "last": texts,
    }
    return spark.createDataFrame(pa.table(columns))


def test_rerun_overwrites_only_its_own_period(spark, tangled, tmp_path):
    root = str(tmp_path)
    monthly_close(spark, tangled, replace(DEFAULTS, period=202412), root)
    december_mtimes = get_file_mtimes(root)
    monthly_close(spark, tangled, replace(DEFAULTS, filer_tax_id="900000002"), root)
    # Simulate a truncated file left by an interrupted run.
    Path(report_folder(root, "detail", 202501), "part-9.parquet").write_bytes(b"PAR1")

    rerun_df = monthly_close(spark, tangled, output=root)
    assert_matches_sql(rerun_df, tangled, load_statement("monthly_close"))
    assert december_mtimes.items() <= get_file_mtimes(root).items()


def test_previous_output_survives_failed_rerun_and_is_archived_on_overwrite(
    spark, tmp_path
):
    root, ids_df = str(tmp_path), spark.range(3)
    write_reports({"one": ids_df, "other": ids_df}, root, 202501)
    failing_df = ids_df.selectExpr("bigint(raise_error('disk lost')) AS id")
    with pytest.raises(Exception, match="disk lost"):
        write_reports({"one": ids_df.limit(1), "other": failing_df}, root, 202501)
    assert (
        is_complete(spark, root, "one", 202501)
        and spark.read.load(f"{root}/one").count() == 3
    )

    write_reports({"one": ids_df.limit(1)}, root, 202501)
    (archived_path,) = tmp_path.glob("one/_replaced/*/*")
    assert [
        spark.read.load(path).count() for path in (f"{root}/one", str(archived_path))
    ] == [1, 3]


def test_empty_reports_are_written_with_schema(spark, empty, tmp_path):
    monthly_close(spark, empty, output=str(tmp_path))
    for report, headers in (("detail", DETAIL_HEADERS), ("summary", SUMMARY_HEADERS)):
        stored_df = spark.read.parquet(report_folder(str(tmp_path), report, 202501))
        assert (stored_df.columns, stored_df.count()) == (list(headers), 0)


def test_backfill_resumes_after_failure_and_skips_completed_months(
    spark, tangled, tmp_path
):
    root = str(tmp_path)
    ledger = Ledger(spark, tangled)
    # Only the summary reads parent accounts, so this fails after the detail has been written.
    failing_expr = (
        "if(period > 202407 AND account = '2519', raise_error('disk lost'), closing)"
    )
    failing_ledger = ledger.replace(
        balances=ledger.balances.withColumn("closing", expr(failing_expr))
    )
    with pytest.raises(Exception, match="disk lost"):
        close_backfill(spark, failing_ledger, output=root, months_per_pass=7)
    assert is_complete(spark, root, "detail", 202407)
    assert not any(
        is_complete(spark, root, "detail", month) for month in (202408, 202501)
    )
    january_mtimes = get_file_mtimes(report_folder(root, "detail", 202401))
    # August has no rows, but stale output from an incomplete run must still be removed.
    stale_df = spark.read.parquet(report_folder(root, "detail", 202401))
    stale_df.write.parquet(report_folder(root, "detail", 202408), mode="append")

    resumed_df = close_backfill(spark, ledger, output=root)
    assert_matches_sql(resumed_df, tangled, load_statement("close_backfill_resume"))
    assert get_file_mtimes(report_folder(root, "detail", 202401)) == january_mtimes
    stored_df = spark.read.parquet(report_folder(root, "detail", 202501))
    assert_matches_sql(stored_df, tangled, load_statement("withholding_detail"))

    completed_mtimes = get_file_mtimes(root)
    close_backfill(spark, failing_ledger, output=root)
    assert get_file_mtimes(root) == completed_mtimes


def test_export_is_readable_by_standard_csv_reader(spark, tangled, tmp_path):
    exported = collect_records(detail_csv_export(spark, tangled, output=str(tmp_path)))
    party_names = []
    for path in tmp_path.rglob("*.csv"):
        with open(path, encoding="utf-8", newline="") as file:
            reader = csv.DictReader(file)
            assert reader.fieldnames == list(DETAIL_HEADERS.values())
            party_names += [record["NOMBRE_TERCERO"] for record in reader]
    assert sorted(party_names) == sorted(row["party_name"] or "" for row in exported)


def test_csv_round_trip_preserves_special_characters_nulls_and_empty_strings(
    spark, awkward_texts, tmp_path
):
    write_reports({"texts": awkward_texts}, str(tmp_path), 202501, "csv")
    stored_df = read_report(
        spark, str(tmp_path), "texts", 202501, awkward_texts.schema, "csv"
    )
    assert rows(stored_df) == rows(awkward_texts)


def test_workbook_round_trip_preserves_special_characters_nulls_and_empty_strings(
    spark, awkward_texts, tmp_path
):
    output_dir = f"{tmp_path}/año 2025"
    headers = {column: column.upper() for column in awkward_texts.columns}
    sheet = Sheet(
        "A & B", awkward_texts.withColumn("part", expr("id DIV 1500")), headers
    )
    assert write_workbooks([sheet], "part", output_dir, "texts").count() == 3
    stored_df = read_saved_sheets(
        read_folder(spark, output_dir), {sheet.name: sheet.schema}
    )
    assert rows(stored_df.select("`A & B`.*")) == rows(awkward_texts)


def test_writes_one_workbook_per_company_with_both_sheets(spark, tangled, tmp_path):
    manifest = collect_records(
        monthly_close_workbooks(spark, tangled, output=str(tmp_path))
    )
    expected = run_sql(tangled, load_statement("monthly_close")).to_pylist()
    output_dir = Path(report_folder(str(tmp_path), "workbooks", 202501))
    assert sorted(entry["company_id"] for entry in manifest) == sorted(
        {row["company_id"] for row in expected}
    )
    assert sorted(path.name for path in output_dir.iterdir()) == sorted(
        entry["file_name"] for entry in manifest
    )

    for entry in manifest:
        company_rows = [
            row for row in expected if row["company_id"] == entry["company_id"]
        ]
        expected_detail = [row for row in company_rows if row["report"] == "detail"]
        balances = [
            row["balance"] for row in company_rows if row["report"] == "summary"
        ]
        assert (entry["detail_rows"], entry["summary_rows"]) == (
            len(expected_detail),
            len(balances),
        )
        assert entry["summary_balance"] == next(iter(balances), None)
        for column in ("base", "withheld"):
            assert entry[column] == sum(row[column] or 0 for row in expected_detail)

        sheets = parse_sheets((output_dir / entry["file_name"]).read_bytes())
        assert list(sheets) == ["Generico_Datos", "Generico_Consolidado"]
        (detail_header, *detail_rows), (summary_header, *summary_rows) = (
            list(s.values()) for s in sheets.values()
        )
        assert list(detail_header.values()) == list(DETAIL_HEADERS.values())
        assert list(summary_header.values()) == list(SUMMARY_HEADERS.values())
        assert (
            sum(Decimal(str(cells.get("N", 0))) for cells in detail_rows)
            == entry["withheld"]
        )
        assert [cells["E"] for cells in summary_rows] == balances


def test_rerun_removes_stale_workbooks(spark, tangled, tmp_path):
    monthly_close_workbooks(spark, tangled, output=str(tmp_path))
    settings = replace(DEFAULTS, summary_excluded=(101, 102), detail_excluded=(102,))
    manifest = collect_records(
        monthly_close_workbooks(spark, tangled, settings, str(tmp_path))
    )
    summary_counts = {entry["company_id"]: entry["summary_rows"] for entry in manifest}
    assert summary_counts[101] == 0 and 102 not in summary_counts
    output_dir = Path(report_folder(str(tmp_path), "workbooks", 202501))
    assert {path.name for path in output_dir.iterdir()} == {
        entry["file_name"] for entry in manifest
    }


def test_task_failure_leaves_previous_workbook_intact(spark, tmp_path, monkeypatch):
    sheet = Sheet("ids", spark.range(1), {"id": "ID"})
    output_dir = tmp_path / "books"
    write_workbooks([sheet], "id", str(output_dir), "ids")
    original_mtimes = get_file_mtimes(output_dir)

    def fail_mid_write(stream, sheets):
        stream.write(b"PK")
        raise OSError("executor lost")

    monkeypatch.setattr("holdback.sinks.workbooks.write_workbook", fail_mid_write)
    with pytest.raises(Exception, match="executor lost"):
        write_workbooks([sheet], "id", str(output_dir), "ids")
    assert get_file_mtimes(output_dir) == original_mtimes
    assert list(tmp_path.rglob("*.xlsx")) == list(original_mtimes)


def test_reading_corrupt_workbook_raises(spark, tmp_path):
    # Simulate a truncated file.
    (tmp_path / "ids-0.xlsx").write_bytes(b"PK")
    files_df = read_folder(spark, str(tmp_path))
    with pytest.raises(Exception, match="ids-0.xlsx: unreadable"):
        read_saved_sheets(files_df, {"ids": spark.range(0).schema}).collect()


def test_sheet_over_row_limit_fails_before_writing(spark, tmp_path):
    sheet = Sheet(
        "ids", spark.range(1_048_576).withColumn("book", lit(7)), {"id": "ID"}
    )
    with pytest.raises(
        SheetLimitError, match="sheet ids for book 7 needs 1,048,577 rows"
    ):
        write_workbooks([sheet], "book", str(tmp_path), "ids")
    assert not get_file_mtimes(tmp_path)


def test_package_is_consistent_across_formats_when_ledger_changes(
    spark, tangled, tmp_path
):
    ledger = Ledger(spark, tangled)
    # The expression is nondeterministic, so every scan of the movements returns different amounts.
    volatile_amount = expr(
        "CAST(bigint(reflect('java.lang.System', 'nanoTime')) % 9973 AS decimal(18,2))"
    )
    volatile_ledger = ledger.replace(
        movements=ledger.movements.withColumn("amount", volatile_amount)
    )
    contents_df = close_package(spark, volatile_ledger, output=str(tmp_path))
    assert set(rows(contents_df.drop("format")).values()) == {3}
    summary_csv = next(
        (tmp_path / "package/csv/summary/close_period=202501").glob("*.csv")
    ).read_text()
    assert summary_csv.startswith("COD,NOM,NIT,CTA,SALD\n")

    close_package(spark, ledger, output=str(tmp_path), formats=["csv"])
    assert {path.name for path in (tmp_path / "package").iterdir()} == {
        "csv",
        "contents",
    }
