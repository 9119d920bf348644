"""Tests for reading valid and malformed payables workbooks. All files are synthetic."""

import os
import re
from collections import Counter
from pathlib import Path

import pytest

from holdback import Ledger
from holdback.errors import InputError
from holdback.plans.payables_inbox import (
    payables_workbook_lines,
    payables_workbook_report,
    payables_workbook_validation,
    select_payables_files,
)
from holdback.plans.steps import workbook_scan
from holdback.schemas import PAYABLES_HEADERS
from holdback.sinks.datasets import report_folder
from holdback.sources.inbox import read_folder
from holdback.sources.workbooks import read_saved_sheets
from holdback.statements import load_statement
from tests.compare import assert_matches_sql, explain_plan, rows, run_sql
from tests.ledgers import FEES, MASTER_TABLES, BASE_TIMESTAMP
from tests.spreadsheets import (
    HEADER,
    RawCell,
    make_payables_workbook,
    parse_sheets,
    make_workbook,
)

ACCOUNT = int(FEES)
SIMPLE_WORKBOOK = make_payables_workbook((801, "ALFA", 10, ACCOUNT))
CELLS_WITHOUT_REFS = RawCell(
    '<c><v>8.01E2</v></c><c t="str"><f>A1</f><v>FORMULA</v></c>'
    '<c t="b"><v>1</v></c><c t="e"><v>#N/A</v></c>'
)
REORDERED_SHEET = [
    [],
    ["CUENTA", "NOTE", "VALOR_DIST", "NIT", "VENDOR_NAME", "NIT"],
    [FEES, None, "-1.50", "0802", " BETA\n", 999],
    [],
    [None, "a remark only"],
    [None, None, None, None, 77],
    [ACCOUNT, None, "$ 5", "802-7", "BAD"],
]
FILES = {
    "plain": SIMPLE_WORKBOOK,
    "copy": SIMPLE_WORKBOOK,
    "shuffled": make_workbook(
        {"AP old": [["x"], HEADER, (1, "OLD", 1, 1)], "AP": REORDERED_SHEET}, True
    ),
    "unaddressed": make_payables_workbook([CELLS_WITHOUT_REFS]),
    "no lines": make_payables_workbook(),
    "other sheet": make_workbook({"ap": [["Title"], HEADER]}),
    "header first": make_workbook({"AP": [HEADER, (801, "ALFA", 10, ACCOUNT)]}),
    "header short": make_workbook({"AP": [["Title"], HEADER[:3], (801, "ALFA", 10)]}),
    "cut off": SIMPLE_WORKBOOK[: len(SIMPLE_WORKBOOK) // 2],
    "bad end": make_payables_workbook((801, "ALFA", 10, ACCOUNT), [RawCell("<c")]),
}


@pytest.fixture(scope="module")
def inbox(make_ledger):
    files = [
        (f"in/Movimiento AP {name}", BASE_TIMESTAMP, content)
        for name, content in FILES.items()
    ]
    ignored_files = [
        ("Movimiento AP/movimiento ap.xlsx", BASE_TIMESTAMP, SIMPLE_WORKBOOK)
    ]
    return make_ledger(**MASTER_TABLES, inbox_files=files + ignored_files)


def count_rows_by_short_name(df) -> Counter:
    return Counter(
        (path.split("AP ")[-1], *rest) for path, *rest in rows(df).elements()
    )


def test_validation_assigns_status_to_every_file(spark, inbox):
    assert count_rows_by_short_name(
        payables_workbook_validation(spark, inbox)
    ) == Counter(
        [
            ("plain", "ok", 1, 0),
            ("copy", "ok", 1, 0),
            ("shuffled", "bad_lines", 3, 1),
            ("unaddressed", "bad_lines", 1, 1),
            ("no lines", "empty", 0, 0),
            ("other sheet", "no_sheet", None, None),
            ("header first", "missing_header", None, None),
            ("header short", "missing_header", None, None),
            ("cut off", "unreadable", None, None),
            ("bad end", "unreadable", None, None),
            ("Movimiento AP/movimiento ap.xlsx", "ignored", None, None),
        ]
    )


@pytest.mark.parametrize("from_folder", [False, True])
def test_lines_are_cast_and_rejects_are_recorded(spark, inbox, tmp_path, from_folder):
    source = Ledger(spark, inbox)
    if from_folder:
        (tmp_path / "in/office").mkdir(parents=True)
        for name, content in FILES.items():
            (tmp_path / f"in/office/Movimiento AP {name}").write_bytes(content)
        source = source.replace(inbox_files=read_folder(spark, f"{tmp_path}/in"))

    assert (
        select_payables_files(spark, source).where("copy_of IS NOT NULL").count() == 1
    )
    lines_df = payables_workbook_lines(spark, source, output=str(tmp_path))
    assert count_rows_by_short_name(lines_df) == Counter(
        [
            ("plain", 3, 801, "ALFA", 10, ACCOUNT, 0),
            ("copy", 3, 801, "ALFA", 10, ACCOUNT, 0),
            ("shuffled", 3, 802, " BETA\n", -1.5, ACCOUNT, 0),
            ("shuffled", 6, None, "77", None, None, 0),
            ("shuffled", 7, None, "BAD", None, ACCOUNT, 2),
            ("unaddressed", 3, 801, "FORMULA", None, None, 2),
        ]
    )
    rejects = count_rows_by_short_name(
        spark.read.parquet(f"{tmp_path}/payables_set_aside")
    )
    assert rejects.total() == 8
    assert ("shuffled", 7, "bad_line", 202501) in rejects
    assert ("cut off", None, "unreadable", 202501) in rejects


def test_folder_and_table_sources_return_same_results(spark, make_ledger, tmp_path):
    files = {
        "_Movimiento AP 100%.xlsx": SIMPLE_WORKBOOK,
        "_late/.deep/.Movimiento AP #2?.xlsx": FILES["shuffled"],
        "Movimiento AP of no length.xlsx": b"",
        "backup.zip": b"",
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
        os.utime(tmp_path / name, (0, BASE_TIMESTAMP.timestamp()))
    folder_source = Ledger(spark, inbox_files=read_folder(spark, str(tmp_path)))
    table_source = make_ledger(
        inbox_files=[
            (f"file://{tmp_path}/{n}", BASE_TIMESTAMP, files[n]) for n in files
        ]
    )
    # Delete the non-matching file so that any attempt to open it fails.
    (tmp_path / "backup.zip").unlink()
    for job, expected_count in (
        (select_payables_files, 3),
        (payables_workbook_validation, 4),
    ):
        folder_rows = rows(job(spark, folder_source))
        assert (
            folder_rows == rows(job(spark, table_source))
            and folder_rows.total() == expected_count
        )


def test_large_inbox_is_parsed_without_shuffle(spark, inbox, as_if_large):
    assert "Exchange" not in explain_plan(workbook_scan(spark, inbox))


def test_empty_string_is_treated_as_blank_cell(spark, make_ledger):
    content = make_payables_workbook((None, None, "", None), ("", "ALFA", 10, ACCOUNT))
    location = make_ledger(inbox_files=[("Movimiento AP 1", BASE_TIMESTAMP, content)])
    lines_df = payables_workbook_lines(spark, location)
    assert count_rows_by_short_name(lines_df) == Counter(
        [("1", 4, None, "ALFA", 10, ACCOUNT, 0)]
    )


def test_missing_folder_raises_input_error(spark, tmp_path):
    with pytest.raises(InputError, match="there is no folder"):
        read_folder(spark, f"{tmp_path}/absent")


def test_raw_scan_returns_cells_as_strings(spark, inbox):
    scanned_rows = count_rows_by_short_name(workbook_scan(spark, inbox))
    assert ("shuffled", None, 7, "802-7", "BAD", "$ 5", FEES) in scanned_rows


def brute_force_lines(location: str) -> list[tuple]:
    def parse_number(cell):
        if isinstance(cell, str):
            return float(cell) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", cell) else None
        return cell

    lines = []
    for file in run_sql(location, "FROM inbox_files").to_pylist():
        is_complete_zip = b"PK\x05\x06" in file["file_bytes"][-22:]
        if "Movimiento AP" not in Path(file["file_path"]).name or not is_complete_zip:
            continue
        sheet = parse_sheets(file["file_bytes"]).get("AP", {})
        column_letters = {
            header: letter for letter, header in reversed(sheet.get(2, {}).items())
        }
        if not column_letters.keys() >= set(HEADER):
            continue
        for row_no, cells in sheet.items():
            tax_id, name, amount, account = raw_values = [
                cells.get(column_letters[h]) for h in HEADER
            ]
            if row_no > 2 and raw_values != [None] * 4:
                invalid_count = sum(
                    c is not None and parse_number(c) is None
                    for c in (tax_id, amount, account)
                )
                parsed_values = (
                    parse_number(tax_id),
                    name,
                    parse_number(amount),
                    parse_number(account),
                )
                lines.append((file["file_path"], row_no, *parsed_values, invalid_count))
    return lines


def test_sample_inbox_matches_reference_parser(spark, sample):
    lines = payables_workbook_lines(spark, sample).collect()
    assert Counter(map(tuple, lines)) == Counter(brute_force_lines(sample))


def test_report_matches_payables_detail_of_valid_lines(
    spark, sample, make_ledger, tmp_path
):
    master_tables = ("parties", "accounts", "tax_rules")
    reference_location = make_ledger(
        **{name: run_sql(sample, f"FROM {name}").to_pylist() for name in master_tables},
        payables=[line[2:6] for line in brute_force_lines(sample) if not line[6]],
    )
    folder = Path(report_folder(str(tmp_path), "payables_workbooks", 202501))
    for max_rows in (101, 1_048_576):
        report_df = payables_workbook_report(
            spark, sample, output=str(tmp_path), max_rows=max_rows
        )
        count = assert_matches_sql(
            report_df, reference_location, load_statement("payables_detail")
        )
        workbooks = [
            parse_sheets(path.read_bytes()) for path in sorted(folder.iterdir())
        ]
        rows_per_sheet = [
            len(sheet) - 1 for workbook in workbooks for sheet in workbook.values()
        ]
        assert rows_per_sheet == [max_rows - 1] * (count // (max_rows - 1)) + [
            count % (max_rows - 1)
        ]
        assert list(workbooks[0]["Sheet1"][1].values()) == list(
            PAYABLES_HEADERS.values()
        )
        saved_df = read_saved_sheets(
            read_folder(spark, str(folder)), {"Sheet1": report_df.schema}
        )
        assert rows(saved_df.select("Sheet1.*")) == rows(report_df)


def test_empty_report_is_still_written(spark, make_ledger, tmp_path):
    location = make_ledger(inbox_files=[("Movimiento AP", BASE_TIMESTAMP, b"")])
    assert payables_workbook_report(spark, location, output=str(tmp_path)).count() == 0
    assert [path.name for path in tmp_path.rglob("*.xlsx")] == ["payables-1.xlsx"]


def test_inbox_without_matching_file_raises_input_error(spark, empty):
    with pytest.raises(InputError, match="no file in the inbox has 'Movimiento AP'"):
        payables_workbook_report(spark, empty)
