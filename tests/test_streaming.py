"""Test streaming jobs against reference results, with shuffled input, restarts and batch replay."""

import os
import random
import re
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from itertools import pairwise
from operator import itemgetter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from holdback import Ledger
from holdback.schemas import PARTY_FIELDS, SUBACCOUNT_KEY
from holdback.statements import load_statement
from holdback.storage.scratch import materialize
from holdback.streaming.base import StreamJob, watch_folder, watch_table
from holdback.streaming.inbox import PayablesInbox
from holdback.streaming.lookback import prune_to_ranges
from holdback.streaming.reports import (
    DailyWithholding,
    LiveDetail,
    LiveSummary,
    MovementIngest,
    PartyLatestState,
)
from holdback.streaming.vouchers import DoublePostingAlerts, VoucherTaxMatch
from tests.compare import (
    assert_matches_sql,
    explain_plan,
    collect_records,
    rows,
    run_sql,
    written_plans,
)
from tests.failures import dying_before_commit
from tests.ledgers import (
    EXPENSE,
    FEES,
    GOODS,
    MASTER_TABLES,
    BASE_TIMESTAMP,
    make_arrow_table,
    make_movement,
)
from tests.spreadsheets import make_payables_workbook


def query_records(ledger_path: str, sql: str) -> list[dict]:
    return run_sql(ledger_path, sql).to_pylist()


def deliver_and_process(job: StreamJob, records: list) -> None:
    """Write the records to a new file in the source directory and process all available input."""
    source_dir = Path(f"{job.root}-arrivals")
    source_dir.mkdir(exist_ok=True)
    file_name = f"{len(list(source_dir.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(job.input_table, records), source_dir / file_name)
    job.start(
        watch_table(job.spark, str(source_dir), job.input_table)
    ).awaitTermination()


def delete_last_commit(job: StreamJob) -> None:
    """Simulate a crash after a batch is written but before it is committed to the checkpoint."""
    commits_dir = Path(job.root, "checkpoint", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        path.unlink(missing_ok=True)


@pytest.fixture
def streamed(spark, tangled, tmp_path):
    """Return a function that runs a job over its full input table and returns the result.

    The input is shuffled and split into three batches, and the second batch is replayed.
    """

    def run_stream(job_type: type[StreamJob]):
        job = job_type(Ledger(spark, tangled), str(tmp_path))
        records = query_records(tangled, f"FROM {job.input_table}")
        random.Random(4).shuffle(records)
        deliver_and_process(job, records[0::3])
        deliver_and_process(job, records[1::3])
        delete_last_commit(job)
        deliver_and_process(job, records[2::3])
        return job.read()

    return run_stream


def test_ingest_writes_each_line_exactly_once(streamed, tangled):
    assert_matches_sql(streamed(MovementIngest), tangled, load_statement("tax_lines"))


def test_ingest_writes_each_line_exactly_once_after_failed_write(
    spark, tangled, tmp_path
):
    job = MovementIngest(Ledger(spark, tangled), str(tmp_path))
    with dying_before_commit(tmp_path):
        deliver_and_process(job, query_records(tangled, "FROM movements"))
    deliver_and_process(job, [])
    assert_matches_sql(job.read(), tangled, load_statement("tax_lines"))


def test_pruning_skips_rows_between_distant_ranges(spark, as_if_large):
    log_df = materialize(spark.range(10_000).toDF("at"))
    ranges_df = spark.sql(
        "VALUES (5L, 6L), (9990L, 9995L), (9991L, 9992L), (9994L, 9996L) t(since, until)"
    )
    pruned_df = prune_to_ranges(log_df, "at", ranges_df)
    assert sorted(at for (at,) in rows(pruned_df)) == [5, 6, *range(9990, 9997)]
    assert "Or(LessThanOrEqual(at,6),GreaterThanOrEqual(at,9990))" in explain_plan(
        pruned_df
    )


def test_pruning_merges_nearby_ranges_and_ignores_null_ranges(spark, as_if_large):
    log_df = materialize(spark.range(1_000).toDF("at"))
    ranges_df = spark.sql(
        "VALUES (1L, 1L), (4L, 5L), (NULL, NULL), (900L, 901L) t(since, until)"
    )
    pruned_df = prune_to_ranges(log_df, "at", ranges_df, grain=10)
    assert sorted(at for (at,) in rows(pruned_df)) == [1, 2, 3, 4, 5, 900, 901]


def test_inbox_rereads_partially_copied_file_once_complete(spark, tangled, tmp_path):
    job = PayablesInbox(Ledger(spark, tangled), f"{tmp_path}/out")
    path = tmp_path / "in/_Movimiento AP"
    path.parent.mkdir()
    for content in (b"", make_payables_workbook((801, "ALFA", 5, int(FEES)))):
        path.write_bytes(content)
        job.start(watch_folder(spark, str(path.parent))).awaitTermination()
    assert rows(job.files(), "status") == Counter([("unreadable",), ("read",)])
    assert rows(job.read()) == Counter([("801", "ALFA", FEES, 1, 5)])


def test_live_detail_matches_batch_detail(streamed, tangled):
    assert_matches_sql(
        streamed(LiveDetail), tangled, load_statement("withholding_detail")
    )


def test_live_summary_rounds_only_after_aggregation(streamed, tangled):
    filer_by_company = {
        c["company_id"]: c["filer_tax_id"]
        for c in query_records(tangled, "FROM companies")
    }
    totals = defaultdict(Decimal)
    for row in query_records(tangled, load_statement("filter_range")):
        filer_tax_id = filer_by_company.get(row["company_id"])
        if (
            filer_tax_id
            and row["period"] is not None
            and row["account"].startswith("2519")
        ):
            totals[row["company_id"], row["period"], filer_tax_id] += (
                row["closing"] or 0
            )
    expected = Counter(
        (*key, round(total, -3)) for key, total in totals.items() if total
    )
    assert rows(streamed(LiveSummary)) == expected


def test_live_summary_drops_company_when_exact_balance_is_zero(
    spark, make_ledger, tmp_path
):
    job = LiveSummary(Ledger(spark, make_ledger(**MASTER_TABLES)), str(tmp_path))
    for closing, expected_balances in ((-400, [0]), (400, []), (-1500, [-2000])):
        deliver_and_process(job, [(101, 14, FEES, 1, 202501, 0, closing)])
        assert [
            row["balance"] for row in collect_records(job.read())
        ] == expected_balances


def test_running_job_processes_files_regardless_of_age(spark, make_ledger, tmp_path):
    job = LiveSummary(Ledger(spark, make_ledger(**MASTER_TABLES)), f"{tmp_path}/out")
    (tmp_path / "in").mkdir()
    query = job.start(
        watch_table(spark, f"{tmp_path}/in", "balances"), every="100 milliseconds"
    )
    try:
        for file_number, mtime in enumerate((2e9, 1e9), start=1):
            path = tmp_path / f"{file_number}.parquet"
            pq.write_table(
                make_arrow_table("balances", [(101, 14, FEES, 1, 202501, 0, 1000)]),
                path,
            )
            os.utime(path, (mtime, mtime))
            path.rename(tmp_path / "in" / path.name)
            query.processAllAvailable()
            assert [row["balance"] for row in collect_records(job.read())] == [
                file_number * 1000
            ]
    finally:
        query.stop()


def test_daily_and_rolling_totals_aggregate_late_lines_by_event_time(streamed, tangled):
    joined_sql = f"FROM movements JOIN ({load_statement('ruled_accounts')}) USING (account, chart_id)"
    daily_totals = defaultdict(lambda: [0, 0, 0])
    for row in query_records(tangled, f"{joined_sql} WHERE amount < 0"):
        day = row["posted_at"].date()
        daily_totals[row["concept"], day][0] += 1
        daily_totals[row["concept"], day][1] -= row["amount"]
        for day_offset in range(7):
            daily_totals[row["concept"], day + timedelta(day_offset)][2] -= row[
                "amount"
            ]
    assert rows(streamed(DailyWithholding)) == Counter(
        (*k, *v) for k, v in daily_totals.items()
    )


def test_out_of_order_update_does_not_overwrite_newer_state(streamed, tangled):
    updates = query_records(tangled, "SELECT DISTINCT * FROM party_updates")
    update_counts = Counter(update["party_id"] for update in updates)
    latest_by_party = {}
    for update in sorted(updates, key=itemgetter("changed_at", "update_id")):
        party_id, is_deleted = update["party_id"], update["op"] == "D"
        values = (None if is_deleted else update[field] for field in PARTY_FIELDS)
        latest_by_party[party_id] = (
            update["update_id"],
            update["changed_at"],
            is_deleted,
            *values,
            update_counts[party_id],
        )
    assert rows(streamed(PartyLatestState)) == Counter(
        (k, *v) for k, v in latest_by_party.items()
    )


def test_voucher_match_appends_each_tax_expense_pair_once(
    streamed, tangled, as_if_large
):
    lines = query_records(
        tangled, "SELECT DISTINCT * FROM movements WHERE amount <> 0 AND account > ''"
    )
    taxes, expenses = (
        [r for r in lines if r["account"].startswith(p)] for p in ("2519", "5")
    )
    expected = Counter(
        (
            tax["movement_id"],
            expense["movement_id"],
            tax["voucher_id"],
            -tax["amount"],
            expense["amount"],
        )
        for tax in taxes
        for expense in expenses
        if tax["voucher_id"] == expense["voucher_id"]
    )
    pairs_df = streamed(VoucherTaxMatch)
    assert rows(pairs_df.drop("applied_rate")) == expected
    for pair in collect_records(pairs_df):
        assert pair["applied_rate"] == float(pair["withheld"]) / float(pair["expense"])


def test_voucher_match_first_batch_writes_only_sorted_lines_and_pairs(
    spark, empty, tmp_path
):
    job = VoucherTaxMatch(Ledger(spark, empty), str(tmp_path))
    expenses = [
        make_movement(10 + n, 50, account=EXPENSE, voucher_id=n) for n in range(3)
    ]
    with written_plans() as plans:
        deliver_and_process(job, expenses + [make_movement(n, -5) for n in range(3)])
    assert len(plans) == 2 and job.read().count() == 3
    assert (
        pq.read_table(f"{job.root}/lines")["is_tax"].to_pylist()
        == [False] * 3 + [True] * 3
    )


def test_voucher_match_ignores_duplicate_ids_nulls_and_empty_batches(
    spark, empty, tmp_path, as_if_large
):
    job = VoucherTaxMatch(Ledger(spark, empty), str(tmp_path))
    null_voucher_lines = [
        make_movement(8, -5, voucher_id=None),
        make_movement(9, 50, account=EXPENSE, voucher_id=None),
    ]
    deliver_and_process(
        job,
        [
            make_movement(1, -5),
            make_movement(1, -5),
            make_movement(3, None, voucher_id=1),
            *null_voucher_lines,
        ],
    )
    deliver_and_process(job, [])
    deliver_and_process(
        job,
        [
            make_movement(1, -7),
            make_movement(2, 50, account=EXPENSE, voucher_id=1),
            *null_voucher_lines,
        ],
    )
    assert rows(job.read()) == Counter([(1, 2, 1, 5, 50, 0.1)])


def test_alert_sessions_are_independent_of_batch_boundaries(streamed, tangled):
    lines_by_key = defaultdict(list)
    expected = Counter()
    sql = f"FROM ({load_statement('keyed_tax_lines')}) WHERE amount < 0 ORDER BY posted_at"
    for row in query_records(tangled, sql):
        lines_by_key[(*itemgetter(*SUBACCOUNT_KEY)(row), -row["amount"])].append(row)
    for key, lines in lines_by_key.items():
        sessions = [[lines[0]]]
        for previous_row, row in pairwise(lines):
            if row["posted_at"] - previous_row["posted_at"] >= timedelta(hours=72):
                sessions.append([])
            sessions[-1].append(row)
        for session in sessions:
            if (voucher_count := len({row["voucher_id"] for row in session})) > 1:
                expected[
                    (
                        *key,
                        session[0]["posted_at"],
                        session[-1]["posted_at"],
                        voucher_count,
                    )
                ] += 1
    assert expected and rows(streamed(DoublePostingAlerts)) == expected


def test_late_line_merges_two_alert_sessions(spark, empty, tmp_path):
    job = DoublePostingAlerts(Ledger(spark, empty), str(tmp_path))
    deliver_and_process(
        job, [make_movement(n, -5, hours) for n, hours in enumerate((0, 1, 73, 74))]
    )
    assert rows(job.read(), "voucher_count") == Counter({(2,): 2})
    deliver_and_process(job, [make_movement(9, -5, hours=30)])
    assert rows(job.read(), "first_at", "voucher_count") == Counter(
        [(BASE_TIMESTAMP, 5)]
    )


def test_alert_lookback_extends_beyond_session_gap(spark, empty, tmp_path, as_if_large):
    job = DoublePostingAlerts(Ledger(spark, empty), str(tmp_path))
    earlier_session = [
        make_movement(-1, -5, hours=-900),
        make_movement(-2, -5, hours=-899),
    ]
    deliver_and_process(
        job,
        earlier_session
        + [make_movement(n, -5, hours=70 * n, voucher_id=0) for n in range(6)],
    )
    deliver_and_process(job, [make_movement(9, -5, hours=400)])
    assert rows(job.read(), "first_at", "voucher_count") == Counter(
        [(earlier_session[0]["posted_at"], 2), (BASE_TIMESTAMP, 2)]
    )


def test_alerts_scan_history_once_per_batch(spark, empty, tmp_path):
    job = DoublePostingAlerts(Ledger(spark, empty), str(tmp_path))
    deliver_and_process(job, [make_movement(1, -5), make_movement(2, -5, hours=1)])
    with written_plans() as plans:
        deliver_and_process(job, [make_movement(3, -5, hours=2)])
    assert len(re.findall(r"PartitionFilters: .*batch#", "\n".join(plans))) == 1
    assert rows(job.read(), "first_at", "voucher_count") == Counter(
        [(BASE_TIMESTAMP, 3)]
    )


def test_alerts_ignore_duplicates_nulls_and_empty_batches(
    spark, empty, tmp_path, as_if_large
):
    job = DoublePostingAlerts(Ledger(spark, empty), str(tmp_path))
    lines_with_nulls = [
        make_movement(7, -5, party_id=None),
        make_movement(8, -5, posted_at=None),
        make_movement(9, -5, voucher_id=None),
    ]
    deliver_and_process(
        job,
        [
            make_movement(1, -5),
            make_movement(1, -5),
            make_movement(2, -5, hours=1),
            *lines_with_nulls,
        ],
    )
    deliver_and_process(job, [])
    deliver_and_process(
        job,
        [
            make_movement(1, -5),
            make_movement(3, -5, hours=2),
            make_movement(4, -5, hours=74),
            *lines_with_nulls,
        ],
    )
    assert rows(job.read(), "first_at", "last_at", "voucher_count") == Counter(
        [(BASE_TIMESTAMP, BASE_TIMESTAMP + timedelta(hours=2), 3)]
    )


def test_inbox_deduplicates_workbooks_and_records_file_status(spark, tangled, tmp_path):
    job = PayablesInbox(Ledger(spark, tangled), str(tmp_path))
    files = query_records(tangled, "FROM inbox_files")
    for batch_index, batch_files in enumerate((files[5:], files[:2], files[2:5])):
        for file in batch_files:
            path = tmp_path / "in" / file["file_path"]
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(file["file_bytes"])
        job.start(watch_folder(spark, f"{tmp_path}/in")).awaitTermination()
        if batch_index == 1:
            delete_last_commit(job)
    assert rows(job.read()) == Counter(
        [("801", "ALFA", FEES, 2, Decimal("15.01")), ("0", "NO ID", GOODS, 1, 1)]
    )
    assert rows(job.files(), "status", "bad_lines") == Counter(
        [("read", 1), ("read", 0), ("copy", None), ("copy", None), ("unreadable", 0)]
    )


@pytest.mark.parametrize(
    "job_type", [MovementIngest, LiveDetail, VoucherTaxMatch, PayablesInbox]
)
def test_empty_batch_produces_empty_result(spark, empty, tmp_path, job_type):
    job = job_type(Ledger(spark, empty), str(tmp_path))
    deliver_and_process(job, [])
    assert job.read().count() == 0
