"""Test filing and control jobs on small synthetic datasets with hand-calculated results."""

from collections import Counter
from datetime import date, timedelta
from decimal import Decimal
from math import log10

import pytest

from holdback.catalog import BATCH_JOBS
from tests.compare import rows
from tests.ledgers import (
    BANK,
    EXPENSE,
    FEES,
    GOODS,
    MASTER_TABLES,
    BASE_TIMESTAMP,
    RETURNED,
    make_movement,
)

HOURS_PER_DAY = 24


@pytest.fixture
def run(spark, make_ledger):
    """Return a function that runs a batch job and collects the selected columns as sorted rows.

    The job reads the master tables, extended or overridden by the given tables.
    """

    def run_job(
        job_name: str, columns: str, options: dict | None = None, **tables: list
    ) -> list[tuple]:
        result_df = BATCH_JOBS[job_name](
            spark, make_ledger(**MASTER_TABLES | tables), **options or {}
        )
        return sorted(rows(result_df, *columns.split()).elements())

    return run_job


def make_remittance(movement_id: int, amount: int, **overrides: object) -> list[dict]:
    bank_line = make_movement(
        movement_id + 1,
        -amount,
        **overrides | {"voucher_id": movement_id, "account": BANK}
    )
    return [make_movement(movement_id, amount, **overrides), bank_line]


def test_reversal_matches_latest_open_line(run):
    lines = [
        make_movement(1, 5),
        make_movement(2, -5, 1),
        make_movement(3, -5, HOURS_PER_DAY),
        *make_remittance(20, 5, hours=HOURS_PER_DAY + 1),
    ]
    lines += [make_movement(4, 5, 2 * HOURS_PER_DAY)] * 2 + [
        make_movement(5, 5, 40 * HOURS_PER_DAY, period=202502),
        make_movement(6, 5, 41 * HOURS_PER_DAY),
    ]
    columns = "reversal_id original_id amount days_apart other_period"
    assert run("reversal_pairs", columns, movements=lines) == [
        (4, 3, 5, 1, False),
        (5, 2, 5, 40, True),
    ]


def test_payments_settle_opening_balance_then_lines_in_fifo_order(run):
    lines = [
        make_movement(1, -10),
        make_movement(2, -20, HOURS_PER_DAY),
        make_movement(3, -5, 31 * HOURS_PER_DAY),
        make_movement(4, 22, 32 * HOURS_PER_DAY),
    ]
    lines += [lines[0], make_movement(5, 99, 59 * HOURS_PER_DAY)]
    opening_balances = [(101, 14, FEES, 1, 202401, amount, 0) for amount in (-9, -4)]
    columns = "movement_id withheld open_amount age_days"
    actual = run(
        "unremitted_tax_ageing", columns, movements=lines, balances=opening_balances
    )
    assert actual == [(2, 20, 12, 58), (3, 5, 5, 28)]


OUTSTANDING_BALANCES = [
    (101, 14, FEES, 2, 202501, 0, -900),
    *[(101, 14, FEES, None, 202501, 0, -250)] * 2,
    (101, 14, GOODS, 1, 202501, 0, 0),
    (102, 14, FEES, 1, 202501, 0, -1400),
]


def test_rounding_allocation_breaks_ties_by_company_id(run):
    columns = "company_id exact_balance rounded allocated filer_total"
    assert run("rounding_allocation", columns, balances=OUTSTANDING_BALANCES) == [
        (101, -1400, -1000, -1000, -3000),
        (102, -1400, -1000, -2000, -3000),
    ]


def test_remittance_entry_clears_each_party_and_sums_to_zero(run):
    assert run(
        "remittance_entries",
        "company_id line_no kind party_id amount",
        balances=OUTSTANDING_BALANCES,
    ) == [
        (101, 1, "tax", None, 500),
        (101, 2, "tax", 2, 900),
        (101, 3, "bank", None, -1000),
        (101, 4, "rounding", None, -400),
        (102, 1, "tax", 1, 1400),
        (102, 2, "bank", None, -2000),
        (102, 3, "rounding", None, 600),
    ]


def test_excess_credit_is_carried_forward_until_exhausted(run):
    amount_by_period = {202401: -10, 202402: 30, 202404: -12, 202413: -25}
    lines = [
        make_movement(period, amount, period=period)
        for period, amount in amount_by_period.items()
    ]
    lines += make_remittance(1, 10, period=202402)
    columns = "period net_withheld credit_in payable credit_out"
    assert run("excess_credit_carryforward", columns, movements=lines) == [
        (202401, 10, 0, 10, 0),
        (202402, -30, 0, 0, 30),
        (202404, 12, 30, 0, 18),
        (202413, 25, 18, 7, 0),
    ]


def test_monetary_unit_sample_selects_line_once_per_sampling_point(run):
    lines = [
        make_movement(1, -1),
        make_movement(2, -1),
        make_movement(2, -1),
        make_movement(3, -3),
        make_movement(4, -995),
        make_movement(5, 50),
    ]
    sample = run("monetary_unit_sample", "movement_id cumulative", movements=lines)
    # The sampling points are the odd thousandths of the total withheld.
    assert Counter(sample) == {(1, 1): 1, (3, 5): 2, (4, 1000): 497}


def test_party_history_skips_noop_updates_and_leaves_gap_after_delete(run):
    timestamps = [BASE_TIMESTAMP + timedelta(n) for n in range(4)]
    updates = [
        (1, 1, timestamps[0], "U", "801", "ALFA", "J"),
        (3, 1, timestamps[1], "U", "801", "RENAMED", "J"),
        (2, 1, timestamps[1], "D"),
        (5, 1, timestamps[2], "D"),
        (4, 1, timestamps[3], "U", "801", "RENAMED", "J"),
    ]
    columns = "party_id version party_name valid_from valid_to"
    assert run("party_history", columns, party_updates=updates) == [
        (1, 1, "ALFA", None, timestamps[1]),
        (1, 2, "RENAMED", timestamps[1], timestamps[2]),
        (1, 3, "RENAMED", timestamps[3], None),
        (2, 1, "BETA", None, None),
    ]


ANNUAL_MOVEMENTS = [
    *[make_movement(1, -10, period=202401, party_id=2)] * 2,
    make_movement(2, -1, period=202413, party_id=2, account=GOODS),
    make_movement(3, 4, period=202405, party_id=2, account=RETURNED),
    *make_remittance(4, 10, period=202402, party_id=2),
    make_movement(6, -7, period=202403),
    make_movement(7, 7, period=202404),
    make_movement(8, -99, party_id=2),
]


def test_certificate_numbering_skips_party_with_fully_reversed_tax(run):
    columns = "certificate_no party_id rule_no base withheld certificate_total"
    assert run("withholding_certificates", columns, movements=ANNUAL_MOVEMENTS) == [
        (1, 2, 1, 100, 10, 7),
        (1, 2, 2, Decimal("12.50"), 1, 7),
        (1, 2, 3, 0, -4, 7),
    ]


def test_stated_check_digit_comes_from_latest_non_blank_form(run):
    # 801: weighted sum 8 * 13 + 1 * 3 = 107, 8 mod 11, check digit 3. 802: sum 110, check digit 0.
    parties = [
        (1, "801-7"),
        (2, " 0802.0"),
        (3, "801-7"),
        (4, "801-3"),
        (5, "X"),
        (6, "X"),
    ]
    next_day = BASE_TIMESTAMP + timedelta(1)
    forms = [(9, 1, BASE_TIMESTAMP, "5"), (1, 1, next_day, " 3"), (2, 1, next_day, " ")]
    forms += [(3, 2, next_day, "0"), (4, 2, next_day, "00"), (5, 5, next_day, "1")]
    columns = "party_id stated_digit expected_digit certificate_count"
    actual = run(
        "tax_id_check_digits",
        columns,
        parties=parties,
        party_tax_forms=forms,
        movements=ANNUAL_MOVEMENTS,
    )
    assert actual == [(2, "00", 0, 1), (3, "7", 3, 0), (5, "1", None, 0)]


def test_remittance_applies_to_previous_month(run):
    lines = [
        make_movement(1, -100, period=202411),
        *make_remittance(10, 100, period=202412),
    ]
    lines += [
        make_movement(2, -50, period=202412),
        make_movement(3, -20, period=202413),
        make_movement(4, 5, period=202412),
    ]
    lines += [*make_remittance(20, 60), make_movement(5, -8, period=202502)]
    columns = "period withheld remitted shortfall"
    assert run("remittance_shortfalls", columns, movements=lines) == [
        (202412, 65, 60, 5)
    ]


def test_benford_check_flags_amounts_all_starting_with_nine(run):
    lines = [make_movement(n, ("-0.09", "-950")[n % 2]) for n in range(110)] + [
        make_movement(-1, -9, company_id=102)
    ]
    # With all n amounts in one bin of probability p, the chi-square statistic is n / p - n.
    expected = (101, 110, round(110 / log10(10 / 9) - 110, 3), 9)
    columns = "company_id line_count chi_square excess_digit"
    assert run("first_digit_deviations", columns, movements=lines) == [expected]


def test_split_invoices_are_summed_within_seven_day_window(run):
    def make_expense(
        movement_id: int, amount: int, day: int, **overrides: object
    ) -> dict:
        return make_movement(
            movement_id, amount, (day - 1) * HOURS_PER_DAY, account=EXPENSE, **overrides
        )

    lines = [
        make_expense(1, 40, 1),
        make_expense(2, 20, 9, voucher_id=1),
        make_movement(3, -6, voucher_id=1),
    ]
    lines += [make_expense(4, 40, 7)] * 2 + [
        make_expense(5, 100, 7),
        make_expense(6, 59, 8),
        make_expense(7, -40, 7),
    ]
    columns = "last_day first_day invoice_count expense untaxed_count untaxed_expense"
    actual = run(
        "split_invoices", columns, {"minimum_base": Decimal(100)}, movements=lines
    )
    assert actual == [(date(2025, 1, 7), date(2025, 1, 1), 2, 100, 1, 40)]
