"""Check the controls that have no reference SQL statement."""

import re
from collections import Counter, defaultdict
from math import isfinite, sqrt
from statistics import mean

import pytest

from holdback import Ledger
from holdback.controls.audit import audit_sample_per_company
from holdback.controls.reconciliation import BRIDGE_CAUSES, summary_detail_bridge
from holdback.controls.vendors import unmatched_vendor_candidates
from holdback.statements import load_statement
from tests.compare import edit_distance, collect_records, rows, run_sql
from tests.ledgers import FEES, GOODS, MASTER_TABLES, make_movement


@pytest.mark.parametrize("ledger", ["tangled", "sample", "empty"])
def test_bridge_reconciles_summary_to_detail_exactly(spark, request, ledger):
    ledger_path = request.getfixturevalue(ledger)
    bridge = {
        row["company_id"]: row
        for row in collect_records(summary_detail_bridge(spark, ledger_path))
    }
    for row in bridge.values():
        assert (
            row["summary_balance"] + sum(row[c] for c in BRIDGE_CAUSES)
            == row["detail_balance"]
        )
    reconciliation = run_sql(
        ledger_path, load_statement("summary_detail_reconciliation")
    ).to_pylist()
    for column in ("summary_balance", "detail_balance"):
        expected = {
            row["company_id"]: row[column] for row in reconciliation if row[column]
        }
        assert {
            company: row[column] for company, row in bridge.items() if row[column]
        } == expected


def test_bridge_attributes_each_difference_to_its_cause(spark, make_ledger):
    duplicate_balance = (101, 14, FEES, 2, 202501, -8, -9)
    ledger_path = make_ledger(
        **MASTER_TABLES
        | {
            "companies": [
                (n, "POOLED" if n == 106 else "T", "900000001") for n in (101, 106, 110)
            ]
        },
        movements=[
            make_movement(1, -100),
            make_movement(2, -1, party_id=2),
            make_movement(3, -7, party_id=3),
            make_movement(4, -11, party_id=4),
            make_movement(5, -60, company_id=106),
        ],
        balances=[
            (101, 14, FEES, 1, 202501, 0, -130),
            duplicate_balance,
            duplicate_balance,
            (101, 14, FEES, 3, 202501, None, -7),
            (101, 14, "2519", None, 202501, 0, -2000),
            (101, 14, "251905050009", 1, 202501, 0, -300),
            (101, 14, GOODS, 1, 202501, -40, -40),
            (106, 14, FEES, 1, 202501, 0, -60),
            (110, 14, FEES, 1, 202501, 0, -5000),
        ],
    )
    bridge = {
        row.pop("company_id"): {name: value for name, value in row.items() if value}
        for row in collect_records(summary_detail_bridge(spark, ledger_path))
    }
    assert bridge == {
        101: {
            "summary_balance": -2000,
            "rounding": -495,
            "parent_accounts": 2000,
            "unruled_labels": 300,
            "idle_balances": 40,
            "missing_balances": 7,
            "rollforward_breaks": 30,
            "repeated_balances": 8,
            "detail_balance": -110,
            "unreported_movement": -18,
        },
        105: {"merges": -60, "detail_balance": -60},
        106: {"summary_exclusions": -60, "merges": 60},
        110: {"summary_balance": -5000, "detail_exclusions": 5000},
    }


@pytest.mark.parametrize("ledger", ["tangled", "sample", "empty"])
def test_vendor_candidates_match_brute_force(spark, request, ledger):
    ledger_path = request.getfixturevalue(ledger)

    def normalize_name(name):
        return re.sub(r"[ \t\r\n]+", " ", (name or "").upper()).strip(" ")

    def format_tax_id(number):
        return (
            str(int(number))
            if number and isfinite(number) and abs(number) < 1e18
            else "0"
        )

    parties = run_sql(ledger_path, "FROM parties").to_pylist()
    party_names = [
        (normalize_name(party["party_name"]), party["party_id"]) for party in parties
    ]
    registered_tax_ids = set(
        run_sql(ledger_path, load_statement("numbered_parties"))[
            "party_tax_id"
        ].to_pylist()
    )
    payables = run_sql(
        ledger_path, "FROM payables WHERE party_name IS NOT NULL"
    ).to_pylist()
    expected = Counter()
    for tax_id, name in {
        (format_tax_id(row["party_tax_id"]), row["party_name"]) for row in payables
    }:
        if tax_id not in registered_tax_ids:
            vendor_name = normalize_name(name)
            distances = [
                (edit_distance(vendor_name, other), party_id)
                for other, party_id in party_names
                if vendor_name and other
            ]
            candidates = [pair for pair in distances if pair[0] <= 2]
            distance, party_id = min(candidates, default=(None, None))
            expected[tax_id, name, len(candidates), party_id, distance] += 1
    assert rows(unmatched_vendor_candidates(spark, ledger_path)) == expected


@pytest.mark.parametrize("ledger", ["tangled", "sample"])
def test_audit_sample_is_unbiased_and_independent_of_row_order(spark, request, ledger):
    ledger_path = request.getfixturevalue(ledger)
    sql = f"FROM ({load_statement('tax_lines')}) WHERE amount < 0 AND company_id IS NOT NULL"
    population = defaultdict(dict)
    sampled = defaultdict(dict)
    for row in run_sql(ledger_path, f"{sql} ORDER BY movement_id").to_pylist():
        population[row["company_id"]][row["movement_id"]] = -row["amount"]

    result_df = audit_sample_per_company(spark, ledger_path)
    percentile_ranks = []
    for record in collect_records(result_df):
        movements = population[record["company_id"]]
        assert (record["population"], record["withheld"]) == (
            len(movements),
            movements[record["movement_id"]],
        )
        sampled[record["company_id"]][record["movement_id"]] = record["pick_no"]
        percentile_ranks.append(
            (list(movements).index(record["movement_id"]) + 0.5) / len(movements)
        )
    for company, movements in population.items():
        assert sorted(sampled[company].values()) == list(
            range(1, min(5, len(movements)) + 1)
        )
    assert abs(mean(percentile_ranks) - 0.5) <= 1.5 / sqrt(len(percentile_ranks))

    source = Ledger(spark, ledger_path)
    shuffled = source.replace(movements=source.movements.repartition(5, "amount"))
    assert rows(audit_sample_per_company(spark, shuffled)) == rows(result_df)
    assert rows(audit_sample_per_company(spark, source, seed=1)) != rows(result_df)
