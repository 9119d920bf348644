"""Tests for incremental table maintenance with duplicate, late and out-of-order batches."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from holdback import DEFAULTS, Ledger
from holdback.maintenance.detail_store import (
    create_monthly_store,
    create_multi_period_store,
)
from holdback.maintenance.load import movements_validated_load
from holdback.maintenance.register import party_register_upsert
from holdback.statements import load_statement
from holdback.storage.tables import Step
from tests.compare import assert_matches_sql, rows
from tests.failures import dying_before_commit
from tests.ledgers import FEES, GOODS, MASTER_TABLES, make_movement


def test_load_deduplicates_overlapping_and_repeated_extracts(spark, tangled, tmp_path):
    ledger = Ledger(spark, tangled)
    partial_extract = ledger.replace(
        movements=ledger.movements.where("movement_id < 700")
    )
    for extract in (partial_extract, ledger, ledger):
        loaded_df = movements_validated_load(spark, extract, output=str(tmp_path))
    assert_matches_sql(loaded_df, tangled, load_statement("movements_validated_load"))

    clean_df, rejected_df = (
        spark.read.parquet(f"{tmp_path}/movements/outcome={outcome}")
        for outcome in ("clean", "quarantine")
    )
    assert set(rows(clean_df, "status")) == {("loaded",)}
    assert ("loaded",) not in rows(rejected_df, "status")
    columns = ledger.movements.columns
    assert rows(clean_df, *columns) + rows(rejected_df, *columns) == rows(
        ledger.movements.distinct()
    )


def test_incremental_batches_match_full_recompute(spark, tangled, tmp_path):
    ledger = Ledger(spark, tangled)
    store = create_multi_period_store(ledger, DEFAULTS, str(tmp_path))
    for predicate in (
        "false",
        "amount < 0",
        "amount IS NULL",
        "amount >= 0",
        "amount < 0",
    ):
        store.apply(ledger.movements.where(predicate), Step(predicate))
    assert_matches_sql(store.read(), tangled, load_statement("detail_all_periods"))


def test_batch_deletes_and_reinserts_rows_only_in_affected_periods(
    spark, make_ledger, tmp_path
):
    location = make_ledger(
        **MASTER_TABLES,
        movements=[
            *[make_movement(1, -10)] * 2,
            make_movement(0, -3, period=202412),
            make_movement(2, 25),
            make_movement(3, -1),
        ],
        balances=[(101, 14, FEES, 1, period, -5, 0) for period in (202412, 202501)],
    )
    ledger = Ledger(spark, location)
    store = create_multi_period_store(ledger, DEFAULTS, str(tmp_path))
    batches = {"movement_id < 2": [-25], "movement_id = 2": [], "movement_id = 3": [-1]}
    for predicate, january_balances in {**batches, "false": [-1]}.items():
        store.apply(ledger.movements.where(predicate), Step(predicate))
        expected = [(202412, -8), *((202501, balance) for balance in january_balances)]
        assert rows(store.read(), "period", "balance") == Counter(expected)
    assert len(list(tmp_path.glob("*/detail/data/*/part=202412"))) == 1


def test_single_line_batch_writes_one_aggregate_and_one_detail_row(
    spark, tangled, make_ledger, tmp_path
):
    ledger = Ledger(spark, tangled)
    store = create_monthly_store(ledger, DEFAULTS, str(tmp_path))
    store.apply(ledger.movements, Step("all"))
    existing_files = set(tmp_path.rglob("*.parquet"))
    batch_location = make_ledger(
        movements=[make_movement(9000, -1, company_id=102, account=GOODS, party_id=77)]
    )
    store.apply(Ledger(spark, batch_location).movements, Step("one"))
    new_files = set(tmp_path.rglob("*.parquet")) - existing_files
    assert [pq.read_metadata(path).num_rows for path in new_files] == [1, 1]


def test_load_retry_after_crash_before_commit_writes_no_duplicates(
    spark, tangled, tmp_path
):
    with dying_before_commit(tmp_path):
        movements_validated_load(spark, tangled, output=str(tmp_path))
    loaded_df = movements_validated_load(spark, tangled, output=str(tmp_path))
    assert_matches_sql(loaded_df, tangled, load_statement("movements_validated_load"))


def test_partially_applied_batch_resumes_without_double_counting(
    spark, tangled, tmp_path
):
    ledger = Ledger(spark, tangled)
    # The rules are read only after the batch's aggregates are stored, so this fails mid-batch.
    failing_rules = ledger.tax_rules.withColumn(
        "concept", expr("string(raise_error('cut short'))")
    )
    failing_store = create_multi_period_store(
        ledger.replace(tax_rules=failing_rules), DEFAULTS, str(tmp_path)
    )
    with pytest.raises(Exception, match="cut short"):
        failing_store.apply(ledger.movements, Step("all"))
    store = create_multi_period_store(ledger, DEFAULTS, str(tmp_path))
    store.apply(ledger.movements, Step("all"))
    assert_matches_sql(store.read(), tangled, load_statement("detail_all_periods"))


def test_upsert_handles_out_of_order_and_replayed_updates(spark, tangled, tmp_path):
    ledger = Ledger(spark, tangled)
    is_recent = "changed_at >= '2025-02-10'"
    for predicate in (is_recent, f"NOT {is_recent}", f"NOT {is_recent}"):
        source = ledger.replace(party_updates=ledger.party_updates.where(predicate))
        register_df = party_register_upsert(spark, source, output=str(tmp_path))
    assert_matches_sql(register_df, tangled, load_statement("party_register_upsert"))
