"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql.functions import col, count, lit, spark_partition_id, when

from holdback import Ledger
from holdback.catalog import BATCH_JOBS, STEPS
from holdback.operators.lines import deduplicate_lines
from holdback.operators.sizing import (
    ROWS_PER_TASK,
    SMALL_INPUT_BYTES,
    prepare_skew_join_lookup,
    hint_shuffle_hash_if_small,
)
from holdback.operators.skew import join_skewed, sample_keys
from holdback.schemas import LEDGER_KEY
from holdback.session import session_options
from holdback.statements import load_statement, list_statement_names
from tests.compare import (
    SLOW_OPERATORS,
    assert_matches_sql,
    explain_plan,
    rows,
    count_scans,
    written_plans,
)

REPORTS = ("company_summary", "withholding_detail", "payables_detail")


def find_table_scan(plan: str, table: str) -> str:
    (scan,) = [node for node in plan.split("\n\n") if f"/{table}.parquet" in node]
    return scan


@pytest.mark.parametrize(
    "name", sorted(BATCH_JOBS.keys() - list_statement_names() - {"close_backfill"})
)
def test_job_without_sql_statement_has_no_slow_operators(spark, tangled, name):
    assert not SLOW_OPERATORS.search(explain_plan(BATCH_JOBS[name](spark, tangled)))


def test_detail_scans_each_fact_table_once_with_predicate_pushdown(spark, tangled):
    plan = explain_plan(BATCH_JOBS["withholding_detail"](spark, tangled))
    for table in ("movements", "balances"):
        for pushed_filter in (
            "EqualTo(period,202501)",
            "StartsWith(account,2519)",
            "(company_id,101)",
        ):
            assert pushed_filter in find_table_scan(plan, table)
    assert not re.search(
        "memo|posted_at|voucher_id|movement_id", find_table_scan(plan, "movements")
    )


def test_fact_table_partitioned_by_period_uses_partition_pruning(
    spark, tangled, tmp_path
):
    ledger = Ledger(spark, tangled)
    ledger.balances.write.partitionBy("period").parquet(f"{tmp_path}/balances.parquet")
    partitioned_ledger = Ledger(spark, str(tmp_path), companies=ledger.companies)
    scan = find_table_scan(
        explain_plan(BATCH_JOBS["company_summary"](spark, partitioned_ledger)),
        "balances",
    )
    assert re.search(r"PartitionFilters: .*period#\d+ = 202501", scan)


def test_bucketed_fact_tables_aggregate_and_join_without_shuffle(
    spark, tangled, as_if_large
):
    ledger = Ledger(spark, tangled)
    fact_tables = ("movements", "balances")
    for name in fact_tables:
        getattr(ledger, name).write.bucketBy(8, *LEDGER_KEY).saveAsTable(name)
    bucketed_ledger = ledger.replace(
        **{name: spark.table(name) for name in fact_tables}
    )
    detail_df = BATCH_JOBS["withholding_detail"](spark, bucketed_ledger)
    assert not re.search(
        r"hashpartitioning\([^)]*account#\d+, party_id", explain_plan(detail_df)
    )
    assert_matches_sql(detail_df, tangled, load_statement("withholding_detail"))


@pytest.mark.parametrize("name", REPORTS)
def test_report_does_not_force_broadcast_of_large_tables(
    spark, tangled, as_if_large, name
):
    assert "Broadcast" not in explain_plan(BATCH_JOBS[name](spark, tangled))


@pytest.mark.parametrize("name", ["top_parties_by_concept", "audit_sample_per_company"])
def test_top_n_limit_is_applied_before_shuffle(spark, tangled, name):
    assert re.search(
        r"row_number\(\), \d+, Partial", explain_plan(BATCH_JOBS[name](spark, tangled))
    )


def test_aqe_skew_join_applies_to_prepared_lookup_but_not_plain_aggregate(
    spark, as_if_large
):
    lines_df = spark.range(0, 90_000, 1, 6).selectExpr(
        "if(id % 10 > 0, 0, id) AS key", "xxhash64(id)"
    )
    totals_df = lines_df.groupBy("key").agg(count("*"))
    small_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_options(spark, small_thresholds):
        for right_df, expect_skew_join in (
            (totals_df, False),
            (prepare_skew_join_lookup(totals_df), True),
        ):
            joined_df = lines_df.join(right_df, "key")
            joined_df.toArrow()
            assert ("skew=true" in explain_plan(joined_df)) == expect_skew_join


def test_detail_drops_facts_without_rules_before_shuffle_and_shuffles_balances_once(
    spark, tangled
):
    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = explain_plan(BATCH_JOBS["withholding_detail"](spark, tangled))
    # The plan lists operators bottom-up, starting from the scans.
    for table in ("movements", "balances"):
        before_first_shuffle = re.split(
            r"\(\d+\) Exchange", plan.partition(f"/{table}.parquet")[2]
        )[0]
        assert re.search(
            r"Left keys \[2\]: \[account#.*\n.*\nJoin type: LeftSemi",
            before_first_shuffle,
        )
    assert not re.search(r"hashpartitioning\([^)]*party_id#[^)]*closing#", plan)


@pytest.mark.parametrize("name", ["join_parties", "join_companies", "join_balances"])
def test_join_distributes_duplicates_hot_keys_and_null_keys_across_tasks(
    spark, tangled, as_if_large, name
):
    lines_df = spark.range(0, 24_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0L, id) AS movement_id",
        "if(id % 3 < 2, 101L, id) AS company_id",
        "14L AS chart_id",
        "'251905050002' AS account",
        "if(id % 3 = 0, 2L, if(id % 2 = 0, NULL, id)) AS party_id",
        "202407 AS period",
        "1.00 AS amount",
    )
    joined_df = STEPS[name](spark, Ledger(spark, tangled, movements=lines_df))
    rows_per_task = rows(
        joined_df.select("*", spark_partition_id().alias("task")), "task"
    )
    assert (
        rows_per_task.total() >= 24_000
        and max(rows_per_task.values()) < 0.1 * rows_per_task.total()
    )


def test_enrichment_samples_once_and_runs_in_single_pass(spark, tangled, as_if_large):
    with written_plans() as plans:
        enriched_df = BATCH_JOBS["enriched_movements"](spark, tangled)
    assert [count_scans(plan) for plan in plans] == [1, 6]
    assert assert_matches_sql(
        enriched_df, tangled, load_statement("enriched_movements")
    )


def test_enrichment_handles_empty_sample_from_empty_ledger(spark, empty, as_if_large):
    assert BATCH_JOBS["enriched_movements"](spark, empty).count() == 0


@pytest.mark.parametrize("hot", [7, None])
def test_skew_join_distributes_hot_key_and_matches_regular_join(
    spark, as_if_large, hot
):
    key = when(col("id") % 2 == 0, lit(hot)).otherwise(col("id"))
    lines_df = spark.range(0, 3_200, 1, 32).select(key.alias("key"))
    lookup_df = spark.sql(
        "VALUES (7L, 1), (7L, 1), (7L, 2), (9L, 3), (NULL, 4) t(key, value)"
    )
    with session_options(spark, {"spark.sql.shuffle.partitions": 32}):
        joined_df = join_skewed(
            lines_df, lookup_df, ["key"], "left", sample_keys(lines_df, ["key"])
        )
        expected = rows(lines_df.join(lookup_df, "key", "left"))
        assert rows(joined_df) == expected
        assert max_partition_rows(joined_df) < 0.2 * expected.total()


@pytest.mark.parametrize(
    ("size", "method"),
    [(10, "BroadcastHash"), (2 * 10**6, "ShuffledHash"), (10**8, "SortMerge")],
)
def test_hash_join_is_used_only_if_build_side_partitions_fit(spark, size, method):
    joined_df = spark.range(10**9).join(
        hint_shuffle_hash_if_small(spark.range(size)), "id", "left"
    )
    assert f"{method}Join" in explain_plan(joined_df)


@pytest.fixture
def many_lines(spark):
    """Yield 2,000 single-line vouchers, the first appearing 501 times, at 100 rows per task."""
    ids_df = spark.range(-500, 2_000, 1, 4).selectExpr("greatest(id, 0) AS movement_id")
    with session_options(spark, {SMALL_INPUT_BYTES: -1, ROWS_PER_TASK: 100}):
        yield ids_df.selectExpr(
            "movement_id",
            "movement_id AS voucher_id",
            "movement_id AS company_id",
            "14L AS chart_id",
            "'251905050002' AS account",
            "202407 AS period",
            "1.00 AS amount",
        )


def max_partition_rows(df) -> int:
    return max(
        rows(df.select("*", spark_partition_id().alias("task")), "task").values()
    )


def test_deduplication_keeps_partition_size_bounded(many_lines):
    deduplicated_df = deduplicate_lines(many_lines, "amount")
    assert rows(deduplicated_df) == {(n, 1): 1 for n in range(2_000)}
    assert max_partition_rows(deduplicated_df) < 150


def test_trial_balance_keeps_partition_size_bounded(spark, tangled, many_lines):
    ledger = Ledger(spark, tangled, movements=many_lines)
    levels_df = BATCH_JOBS["trial_balance_by_level"](spark, ledger)
    assert rows(levels_df, "company_id", "line_count", "net") == {
        (n, 1, 1): 6 for n in range(2_000)
    }
    assert max_partition_rows(levels_df) < 6 * 150


def test_voucher_balance_check_keeps_partition_size_bounded(spark, many_lines):
    vouchers_df = BATCH_JOBS["unbalanced_vouchers"](
        spark, Ledger(spark, movements=many_lines)
    )
    expected = {(n, 1, 1): 1 for n in range(2_000)}
    assert rows(vouchers_df, "voucher_id", "line_count", "difference") == expected
    assert max_partition_rows(vouchers_df) < 150
