"""Check approximate queries against exact results, and evaluate models on held-out data."""

from collections import Counter, defaultdict
from decimal import Decimal
from statistics import mode

import numpy as np
import pytest
from pyspark.sql.functions import desc

from holdback import Ledger
from holdback.analytics.anomalies import FEATURES, posting_anomaly_scores
from holdback.analytics.classifiers import concept_from_memo, party_type_classifier
from holdback.analytics.estimates import (
    approx_distinct_parties,
    approx_frequent_parties,
    approx_withholding_quantiles,
)
from holdback.analytics.forecast import withholding_forecast
from holdback.analytics.segments import company_segments
from holdback.statements import load_statement
from tests.compare import collect_records, rows, run_sql
from tests.ledgers import GOODS, MASTER_TABLES, make_movement

RULED_MOVEMENTS_SQL = f"movements JOIN ({load_statement('ruled_accounts')}) USING (account, chart_id) WHERE amount < 0"
MODELS = [
    party_type_classifier,
    concept_from_memo,
    withholding_forecast,
    company_segments,
    posting_anomaly_scores,
]
APPROX_QUERIES = [
    approx_distinct_parties,
    approx_withholding_quantiles,
    approx_frequent_parties,
]


@pytest.fixture(scope="module")
def large(sample_ledgers):
    return str(sample_ledgers / "sf0.1")


@pytest.fixture(params=["tangled", "large"])
def ledger(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_parties_is_within_five_percent(spark, ledger):
    sql = """
        SELECT filer_tax_id, period, party_id FROM movements JOIN companies USING (company_id)
        WHERE amount < 0 AND account LIKE '2519%' AND period > 0
          AND party_id IS NOT NULL AND filer_tax_id IS NOT NULL
    """
    parties = defaultdict(set)
    for filer, period, party in rows(run_sql(ledger, sql)):
        parties[filer, period].add(party)
    estimates = list(rows(approx_distinct_parties(spark, ledger)).elements())
    assert sorted(row[:2] for row in estimates) == sorted(parties)
    for filer, period, period_count, ytd_count in estimates:
        ytd_party_sets = (
            parties.get((filer, p), ()) for p in range(period // 100 * 100, period + 1)
        )
        assert period_count == pytest.approx(
            len(parties[filer, period]), rel=0.05, abs=2
        )
        assert ytd_count == pytest.approx(
            len(set().union(*ytd_party_sets)), rel=0.05, abs=2
        )


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, ledger):
    exact = run_sql(
        ledger,
        f"SELECT concept, list(-amount) AS amounts FROM {RULED_MOVEMENTS_SQL} GROUP BY ALL",
    )
    amounts_by_concept = {
        row["concept"]: sorted(row["amounts"]) for row in exact.to_pylist()
    }
    estimates = rows(approx_withholding_quantiles(spark, ledger))
    assert {row[0]: row[1] for row in estimates} == {
        c: len(amounts) for c, amounts in amounts_by_concept.items()
    }
    for concept, count, *values in estimates:
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            ranks = [
                rank
                for rank, amount in enumerate(amounts_by_concept[concept], start=1)
                if amount == value
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.002 * count + 1
            )


def test_frequent_parties_match_exact_counts_above_threshold(spark, ledger):
    sql = "SELECT party_id FROM movements WHERE account LIKE '2519%' AND party_id IS NOT NULL"
    counts = rows(run_sql(ledger, sql))
    threshold = 0.005 * counts.total()
    expected = Counter(
        (party, count) for (party,), count in counts.items() if count > threshold
    )
    assert rows(approx_frequent_parties(spark, ledger)) == expected


@pytest.mark.parametrize(
    "job, table",
    [(party_type_classifier, "party_types"), (concept_from_memo, "memo_concepts")],
)
def test_classifier_halves_majority_class_baseline_error(
    spark, large, tmp_path, job, table
):
    predictions = collect_records(job(spark, large, output=str(tmp_path)))
    majority_label = mode(p["label"] for p in predictions if p["split"] == "train")
    held_out = [p for p in predictions if p["split"] == "test"]
    error_count = sum(p["predicted"] != p["label"] for p in held_out)
    assert len(held_out) >= 1000
    assert error_count <= sum(p["label"] != majority_label for p in held_out) / 2
    (metrics,) = collect_records(spark.read.parquet(f"{tmp_path}/{table}_accuracy"))
    assert metrics["accuracy"] == pytest.approx(1 - error_count / len(held_out))


def test_memo_classifier_ignores_held_out_labels_and_case(spark, make_ledger):
    train = [make_movement(n, -1, memo="audit") for n in (1, 2)]
    train += [make_movement(n, -1, memo="paint", account=GOODS) for n in (3, 4, 6)]
    mislabelled = [
        make_movement(5 * n, -1, memo="AUDIT", account=GOODS) for n in range(1, 30)
    ]
    unlabelled = [
        make_movement(7, -1, memo="Audit!", account="2519"),
        make_movement(8, -1, memo="", account="2519"),
    ]
    ledger_path = make_ledger(
        **MASTER_TABLES, movements=train + mislabelled + unlabelled
    )
    assert rows(
        concept_from_memo(spark, ledger_path), "split", "label", "predicted"
    ) == {
        ("train", "FEES", "FEES"): 2,
        ("train", "GOODS", "GOODS"): 3,
        ("test", "GOODS", "FEES"): 29,
        ("unlabelled", None, "FEES"): 1,
        ("unlabelled", None, "GOODS"): 1,
    }


@pytest.mark.parametrize("only_type, predicted", [("P", "J"), ("N", "N"), ("F", "N")])
def test_every_party_gets_a_probability_with_one_or_no_training_labels(
    spark, make_ledger, only_type, predicted
):
    ledger_path = make_ledger(parties=[(1, None, None, only_type), (2, "8", "A", None)])
    result = rows(
        party_type_classifier(spark, ledger_path), "predicted", "entity_probability"
    )
    assert result == {(predicted, float(predicted == "J")): 2}


def test_forecast_beats_naive_last_month_baseline(spark, large):
    history_by_company = defaultdict(dict)
    for row in run_sql(large, load_statement("withholding_trend")).to_pylist():
        history_by_company[row["company_id"]][row["period"]] = row["withheld"]
    active_ids = {
        c
        for c, history in history_by_company.items()
        if any(v for p, v in history.items() if p < 202502)
    }
    forecasts = collect_records(withholding_forecast(spark, large))
    assert sorted(row["company_id"] for row in forecasts) == sorted(active_ids - {110})
    errors = Counter()
    for row in forecasts:
        history = history_by_company[row["company_id"]]
        assert (row["last_month"], row["actual"]) == (history[202501], history[202502])
        assert row["forecast"] >= 0
        max_withheld = float(max(history.values()))
        for method in ("forecast", "last_month"):
            errors[method] += (
                abs(float(row[method]) - float(history[202502])) / max_withheld
            )
    assert errors["forecast"] < errors["last_month"]


def test_forecast_has_no_leakage_from_target_month(spark, tangled):
    source = Ledger(spark, tangled)
    history_only = source.replace(movements=source.movements.where("period < 202502"))
    forecasts = [
        rows(withholding_forecast(spark, s).drop("actual"))
        for s in (source, history_only)
    ]
    assert forecasts[0] == forecasts[1]


def test_segments_explain_at_least_half_of_the_variance(spark, ledger):
    sql = f"SELECT DISTINCT movement_id, company_id, concept FROM {RULED_MOVEMENTS_SQL} AND company_id NOT NULL"
    counts = run_sql(ledger, sql).to_pandas().value_counts(["company_id", "concept"])
    counts = counts.unstack(fill_value=0).sort_index()
    shares = counts.div(counts.sum(axis=1), axis=0)
    result = (
        company_segments(spark, ledger).toPandas().set_index("company_id").sort_index()
    )
    assert result["line_count"].to_dict() == counts.sum(axis=1).to_dict()
    assert result["segment"].between(0, 7).all()
    residuals = shares - shares.groupby(result["segment"]).transform("mean")
    assert np.allclose(result["distance"], np.linalg.norm(residuals, axis=1))
    assert (result["distance"] ** 2).sum() <= (
        (shares - shares.mean()) ** 2
    ).to_numpy().sum() / 2


def test_injected_anomalies_score_highest_with_expected_reason(spark, make_ledger):
    normal_movements = [make_movement(n, -70 - n % 50, hours=10) for n in range(200)]
    anomalies = {
        "amount": make_movement(901, -9_000_000, hours=10),
        "party": make_movement(902, -80, hours=10, party_id=None),
        "account": make_movement(903, -80, hours=10, account=GOODS),
        "time": make_movement(904, -80, hours=3),
        "delay": make_movement(905, -80, hours=10, period=202407),
    }
    two_feature_anomaly = make_movement(906, -0.5, hours=22)
    ledger_path = make_ledger(
        **MASTER_TABLES,
        movements=[*normal_movements * 2, *anomalies.values(), two_feature_anomaly],
    )
    scores = sorted(
        collect_records(posting_anomaly_scores(spark, ledger_path)),
        key=lambda row: -row["score"],
    )
    assert len(scores) == 206 and scores[0]["movement_id"] == 906
    assert {row["main_reason"]: row["movement_id"] for row in scores[1:6]} == {
        feature: anomalies[feature]["movement_id"] for feature in FEATURES
    }
    assert {(row["score"], row["main_reason"]) for row in scores[6:]} == {(0, None)}


def test_every_withholding_is_scored_despite_missing_values(
    spark, tangled, as_if_large
):
    scores_df = posting_anomaly_scores(spark, tangled).where("score >= 0")
    expected = run_sql(
        tangled, f"FROM ({load_statement('tax_lines')}) WHERE amount < 0"
    )
    assert rows(scores_df, "movement_id") == rows(expected, "movement_id")


@pytest.mark.parametrize("job", MODELS)
def test_model_output_is_independent_of_row_order(spark, sample, job):
    source = Ledger(spark, sample)
    shuffled = source.replace(
        movements=source.movements.repartition(5, "amount"),
        parties=source.parties.repartition(3).sortWithinPartitions(desc("party_name")),
    )
    assert rows(job(spark, shuffled)) == rows(job(spark, source))


@pytest.mark.parametrize("job", MODELS + APPROX_QUERIES)
def test_empty_ledger_returns_no_rows(spark, empty, job):
    assert not collect_records(job(spark, empty))


def test_classifier_does_not_truncate_large_vocabulary(spark):
    parties_df = spark.range(200_000).selectExpr(
        "id AS party_id",
        "'1' AS party_tax_id",
        "concat('name', id DIV 5) AS party_name",
        "if(xxhash64(id DIV 5) < 0, 'J', 'N') AS party_type",
    )
    two_partition_df, three_partition_df = (
        party_type_classifier(spark, Ledger(spark, parties=parties_df.repartition(n)))
        for n in (2, 3)
    )
    assert (
        two_partition_df.where("split = 'test' AND predicted = label").count() == 40_000
    )
    assert two_partition_df.exceptAll(three_partition_df).isEmpty()


def test_quantiles_preserve_18_digit_decimal_precision(spark, make_ledger):
    max_amount = Decimal("9999999999999999.99")
    movements = [
        make_movement(n, Decimal(n) / 100 - max_amount) for n in range(100)
    ] + [make_movement(-1, -5, account=GOODS)]
    estimates_df = approx_withholding_quantiles(
        spark, make_ledger(**MASTER_TABLES, movements=movements)
    )
    expected = (max_amount - Decimal(cents) / 100 for cents in (50, 10, 1))
    assert rows(estimates_df) == Counter(
        [("FEES", 100, *expected), ("GOODS", 1, 5, 5, 5)]
    )
