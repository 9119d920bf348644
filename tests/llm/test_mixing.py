import re
from collections import Counter
from random import Random

import pytest

from holdback.llm.mixing import mix_sources, plan_mix
from holdback.llm.queries import source_mix
from holdback.session import session_options
from tests.compare import explain_plan, collect_records, rows

DOC_SCHEMA = "doc_id bigint, text string, source string"


def compute_expected_targets(sizes: dict, weight_cycle=(5, 2, 1)) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {
        name: weight_cycle[n % len(weight_cycle)] for n, name in enumerate(names)
    }
    targets = {}
    while True:
        remaining = sum(sizes.values()) - sum(targets.values())
        shares = {
            name: remaining * w / sum(weights.values()) for name, w in weights.items()
        }
        if not (
            over_cap := [name for name in shares if shares[name] > 3 * sizes[name]]
        ):
            return targets | shares
        for name in over_cap:
            targets[name] = 3 * sizes[name]
            del weights[name]


def assert_matches_targets(plan: list[dict], docs: list[tuple]) -> None:
    doc_sizes = [
        (doc_id, len((text or "").encode().split()), source)
        for doc_id, text, source in docs
    ]
    assert Counter(
        (row["doc_id"], row["size"], row["source"]) for row in plan
    ) == Counter(doc_sizes)
    source_sizes = Counter()
    for _, size, source in doc_sizes:
        source_sizes[source] += size
    for source, target in compute_expected_targets(source_sizes).items():
        source_rows = [row for row in plan if row["source"] == source]
        rate = target / max(source_sizes[source], 1)
        for row in source_rows:
            assert (row["source_size"], row["target"]) == (
                source_sizes[source],
                pytest.approx(target),
            )
            assert (
                abs(row["copies"] - rate) < 1
                and row["taken"] == row["copies"] * row["size"]
            )
        assert abs(sum(row["taken"] for row in source_rows) - target) <= max(
            row["size"] for row in source_rows
        )


@pytest.fixture(scope="module")
def odd_docs() -> list[tuple]:
    rng = Random(1)
    sources = ["hot"] * 6 + ["é", "Z", "", None]
    docs = [(n, "w " * rng.randint(1, 30), rng.choice(sources)) for n in range(300)]
    edge_cases = [
        (300, None, "hot"),
        (301, "", "void"),
        (None, "a\xa0b\x0bc", "A"),
        (302, "w " * 10**5, "z"),
    ]
    return docs + edge_cases + [docs[0]] * 40


def test_sample_sources_match_targets_without_python_udfs(spark, sample, sample_rows):
    plan = source_mix(spark, sample)
    assert_matches_targets(
        collect_records(plan), sample_rows("documents", "doc_id", "text", "source")
    )
    assert "Python" not in explain_plan(plan)


def test_edge_case_mix_plan_is_independent_of_partitioning(spark, table, odd_docs):
    plan = plan_mix(table(odd_docs, DOC_SCHEMA), (5, 2, 1))
    assert_matches_targets(collect_records(plan), odd_docs)
    with session_options(spark, {"spark.sql.shuffle.partitions": 3}):
        assert rows(
            plan_mix(table(odd_docs[::-1], DOC_SCHEMA).repartition(5), (5, 2, 1))
        ) == rows(plan)


def test_mix_upsamples_rows_and_preserves_conflicting_columns(table):
    docs = [
        (1, "a b", "small", "x", 7),
        (2, "a b c d", "large", "y", 8),
        (3, "a b c", None, "z", 9),
    ]
    mixed_df = mix_sources(
        table(docs, f"{DOC_SCHEMA}, copies string, size int"), {"small": 2, None: 1}
    )
    assert rows(mixed_df) == {docs[0]: 3, docs[2]: 1}


def test_text_column_is_shuffled_once(table, as_if_large):
    plan = explain_plan(mix_sources(table([(1, "a", "b")], DOC_SCHEMA), (1,)))
    assert len(re.findall(r"\) Exchange\nInput .*text#", plan)) == 1


def test_empty_table_returns_empty_mix(table):
    assert mix_sources(table([], DOC_SCHEMA), (1,)).count() == 0


def test_rejects_negative_weights(table):
    with pytest.raises(ValueError):
        plan_mix(table([], DOC_SCHEMA), (1, -1))
