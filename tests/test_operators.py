"""Tests for the custom Spark operators against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, spark_partition_id

from holdback import Merge
from holdback.operators.graphs import connected_components, roll_up
from holdback.operators.merges import merge_companies
from holdback.operators.ordered import (
    next_value,
    group_sum,
    with_window_measures,
    last_preceding_value,
    running_count,
    running_sum,
)
from holdback.operators.similarity import fuzzy_match_names
from holdback.operators.sizing import ROWS_PER_TASK
from holdback.operators.skew import filter_duplicate_keys
from holdback.session import session_options
from tests.compare import edit_distance, rows


def make_df(spark, data, schema):
    names = [column.split()[0] for column in schema.split(", ")]
    columns = {name: [row[index] for row in data] for index, name in enumerate(names)}
    return spark.createDataFrame(pa.table(columns), schema)


@pytest.mark.parametrize("keys", [["key"], []])
def test_window_measures_span_partitions_of_skewed_groups(spark, as_if_large, keys):
    rng = random.Random(3)
    data = [
        (
            rng.choice(["hot", "hot", None, f"cold {rng.randrange(40)}"]),
            position,
            rng.randrange(-9, 10),
            f"mark {position}" if rng.random() < 0.02 else None,
        )
        for position in rng.sample(range(10_000), 900)
    ]
    result = with_window_measures(
        make_df(spark, data, "key string, at long, value long, mark string"),
        keys,
        ["at"],
        count=running_count(),
        running=running_sum("value"),
        whole=group_sum("value"),
        last_mark=last_preceding_value("mark"),
        next_at=next_value("at"),
    )

    groups, expected = defaultdict(list), Counter()
    for row in sorted(data, key=lambda row: row[1]):
        groups[row[0] if keys else None].append(row)
    for group in groups.values():
        sums = list(accumulate(row[2] for row in group))
        last_mark = None
        for index, row in enumerate(group):
            next_at = group[index + 1][1] if index + 1 < len(group) else None
            expected[(*row, index + 1, sums[index], sums[-1], last_mark, next_at)] += 1
            last_mark = row[3] or last_mark
    assert rows(result) == expected


def test_skewed_group_is_split_across_partitions(spark, as_if_large):
    numbered_df = with_window_measures(
        spark.range(3000), [], ["id"], position=running_count()
    )
    with session_options(spark, {"spark.sql.shuffle.partitions": 32}):
        partition_counts = rows(
            numbered_df.select(spark_partition_id(), expr("position - id"))
        )
    assert {offset for _, offset in partition_counts} == {1}
    assert max(partition_counts.values()) < 1000


@pytest.mark.parametrize("links_per_batch", [3, 10_000])
def test_connected_components_on_chains_stars_and_random_edges(spark, links_per_batch):
    rng = random.Random(5)
    edges = [(n, n + 1) for n in range(150)] + [(2**62, -n) for n in range(1, 100)]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(200)
    ]
    edges += [(5000, 5000), (1, 0), (1, 0)]
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))

    config_keys = ["spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_TASK]
    with session_options(spark, dict.fromkeys(config_keys, links_per_batch)):
        result = rows(connected_components(make_df(spark, edges, "a long, b long")))
    assert result == Counter(
        (n, min(nodes), len(nodes)) for n, nodes in components.items() if len(nodes) > 1
    )


def test_roll_up_handles_deep_hierarchies_and_cycles(spark):
    rng = random.Random(7)
    parents = {n: n - 1 if n else None for n in range(70)}
    for start, length in ((100, 1), (110, 2), (120, 4), (130, 37)):
        parents |= {start + n: start + (n + 1) % length for n in range(length)}
    parents |= {-n: -n + 1 if n > 1 else 120 for n in range(1, 20)}
    for node in range(200, 400):
        parents[node] = rng.choice([None, *parents])
    amounts = {node: rng.randrange(-50, 50) for node in parents}

    ancestor_paths = {node: [node] for node in parents}
    for path in ancestor_paths.values():
        while parents[path[-1]] not in (None, *path):
            path.append(parents[path[-1]])
    expected = Counter()
    for node, path in ancestor_paths.items():
        subtree = [other for other in parents if node in ancestor_paths[other]]
        root_and_depth = (
            (path[-1], len(path) - 1) if parents[path[-1]] is None else (None, None)
        )
        expected[
            (
                node,
                *root_and_depth,
                len(subtree),
                sum(amounts[other] for other in subtree),
            )
        ] += 1

    data = [(node, parents[node], amounts[node]) for node in parents]
    result = roll_up(make_df(spark, data, "node long, parent long, amount long"))
    assert rows(result, "node", "root", "depth", "size", "total") == expected


@pytest.mark.parametrize("patience", [0.02, 4])
def test_fuzzy_match_finds_all_names_within_edit_distance_two(spark, patience):
    rng = random.Random(11)

    def apply_random_edits(name: str) -> str:
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(name) + 1)
            name = (
                name[:pos]
                + rng.choice(["", "A", "Ñ", "😀"])
                + name[pos + rng.randrange(2) :]
            )
        return name

    base_names = [
        "".join(rng.choices("ABÑ ", k=length)) for length in (*range(1, 14), 25, 41)
    ]
    base_names += [
        f"SUPPLIES AND SERVICES {a}{b}{c}" for a in "XY" for b in "XY" for c in "XYZ"
    ]
    known_names = sorted(
        {apply_random_edits(base_name) for base_name in base_names * 5}
    )
    names = sorted({apply_random_edits(name) for name in known_names * 2})
    result = fuzzy_match_names(
        make_df(spark, [(name,) for name in (*names, None)], "name string"),
        make_df(spark, [(name,) for name in known_names], "name string"),
        patience,
    )
    pairs = (
        (name, match, edit_distance(name, match))
        for name in names
        for match in known_names
    )
    assert rows(result) == Counter(pair for pair in pairs if pair[2] <= 2)


def test_long_merge_chain_is_applied_in_order(spark):
    merges = [Merge(f"^STEP {n}$", 100 + n, f"STEP {n + 1}") for n in range(30)]
    data = [(1, "STEP 0"), (107, None), (2, "STEP 30"), (3, None), (None, "step 0")]
    companies_df = make_df(
        spark, data, "company_id long, company_name string"
    ).repartition(1)
    merged_df = merge_companies(companies_df, merges).where("company_id > 0")
    assert rows(merged_df) == Counter(
        [(129, "STEP 30"), (129, "STEP 30"), (2, "STEP 30"), (3, None)]
    )


def test_duplicate_keys_are_counted_and_hot_key_stays_distributed(spark, as_if_large):
    keys_df = spark.range(0, 8_000, 1, 8).selectExpr(
        "if(id % 2 = 0, -1, id % 7000) AS key"
    )
    duplicates_df = filter_duplicate_keys(keys_df, ["key"], 8_000).withColumn(
        "task", spark_partition_id()
    )
    result = duplicates_df.toArrow()
    expected = {(-1, 4_000): 4_000} | {(key, 2): 2 for key in range(1, 1_000, 2)}
    assert rows(result, "key", "count") == expected
    assert max(rows(result, "task").values()) == 500
