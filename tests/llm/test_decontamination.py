import re
from collections import Counter, defaultdict
from hashlib import sha256
from pathlib import Path
from random import Random
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdback.llm.decontamination import drop_contaminated, find_contamination
from holdback.llm.queries import benchmark_overlap
from holdback.llm.wu_manber import build_pattern_table, search
from holdback.storage.scratch import get_checkpoint_folder
from tests.compare import explain_plan, collect_records, rows

ITEM_SCHEMA = "item_id bigint, text string"


def tokenize(text: str | None) -> tuple[str, ...]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def brute_force(docs: list[tuple], items: list[tuple]):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := tokenize(text):
            for start in range(max(len(words) - 12, 1)):
                item_ids_by_ngram[words[start : start + 13]].add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in docs:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if (ngram := words[start : start + length]) in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram]
        yield doc_id, len(words), sorted(hit_positions), sorted(
            map(str, matched_ids - {None})
        )


@settings(deadline=None, database=None)
@given(st.integers(1, 6), st.integers(0, 700), st.integers(0, 2**32))
def test_search_finds_every_occurrence(length, n_words, seed):
    rng = np.random.default_rng(seed)
    patterns = rng.integers(1, 4, (12, length))
    text = rng.integers(0, 4, n_words)
    expected = [
        (start, pattern_index)
        for start in range(n_words)
        for pattern_index, pattern in enumerate(patterns.tolist())
        if text[start : start + length].tolist() == pattern
    ]
    assert sorted(zip(*search(build_pattern_table(patterns), text))) == expected


def test_sample_matches_brute_force_without_shuffle(spark, sample, sample_rows):
    overlaps = brute_force(
        sample_rows("documents", "doc_id", "text"),
        sample_rows("benchmark", "item_id", "text"),
    )
    expected = Counter(
        (
            doc_id,
            n_words,
            len(hit_positions),
            len(item_ids),
            sha256(",".join(item_ids).encode()).hexdigest(),
            20 * len(hit_positions) >= max(n_words, 1),
        )
        for doc_id, n_words, hit_positions, item_ids in overlaps
    )
    result = benchmark_overlap(spark, sample)
    assert rows(result) == expected and any(row[-1] for row in expected)
    assert "Exchange" not in explain_plan(result)


@pytest.mark.parametrize("bytes_per_pass", [2**20, 150])
def test_edge_cases_match_brute_force_in_single_and_multi_pass(table, bytes_per_pass):
    rng = Random(3)
    items = [
        (n, " ".join(rng.choices("abcdé", k=rng.randint(3, 20)))) for n in range(12)
    ]
    items += [
        items[0],
        (100, items[1][1]),
        (None, "no id"),
        (20, None),
        (21, "?!"),
        (22, "Lone"),
    ]
    docs = [
        (n, f"x {text.upper()}, y_{items[n - 1][1]}")
        for n, (_, text) in enumerate(items[:14])
    ]
    docs += [(30, None), (31, ""), (None, "NO-ID"), (32, "no"), (33, "id"), docs[0]]
    docs += [(34, "x " * 10**6 + "lone")]
    result = find_contamination(
        table(docs), table(items, ITEM_SCHEMA), bytes_per_pass=bytes_per_pass
    )
    actual = [
        (r["doc_id"], r["n_words"], r["hit_words"], r["item_ids"])
        for r in collect_records(result)
    ]
    assert sorted(actual, key=repr) == sorted(brute_force(docs, items), key=repr)


def test_multi_pass_does_not_checkpoint_text_or_skew_on_duplicates(
    spark, table, as_if_large
):
    items = [(n, f"question {n} of the test") for n in range(4)]
    contaminated_text = f"{items[0][1]} and {items[3][1]}"
    docs = spark.range(0, 6_000, 1, 6).selectExpr(
        f"if(id % 3 = 0, '{contaminated_text}', string(id)) text"
    )
    checkpoint_dir = Path(urlparse(get_checkpoint_folder(spark)).path)
    existing_files = set(checkpoint_dir.rglob("*.parquet"))
    result = find_contamination(docs, table(items, ITEM_SCHEMA), bytes_per_pass=30)
    new_files = set(checkpoint_dir.rglob("*.parquet")) - existing_files
    assert sum(pq.read_metadata(path).num_rows for path in new_files) < 100

    contaminated_df = result.selectExpr("*", "spark_partition_id() AS task").where(
        "contaminated"
    )
    assert rows(contaminated_df.selectExpr("n_hit", "array_join(item_ids, ',')")) == {
        (10, "0,3"): 2_000
    }
    assert max(rows(contaminated_df, "task").values()) < 500


def test_drops_at_five_percent_overlap_and_preserves_conflicting_columns(table):
    docs = [(1, "hit" + " x" * 19, "a"), (2, "hit" + " x" * 20, "b"), (3, None, "c")]
    docs_df = table(docs, "doc_id int, text string, contaminated string")
    assert rows(
        drop_contaminated(docs_df, table([(1, "hit")], ITEM_SCHEMA))
    ) == Counter(docs[1:])


def test_empty_tables(table):
    assert rows(
        find_contamination(table([(1, "a")]), table([], ITEM_SCHEMA)), "contaminated"
    ) == {(False,): 1}
    assert not collect_records(
        find_contamination(table([]), table([(1, "a")], ITEM_SCHEMA))
    )
