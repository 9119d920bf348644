from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, udf

from holdback.llm.batches import splitmix64
from holdback.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from holdback.llm.queries import duplicate_components
from holdback.llm.shingles import SimilarityConfig
from holdback.llm.superminhash import compute_signatures
from tests.compare import rows

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def brute_force(docs: list[tuple]) -> Counter:
    shingles = {}
    for doc_id, text in docs:
        words = tuple((text or "").encode().lower().split())
        shingles[doc_id] = {words[n : n + 5] for n in range(max(len(words) - 4, 1))} - {
            ()
        }
    components = {doc_id: doc_id for doc_id in shingles}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        passes_size_filter = (
            0 < 3 * max(len(left), len(right)) <= 4 * min(len(left), len(right))
        )
        if passes_size_filter and 7 * len(left & right) >= 3 * (len(left) + len(right)):
            low, high = sorted((components[left_id], components[right_id]))
            components = {
                n: low if root == high else root for n, root in components.items()
            }
    return Counter(
        (n, len(shingles[n]), root, n == root) for n, root in components.items()
    )


def make_text(prefix: object, start: int, end: int) -> str:
    return " ".join(f"{prefix}-{n}" for n in range(start, end))


def test_early_termination_does_not_change_signatures():
    rng, length = np.random.default_rng(0), 16
    sets = [rng.integers(0, 2**64, size, np.uint64) for size in (1, 2, 0, 9, 300)]
    expected = np.full((len(sets), length), length << 40, np.uint64)
    for signature, members in zip(expected, sets):
        for element in members:
            slots = list(range(length))
            hashes = splitmix64(
                element ^ splitmix64(np.arange(1, length + 1, dtype=np.uint64))
            )
            for rank, hash_value in enumerate(hashes.tolist()):
                swap_index = rank + (hash_value % 2**24 * (length - rank) >> 24)
                slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
                signature[slots[rank]] = min(
                    signature[slots[rank]], rank << 40 | hash_value >> 24
                )
    assert (compute_signatures(sets, length) == expected).all()


def test_signatures_estimate_similarity_with_less_variance_than_minhash():
    unions = np.random.default_rng(1).integers(0, 2**64, (2000, 40), np.uint64)
    estimates = (
        compute_signatures(list(unions[:, :35]), 160)
        == compute_signatures(list(unions[:, 5:]), 160)
    ).mean(1)
    assert abs(estimates.mean() - 0.75) < 0.003
    assert estimates.var() < 0.6 * 0.75 * 0.25 / 160


def test_sample_matches_brute_force(spark, sample, sample_rows):
    expected = brute_force(sample_rows("documents", "doc_id", "text"))
    assert rows(duplicate_components(spark, sample)) == expected
    assert not all(is_kept for *_, is_kept in expected)


def test_skewed_lsh_buckets_match_brute_force(table, as_if_large):
    rng = Random(4)

    def make_variant(n_edits: int) -> str:
        words = make_text("base", 0, 80).split()
        for _ in range(n_edits):
            words[rng.randrange(0, 80, 4)] = rng.choice("ab")
        return " ".join(words)

    texts = [make_variant(rng.randint(2, 5)) for _ in range(250)]
    texts += [
        f"{make_text('notice', 0, 60)} {make_text(n // 2, 0, 11 + n % 15)}"
        for n in range(150)
    ]
    texts += [make_text("chain", 5 * n, 5 * n + 44) for n in range(60)]
    texts += [make_text("copy", 0, 30)] * 300
    # The first pair is exactly at the Jaccard similarity threshold; the second is just below it.
    texts += [
        make_text("at", 0, 34),
        make_text("at", 0, 44),
        make_text("under", 0, 34),
        make_text("under", 0, 45),
    ]
    docs = list(enumerate(rng.sample(texts, len(texts))))
    assert rows(
        find_near_duplicate_groups(table(docs)), *RESULT_COLUMNS
    ) == brute_force(docs)


def test_bands_are_exploded_only_for_count_and_join(
    spark, table, as_if_large, monkeypatch
):
    exploded_count = spark.sparkContext.accumulator(0)
    original_explode = explode

    @udf("array<bigint>")
    def count_bands(bands):
        exploded_count.add(len(bands))
        return bands

    monkeypatch.setattr(
        F,
        "explode",
        lambda col: original_explode(count_bands(col) if str(col) == "bands" else col),
    )
    docs = [(n, make_text(n // 2, 0, 40 + n % 2)) for n in range(60)]
    assert rows(
        find_near_duplicate_groups(table(docs)), *RESULT_COLUMNS
    ) == brute_force(docs)
    assert exploded_count.value == 2 * len(docs) * SimilarityConfig().bands


def test_edge_cases(table):
    long_text = make_text("long", 0, 150_000)
    texts = [
        (1, None),
        (2, None),
        (3, " \n"),
        (4, "Two words"),
        (5, "two\tWORDS"),
        (6, "É"),
        (7, "é"),
    ]
    texts += [
        (8, long_text),
        (9, f"{long_text} more"),
        (None, "two words"),
        (None, "alone"),
        (6, "É"),
        (1, None),
    ]
    docs = table(
        [(*row, "mine") for row in texts], "doc_id bigint, text string, kept string"
    )
    assert rows(find_near_duplicate_groups(docs), *RESULT_COLUMNS) == Counter(
        [(1, 0, 1, True), (6, 1, 6, True)] * 2
        + [
            (2, 0, 2, True),
            (3, 0, 3, True),
            (4, 1, 4, True),
            (5, 1, 4, False),
            (7, 1, 7, True),
        ]
        + [
            (8, 149_996, 8, True),
            (9, 149_997, 8, False),
            (None, 1, 4, False),
            (None, 1, None, True),
        ]
    )
    expected = Counter((doc_id, "mine") for doc_id in (1, 2, 3, 4, 6, 7, 8, None))
    assert rows(drop_near_duplicates(docs), "doc_id", "kept") == expected


def test_empty_table_returns_no_rows(table):
    assert drop_near_duplicates(table([])).count() == 0
