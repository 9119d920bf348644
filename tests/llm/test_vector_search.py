import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdback.llm.impact_index import ImpactIndex
from holdback.llm.queries import nearest_vectors
from holdback.llm.vector_search import top_k_search
from tests.compare import SLOW_OPERATORS, explain_plan, rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, score string"


def brute_force(vectors: dict, query_ids: list[int], k: int) -> Counter:
    quantized = {
        n: [math.floor(1024 * x) for x in vector] for n, vector in vectors.items()
    }
    expected = Counter()
    for q in query_ids:
        neg_scores = [
            (-sum(a * b for a, b in zip(quantized[q], v)), n)
            for n, v in quantized.items()
            if n != q
        ]
        expected.update(
            (q, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(sorted(neg_scores)[:k], 1)
        )
    return expected


@settings(deadline=None, database=None)
@given(
    st.integers(0, 300),
    st.integers(1, 9),
    st.sampled_from([1, 40, 10**6]),
    st.integers(0, 999),
)
def test_index_returns_exact_top_k(num_vectors, dim, max_abs, seed):
    rng = np.random.default_rng(seed)
    vectors = rng.integers(-max_abs, max_abs + 1, (num_vectors, dim))
    query = rng.integers(-max_abs, max_abs + 1, dim)
    ids = rng.permutation(num_vectors)
    expected = sorted((-score, n) for score, n in zip(vectors @ query, ids) if n != 3)[
        :5
    ]
    top_ids, scores = ImpactIndex(ids, vectors).top(query, 5, without=3)
    assert list(zip(-scores, top_ids)) == expected


def test_index_prunes_most_vectors_before_rescoring():
    vectors = np.random.default_rng(0).normal(0, 128, (4000, 64)).astype(np.int64)
    index = ImpactIndex(np.arange(4000), vectors)
    assert (
        len(index.possible_members(np.float64(vectors[0]), 10, np.arange(4000) > 0))
        <= 260
    )


def test_sample_matches_brute_force(spark, sample, sample_rows):
    vectors = dict(sample_rows("embeddings", "vec_id", "embedding"))
    result_df = nearest_vectors(spark, sample)
    assert rows(result_df) == brute_force(
        vectors, [n for n in vectors if n % 100 == 0], 10
    )
    assert not SLOW_OPERATORS.search(explain_plan(result_df))


def test_handles_edge_case_vectors_across_multiple_blocks(table):
    vectors = dict(enumerate(np.random.default_rng(1).normal(size=(40, 3)).tolist()))
    vectors |= {n: vectors[0] for n in range(40, 60)} | {
        60: [],
        61: [9.0],
        62: [0.0] * 3,
    }
    invalid_rows = [
        (None, [1.0]),
        (70, None),
        (71, [None, 1.0]),
        (72, [math.nan]),
        (73, [-math.inf]),
    ]
    duplicate_id_rows = [(1, vectors[1]), (61, [8.0])]
    vectors_df = table(
        [(*row, "x") for row in [*vectors.items(), *invalid_rows, *duplicate_id_rows]],
        VECTOR_SCHEMA,
    )
    result_df = top_k_search(vectors_df, vectors_df, k=4, components_per_block=12)
    assert rows(result_df) == brute_force(vectors, list(vectors), 4)


def test_handles_fewer_than_k_candidates_and_empty_inputs(table):
    pair_df = table([(1, [1.0], ""), (2, [-1.0], "")], VECTOR_SCHEMA)
    empty_df = table([], VECTOR_SCHEMA)
    assert rows(top_k_search(pair_df, pair_df)) == {
        (1, 1, 2, -(2**20)): 1,
        (2, 1, 1, -(2**20)): 1,
    }
    assert not rows(top_k_search(pair_df, empty_df)) and not rows(
        top_k_search(empty_df, pair_df)
    )


def test_raises_on_score_overflow():
    with pytest.raises(OverflowError):
        ImpactIndex(np.array([1]), np.array([[2**40]])).top(np.array([2**40]), 1, None)
