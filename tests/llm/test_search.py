"""Tests for top-k vector search against brute-force scoring of every pair."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import run_reference_sql, with_conflicting_columns
from tests.support import (
    assert_same_rows,
    evaluate,
    create_df,
    get_physical_plan,
    collect_sorted_tuples,
)
from tillworks.llm import queries, search

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(vectors: dict[int, list[int]], query_ids, k: int) -> list[tuple]:
    def find_top_matches(query_id: int) -> list[tuple[int, int]]:
        scores = {
            vec_id: sum(x * y for x, y in zip(vectors[query_id], vector))
            for vec_id, vector in vectors.items()
        }
        return sorted(
            ((vec_id, score) for vec_id, score in scores.items() if vec_id != query_id),
            key=lambda x: (-x[1], x[0]),
        )[:k]

    return [
        (query_id, rank, *match)
        for query_id in query_ids
        for rank, match in enumerate(find_top_matches(query_id), 1)
    ]


@settings(deadline=None)
@given(
    st.integers(0, 999),
    st.integers(1, 200),
    st.integers(1, 9),
    st.sampled_from([1, 3, 200]),
    st.integers(1, 7),
)
def test_sorted_lists_return_top_k_with_ties_broken_by_lowest_index(
    seed, num_vectors, dim, max_abs_value, k
):
    vectors, query_vectors = np.split(
        np.random.default_rng(seed).integers(
            -max_abs_value, max_abs_value + 1, (num_vectors + 5, dim)
        ),
        [num_vectors],
    )
    indices, scores = search.SortedLists(vectors.astype(float)).best(
        query_vectors.astype(float), k
    )
    all_scores = query_vectors @ vectors.T
    assert (
        np.sort(indices) == np.sort(np.argsort(-all_scores, kind="stable")[:, :k])
    ).all()
    assert (scores == np.take_along_axis(all_scores, indices, 1)).all()


def test_search_stops_early_when_no_unseen_vector_can_enter_top_k(monkeypatch):
    vectors = np.ones((900, 4))
    read_calls = []
    original_read = search.SortedLists._read
    vectors[[5, 700]] = 50
    monkeypatch.setattr(
        search.SortedLists,
        "_read",
        lambda self, n: read_calls.append(n) or original_read(self, n),
    )
    assert search.SortedLists(vectors).best(np.ones((1, 4)), 2)[0].tolist() == [
        [5, 700]
    ]
    assert read_calls == [1]


def test_multi_block_search_with_heavily_duplicated_vector_matches_brute_force(spark):
    random_vectors = np.random.default_rng(0).integers(-9, 10, (300, 16)).tolist()
    vectors = {
        vec_id: random_vectors[vec_id if vec_id % 3 else 0] for vec_id in range(300)
    }
    vectors_df = create_df(spark, VECTORS_SCHEMA, vectors.items())
    result_df = search.top_k(
        vectors_df, vectors_df.filter("vec_id % 2 = 0"), 5, block_values=1600
    )
    assert collect_sorted_tuples(result_df) == brute_force_top_k(
        vectors, range(0, 300, 2), 5
    )
    assert "Join" not in get_physical_plan(
        result_df
    ) and "Broadcast" not in get_physical_plan(result_df)


def test_handles_edge_cases(spark):
    valid_vectors = {
        1: [3, 1],
        2: [2],
        3: [],
        4: [-1, 5, 7],
        5: [10**9, 10**9 + 1],
        6: [10**9 + 1, 10**9],
    }
    edge_case_rows = [
        (1, [3, 1]),
        (1, [0, 9]),
        (7, None),
        (8, [1, None]),
        (None, [9, 9]),
    ]
    vectors_df = with_conflicting_columns(
        create_df(spark, VECTORS_SCHEMA, [*valid_vectors.items(), *edge_case_rows]),
        "score",
        "rank",
        "id",
        "block",
        "query_id",
    )
    assert collect_sorted_tuples(
        search.top_k(vectors_df, vectors_df, 9)
    ) == brute_force_top_k(valid_vectors, valid_vectors, 9)
    assert not search.top_k(vectors_df.limit(0), vectors_df, 9).collect()
    assert not search.top_k(vectors_df, vectors_df.limit(0), 9).collect()


def test_overflowing_score_is_clamped_to_int64_range(spark):
    vectors_df = create_df(spark, VECTORS_SCHEMA, [(1, [2**62]), (2, [2**62])])
    assert (
        collect_sorted_tuples(search.top_k(vectors_df, vectors_df, 1), "score")
        == [(2**63 - 1,)] * 2
    )


def test_quantise_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    vectors = [
        [0.999, -0.001, 0.0],
        [1.0, None],
        [float("nan")],
        [float("-inf")],
        None,
        [],
    ]
    assert evaluate(spark, search.quantise("value"), vectors, "array<float>") == [
        [255, -1, 0],
        *[None] * 4,
        [],
    ]


def test_query_matches_reference_sql(spark, corpus):
    assert_same_rows(
        queries.exact_top_k(spark, str(corpus)).toArrow(),
        run_reference_sql(queries.exact_top_k, corpus),
    )
