"""Tests for similarity sketches, and for near-duplicate grouping against a brute-force pairwise comparison."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    create_documents_df,
    prose,
    run_reference_sql,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, create_df, collect_sorted_tuples
from tillworks.llm import near_duplicates, queries
from tillworks.llm.arrays import lengths_to_offsets, mix64
from tillworks.llm.near_duplicates import drop_near_duplicates, find_duplicate_groups
from tillworks.llm.resemblance import JaccardMatcher
from tillworks.llm.sketches import compute_band_keys, compute_sketches


def shingles(text: str | None) -> set[tuple]:
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    }


def brute_force_duplicate_groups(
    texts: list[str | None], threshold_pct: int
) -> list[tuple]:
    shingle_sets, component_ids = list(map(shingles, texts)), list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if shingle_sets[i] and 100 * len(
            shingle_sets[i] & shingle_sets[j]
        ) >= threshold_pct * len(shingle_sets[i] | shingle_sets[j]):
            min_id, max_id = sorted((component_ids[i], component_ids[j]))
            component_ids = [
                min_id if label == max_id else label for label in component_ids
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(component_ids)
    ]


def replace_random_words(tokens: list[str], num_replacements: int, rng: Random) -> str:
    positions = rng.sample(range(len(tokens)), num_replacements)
    return " ".join(
        f"x{rng.randrange(3)}" if position in positions else word
        for position, word in enumerate(tokens)
    )


class TestSketch:
    @pytest.mark.parametrize("size", [1, 2, 30, 5000])
    def test_sketch_is_dense_and_independent_of_other_rows_in_block(self, size):
        hashes = mix64(np.arange(size + 3, dtype=np.uint64))
        standalone = compute_sketches(hashes[:size], lengths_to_offsets([size]), 64)
        batched = compute_sketches(hashes, lengths_to_offsets([size, 0, 3]), 64)
        assert (standalone[0] == batched[0]).all() and standalone.max() < 2**64 - 1

    @pytest.mark.parametrize("union", [20, 200, 2000])
    def test_sketch_and_band_collision_rates_follow_jaccard_similarity(self, union):
        elements = mix64(np.arange(400 * union, dtype=np.uint64)).reshape(400, union)
        full_sketches, subset_sketches = (
            compute_sketches(
                elements[:, :size].ravel(), lengths_to_offsets([size] * 400), 252
            )
            for size in (union, union * 85 // 100)
        )
        assert (full_sketches == subset_sketches).mean() == pytest.approx(
            0.85, abs=0.005
        )
        band_matches = compute_band_keys(full_sketches, 7) == compute_band_keys(
            subset_sketches, 7
        )
        assert (
            band_matches.mean() == pytest.approx(0.85**7, abs=0.015)
            and band_matches.any(1).all()
        )


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    tokens = [f"w{position}" for position in range(104)]
    texts = [" ".join(tokens[:length]) for length in (104, 89, 77, 65)]
    texts += [
        "Three short words",
        "three\tSHORT\n words ",
        "three short",
        "Ä",
        "ä",
        "a a a a a a a",
        "a a a a a",
    ]
    results = collect_sorted_tuples(
        find_duplicate_groups(create_documents_df(spark, texts), JaccardMatcher(85))
    )
    assert [component_id for _, _, component_id, _ in results] == [
        0,
        0,
        0,
        3,
        4,
        4,
        6,
        7,
        8,
        9,
        9,
    ]
    assert results == brute_force_duplicate_groups(texts, 85)


@pytest.fixture
def passes(monkeypatch) -> list[int]:
    """Record the number of texts sent to comparison tiles in each verification pass."""
    row_counts = []
    original_verify = near_duplicates._verify

    def count_and_verify(tiles_df, *args):
        row_counts.append(tiles_df.count())
        return original_verify(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "_verify", count_and_verify)
    return row_counts


def test_groups_spanning_multiple_blocks_match_brute_force(spark, as_if_large, passes):
    rng = Random(0)
    texts = [replace_random_words(words(1, 120), 1, rng) for _ in range(90)]
    variants = [replace_random_words(words(2, 120), 3, rng) for _ in range(60)]
    texts += [
        *variants,
        *(f"{text} more" for text in variants[:30]),
        *[prose(3)] * 40,
        *map(prose, range(4, 40)),
    ]
    rng.shuffle(texts)
    groups_df = find_duplicate_groups(
        create_documents_df(spark, texts), JaccardMatcher(85), block_bytes=9000
    )
    assert collect_sorted_tuples(groups_df) == brute_force_duplicate_groups(texts, 85)
    assert len(passes) == 2


def test_shared_boilerplate_does_not_trigger_all_pairs_comparison(spark, passes):
    pages = [
        f"{prose(1, 100)} {' '.join(f'{page}-{word}' for word in range(12))}"
        for page in range(400)
    ]
    texts = [*pages, f"{pages[-1]} more"]
    groups_df = find_duplicate_groups(
        create_documents_df(spark, texts), JaccardMatcher(85), block_bytes=20_000
    )
    assert collect_sorted_tuples(
        groups_df.filter("NOT kept"), "doc_id", "component_id"
    ) == [(400, 399)]
    assert sum(passes) < 3 * len(texts)


def test_handles_edge_cases(odd_docs, no_docs):
    groups_df = find_duplicate_groups(
        with_conflicting_columns(
            odd_docs, "digest", "keys", "component_id", "kept", "signature"
        )
    )
    expected = [
        (doc_id, len(shingles(text)), doc_id, True)
        for doc_id, text, _, _ in EDGE_CASE_ROWS
    ]
    assert collect_sorted_tuples(groups_df) == sorted(
        expected, key=lambda row: row[0] or 99
    )
    assert not find_duplicate_groups(no_docs).collect()


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    rows = [
        *EDGE_CASE_ROWS[:6],
        (7, prose(4) + " end", "de", "other"),
        (8, None, None, None),
    ]
    docs = with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, rows), "kept", "rows", "row", "_rank"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
        (8,),
        (None,),
    ]


def test_query_matches_reference_sql(spark, corpus):
    groups = queries.near_duplicate_groups(spark, str(corpus)).toArrow()
    assert_same_rows(groups, run_reference_sql(queries.near_duplicate_groups, corpus))
    assert False in groups["kept"].to_pylist()
