"""Tests for splitting documents into pieces and packing the pieces into sequences."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from tillworks.llm import packing, queries


def expected_pieces(docs, library_tokenizer, capacity: int) -> Counter:
    pieces = Counter()
    for doc_id, text in docs:
        token_ids = [
            *library_tokenizer.encode(text or "", add_special_tokens=False).ids,
            0,
        ]
        for piece_index, end in enumerate(sorted(range(len(token_ids), 0, -capacity))):
            start = max(end - capacity, 0)
            pieces[
                doc_id,
                piece_index,
                start,
                end - start,
                zlib.crc32(np.array(token_ids[start:end], "<u4")),
            ] += 1
    return pieces


def get_sequence_lengths(rows) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sum(sequences[row.sequence_id])
        sequences[row.sequence_id].append(row.length)
    return list(map(sum, sequences.values()))


@given(st.lists(st.integers(1, 12), max_size=60))
def test_each_assignment_minimizes_sum_of_squared_gap_counts(lengths):
    def compute_sum_of_squares(gaps: list[int], target_id: int, length: int) -> int:
        remaining_gaps = (
            gap - length * (index == target_id) for index, gap in enumerate(gaps)
        )
        return sum(count**2 for gap, count in Counter(remaining_gaps).items() if gap)

    gaps = []
    for length, sequence_id, offset in zip(
        lengths, *packing.assign_to_sequences(np.array(lengths), 12)
    ):
        candidates = [index for index, gap in enumerate(gaps) if gap >= length]
        if not candidates:
            candidates, gaps = [len(gaps)], [*gaps, 12]
        assert sequence_id in candidates and offset == 12 - gaps[sequence_id]
        assert compute_sum_of_squares(gaps, sequence_id, length) == min(
            compute_sum_of_squares(gaps, candidate, length) for candidate in candidates
        )
        gaps[sequence_id] -= length


def test_prefers_common_gap_size_over_best_fit():
    sequence_ids, _ = packing.assign_to_sequences(np.array([7, 6, 6, 6, 2]), 10)
    assert sequence_ids[-1] in (1, 2, 3)


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="does not fit"):
        packing.assign_to_sequences(np.array([11]), 10)


def test_query_packs_all_tokens_with_near_optimal_sequence_count(
    spark, corpus, library_tokenizer
):
    docs = [
        (doc["doc_id"], doc["text"])
        for doc in pq.read_table(corpus / "documents.parquet").to_pylist()
    ]
    rows = queries.packed_pieces(spark, str(corpus)).collect()
    assert Counter(row[:5] for row in rows) == expected_pieces(
        docs, library_tokenizer, 2048
    )
    sequence_lengths = get_sequence_lengths(rows)
    assert (
        max(sequence_lengths) <= 2048
        and len(sequence_lengths) <= sum(sequence_lengths) / 2048 * 1.005 + 1
    )


def test_packs_edge_case_rows_across_multiple_shards(
    odd_docs, no_docs, tokenizer, library_tokenizer
):
    docs = with_conflicting_columns(
        odd_docs, "piece", "pieces", "length", "offset", "sequence_id"
    )
    rows = packing.pack_pieces(
        packing.split_into_pieces(docs, tokenizer, 512), 512, pieces_per_shard=100
    ).collect()
    assert Counter(row[:5] for row in rows) == expected_pieces(
        [row[:2] for row in EDGE_CASE_ROWS], library_tokenizer, 512
    )
    assert (
        max(get_sequence_lengths(rows)) == 512
        and len({row.sequence_id >> 32 for row in rows}) > 1
    )
    assert not packing.pack_pieces(
        packing.split_into_pieces(no_docs, tokenizer)
    ).collect()


def test_sequences_contain_document_token_ids(spark, tokenizer, library_tokenizer):
    texts = [prose(seed, 3 + seed) for seed in range(12)]
    pieces_df = packing.split_into_pieces(
        create_documents_df(spark, texts).coalesce(1),
        tokenizer,
        64,
        50256,
        with_ids=True,
    )
    sequences = packing.build_sequences(packing.pack_pieces(pieces_df, 64)).collect()
    assert sorted(doc_id for row in sequences for doc_id in row.doc_ids) == list(
        range(12)
    )
    for row in sequences:
        doc_token_ids = [
            library_tokenizer.encode(texts[doc_id] + "<|endoftext|>").ids
            for doc_id in row.doc_ids
        ]
        assert row.ids == sum(doc_token_ids, []) and row.offsets == list(
            accumulate(map(len, doc_token_ids[:-1]), initial=0)
        )
