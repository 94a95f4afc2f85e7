"""Tests for token encoding, decoding and counting, using tokenizers and sentencepiece as reference implementations."""

from hashlib import sha256
from itertools import pairwise, product

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_column_by_id,
    with_conflicting_columns,
)
from tests.support import create_df, get_physical_plan, collect_sorted_tuples
from tillworks.llm import bpe, queries
from tillworks.llm.merges import MergeTable
from tillworks.llm.texts import TextBlock
from tillworks.llm.token_counts import SentencePieceCounter, count_tokens

FRAGMENTS = (
    *(
        "'",
        "s",
        "t",
        "re",
        "ll",
        "a",
        "aa",
        "é",
        "日本",
        "1",
        "٣",
        "!",
        "=",
        ".",
        "😀",
        "\0",
        "▁",
        "<s>",
        "<|endoftext|>",
    ),
    *(" ", "  ", "\n", "\t", "\r", "\x1c", "\x85", "\xa0", "　"),
)
edge_case_texts = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join) | st.text(),
    max_size=40,
)
LONG_WORDS = [
    "a" * 5001,
    " " * 999,
    "=" * 1234,
    "thequickbrownfox" * 400,
    "<|endof",
    "text|>",
]


@pytest.fixture(scope="module")
def counter() -> SentencePieceCounter:
    return SentencePieceCounter(queries.tokenizer_path(queries.PIECE_TOKENIZER))


@pytest.fixture(scope="module")
def library_model() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=queries.tokenizer_path(queries.PIECE_TOKENIZER)
    )


class TestSpeculation:
    MERGES = [(b"b", b"c"), (b"a", b"b"), (b"a", b"a"), (b"aa", b"bc"), (b"ab", b"c")]
    IDS = {
        token: id
        for id, token in enumerate(
            [*(bytes([byte]) for byte in range(256)), *map(b"".join, MERGES)]
        )
    }

    def merged(self, word: bytes) -> list[int]:
        symbols = [bytes([byte]) for byte in word]
        while candidates := [
            (self.MERGES.index(p), i)
            for i, p in enumerate(pairwise(symbols))
            if p in self.MERGES
        ]:
            i = min(candidates)[1]
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        return [self.IDS[symbol] for symbol in symbols]

    def test_invalid_proposal_falls_back_to_exact_merging(self):
        table = MergeTable(self.IDS, self.MERGES)
        word = TextBlock.of([b"abc"])
        assert table.propose(word).tolist() == [self.IDS[b"ab"], -1, ord("c")]
        assert not table.compatible(np.array([self.IDS[b"ab"]]), np.array([ord("c")]))[
            0
        ]
        assert table.encode(word)[0].tolist() == [ord("a"), self.IDS[b"bc"]]

    def test_encoding_matches_naive_bpe_for_all_short_words(self):
        words = [
            bytes(word)
            for length in range(1, 8)
            for word in product(b"abc", repeat=length)
        ]
        ids, offsets = MergeTable(self.IDS, self.MERGES).encode(TextBlock.of(words))
        assert [word_ids.tolist() for word_ids in np.split(ids, offsets[1:-1])] == list(
            map(self.merged, words)
        )

    def test_rejects_out_of_order_merges(self):
        with pytest.raises(ValueError, match="made before it"):
            MergeTable(self.IDS, self.MERGES[::-1])


class TestByteBpe:
    @settings(deadline=None)
    @given(texts=edge_case_texts)
    @example(texts=LONG_WORDS)
    def test_encoding_matches_reference_and_round_trips(
        self, tokenizer, library_tokenizer, texts
    ):
        ids = tokenizer.encode(TextBlock.of(texts))
        assert ids.to_pylist() == [
            library_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert tokenizer.decode(ids).to_pylist() == texts

    def test_decoding_matches_reference_for_edge_case_ids(
        self, spark, tokenizer, library_tokenizer
    ):
        id_lists = [
            [127],
            [127, 102],
            [50256, 64],
            [64, 99999, 65],
            [172, 253, 246],
            [],
        ]
        df = create_df(
            spark,
            "doc_id bigint, ids array<int>",
            enumerate([*id_lists, None, [None, -1, 64]]),
        )
        expected = [
            library_tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists
        ]
        assert collect_column_by_id(
            bpe.decode(df.coalesce(1), tokenizer), "decoded"
        ) == [*expected, "", "a"]

    def test_round_trips_edge_case_rows(self, odd_docs, no_docs, tokenizer):
        docs_df = with_conflicting_columns(odd_docs, "ids", "decoded")
        result_df = bpe.round_trip(docs_df, tokenizer)
        assert result_df.columns == docs_df.columns
        assert [row.decoded for row in result_df.collect()] == [
            text or "" for _, text, _, _ in EDGE_CASE_ROWS
        ]
        assert (
            result_df.collect()
            == bpe.decode(bpe.encode(docs_df, tokenizer), tokenizer).collect()
        )
        assert not bpe.round_trip(no_docs, tokenizer).collect()

    def test_replaces_invalid_utf8_bytes(self, spark, tokenizer):
        # Synthetic input with intentionally invalid UTF-8.
        invalid_df = spark.sql("SELECT CAST(X'61FF62' AS string) AS text")
        assert bpe.round_trip(invalid_df, tokenizer).first().decoded == "a�b"

    def test_query_hashes_match_reference(self, spark, corpus, library_tokenizer):
        def build_expected_row(doc: dict) -> tuple:
            ids = library_tokenizer.encode(doc["text"], add_special_tokens=False).ids
            texts = (
                ",".join(map(str, ids)),
                library_tokenizer.decode(ids, skip_special_tokens=False),
            )
            return (
                doc["doc_id"],
                len(ids),
                *(sha256(text.encode()).hexdigest() for text in texts),
            )

        result_df = queries.bpe_round_trip(spark, str(corpus))
        assert collect_sorted_tuples(result_df) == sorted(
            map(
                build_expected_row,
                pq.read_table(corpus / "documents.parquet").to_pylist(),
            )
        )
        assert (
            "Exchange" not in get_physical_plan(result_df)
            and get_physical_plan(result_df).count("ArrowEvalPython") == 1
        )

    def test_rejects_non_byte_level_tokenizer(self):
        with pytest.raises(ValueError, match="byte-level"):
            bpe.ByteBpe(queries.tokenizer_path("word_bpe_49k.json"))


class TestTokenCounts:
    @settings(deadline=None)
    @given(texts=edge_case_texts)
    @example(texts=LONG_WORDS)
    def test_counts_match_reference(self, counter, library_model, texts):
        assert counter.count(TextBlock.of(texts)).to_pylist() == [
            len(library_model.encode(text)) for text in texts
        ]

    def test_counts_bytes_and_tokens_for_edge_case_rows(
        self, odd_docs, no_docs, counter, library_model
    ):
        rows = count_tokens(
            with_conflicting_columns(odd_docs, "n_bytes", "n_tokens"), counter
        ).collect()
        texts = [text or "" for _, text, _, _ in EDGE_CASE_ROWS]
        expected = [
            (len(text.encode()), len(library_model.encode(text))) for text in texts
        ]
        assert [(row.n_bytes, row.n_tokens) for row in rows] == expected
        assert not count_tokens(no_docs, counter).collect()

    def test_query_flags_documents_exceeding_context_window(
        self, spark, corpus, library_model
    ):
        texts = (
            pq.read_table(corpus / "documents.parquet")
            .sort_by("doc_id")["text"]
            .to_pylist()
        )
        counts = [len(ids) for ids in library_model.encode(texts, num_threads=1)]
        assert [
            row[2:]
            for row in collect_sorted_tuples(queries.token_counts(spark, str(corpus)))
        ] == [(n, n > 4096) for n in counts]
