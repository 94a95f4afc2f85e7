"""Tests for splitting text blocks into words, using regular expressions as the reference."""

import re
from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tillworks.llm.executors import BLOCK_BYTES, iter_text_blocks
from tillworks.llm.texts import TextBlock, WordCache, WordBlock


def decode_words(words: WordBlock) -> list[list[str]]:
    vocabulary = [word.decode() for word in words.distinct.as_bytes()]
    return [
        [vocabulary[code] for code in words.codes[start:end]]
        for start, end in pairwise(words.offsets)
    ]


@settings(deadline=None)
@given(st.lists(st.text("aB1é日 \t\n\x0b\x0e\xa0’-", max_size=12), max_size=6))
def test_words_and_terms_do_not_cross_text_boundaries(texts):
    assert decode_words(TextBlock.of(texts).words()) == [
        re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts
    ]
    assert decode_words(TextBlock.of(texts).terms()) == [
        re.findall(r"\w+", text) for text in texts
    ]


def test_blocks_contain_each_text_once_without_splitting_long_texts():
    texts = [b"", b"a" * (3 * BLOCK_BYTES), b"b", b"", b"c" * BLOCK_BYTES, b"d"]
    blocks = [
        block.as_bytes()
        for _, block in iter_text_blocks(pa.array([b"before", *texts])[1:])
    ]
    assert blocks == [texts[:2], texts[2:5], texts[5:]]


def test_word_cache_evicts_newer_words_when_full_and_skips_long_words():
    cache = WordCache(max_words=4, max_word_bytes=3)
    cache_misses = []

    def compute_lengths(words: list[bytes]) -> list[int]:
        cache_misses.append(words)
        return [len(word) for word in words]

    for words in (["a", "long"], ["a", "long", "bb", "c", "d", "e"], ["a", "bb", "e"]):
        assert cache.results(TextBlock.of(words), compute_lengths) == [
            len(word) for word in words
        ]
    assert cache_misses[1:] == [[b"long", b"bb", b"c", b"d", b"e"], [b"e"]]
