"""Token counting for SentencePiece BPE models, without generating token ids."""

from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillworks.llm.arrays import segment_sums
from tillworks.llm.columns import sanitize_text
from tillworks.llm.executors import apply_text_udf
from tillworks.llm.texts import TextBlock, WordCache

_SPACE_MARK = "▁"
_PROBE_TEXT = "  Unbelievably  ﬁne\ttokenisations, 12 Ａ \U0001fae8 "


class SentencePieceCounter:
    """Token counter for a BPE `.model` file with byte fallback and no normalisation.

    The counter is broadcast to the executors; its size depends only on the vocabulary.
    """

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = {
            model.id_to_piece(piece_id).replace(_SPACE_MARK, " "): model.get_score(
                piece_id
            )
            for piece_id in normal_ids
        }
        rank_by_score = {
            score: rank
            for rank, score in enumerate(sorted(set(scores.values()), reverse=True), 1)
        }
        self._ranks = {piece: rank_by_score[score] for piece, score in scores.items()}
        self._alphabet = frozenset(piece for piece in scores if len(piece) == 1)

        # A byte pair that appears in no piece is a safe split point, because no merge can cross it.
        self._is_seam = np.ones((256, 256), bool)
        self._is_seam[:, 0x80:0xC0] = False
        byte_pairs = {
            pair for piece in map(str.encode, scores) for pair in zip(piece, piece[1:])
        }
        self._is_seam[tuple(zip(*byte_pairs))] = False

        self._memo = WordCache()
        preserves_text = model.normalize(_PROBE_TEXT) == f" {_PROBE_TEXT}".replace(
            " ", _SPACE_MARK
        )
        if not preserves_text or self.count(TextBlock.of([_PROBE_TEXT]))[
            0
        ].as_py() != len(model.encode(_PROBE_TEXT)):
            raise ValueError(
                "Only BPE models with byte fallback and without normalisation are supported."
            )

    def count(self, texts: TextBlock) -> pa.Array:
        """Count the tokens in each text by splitting at safe split points and running BPE once per distinct word."""
        space_marker = _SPACE_MARK.encode()
        prefixed = TextBlock.of(
            [
                text and b" " + text.replace(space_marker, b" ")
                for text in texts.as_bytes()
            ]
        )
        is_start = np.ones(len(prefixed.data) + 1, bool)
        is_start[1:-1] = self._is_seam.take(
            prefixed.data[:-1].astype(np.uint16) << 8 | prefixed.data[1:]
        )
        is_start[prefixed.offsets] = True
        words = prefixed.cut(np.flatnonzero(is_start[:-1]))
        counts = self._memo.results(
            words.distinct,
            lambda misses: map(self._count_word, map(bytes.decode, misses)),
        )
        return pa.array(
            segment_sums(np.array(counts, np.int64)[words.codes], words.offsets)
        )

    def _count_word(self, word: str) -> int:
        """Count tokens as initial symbols minus merges. Out-of-vocabulary characters count as one symbol per byte."""
        n_symbols = len(word)
        if not self._alphabet.issuperset(word):
            n_symbols += sum(
                len(character.encode()) - 1
                for character in word
                if character not in self._alphabet
            )
        return n_symbols - self._merges(word)

    def _merges(self, word: str) -> int:
        """Count BPE merges by repeatedly merging the lowest-ranked adjacent pair, leftmost first on ties.

        Symbols form a doubly linked list indexed by start position. A heap entry is stale once either of its
        symbols has been merged with another.
        """
        get_rank, size = self._ranks.get, len(word)
        heap = [
            (rank, i, i + 1, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(word[i : i + 2]))
        ]
        heapify(heap)
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        n_merges = 0
        while heap:
            _, left, right, end = heappop(heap)
            if next_pos[left] != right or next_pos[right] != end:
                continue
            next_pos[left], next_pos[right], prev_pos[end] = end, -1, left
            n_merges += 1
            if left and (rank := get_rank(word[prev_pos[left] : end])):
                heappush(heap, (rank, prev_pos[left], left, end))
            if end < size and (rank := get_rank(word[left : next_pos[end]])):
                heappush(heap, (rank, left, end, next_pos[end]))
        return n_merges


def count_tokens(
    docs: DataFrame, counter: SentencePieceCounter, text_col: str = "text"
) -> DataFrame:
    """Add `n_bytes` and `n_tokens` columns for each full text, excluding BOS and EOS tokens.

    Both are 0 for null or empty text. Control token literals such as `<s>` are treated as plain text. All rows are
    preserved, including duplicates and rows with nulls. Existing columns with the same names are overwritten.
    """
    n_tokens = apply_text_udf(docs.sparkSession, counter.count, "bigint", text_col)
    return docs.withColumns(
        {
            "n_bytes": F.octet_length(sanitize_text(text_col)).cast("bigint"),
            "n_tokens": n_tokens,
        }
    )
