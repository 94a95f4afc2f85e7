"""Vectorized byte-pair encoding (BPE) using speculative tokenization and verification.

A token sequence is the correct BPE encoding if and only if each adjacent pair is the BPE encoding of its own bytes
(Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023), so a cheap greedy result can be verified exactly.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd

from tillworks.llm.arrays import (
    change_mask,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
)
from tillworks.llm.texts import TextBlock


class MergeTable:
    """BPE vocabulary and merge rules in rank order. Each merge must create a new token from earlier tokens."""

    def __init__(self, ids: Mapping[bytes, int], merges: Sequence[tuple[bytes, bytes]]):
        rules = [(ids[left], ids[right], ids[left + right]) for left, right in merges]
        self._left, self._right, self._merged = (
            np.array(rules, np.int64).reshape(-1, 3).T.copy()
        )
        self._pairs = pd.Index(self._left << 32 | self._right)
        self._never = len(merges)
        self._byte_ids = np.array([ids[bytes([byte])] for byte in range(256)])

        ranks = np.arange(len(merges))
        self._made_at = np.full(max(ids.values()) + 1, -1)
        self._made_at[self._merged] = ranks
        max_input_ranks = np.maximum(
            self._made_at[self._left], self._made_at[self._right]
        )
        if (max_input_ranks >= ranks).any() or (
            self._made_at[self._merged] != ranks
        ).any():
            raise ValueError(
                "Every merge must make a new token from tokens that were made before it."
            )
        self._edges, self._node_ids = _build_trie(self._reachable(ids))

    def encode(self, words: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and offsets for non-empty words. Words that fail verification fall back to exact BPE."""
        word_by_byte = segment_ids(words.offsets)
        token_by_byte = self.propose(words)
        token_starts = np.flatnonzero(token_by_byte >= 0)
        ids = token_by_byte[token_starts]
        word_ids = word_by_byte[token_starts]
        pair_idx = np.flatnonzero(word_ids[1:] == word_ids[:-1])
        failed_words = word_ids[
            pair_idx[~self.compatible(ids[pair_idx], ids[pair_idx + 1])]
        ]
        failed_words = failed_words[change_mask(failed_words)]

        fallback_idx = concat_ranges(
            words.offsets[failed_words], words.lengths[failed_words]
        )
        token_by_byte[fallback_idx] = self._merge(
            words.data[fallback_idx], word_by_byte[fallback_idx]
        )
        token_starts = np.flatnonzero(token_by_byte >= 0)
        return token_by_byte[token_starts], np.searchsorted(token_starts, words.offsets)

    def propose(self, words: TextBlock) -> np.ndarray:
        """Tokenize by greedy longest match. Return the id of the token starting at each byte, or -1 if none does."""
        size = len(words.data)
        word_ends = np.repeat(words.offsets[1:], words.lengths)
        longest_match = np.empty(size, np.int64)
        next_start = np.empty(size, np.int64)
        positions = np.arange(size)
        nodes = np.zeros(size, np.int64)
        depth = 0
        while len(positions):
            nodes = (
                self._edges.get_indexer(nodes << 8 | words.data[positions + depth]) + 1
            )
            depth += 1
            terminal_idx = np.flatnonzero(self._node_ids[nodes] >= 0)
            matched = positions[terminal_idx]
            longest_match[matched], next_start[matched] = (
                self._node_ids[nodes[terminal_idx]],
                matched + depth,
            )
            active = np.flatnonzero(
                (nodes > 0) & (positions + depth < word_ends[positions])
            )
            positions = positions[active]
            nodes = nodes[active]

        token_by_byte = np.full(size, -1)
        positions = words.offsets[:-1]
        while len(positions):
            token_by_byte[positions] = longest_match[positions]
            positions = next_start[positions][
                next_start[positions] < word_ends[positions]
            ]
        return token_by_byte

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether each token pair is the BPE encoding of its concatenated bytes.

        Merges are undone in reverse rank order. A pair is invalid if the two symbols at its boundary would have
        merged before either was consumed by another merge. Rank ties are resolved left to right.
        """
        is_valid = np.ones(len(left), bool)
        pair_idx = np.arange(len(left))
        rank_limit = np.full(len(left), self._never)
        while len(pair_idx):
            crosses_boundary = self._ranks(left, right) < rank_limit
            is_valid[pair_idx[crosses_boundary]] = False
            last_rank = np.maximum(self._made_at[left], self._made_at[right])
            active = np.flatnonzero(~crosses_boundary & (last_rank >= 0))
            pair_idx = pair_idx[active]
            left = left[active]
            right = right[active]
            last_rank = last_rank[active]
            split_right = self._made_at[right] == last_rank
            left = np.where(split_right, left, self._right[last_rank])
            right = np.where(split_right, self._left[last_rank], right)
            rank_limit = last_rank + split_right
        return is_valid

    def _merge(self, data: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Run exact BPE, applying each word's lowest-ranked merge per pass. The output format matches `propose`."""
        token_by_byte = np.full(len(data), -1)
        positions = np.arange(len(data))
        ids = self._byte_ids[data]
        ranks = np.full(len(data), self._never)
        stale = np.ones(len(data), bool)
        while len(ids):
            is_word_start = change_mask(word_ids)
            ranks[stale] = self._never
            pair_idx = np.flatnonzero(stale[:-1] & ~is_word_start[1:])
            ranks[pair_idx] = self._ranks(ids[pair_idx], ids[pair_idx + 1])
            min_ranks = np.minimum.reduceat(ranks, np.flatnonzero(is_word_start))[
                np.cumsum(is_word_start) - 1
            ]
            is_active = min_ranks < self._never
            done = np.flatnonzero(~is_active)
            token_by_byte[positions[done]] = ids[done]

            merge_idx = _drop_overlaps(np.flatnonzero(is_active & (ranks == min_ranks)))
            ids[merge_idx], is_active[merge_idx + 1] = (
                self._merged[ranks[merge_idx]],
                False,
            )
            stale = np.zeros(len(ids), bool)
            stale[merge_idx] = stale[merge_idx - 1] = True
            active = np.flatnonzero(is_active)
            ids = ids[active]
            positions = positions[active]
            word_ids = word_ids[active]
            ranks = ranks[active]
            stale = stale[active]
        return token_by_byte

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left << 32 | right)
        return np.where(ranks < 0, self._never, ranks)

    def _reachable(self, ids: Mapping[bytes, int]) -> dict[bytes, int]:
        """Return the tokens whose bytes encode back to the same token. Only these can appear in BPE output."""
        tokens = TextBlock.of(list(ids))
        first_ids = self._merge(tokens.data, segment_ids(tokens.offsets))[
            tokens.offsets[:-1]
        ].tolist()
        return {
            token: first_id
            for token, first_id in zip(ids, first_ids)
            if first_id == ids[token]
        }


def _build_trie(ids: Mapping[bytes, int]) -> tuple[pd.Index, np.ndarray]:
    """Return the trie edges (`node << 8 | byte`) and each node's token id or -1. Edge `i` leads to node `i + 1`."""
    nodes = {b"": 0}
    for token in ids:
        for length in range(1, len(token) + 1):
            nodes.setdefault(token[:length], len(nodes))
    edges = [nodes[prefix[:-1]] << 8 | prefix[-1] for prefix in nodes if prefix]
    return pd.Index(edges), np.array([ids.get(prefix, -1) for prefix in nodes])


def _drop_overlaps(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run, starting with the first."""
    run_starts = np.flatnonzero(change_mask(positions - np.arange(len(positions))))
    run_ids = segment_ids(
        lengths_to_offsets(np.diff(run_starts, append=len(positions)))
    )
    return positions[(np.arange(len(positions)) - run_starts[run_ids]) & 1 == 0]
