"""Executor-side near-duplicate detection: sketch text blocks and link the texts in a tile by exact comparison."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa

from tillworks.llm.arrays import (
    to_list_array,
    distinct_per_segment,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from tillworks.llm.executors import iter_block_slices, to_struct_array
from tillworks.llm.sketches import (
    compute_band_keys,
    compute_band_count,
    hash_shingle_sets,
    shingle_columns,
    compute_sketches,
)
from tillworks.llm.texts import TextBlock

SIGNATURE_SCHEMA = "n_shingles bigint, digest binary, keys array<bigint>"

_COORDINATE_BATCH_SIZE = 1 << 17


@dataclass(frozen=True)
class JaccardMatcher:
    """Matches texts as near duplicates if their word shingle sets have a Jaccard similarity of at least `percent`.

    Texts are ASCII-lowercased and split on ASCII whitespace. `miss` is the probability that candidate generation
    misses a pair exactly at the threshold; more similar pairs are missed far less often.
    """

    percent: int = 80
    shingle_words: int = 5
    rows_per_band: int = 7
    miss: float = 1e-6

    @property
    def bands(self) -> int:
        return compute_band_count(self.percent / 100, self.rows_per_band, self.miss)

    def shingle_hashes(self, texts: TextBlock) -> pa.ListArray:
        hashes, offsets = hash_shingle_sets(
            texts.ascii_lower().words(), self.shingle_words
        )
        return to_list_array(hashes.view(np.int64), offsets)

    def signatures(self, texts: TextBlock) -> pa.StructArray:
        """Return each text's distinct shingle count, a digest of its shingle set, and one key per LSH band."""
        hashes, offsets = hash_shingle_sets(
            texts.ascii_lower().words(), self.shingle_words
        )
        size, keys = self.bands * self.rows_per_band, []
        for batch in iter_block_slices(
            offsets + size * np.arange(len(offsets)), _COORDINATE_BATCH_SIZE
        ):
            keys.append(
                compute_band_keys(
                    compute_sketches(
                        hashes, offsets[batch.start : batch.stop + 1], size
                    ),
                    self.rows_per_band,
                )
            )
        return to_struct_array(
            n_shingles=np.diff(offsets),
            digest=pa.array(
                [
                    blake2b(part, digest_size=16).digest()
                    for part in np.split(hashes, offsets[1:-1])
                ]
            ),
            keys=to_list_array(
                np.concatenate(keys).ravel(), self.bands * np.arange(len(offsets))
            ),
        )

    def links(
        self, texts: TextBlock, buckets: pa.ListArray, groups: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield a minimal set of edges connecting all groups that have near-duplicate texts in a shared bucket.

        A graph traversal starts from each group in turn and compares a text only with unvisited texts. As a result,
        n copies of a text cost n comparisons, and only similar texts below the threshold cost more.
        """
        sets = _SetIndex(*_encode_shingles(texts, self.shingle_words))
        bucket_sets = _SetIndex(
            buckets.flatten(), lengths_to_offsets(buckets.value_lengths().to_numpy())
        )
        unvisited = np.flatnonzero(100 * sets.shared_sizes >= self.percent * sets.sizes)
        while len(unvisited):
            root = int(groups[unvisited[0]])
            frontier = list(unvisited[groups[unvisited] == root])
            unvisited = unvisited[groups[unvisited] != root]
            while frontier and len(unvisited):
                row = frontier.pop()
                others = unvisited[
                    self._enough(
                        sets, row, unvisited, sets.most_in_common(row, unvisited)
                    )
                ]
                others = others[bucket_sets.in_common(row, others) > 0]
                if len(others):
                    matched = np.unique(
                        groups[
                            others[
                                self._enough(
                                    sets, row, others, sets.in_common(row, others)
                                )
                            ]
                        ]
                    )
                    yield from ((root, group) for group in matched.tolist())
                    is_matched = np.isin(groups[unvisited], matched)
                    frontier.extend(unvisited[is_matched])
                    unvisited = unvisited[~is_matched]

    def _enough(
        self, sets: _SetIndex, row: int, others: np.ndarray, overlap: np.ndarray
    ) -> np.ndarray:
        return 100 * overlap >= self.percent * (
            sets.sizes[row] + sets.sizes[others] - overlap
        )


def _encode_shingles(
    texts: TextBlock, shingle_words: int
) -> tuple[pa.Array, np.ndarray]:
    """Encode each shingle as its word ids, so that hash collisions cannot affect equality."""
    words = texts.ascii_lower().words()
    columns, offsets = shingle_columns(
        words, np.arange(1, len(words.distinct) + 1, dtype=np.int32), shingle_words
    )
    word_ids = pa.py_buffer(np.column_stack(columns))
    return (
        pa.Array.from_buffers(
            pa.binary(4 * shingle_words), offsets[-1], [None, word_ids]
        ),
        offsets,
    )


class _SetIndex:
    """Indexes array segments as sets for intersection. Elements unique to one set are counted but not stored."""

    def __init__(self, elements: pa.Array, offsets: np.ndarray):
        encoded = elements.dictionary_encode()
        codes, _, offsets = distinct_per_segment(encoded.indices.to_numpy(), offsets)
        is_shared = (np.bincount(codes) > 1)[codes]
        self.sizes = np.diff(offsets)
        self.shared_sizes = segment_sums(is_shared, offsets)
        self._codes, self._offsets = codes[is_shared], lengths_to_offsets(
            self.shared_sizes
        )
        self._marks = np.zeros(len(encoded.dictionary), bool)

    def most_in_common(self, row: int, others: np.ndarray) -> np.ndarray:
        return np.minimum(self.shared_sizes[row], self.shared_sizes[others])

    def in_common(self, row: int, others: np.ndarray) -> np.ndarray:
        row_codes = self._codes[self._offsets[row] : self._offsets[row + 1]]
        sizes = self.shared_sizes[others]
        self._marks[row_codes] = True
        is_member = self._marks[
            self._codes[concat_ranges(self._offsets[others], sizes)]
        ]
        self._marks[row_codes] = False
        return segment_sums(is_member, lengths_to_offsets(sizes), np.int32).astype(
            np.int64
        )
