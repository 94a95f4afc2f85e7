"""License notice detection using MinHash LSH over sliding windows, verified by exact shingle containment.

Shingles are word bigrams, ignoring case and punctuation, so even a three-word notice produces shingles.
Templates are grouped by length. Each group's windows are two strides long and overlap by one stride. The stride
is at least the template length, so every occurrence is fully contained in some window.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.arrays import change_mask, segment_ids, concat_ranges, mix64
from tillworks.llm.executors import iter_block_slices, apply_text_udf
from tillworks.llm.license_templates import NOTICES
from tillworks.llm.sketches import compute_band_keys, compute_band_count
from tillworks.llm.texts import TextBlock

MAX_TEMPLATE_BYTES = 16 << 20
"""Maximum total template size, which also bounds the size of the broadcast index."""

SHORT_TEMPLATE_THRESHOLD = 10
"""Templates with fewer shingles require full containment, since a single word can change the license."""

_ROWS_PER_BAND = 2
_HASH_BATCH_SIZE = 1 << 21
_MATCHES_SCHEMA = (
    "array<struct<license string, containment double, start bigint, end bigint>>"
)
_MATCH_ARROW_TYPE = pa.struct(
    {
        "license": pa.string(),
        "containment": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


class _BandIndex:
    """LSH index from band keys to templates that share a stride."""

    def __init__(
        self,
        stride: int,
        templates: Mapping[int, frozenset[int]],
        containment: float,
        miss_rate: float,
    ):
        self.stride = stride
        min_template_size = min(map(len, templates.values()))
        self._fewest_shared = containment * min_template_size
        min_jaccard = self._fewest_shared / (
            2 * stride + min_template_size - self._fewest_shared
        )
        num_bands = compute_band_count(min_jaccard, _ROWS_PER_BAND, miss_rate)
        self._seeds = mix64(np.arange(num_bands * _ROWS_PER_BAND, dtype=np.uint64))
        self._templates: dict[int, list[int]] = {}
        for template_id, shingles in templates.items():
            for key in self._keys(np.array(list(shingles)), np.zeros(1, int))[
                0
            ].tolist():
                self._templates.setdefault(key, []).append(template_id)
        self._known = pd.Index(self._templates)

    def proposals(
        self, text_ids: np.ndarray, positions: np.ndarray, shingles: np.ndarray
    ) -> Iterator[tuple[slice, set[int]]]:
        """Yield each window as a slice of `shingles`, with the candidate templates that share a band key with it.

        Windows start only at non-empty strides, since starting at an empty stride would add no new shingles.
        """
        stride_keys = text_ids << 32 | positions // self.stride
        starts = np.flatnonzero(change_mask(stride_keys))
        sizes = np.searchsorted(stride_keys, stride_keys[starts] + 2) - starts
        starts = starts[sizes >= self._fewest_shared]
        sizes = sizes[sizes >= self._fewest_shared]
        offsets = np.append(0, np.cumsum(sizes))
        for batch in iter_block_slices(offsets, _HASH_BATCH_SIZE // len(self._seeds)):
            keys = self._keys(
                shingles[concat_ranges(starts[batch], sizes[batch])],
                offsets[batch] - offsets[batch.start],
            )
            hit_mask = self._known.get_indexer(keys.ravel()).reshape(keys.shape) >= 0
            for start, size, window_keys, hits in zip(
                starts[batch].tolist(), sizes[batch].tolist(), keys, hit_mask
            ):
                candidates = {
                    template_id
                    for key in window_keys[hits].tolist()
                    for template_id in self._templates[key]
                }
                yield slice(start, start + size), candidates

    def _keys(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        uniques, inverse = np.unique(shingles, return_inverse=True)
        hashes = mix64(mix64(uniques.astype(np.uint64))[:, None] + self._seeds)
        return compute_band_keys(
            np.minimum.reduceat(hashes[inverse], starts), _ROWS_PER_BAND
        )


class LicenseScanner:
    """Match license templates against text. `containment` is the fraction of a template's shingles a window needs.

    The band count is chosen so a matching window becomes a candidate with probability `1 - miss_rate`, even if
    the rest of the window shares nothing with the template. Shingles absent from all templates are filtered out
    before hashing, which leaves containment unchanged and can only improve recall.
    """

    def __init__(
        self,
        notices: Mapping[str, Sequence[str]] = NOTICES,
        containment: float = 0.8,
        miss_rate: float = 1e-6,
    ):
        self._names = [name for name, texts in notices.items() for _ in texts]
        templates = TextBlock.of([text for texts in notices.values() for text in texts])
        terms = templates.terms()
        if (
            len(templates.data) > MAX_TEMPLATE_BYTES
            or (np.diff(terms.offsets) < 2).any()
        ):
            raise ValueError(
                f"Templates need two words each, and may have {MAX_TEMPLATE_BYTES} bytes in all."
            )
        self._containment = containment
        self._words = terms.distinct.lower().arrow().unique()
        codes = self._word_codes(terms.distinct)[terms.codes]
        bigrams = _pairs(codes[:-1], codes[1:]).tolist()
        shingles = [
            bigrams[start : end - 1] for start, end in pairwise(terms.offsets.tolist())
        ]
        self._shingles = list(map(frozenset, shingles))
        self._all_shingles = pd.Index(
            frozenset().union(*self._shingles), dtype=np.int64
        )

        by_stride = defaultdict(dict)
        for template_id, sequence in enumerate(shingles):
            by_stride[max(16, 1 << (len(sequence) - 1).bit_length())][template_id] = (
                self._shingles[template_id]
            )
        self._indexes = [
            _BandIndex(stride, group, containment, miss_rate)
            for stride, group in by_stride.items()
        ]

    def scan(self, texts: TextBlock) -> pa.ListArray:
        terms = texts.terms()
        codes = self._word_codes(terms.distinct)[terms.codes]
        text_ids = segment_ids(terms.offsets)
        term_idx = np.flatnonzero(
            (codes[:-1] >= 0) & (codes[1:] >= 0) & (text_ids[:-1] == text_ids[1:])
        )
        term_idx = term_idx[
            self._all_shingles.get_indexer(_pairs(codes[term_idx], codes[term_idx + 1]))
            >= 0
        ]
        shingles = _pairs(codes[term_idx], codes[term_idx + 1])
        text_ids = text_ids[term_idx]
        starts = terms.starts[term_idx] - texts.offsets[text_ids]
        ends = (
            terms.starts[term_idx + 1]
            + terms.distinct.lengths[terms.codes[term_idx + 1]]
            - texts.offsets[text_ids]
        )

        best_by_text = [{} for _ in range(len(texts))]
        for index in self._indexes:
            for window, candidates in index.proposals(
                text_ids, term_idx - terms.offsets[text_ids], shingles
            ):
                for name, score, first, last in self._verified(
                    shingles[window].tolist(), candidates
                ):
                    match = (
                        -score,
                        int(starts[window][first]),
                        int(ends[window][last]),
                    )
                    best = best_by_text[text_ids[window.start]]
                    best[name] = min(match, best.get(name, match))
        matches = [
            [
                (name, -neg_score, *span)
                for name, (neg_score, *span) in sorted(best.items())
            ]
            for best in best_by_text
        ]
        return pa.array(matches, pa.list_(_MATCH_ARROW_TYPE))

    def _verified(
        self, window: list[int], candidates: set[int]
    ) -> Iterator[tuple[str, float, int, int]]:
        """Yield the license, exact containment and first and last shared shingle index for each matching template."""
        for template_id in candidates:
            template_shingles = self._shingles[template_id]
            score = len(template_shingles.intersection(window)) / len(template_shingles)
            if score >= (
                1
                if len(template_shingles) < SHORT_TEMPLATE_THRESHOLD
                else self._containment
            ):
                positions = [
                    i
                    for i, shingle in enumerate(window)
                    if shingle in template_shingles
                ]
                yield self._names[template_id], score, positions[0], positions[-1]

    def _word_codes(self, words: TextBlock) -> np.ndarray:
        return pc.index_in(words.lower().arrow(), self._words).fill_null(-1).to_numpy()


def scan_licenses(
    docs: DataFrame, scanner: LicenseScanner | None = None, text: str = "text"
) -> DataFrame:
    """Scan each full text and add sorted `licenses`, plus `matches` with each license's containment and byte span.

    The best match per license is reported, with ties broken by earliest position. Both arrays are empty for null
    or empty text. All rows are preserved, including duplicates. Existing columns with these names are overwritten.
    """
    matches = apply_text_udf(
        docs.sparkSession, (scanner or LicenseScanner()).scan, _MATCHES_SCHEMA, text
    )
    return docs.withColumn("matches", matches).withColumn(
        "licenses", F.col("matches")["license"]
    )


def _pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return first.astype(np.int64) << 32 | second
