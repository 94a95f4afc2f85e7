"""Blocks of texts stored in a single byte array for vectorised tokenisation."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import filterfalse, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillworks.llm.arrays import lengths_to_offsets

NUM_CODE_POINTS = sys.maxunicode + 1


@dataclass(frozen=True)
class TextBlock:
    """UTF-8 strings in a contiguous buffer: string `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array | Sequence[str | bytes]) -> TextBlock:
        """Create a view over `strings`, which must not contain nulls."""
        array = (
            strings.cast(pa.large_binary())
            if isinstance(strings, pa.Array)
            else pa.array(strings, "large_binary")
        )
        _, offsets, data = array.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def arrow(self, dtype: pa.DataType = pa.large_binary()) -> pa.Array:
        return pa.Array.from_buffers(
            dtype,
            len(self),
            [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)],
        )

    def as_bytes(self) -> list[bytes]:
        return self.arrow().to_numpy(zero_copy_only=False).tolist()

    def hashes(self) -> np.ndarray:
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.as_bytes()), np.uint64, len(self)
        )

    def lower(self) -> TextBlock:
        return TextBlock.of(pc.utf8_lower(self.arrow(pa.large_string())))

    def ascii_lower(self) -> TextBlock:
        return TextBlock.of(pc.ascii_lower(self.arrow(pa.large_string())))

    def classes(self, classify: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Label each byte with the uint8 character class that `classify` assigns to its code point."""
        ascii_table = (
            classify(np.arange(128)).astype(np.uint8).tobytes().ljust(256, b"\0")
        )
        classes = np.frombuffer(bytearray(self.data).translate(ascii_table), np.uint8)
        non_ascii_indices = np.flatnonzero(self.data >= 0x80)
        encoded = self.data[non_ascii_indices]
        code_points = np.frombuffer(
            encoded.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        classes[non_ascii_indices] = classify(code_points)[
            np.cumsum(encoded >= 0xC0) - 1
        ]
        return classes

    def cut(self, starts: np.ndarray) -> WordBlock:
        """Split at the ascending byte offsets in `starts`, which must include the start of every non-empty text."""
        return WordBlock.of(
            TextBlock(self.data, np.append(starts, len(self.data))),
            starts,
            self.offsets,
        )

    def words(self) -> WordBlock:
        """Split on ASCII whitespace (space and bytes 9 to 13)."""
        return self._stretches((self.data != 0x20) & (self.data - np.uint8(9) > 4))

    def terms(self) -> WordBlock:
        """Extract runs of Unicode alphanumeric characters."""
        return self._stretches(self.classes(_build_alphanumeric_mask().take).view(bool))

    def _stretches(self, mask: np.ndarray) -> WordBlock:
        continues_run = np.zeros(len(mask) + 1, bool)
        np.logical_and(mask[:-1], mask[1:], out=continues_run[1:-1])
        continues_run[self.offsets] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        ends = np.flatnonzero(mask & ~continues_run[1:])
        return WordBlock.of(
            TextBlock(self.data[mask], lengths_to_offsets(ends + 1 - starts)),
            starts,
            self.offsets,
        )


@dataclass(frozen=True)
class WordBlock:
    """Dictionary-encoded words of a text block, where `codes` index into the `distinct` words.

    Text `i` contains words `offsets[i]:offsets[i + 1]`, and `starts` holds the byte offset of each word.
    """

    distinct: TextBlock
    codes: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, words: TextBlock, starts: np.ndarray, text_offsets: np.ndarray
    ) -> WordBlock:
        encoded = words.arrow().dictionary_encode()
        return cls(
            TextBlock.of(encoded.dictionary),
            encoded.indices.to_numpy(),
            starts,
            np.searchsorted(starts, text_offsets),
        )


class WordCache:
    """Bounded cache of per-word results that a worker reuses across blocks.

    When full, it evicts the newer half of its entries, since frequent words tend to be seen early.
    """

    def __init__(self, max_words: int = 600_000, max_word_bytes: int = 48):
        self._known: dict[bytes, object] = {}
        self._max_words = max_words
        self._max_word_bytes = max_word_bytes

    def results(
        self, distinct_words: TextBlock, compute: Callable[[list[bytes]], Iterable]
    ) -> list:
        """Return the result for each word, passing only cache misses to `compute`."""
        cached = self._known
        words = distinct_words.as_bytes()
        misses = list(filterfalse(cached.__contains__, words))
        cached.update(zip(misses, compute(misses)))
        results = list(map(cached.__getitem__, words))
        for long_word_index in np.flatnonzero(
            distinct_words.lengths > self._max_word_bytes
        ):
            del cached[words[long_word_index]]
        if len(cached) > self._max_words:
            self._known = dict(islice(cached.items(), self._max_words // 2))
        return results


@cache
def _build_alphanumeric_mask() -> np.ndarray:
    return np.strings.isalnum(np.arange(NUM_CODE_POINTS, dtype=np.uint32).view("U1"))
