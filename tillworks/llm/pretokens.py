"""Pre-tokenisation for byte-level BPE: split texts into the words within which merges are applied.

A word is a run of letters, digits or other non-whitespace characters, with an optional leading space; an English
contraction suffix; or a run of whitespace, excluding its last character if followed by non-whitespace.
"""

import re
from collections.abc import Iterable

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from tillworks.llm.arrays import change_mask
from tillworks.llm.texts import NUM_CODE_POINTS, TextBlock, WordBlock

# Suffixes that form a single word with the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_UNSEEN, _LETTER, _DIGIT, _OTHER, _WHITE = range(5)
_CHAR_CLASS_EXAMPLES = {_LETTER: "a", _DIGIT: "1", _OTHER: "!"}


class WordSplitter:
    """Vectorised word splitter for a text block. Each of `special_tokens` is always treated as a single word."""

    def __init__(self, special_tokens: Iterable[bytes]):
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = (
            re.compile(b"|".join(map(re.escape, longest_first)))
            if longest_first
            else None
        )
        self._classes = np.full(NUM_CODE_POINTS, _UNSEEN, np.uint8)

    def split(self, texts: TextBlock) -> WordBlock:
        data = texts.data
        special_spans = self._special_spans(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[texts.offsets] = is_boundary[special_spans] = True

        classes = texts.classes(self._classify)
        is_word_start = np.append(change_mask(classes), True)
        is_whitespace = classes == _WHITE
        is_last_whitespace = (
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]
        )
        is_leading_space = is_last_whitespace & (data[:-1] == 0x20)
        is_word_start[1:-1] &= ~is_leading_space
        is_word_start[:-2] |= is_leading_space
        is_word_start[
            _find_character_starts(
                data, np.flatnonzero(is_last_whitespace & ~is_leading_space)
            )
        ] = True
        is_word_start |= is_boundary

        _join_contractions(data, is_word_start, is_boundary)
        for start, end in special_spans:
            is_word_start[start + 1 : end] = False
        return texts.cut(np.flatnonzero(is_word_start[:-1]))

    def _special_spans(self, texts: TextBlock) -> np.ndarray:
        spans = []
        if self._special and self._special.search(data := texts.data.tobytes()):
            bounds = texts.offsets.tolist()
            spans = [
                match.span()
                for span in zip(bounds, bounds[1:])
                for match in self._special.finditer(data, *span)
            ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        """Classify uncached code points with the tokenizers library, whose Unicode version may differ from Python's."""
        split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code in np.unique(
            code_points[self._classes[code_points] == _UNSEEN]
        ).tolist():
            matches = (
                kind
                for kind, example in _CHAR_CLASS_EXAMPLES.items()
                if len(split(example + chr(code))) == 1
            )
            self._classes[code] = next(matches, _WHITE)
        return self._classes[code_points]


def _find_character_starts(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    while (is_continuation_byte := data[positions] & 0xC0 == 0x80).any():
        positions = positions - is_continuation_byte
    return positions


def _join_contractions(
    data: np.ndarray, is_word_start: np.ndarray, is_boundary: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((data == ord("'")) & is_word_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_word_start[matches + 1] = False
        is_word_start[matches + 1 + len(suffix)] = True
