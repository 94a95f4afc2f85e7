"""Word shingling, similarity sketches and LSH band keys for a block of texts.

The sketch is from Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (2017). As with MinHash, two sketches
match at a coordinate with probability equal to the sets' Jaccard similarity, and Chernoff bounds apply. However,
a sketch of size t over n elements costs n + t log t hashes instead of n * t.
"""

from math import ceil, log

import numpy as np

from tillworks.llm.arrays import lengths_to_offsets, concat_ranges, mix64
from tillworks.llm.texts import WordBlock

_EMPTY_BIN = np.iinfo(np.uint64).max
_BIN_BITS, _VALUE_BITS = 24, 40


def shingle_columns(
    words: WordBlock, values: np.ndarray, width: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return one array of word values per shingle position, and the offsets of each text's shingles.

    `values` has one entry per distinct word. A text shorter than `width` words yields one zero-padded shingle,
    and a text with no words yields none.
    """
    word_counts = np.diff(words.offsets)
    padded = np.insert(values[words.codes], np.repeat(words.offsets[1:], width - 1), 0)
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    starts = concat_ranges(
        words.offsets[:-1] + (width - 1) * np.arange(len(word_counts)), shingle_counts
    )
    return [padded[position:][starts] for position in range(width)], lengths_to_offsets(
        shingle_counts
    )


def hash_shingle_sets(words: WordBlock, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, deduplicated 64-bit shingle hashes of each text, and their offsets."""
    columns, offsets = shingle_columns(words, words.distinct.hashes(), width)
    factors = mix64(np.arange(width, dtype=np.uint64)) | np.uint64(1)
    hashes = mix64(sum(column * factor for column, factor in zip(columns, factors)))
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return hashes[unique_indices], np.searchsorted(unique_indices, offsets)


def compute_sketches(hashes: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """Compute one sketch of `size` coordinates per set.

    The first `size` passes assign each element to a bin by hash. Pass `size + j` assigns every element to bin `j`,
    so no bin stays empty. Each bin keeps its minimum, and values from earlier passes are always smaller. A set can
    therefore stop early once all its bins are filled, which takes a single pass for large sets.
    """
    bins = np.full((len(offsets) - 1, size), _EMPTY_BIN, np.uint64)
    lengths = np.diff(offsets)
    active_sets, n_done = np.flatnonzero(lengths), 0
    while len(active_sets):
        passes = np.arange(
            n_done,
            min(n_done + 1 + n_done // 2, size if n_done < size else 2 * size),
            dtype=np.uint64,
        )[:, None]
        mixed = mix64(
            hashes[concat_ranges(offsets[active_sets], lengths[active_sets])]
            ^ mix64(passes)
        )
        bin_indices = (
            (mixed >> _VALUE_BITS) * size >> _BIN_BITS
            if n_done < size
            else passes - size
        )
        flat_indices = np.repeat(
            active_sets * size, lengths[active_sets]
        ) + bin_indices.view(np.int64)
        mixed &= (1 << _VALUE_BITS) - 1
        mixed |= passes << _VALUE_BITS
        np.minimum.at(bins.reshape(-1), flat_indices.ravel(), mixed.ravel())
        active_sets = active_sets[bins[active_sets].max(1) == _EMPTY_BIN]
        n_done = n_done + len(passes)
    return bins


def compute_band_count(similarity: float, rows_per_band: int, miss_rate: float) -> int:
    """Return the number of LSH bands needed for a false negative rate of at most `miss_rate` at `similarity`."""
    return (
        1
        if similarity >= 1
        else ceil(log(miss_rate) / log(1 - similarity**rows_per_band))
    )


def compute_band_keys(sketches: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Hash each band to a signed 64-bit key, seeded by band index so that keys differ across bands."""
    bands = sketches.reshape(
        len(sketches), sketches.shape[1] // rows_per_band, rows_per_band
    )
    keys = mix64(np.arange(bands.shape[1], dtype=np.uint64))
    for row in range(rows_per_band):
        keys = mix64(keys ^ bands[:, :, row])
    return keys.view(np.int64)
