"""Language identification with a byte-level GRU whose predictions are mean-pooled per document."""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.arrays import lengths_to_offsets, segment_ids, segment_sums
from tillworks.llm.executors import apply_text_udf, to_struct_array, expand_struct
from tillworks.llm.gru import BiGru
from tillworks.llm.texts import TextBlock
from tillworks.llm.training import Adam, sample_stratified, join_texts

UNDETERMINED = "und"

WINDOW_BYTES = 64
"""Window size for batched processing of texts. Each byte's context is limited to its window."""

_LETTER_PATTERN = r"\p{L}"
_INFERENCE_BATCH_SIZE = 1024
_TRAINING_BATCH_SIZE = 96
_WINDOWS_PER_DOCUMENT = 8

# Scripts below this fraction of a language's letters are treated as quoted foreign text.
_MIN_SCRIPT_SHARE = 0.02
_NO_LETTER, _FAMILIAR, _FOREIGN = range(3)


@dataclass(frozen=True)
class LanguageModel:
    """Closed-set classifier. Every byte is assigned to one of `languages`, so only their `scripts` are trusted."""

    languages: tuple[str, ...]
    network: BiGru | None
    scripts: frozenset[str] = frozenset()

    @classmethod
    def train(
        cls, windows: Sequence[bytes], labels: Sequence[str], units: int, steps: int
    ) -> LanguageModel:
        """Train on non-empty windows, using class-balanced sampling across languages."""
        if not labels:
            return cls((), None)
        languages, codes, counts = np.unique(
            np.array(labels, object), return_inverse=True, return_counts=True
        )
        inputs, mask, _ = _build_byte_windows(TextBlock.of(windows))
        rng = np.random.default_rng(0)
        network = BiGru.initial(len(languages), units, rng)
        optimizer = Adam(network)
        batches = rng.choice(
            len(codes),
            (steps, _TRAINING_BATCH_SIZE),
            p=1 / counts[codes] / len(languages),
        )
        for step, batch in enumerate(batches):
            _, gradient = network.loss_and_gradient(
                inputs[:, batch], mask[:, batch], codes[batch]
            )
            optimizer.step(gradient, 0.04 * (1 - step / steps))
        scripts = (
            _find_common_scripts(compress(windows, codes == code))
            for code in range(len(languages))
        )
        return cls(tuple(languages), network, frozenset().union(*scripts))

    def predict(self, texts: TextBlock) -> pa.StructArray:
        labels = pa.array([*self.languages, UNDETERMINED])
        label_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(
            texts.arrow(pa.large_string()), _LETTER_PATTERN
        ).to_numpy(zero_copy_only=False)
        if self.network and has_letter.any():
            char_classes = texts.classes(self._letter_kinds)
            probs = self._pooled(texts, char_classes == _FOREIGN)[has_letter]
            label_ids[has_letter], scores[has_letter] = (
                probs.argmax(1),
                probs.max(1) * _known_script_ratio(texts, char_classes)[has_letter],
            )
        return to_struct_array(lang_pred=labels.take(label_ids), score=scores)

    def _letter_kinds(self, code_points: np.ndarray) -> np.ndarray:
        uniques, inverse = np.unique(code_points, return_inverse=True)
        class_by_script = dict.fromkeys(self.scripts, _FAMILIAR) | {None: _NO_LETTER}
        return np.array(
            [
                class_by_script.get(_get_script(chr(cp)), _FOREIGN)
                for cp in uniques.tolist()
            ],
            np.uint8,
        )[inverse]

    def _pooled(self, texts: TextBlock, is_unknown_script: np.ndarray) -> np.ndarray:
        """Mean-pool language probabilities over each text's bytes, excluding those in unknown scripts."""
        windows, mask, offsets = _build_byte_windows(texts)
        if is_unknown_script.any():
            mask &= (
                _build_byte_windows(
                    TextBlock(is_unknown_script.view(np.uint8), texts.offsets)
                )[0]
                == 0
            )
        window_sums = np.empty((offsets[-1], len(self.languages)), np.float32)
        for start in range(0, len(window_sums), _INFERENCE_BATCH_SIZE):
            batch = slice(start, start + _INFERENCE_BATCH_SIZE)
            window_sums[batch] = (
                (self.network.probabilities(windows[:, batch]) * mask[:, None, batch])
                .sum(0)
                .T
            )
        text_sums = segment_sums(window_sums, offsets, np.float64)
        return text_sums / np.maximum(text_sums.sum(1, keepdims=True), 1)


def fit_language_model(
    docs: DataFrame,
    label: str = "lang",
    identifier: str = "doc_id",
    text: str = "text",
    max_per_language: int = 1000,
    max_documents: int = 50_000,
    units: int = 8,
    steps: int = 150,
) -> LanguageModel:
    """Train on a stratified sample of documents that have an id, a label and at least one letter.

    The sample is capped by `max_per_language` and `max_documents`. Each document contributes eight windows at
    pseudorandom offsets. Increase `units` and `steps` for more than a few languages.
    """
    labeled_df = docs.select(identifier, F.col(label).alias("label")).dropna()
    sample_df = sample_stratified(
        labeled_df, identifier, "label", max_per_language, max_documents
    )
    text_bytes = F.col("text").cast("binary")
    num_offsets = F.greatest(F.octet_length("text") - WINDOW_BYTES + 1, F.lit(1))
    starts = (
        F.pmod(F.xxhash64(F.lit(seed), "text"), num_offsets) + 1
        for seed in range(_WINDOWS_PER_DOCUMENT)
    )
    windows = F.array(
        *(F.substring(text_bytes, start.cast("int"), WINDOW_BYTES) for start in starts)
    )
    train_df = (
        join_texts(sample_df, docs, identifier, text)
        .filter(F.col("text").rlike(_LETTER_PATTERN))
        .select(windows, "label")
    )
    examples = sorted(
        (bytes(window), lang)
        for doc_windows, lang in train_df.collect()
        for window in doc_windows
    )
    return LanguageModel.train(
        [window for window, _ in examples], [lang for _, lang in examples], units, steps
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add the predicted language (`lang_pred`) and its mean per-byte probability over the full text (`score`).

    Letters in scripts that no trained language uses are excluded from pooling and reduce the score in proportion
    to their share of all letters. Text entirely in such a script still gets a trained language, with a score of 0.

    Null texts and texts without letters get `und` and 0, as do all texts if the model had no training data. Ties
    are broken alphabetically. All rows are preserved, and existing `lang_pred` and `score` columns are overwritten.
    """
    return expand_struct(docs, _predict_language(docs, model, text))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.35,
    text: str = "text",
) -> DataFrame:
    """Keep documents in one of `languages` (default: all trained languages) that score at least `min_score`.

    The default threshold accepts documents where up to half the text is quoted from another language.
    The schema is unchanged. By default, a model with no trained languages only drops texts without letters.
    """
    if languages is None and not model.languages:
        return docs.filter(F.col(text).rlike(_LETTER_PATTERN))
    allowed = [
        lang
        for lang in (model.languages if languages is None else languages)
        if lang != UNDETERMINED
    ]
    predictions = F.array(_predict_language(docs, model, text))
    return docs.filter(
        F.exists(
            predictions,
            lambda pred: pred["lang_pred"].isin(allowed) & (pred["score"] >= min_score),
        )
    )


def _predict_language(docs: DataFrame, model: LanguageModel, text: str) -> Column:
    return apply_text_udf(
        docs.sparkSession, model.predict, "lang_pred string, score double", text
    )


def _get_script(character: str) -> str | None:
    """Return the first word of a letter's Unicode name, such as LATIN or CJK, or None for non-letters."""
    return (
        unicodedata.name(character, "").partition(" ")[0]
        if character.isalpha()
        else None
    )


def _find_common_scripts(windows: Iterable[bytes]) -> set[str]:
    script_counts = Counter()
    for character, count in Counter(b" ".join(windows).decode(errors="ignore")).items():
        script_counts[_get_script(character)] += count
    del script_counts[None]
    return {
        script
        for script, count in script_counts.items()
        if count >= _MIN_SCRIPT_SHARE * script_counts.total()
    }


def _known_script_ratio(texts: TextBlock, char_classes: np.ndarray) -> np.ndarray:
    """Return the fraction of each text's letters that are in a known script. Multi-byte letters count once."""
    lead_byte_classes = char_classes * (texts.data & 0xC0 != 0x80)
    known, unknown = (
        segment_sums(lead_byte_classes == c, texts.offsets, np.int32)
        for c in (_FAMILIAR, _FOREIGN)
    )
    return 1 - unknown / np.maximum(known + unknown, 1)


def _build_byte_windows(texts: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return space-padded bytes of shape (time, window), a mask of non-padding bytes and per-text window offsets."""
    offsets = lengths_to_offsets(-(-texts.lengths // WINDOW_BYTES))
    text_ids = segment_ids(offsets)
    starts = (
        texts.offsets[text_ids]
        + (np.arange(len(text_ids)) - offsets[text_ids]) * WINDOW_BYTES
    )
    mask = np.arange(WINDOW_BYTES)[:, None] < texts.offsets[text_ids + 1] - starts
    windows = sliding_window_view(np.pad(texts.data, (0, WINDOW_BYTES)), WINDOW_BYTES)[
        starts
    ].T
    return np.where(mask, windows, np.uint8(0x20)), mask, offsets
