"""Toxicity classifier trained with positive-unlabelled (PU) learning, which needs no negative examples.

The risk estimator is from Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator" (2017).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.arrays import (
    to_list_array,
    distinct_per_segment,
    lengths_to_offsets,
    segment_ids,
    segment_sums,
    mix64,
    sigmoid,
)
from tillworks.llm.columns import sanitize_text
from tillworks.llm.executors import (
    apply_text_udf,
    to_struct_array,
    ship_package,
    iter_text_blocks,
)
from tillworks.llm.texts import TextBlock, WordBlock
from tillworks.llm.training import Adam, sample_by_hash, join_texts
from tillworks.operators.bloom import bloom_prefilter
from tillworks.operators.ranking import deduplicate_by_key
from tillworks.operators.staging import stage, staging_scope

THRESHOLD = 0.5

# Features include each word and its prefixes, so a toxic word matches regardless of its suffix.
_STEM_BYTES = (4, 5, 6, 7)
# Texts are scored in equal-length passages of at most this multiple of the typical word count.
_PASSAGE_LENGTH = 2
_MIN_TYPICAL_WORDS = 20
_MIN_TOXIC_DOCUMENTS = 2
_MIN_STANDARD_ERRORS = 3.0
_STEPS = 300
_DROPOUT = 0.35
_LASSO = 0.08
_RIDGE = 0.02


@dataclass(frozen=True)
class Lexicon:
    """A model's vocabulary of word and stem hashes, with the median word count of its training texts."""

    features: pd.Index
    typical_words: int

    def values(self, terms: WordBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a CSR row per text as feature indices, log-scaled length-normalised counts, and offsets."""
        word_features = self.features.get_indexer(
            _hash_features(terms.distinct).ravel()
        ).reshape(-1, 1 + len(_STEM_BYTES))
        hit_positions = np.flatnonzero((word_features >= 0).any(1)[terms.codes])
        hits = word_features[terms.codes[hit_positions]]
        offsets = lengths_to_offsets((hits >= 0).sum(1))[
            np.searchsorted(hit_positions, terms.offsets)
        ]
        features, counts, offsets = distinct_per_segment(hits[hits >= 0], offsets)
        length_norm = 1 + np.diff(terms.offsets) / self.typical_words
        return features, np.log1p(counts / length_norm[segment_ids(offsets)]), offsets

    def rows(self, texts: TextBlock) -> pa.StructArray:
        features, values, offsets = self.values(texts.terms())
        return to_struct_array(
            features=to_list_array(features, offsets),
            values=to_list_array(values, offsets),
        )


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    weights: np.ndarray
    bias: float

    def score(self, texts: TextBlock) -> pa.Array:
        """Return each text's toxicity probability, computed from the mean odds of its passages.

        One clearly toxic passage outweighs many clean ones, while isolated matches do not accumulate with length.
        """
        terms = texts.terms()
        lengths = np.diff(terms.offsets)
        n_passages = lengths // (_PASSAGE_LENGTH * self.lexicon.typical_words) + 1
        doc_offsets = lengths_to_offsets(n_passages)
        doc_ids = segment_ids(doc_offsets)
        starts = (
            terms.offsets[doc_ids]
            + (np.arange(len(doc_ids)) - doc_offsets[doc_ids])
            * lengths[doc_ids]
            // n_passages[doc_ids]
        )
        features, values, offsets = self.lexicon.values(
            replace(terms, offsets=np.append(starts, terms.offsets[-1]))
        )
        logits = (
            segment_sums(self.weights[features] * values, offsets, np.float64)
            + self.bias
        )
        return pa.array(
            sigmoid(
                np.logaddexp.reduceat(logits, doc_offsets[:-1]) - np.log(n_passages)
            )
        )


def fit_toxicity_model(
    docs: DataFrame,
    confirmed_ids: DataFrame,
    prior: float,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_confirmed: int = 3000,
    max_unlabelled: int = 12_000,
) -> ToxicityModel:
    """Fit a model with `confirmed_ids` as the positive set and all documents as the unlabelled set.

    Texts are deduplicated, and a text is positive if any of its duplicates is confirmed. `prior` is therefore the
    toxic fraction of distinct texts in the corpus. Document frequencies and the median length use all distinct
    texts; the `max_` arguments only limit the samples used to fit the weights. With no confirmed documents, the
    model predicts nothing as toxic.
    """
    texts = _with_digests(docs, id_col, text_col)
    with staging_scope():
        digest_stats = stage(
            _deduplicate_texts(texts, confirmed_ids.select(F.col(id_col).alias("id")))
        )
        toxic = sample_by_hash(
            digest_stats.where("confirmed").select("digest"), "digest", max_confirmed
        )
        unlabelled = sample_by_hash(
            digest_stats.select("digest"), "digest", max_unlabelled
        )
        sampled_keys = toxic.withColumn("confirmed", F.lit(True)).union(
            unlabelled.withColumn("confirmed", F.lit(False))
        )
        sample = stage(join_texts(sampled_keys, texts, "digest", "text"))
        lexicon = _select_features(
            texts, digest_stats, _get_candidate_features(sample), prior
        )
        sparse_row = apply_text_udf(
            docs.sparkSession,
            lexicon.rows,
            "features array<bigint>, values array<double>",
            "text",
        )
        table = (
            sample.select("digest", "confirmed", sparse_row.alias("row"))
            .toArrow()
            .flatten()
        )
    table = table.sort_by([("digest", "ascending"), ("confirmed", "ascending")])
    features, values = (
        pc.list_flatten(table[name]).to_numpy()
        for name in ("row.features", "row.values")
    )
    row_ids = segment_ids(
        lengths_to_offsets(pc.list_value_length(table["row.features"]).to_numpy())
    )
    weights, bias = minimise_risk(
        row_ids,
        features,
        values,
        table["confirmed"].to_numpy(),
        prior,
        len(lexicon.features),
    )
    return ToxicityModel(lexicon, weights, bias)


def fit_toxicity_from_labels(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id"
) -> ToxicityModel:
    """Fit a model from a labelled sample with a 0/1 `toxic` column. Negative labels only help estimate the prior."""
    toxic_labels = labels.select(
        F.col(id_col).alias("id"), (F.col("toxic") == 1).cast("double").alias("toxic")
    )
    labelled = _with_digests(docs, id_col, "text").join(toxic_labels, "id")
    prior = (
        labelled.groupBy("digest")
        .agg(F.max("toxic").alias("toxic"))
        .agg(F.avg("toxic"))
        .first()[0]
    )
    return fit_toxicity_model(
        docs, labels.where(F.col("toxic") == 1), prior or 0.0, id_col
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add a `score` from 0 to 1 for each full text, and a `predicted` flag that is 1 when the score is at least 0.5.

    Weights are non-negative, so null and empty texts get the lowest score. All rows are preserved, including
    duplicates and rows with nulls. Existing columns with the same names are overwritten.
    """
    scored = docs.withColumn("score", _predict_toxicity(docs, model, text_col))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Filter out documents predicted to be toxic, leaving the columns unchanged."""
    return docs.where(_predict_toxicity(docs, model, text_col) < THRESHOLD)


def risk_gradient(
    logits: np.ndarray, is_positive: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient of the non-negative PU risk with respect to each logit, using the logistic loss.

    The negative-class risk is the unlabelled risk minus the expected contribution of positives. It is clipped at
    zero, since going lower would only reward overfitting. Clipping is applied separately on each side of the
    threshold; otherwise a slightly overestimated prior would mask all errors among predicted negatives.
    """
    positive_weights = prior * is_positive / is_positive.sum()
    unlabelled_weights = ~is_positive / (~is_positive).sum()
    negative_weights = unlabelled_weights - positive_weights
    scores = sigmoid(logits)
    predicted = (scores >= THRESHOLD).astype(int)
    is_unclipped = (
        np.bincount(predicted, negative_weights * np.logaddexp(0, logits)) > 0
    )
    return negative_weights * scores * is_unclipped[predicted] + positive_weights * (
        scores - 1
    )


def minimise_risk(
    row_ids: np.ndarray,
    features: np.ndarray,
    values: np.ndarray,
    is_positive: np.ndarray,
    prior: float,
    n_features: int,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias on a sparse matrix in COO format.

    Each step applies input dropout so that the model does not rely on a single rare word to classify a document.
    """
    weights = np.zeros(n_features)
    bias = np.full(1, -4.0)
    if is_positive.any() and not is_positive.all():
        optimiser = Adam([weights, bias])
        rng = np.random.default_rng(0)
        reg_scale = prior / is_positive.sum()
        for step in range(_STEPS):
            masked = values * (rng.random(len(values)) >= _DROPOUT)
            logits = (
                np.bincount(row_ids, weights[features] * masked, len(is_positive))
                + bias
            )
            logit_grad = risk_gradient(logits, is_positive, prior)
            weight_grad = np.bincount(
                features, logit_grad[row_ids] * masked, n_features
            ) + reg_scale * (_LASSO + _RIDGE * weights)
            optimiser.step(
                [weight_grad, logit_grad.sum(keepdims=True)], 0.2 * (1 - step / _STEPS)
            )
            np.maximum(weights, 0, out=weights)
    return weights, float(bias[0])


def _predict_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str) -> Column:
    return apply_text_udf(docs.sparkSession, model.score, "double", text_col)


def _with_digests(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select each document's `id` and `text`, and add an MD5 `digest` that identifies exact duplicates."""
    texts = docs.select(
        F.col(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    return texts.withColumn("digest", F.unhex(F.md5("text")))


def _deduplicate_texts(texts: DataFrame, confirmed_ids: DataFrame) -> DataFrame:
    """Return one row per digest: the minimum `id`, `words` and `copies` counts, and whether any copy is `confirmed`."""
    word_counts = texts.select(
        "id", "digest", F.regexp_count("text", F.lit(r"\S+")).alias("words")
    )
    flagged = word_counts.join(
        confirmed_ids.distinct().withColumn("confirmed", F.lit(True)), "id", "left"
    )
    return flagged.groupBy("digest").agg(
        F.min("id").alias("id"),
        F.min("words").alias("words"),
        F.count("*").alias("copies"),
        (F.count("confirmed") > 0).alias("confirmed"),
    )


def _hash_features(words: TextBlock) -> np.ndarray:
    """Return one row per word: the hash of the lowercased word, then of each stem (0 if the word is too short)."""
    lowered = words.lower()
    padded = np.pad(lowered.data, (0, 8))
    prefixes = np.ndarray(len(lowered.data) + 1, "<u8", padded, strides=1)[
        lowered.offsets[:-1]
    ]
    stems = [
        mix64(prefixes << np.uint64(64 - 8 * size)) * (lowered.lengths >= size)
        for size in _STEM_BYTES
    ]
    return np.column_stack([lowered.hashes(), *stems]).view(np.int64)


def _extract_features(texts: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the block's feature hashes, each text's distinct features as indices into them, and offsets."""
    terms = texts.terms()
    hashes = _hash_features(terms.distinct)
    codes, features = pd.factorize(hashes.ravel())
    word_codes, _, offsets = distinct_per_segment(terms.codes, terms.offsets)
    feature_codes, _, offsets = distinct_per_segment(
        codes.reshape(hashes.shape)[word_codes].ravel(), offsets * hashes.shape[1]
    )
    return features, feature_codes, offsets


def _extract_feature_lists(texts: TextBlock) -> pa.ListArray:
    features, feature_codes, offsets = _extract_features(texts)
    return to_list_array(features[feature_codes], offsets)


def _get_candidate_features(sample: DataFrame) -> pd.Index:
    """Collect the features of the sample's confirmed texts. Any other feature would be fitted a weight of zero."""
    feature_list = apply_text_udf(
        sample.sparkSession, _extract_feature_lists, "array<bigint>", "text"
    )
    features = (
        sample.where("confirmed")
        .select(feature_list.alias("listed"))
        .select(F.explode("listed").alias("feature"))
    )
    return _collect_features(features.where(F.col("feature") != 0).distinct())


def _with_dedup_weights(texts: DataFrame, digest_stats: DataFrame) -> DataFrame:
    """Return texts with weights that sum to 1 per distinct text: `unlabelled` for all, `toxic` for confirmed ones.

    Every row is counted, and a correction row subtracts a text's duplicates. This avoids grouping the corpus by text.
    """
    to_adjust = stage(digest_stats.where(F.col("confirmed") | (F.col("copies") > 1)))
    # This table grows with the corpus and cannot be broadcast, so prefilter to avoid shuffling every text in the join.
    matched = deduplicate_by_key(
        bloom_prefilter(texts, to_adjust, ["id", "digest"]), ["digest"]
    ).join(to_adjust, "digest")
    corrections = matched.select(
        "text", F.col("confirmed").cast("int"), 1 - F.col("copies")
    )
    return texts.select(
        "text", F.lit(0).alias("toxic"), F.lit(1).alias("unlabelled")
    ).union(corrections)


def _compute_document_frequencies(
    weighted_texts: DataFrame, candidates: pd.Index
) -> DataFrame:
    """Compute weighted document frequencies of the candidates. Each task emits at most one row per candidate."""
    ship_package(weighted_texts.sparkSession)
    candidates_bc = weighted_texts.sparkSession.sparkContext.broadcast(candidates)
    weight_cols = ("toxic", "unlabelled")

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(weight_cols), len(candidates_bc.value)))
        for batch in batches:
            for rows, texts in iter_text_blocks(batch["text"]):
                features, feature_codes, offsets = _extract_features(texts)
                indices = candidates_bc.value.get_indexer(features)
                is_candidate = indices >= 0
                for total, name in zip(totals, weight_cols):
                    weights = np.repeat(batch[name].to_numpy()[rows], np.diff(offsets))
                    total[indices[is_candidate]] += np.bincount(
                        feature_codes, weights, len(features)
                    )[is_candidate]
        seen = totals.any(0)
        yield pa.record_batch(
            [candidates_bc.value.to_numpy()[seen], *totals[:, seen].astype(np.int64)],
            ["feature", *weight_cols],
        )

    partial_counts = weighted_texts.mapInArrow(
        count_partition, "feature bigint, toxic bigint, unlabelled bigint"
    )
    return partial_counts.groupBy("feature").agg(
        *(F.sum(name).alias(name) for name in weight_cols)
    )


def _select_features(
    texts: DataFrame, digest_stats: DataFrame, candidates: pd.Index, prior: float
) -> Lexicon:
    """Select candidates that are significantly more frequent in confirmed texts and have estimated precision >= 0.5."""
    n_confirmed, n_unlabelled, typical_words = digest_stats.agg(
        F.count_if("confirmed"), F.count("*"), F.median("words")
    ).first()
    typical_words = max(int(typical_words or 0), _MIN_TYPICAL_WORDS)
    if candidates.empty:
        return Lexicon(candidates, typical_words)
    doc_freqs = _compute_document_frequencies(
        _with_dedup_weights(texts, digest_stats), candidates
    )
    toxic_rate = F.col("toxic") / n_confirmed
    base_rate = F.col("unlabelled") / n_unlabelled
    pooled_rate = (F.col("toxic") + F.col("unlabelled")) / (
        n_confirmed + n_unlabelled + 1
    )
    z_score = (toxic_rate - base_rate) / F.sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / n_confirmed + 1 / n_unlabelled)
    )
    is_significant = (F.col("toxic") >= _MIN_TOXIC_DOCUMENTS) & (
        z_score >= _MIN_STANDARD_ERRORS
    )
    return Lexicon(
        _collect_features(
            doc_freqs.where(is_significant & (prior * toxic_rate >= base_rate / 2))
        ),
        typical_words,
    )


def _collect_features(features: DataFrame) -> pd.Index:
    """Collect the `feature` column, sorted so that training does not depend on partitioning."""
    return pd.Index(np.sort(features.select("feature").toArrow()["feature"].to_numpy()))
