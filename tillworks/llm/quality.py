"""Document quality classifier with site-level priors, using hierarchical empirical Bayes.

A logistic regression scores each text independently. Each host's rate of good documents is then shrunk towards
the corpus rate, and each path's towards its host's. The shrinkage applied to sparse sites is estimated from the
between-site variance. A document's prior is the leave-one-out rate of its path.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions import ColumnOrName
from tillworks.llm.arrays import (
    to_list_array,
    distinct_per_segment,
    segment_sums,
    mix64,
    sigmoid,
)
from tillworks.llm.executors import apply_text_udf
from tillworks.llm.texts import NUM_CODE_POINTS, TextBlock
from tillworks.llm.training import sample_by_hash, join_texts
from tillworks.operators.lookup import lookup
from tillworks.operators.staging import stage

_OTHER, _LOWER, _UPPER, _DIGIT, _SPACE, _NEWLINE, _PUNCTUATION = range(7)
_SHORT_WORD_BYTES = 3
_RIDGE_PENALTY = 1.0
_MAX_PROBABILITY = 1 - 1e-6

# Bounds on the strength of the prior from a site's parent, as a pseudo-count of documents.
_LEAST_STRENGTH, _MOST_STRENGTH = 1.0, 1e6


@dataclass(frozen=True)
class QualityModel:
    """Weights for the `compute_text_statistics` features, and the positive rate of the training set."""

    weights: np.ndarray
    bias: float
    good_share: float

    @classmethod
    def train(cls, features: np.ndarray, labels: np.ndarray) -> QualityModel:
        """Fit a ridge logistic regression on standardised features using Newton's method."""
        n_samples = max(len(labels), 1)
        mean = features.sum(0) / n_samples
        std = np.sqrt(np.square(features - mean).sum(0) / n_samples) + 1e-2
        inputs = np.column_stack([(features - mean) / std, np.ones(len(labels))])
        weights = np.zeros(inputs.shape[1])
        for _ in range(30):
            scores = sigmoid(inputs @ weights)
            hessian = (
                inputs.T * (scores * (1 - scores))
            ) @ inputs + _RIDGE_PENALTY * np.eye(len(weights))
            weights -= np.linalg.solve(
                hessian, inputs.T @ (scores - labels) + _RIDGE_PENALTY * weights
            )
        raw_weights = weights[:-1] / std
        return cls(
            raw_weights,
            float(weights[-1] - raw_weights @ mean),
            float(labels.sum() + 1) / (len(labels) + 2),
        )

    def probability(self, texts: TextBlock) -> pa.Array:
        features = compute_text_statistics(texts)
        has_words = features[:, 0] > 0
        return pa.array(sigmoid(features @ self.weights + self.bias) * has_words)


def compute_text_statistics(texts: TextBlock) -> np.ndarray:
    """Return one row of language-agnostic features per text, based on word count and word and character ratios."""
    words = texts.words()
    char_classes = texts.classes(_build_char_class_table().take)
    n_words = np.diff(words.offsets)
    n_bytes = np.maximum(texts.lengths, 1)
    prev_codes = np.roll(words.codes, 1).astype(np.uint64)
    prev_codes[words.offsets[:-1][n_words > 0]] = len(words.distinct)
    bigrams = mix64(prev_codes << np.uint64(32) | words.codes.astype(np.uint64)).astype(
        np.uint32
    )
    word_counts = [
        segment_sums(
            (words.distinct.lengths <= _SHORT_WORD_BYTES)[words.codes], words.offsets
        ),
        segment_sums(prev_codes == words.codes, words.offsets),
        *(
            n_words - np.diff(distinct_per_segment(codes, words.offsets)[2])
            for codes in (words.codes, bigrams)
        ),
    ]
    byte_counts = [
        segment_sums(char_classes == kind, texts.offsets, np.int32)
        for kind in range(_PUNCTUATION + 1)
    ]
    ratios = np.vstack(
        [
            np.array(word_counts) / np.maximum(n_words, 1),
            np.array(byte_counts) / n_bytes,
        ]
    )
    return np.vstack(
        [np.log1p(n_words), 1 / np.sqrt(1 + n_words), ratios, np.sqrt(ratios)]
    ).T


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_examples: int = 20_000,
) -> QualityModel:
    """Fit on up to `max_examples` documents with a 0/1 `quality` in `labels`. Without examples, texts score 0.5."""
    sampled_labels = sample_by_hash(
        labels.select(id_col, "quality").dropna(), id_col, max_examples
    )
    features = apply_text_udf(
        docs.sparkSession, _compute_statistics_array, "array<double>", "text"
    ).alias("statistics")
    table = (
        join_texts(sampled_labels, docs, id_col, text_col)
        .select(id_col, "quality", features)
        .toArrow()
    )
    table = table.sort_by([(id_col, "ascending"), ("quality", "ascending")])
    n_features = compute_text_statistics(TextBlock.of([])).shape[1]
    feature_matrix = (
        pc.list_flatten(table["statistics"]).to_numpy().reshape(-1, n_features)
    )
    return QualityModel.train(feature_matrix, table["quality"].to_numpy().astype(float))


def parse_host_and_path(url: ColumnOrName) -> tuple[Column, Column]:
    """Extract the two site levels from a URL: the host without `www.` and the first directory of the path."""
    host = F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")
    return host, F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), r"^/([^/]*)/", 1)


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    host: ColumnOrName,
    path: ColumnOrName,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `doc_id`, a `text_score` based only on the full text, and the `apply_site_priors` columns for each row.

    A text with no words scores 0 regardless of its site. A null host or path is treated as a regular site, duplicate
    rows are each counted, and other columns are dropped. Texts are read once and never shuffled.
    """
    probability = apply_text_udf(
        docs.sparkSession, model.probability, "double", text_col
    )
    scored = docs.select(id_col, host, path, probability).toDF(
        "doc_id", "host", "path", "text_score"
    )
    return apply_site_priors(stage(scored), model.good_share)


def apply_site_priors(scored: DataFrame, base_rate: float) -> DataFrame:
    """Add `host_posterior`, `path_posterior`, the final `score`, and `kept` (true if the score is at least 0.5).

    `scored` must have `doc_id`, `host`, `path` and a `text_score` computed with prior `base_rate`. It is read twice.
    """
    keys = {"host_key": _null_safe_key("host"), "path_key": _null_safe_key("path")}
    keyed = scored.withColumns(keys)
    text_score = F.col("text_score")
    aggs = {
        "n": F.count("*").cast("double"),
        "good": F.sum(text_score),
        "squares": F.sum(text_score * text_score),
    }
    paths = stage(
        keyed.groupBy(*keys).agg(*(expr.alias(name) for name, expr in aggs.items()))
    )
    hosts = stage(
        paths.groupBy("host_key").agg(*(F.sum(name).alias(name) for name in aggs))
    )

    corpus_rate = hosts.agg(F.sum("good") / F.sum("n")).first()[0] or 0.0
    host_strength = _estimate_prior_strength(hosts, F.lit(corpus_rate))
    host_totals = hosts.select(
        "host_key", F.col("n").alias("host_n"), F.col("good").alias("host_good")
    )
    sites = lookup(paths, host_totals, ["host_key"], spread_by="path_key")

    def host_rate(
        excl_n: float | Column = 0.0, excl_good: float | Column = 0.0
    ) -> Column:
        return _posterior_mean(
            F.col("host_good") - excl_good,
            F.col("host_n") - excl_n,
            corpus_rate,
            host_strength,
        )

    path_strength = _estimate_prior_strength(
        sites.filter(F.col("n") < F.col("host_n")), host_rate(F.col("n"), F.col("good"))
    )
    prior = _posterior_mean(
        F.col("good") - text_score,
        F.col("n") - 1,
        host_rate(1.0, text_score),
        path_strength,
    )
    prior = F.least(
        F.greatest(prior, F.lit(1 - _MAX_PROBABILITY)), F.lit(_MAX_PROBABILITY)
    )
    good_weight = text_score * prior / base_rate
    bad_weight = (1 - text_score) * (1 - prior) / (1 - base_rate)
    results = {
        "host_posterior": host_rate(),
        "path_posterior": _posterior_mean(
            F.col("good"), F.col("n"), host_rate(), path_strength
        ),
        "score": good_weight / (good_weight + bad_weight),
        "kept": good_weight >= bad_weight,
    }
    return (
        lookup(keyed, sites, list(keys), spread_by="doc_id")
        .withColumns(results)
        .select(*scored.columns, *results)
    )


def _null_safe_key(col_name: str) -> Column:
    """Encode a column as a null-safe join key, so that null matches only null."""
    return F.coalesce(F.concat(F.lit("="), F.col(col_name).cast("string")), F.lit(""))


def _posterior_mean(
    positives: Column, n: Column, prior_mean: float | Column, strength: float
) -> Column:
    """Return the beta posterior mean, given a prior with mean `prior_mean` and pseudo-count `strength`."""
    return (positives + prior_mean * strength) / (n + strength)


def _estimate_prior_strength(sites: DataFrame, prior_mean: Column) -> float:
    """Estimate the strength of the beta prior by the method of moments.

    The covariance of two documents from the same site equals the between-site variance around `prior_mean`.
    """
    n, positives = F.col("n"), F.col("good")
    squared_deviations = (
        F.col("squares") - 2 * prior_mean * positives + n * prior_mean * prior_mean
    )
    cross_products = F.pow(positives - n * prior_mean, 2) - squared_deviations
    ss_between, ss_total = (
        sites.filter(n > 1)
        .agg(F.sum(cross_products / (n - 1)), F.sum(squared_deviations))
        .first()
    )
    if not ss_between or ss_between <= 0:
        return _MOST_STRENGTH
    return min(max(ss_total / ss_between - 1, _LEAST_STRENGTH), _MOST_STRENGTH)


def _compute_statistics_array(texts: TextBlock) -> pa.ListArray:
    features = compute_text_statistics(texts)
    return to_list_array(
        features.ravel(), np.arange(len(texts) + 1) * features.shape[1]
    )


@cache
def _build_char_class_table() -> np.ndarray:
    characters = np.arange(NUM_CODE_POINTS, dtype=np.uint32).view("U1")
    char_classes = np.full(NUM_CODE_POINTS, _OTHER, np.uint8)
    predicates = (
        np.strings.isalpha,
        np.strings.isupper,
        np.strings.isdigit,
        np.strings.isspace,
    )
    for kind, predicate in zip((_LOWER, _UPPER, _DIGIT, _SPACE), predicates):
        char_classes[predicate(characters)] = kind
    char_classes[ord("\n")], char_classes[list(map(ord, ".,;:!?'\"()-"))] = (
        _NEWLINE,
        _PUNCTUATION,
    )
    return char_classes
