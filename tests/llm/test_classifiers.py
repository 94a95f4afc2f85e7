"""Tests for the language, toxicity and quality classifiers: numerical correctness, held-out accuracy and edge cases."""

from random import Random
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    SYLLABLES,
    abusive,
    collect_column_by_id,
    create_documents_df,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import evaluate, create_df, get_physical_plan, collect_sorted_tuples
from tillworks.llm import language, quality, queries, toxicity
from tillworks.llm.gru import BiGru
from tillworks.llm.texts import TextBlock
from tillworks.operators import bloom

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
SCORED_SCHEMA = "doc_id bigint, host string, path string, text_score double"


def collect_held_out_pairs(
    predictions_df, labels_df, prediction_col: str, label_col: str
) -> np.ndarray:
    rows = (
        predictions_df.filter("held_out")
        .join(labels_df, "doc_id")
        .select(prediction_col, label_col)
        .collect()
    )
    return np.array(rows, object).T


def make_long_toxic_text() -> str:
    """Generate 5,000 synthetic words, mostly unique to this text, with one repeated insult."""
    rng = Random(0)
    return " ".join(
        "".join(rng.choices(ascii_lowercase, k=8)) if position % 20 else "snarf"
        for position in range(5000)
    )


class TestLanguage:
    @pytest.fixture(scope="class")
    @classmethod
    def model(cls, spark) -> language.LanguageModel:
        training_rows = [
            (doc_id, prose(doc_id, 30, lang), lang, None)
            for doc_id, lang in enumerate([*SYLLABLES] * 20)
        ]
        return language.fit_language_model(
            with_conflicting_columns(
                create_df(spark, DOCUMENTS_SCHEMA, training_rows + EDGE_CASE_ROWS),
                "label",
                "turn",
            )
        )

    def test_backpropagation_matches_finite_differences(self):
        rng = np.random.default_rng(0)
        network = BiGru(*(weight.astype(float) for weight in BiGru.initial(3, 4, rng)))
        batch = (
            rng.integers(0, 5, (7, 6)),
            rng.random((7, 6)) < 0.8,
            rng.integers(0, 3, 6),
        )
        for weight, gradient in zip(network, network.loss_and_gradient(*batch)[1]):
            perturbation = 1e-6 * rng.normal(size=weight.shape)
            weight += perturbation
            loss_plus = network.loss_and_gradient(*batch)[0]
            weight -= 2 * perturbation
            assert loss_plus - network.loss_and_gradient(*batch)[0] == pytest.approx(
                2 * (gradient * perturbation).sum(), rel=1e-3
            )

    def test_byte_prediction_uses_left_and_right_context(self):
        windows = np.array([[1, 2, 3], [9, 2, 3], [1, 2, 9]]).T
        middle_byte_probs = BiGru.initial(2, 4, np.random.default_rng(0)).probabilities(
            windows
        )[1, 0]
        assert len(set(middle_byte_probs.tolist())) == 3

    def test_prediction_uses_full_text_not_just_prefix(self, spark, model):
        texts = [
            *(prose(99, 8, lang) for lang in SYLLABLES),
            f"{prose(1, 2000)} {prose(2, 4000, 'de')}",
            "12 + 3 😀",
        ]
        predictions_df = language.identify_languages(
            create_documents_df(spark, texts), model
        )
        assert collect_column_by_id(predictions_df, "lang_pred") == [
            *SYLLABLES,
            "de",
            "und",
        ]

    def test_handles_edge_cases(self, odd_docs, no_docs, model):
        predictions = language.identify_languages(
            with_conflicting_columns(odd_docs, "score", "lang_pred"), model
        ).collect()
        assert [(row.lang_pred, round(row.score)) for row in predictions] == [
            ("und", 0)
        ] * 3 + [("en", 1)] * 4
        assert not language.identify_languages(no_docs, model).collect()
        untrained_model = language.fit_language_model(no_docs)
        assert set(
            collect_sorted_tuples(
                language.identify_languages(odd_docs, untrained_model),
                "lang_pred",
                "score",
            )
        ) == {("und", 0)}
        assert language.filter_by_language(odd_docs, untrained_model).count() == 4

    def test_filters_by_allowed_languages_and_min_score(self, spark, model):
        mixed_text = f"{prose(1, 100)} {prose(1, 80, 'de')}"
        docs = with_conflicting_columns(
            create_documents_df(
                spark, [prose(1), prose(1, 80, "de"), mixed_text, None]
            ),
            "score",
        )
        assert collect_sorted_tuples(
            language.filter_by_language(docs, model), "doc_id"
        ) == [(0,), (1,), (2,)]
        assert collect_sorted_tuples(
            language.filter_by_language(docs, model, ["en"], 0.8), "doc_id", "score"
        ) == [(0, "unrelated")]

    def test_unknown_scripts_do_not_contribute_to_predictions(self, spark, model):
        # These sentences are synthetic test data.
        greek = "Σήμερα άνοιξε μια νέα βιβλιοθήκη."
        chinese = "今天城里新开了一家图书馆"
        arabic = "افتتحت مكتبة جديدة"
        mixed_script_text = f"{prose(1, 60, 'de')} {chinese * 20}"
        text_with_symbols = f"“{prose(2)}” — 😀😀"
        docs = create_documents_df(
            spark,
            [
                greek,
                chinese,
                arabic,
                mixed_script_text,
                text_with_symbols,
                prose(3, 20, "ru"),
            ],
        )
        predictions_df = language.identify_languages(docs, model)
        assert collect_column_by_id(predictions_df, "score")[:3] == [
            0,
            0,
            0,
        ] and collect_column_by_id(predictions_df, "lang_pred")[3:] == [
            "de",
            "en",
            "ru",
        ]
        assert collect_sorted_tuples(
            language.filter_by_language(docs, model), "doc_id"
        ) == [(3,), (4,), (5,)]

    def test_training_ignores_rare_scripts(self):
        windows = [prose(seed).encode()[:64] for seed in range(50)] + [
            "βιβλιοθήκη".encode()
        ]
        assert language.LanguageModel.train(
            windows, ["en"] * len(windows), units=2, steps=1
        ).scripts == {"LATIN"}

    def test_held_out_accuracy(self, spark, corpus):
        labels_df = queries.read_table(spark, str(corpus), "documents")
        predictions, labels = collect_held_out_pairs(
            queries.language_predictions(spark, str(corpus)),
            labels_df,
            "lang_pred",
            "lang",
        )
        assert len(labels) > 200 and (predictions == labels).mean() > 0.98


class TestToxicity:
    @pytest.fixture(scope="class")
    @classmethod
    def model(cls, spark) -> toxicity.ToxicityModel:
        """Train on a corpus that is 20% toxic, with only a third of the toxic documents labelled positive."""
        docs = create_documents_df(
            spark,
            [
                prose(doc_id, 60) if doc_id % 5 else abusive(doc_id)
                for doc_id in range(600)
            ]
            + [None, ""],
        )
        positives_df = create_df(
            spark,
            "doc_id bigint",
            [(doc_id,) for doc_id in [*range(0, 600, 15), 0, None, 9999]],
        )
        return toxicity.fit_toxicity_model(
            with_conflicting_columns(docs, "confirmed", "row", "feature"),
            positives_df,
            prior=0.2,
        )

    def test_detects_unlabelled_toxicity_even_at_end_of_long_text(self, spark, model):
        long_text = f"{prose(1, 2000)} {abusive(1)} {abusive(2)}"
        toxic_texts = [
            *map(abusive, range(5, 600, 15)),
            long_text,
            "GRUMBLAXED, vorpishly!",
        ]
        docs = create_documents_df(
            spark, [*toxic_texts, *map(prose, range(1000, 1040))]
        )
        assert (
            collect_column_by_id(toxicity.score_toxicity(docs, model), "predicted")
            == [1] * len(toxic_texts) + [0] * 40
        )

    def test_heavily_duplicated_training_text_does_not_change_scores(self, spark):
        def fit_model(copies: int) -> toxicity.ToxicityModel:
            texts = [
                prose(doc_id, 60) if doc_id % 5 else abusive(doc_id)
                for doc_id in range(600)
            ] + [make_long_toxic_text()] * copies
            labels = [
                (doc_id, 1, int(doc_id >= 600 or doc_id % 5 == 0))
                for doc_id in range(0, len(texts), 3)
            ]
            return toxicity.fit_toxicity_from_labels(
                create_documents_df(spark, texts),
                create_df(spark, LABELS_SCHEMA, labels),
            )

        eval_df = create_documents_df(
            spark,
            [
                make_long_toxic_text(),
                *map(abusive, range(1000, 1040)),
                *map(prose, range(2000, 2040)),
            ],
        )
        scored_df = toxicity.score_toxicity(eval_df, fit_model(copies=300))
        assert collect_column_by_id(scored_df, "predicted") == [1] * 41 + [0] * 40
        assert collect_column_by_id(scored_df, "score") == collect_column_by_id(
            toxicity.score_toxicity(eval_df, fit_model(copies=1)), "score"
        )

    def test_lexicon_includes_all_discriminative_words(self, spark):
        toxic_text = make_long_toxic_text()
        docs = create_documents_df(
            spark,
            [
                f"{toxic_text} {doc_id}" if doc_id < 5 else prose(doc_id)
                for doc_id in range(100)
            ],
        )
        lexicon = toxicity.fit_toxicity_model(
            docs, docs.filter("doc_id < 5"), prior=0.05
        ).lexicon
        assert np.isin(
            TextBlock.of(toxic_text.split()).hashes().view(np.int64), lexicon.features
        ).all()

    def test_lexicon_is_independent_of_unlabelled_sample_size(self, spark):
        texts = [
            prose(doc_id, 20 + doc_id) if doc_id % 5 else abusive(doc_id, 20 + doc_id)
            for doc_id in range(201)
        ]
        duplicates_df = create_df(
            spark,
            DOCUMENTS_SCHEMA,
            [
                (doc_id, "snarf grumblax vorpish", "en", "site")
                for doc_id in [None, 999] * 100
            ],
        )
        docs = create_documents_df(spark, texts).union(duplicates_df).coalesce(2)
        positives_df = create_df(
            spark, "doc_id bigint", [(doc_id,) for doc_id in range(0, 201, 5)]
        )
        sampled_lexicon, full_lexicon = (
            toxicity.fit_toxicity_model(
                docs, positives_df, 0.2, max_unlabelled=size
            ).lexicon
            for size in (10, 1000)
        )
        assert sampled_lexicon.typical_words == full_lexicon.typical_words == 119
        assert sampled_lexicon.features.equals(full_lexicon.features)
        assert np.isin(
            TextBlock.of(["snarf", "grumblax", "vorpish"]).hashes().view(np.int64),
            sampled_lexicon.features,
        ).all()

    def test_counts_words_without_shuffling_corpus(self, spark, as_if_large, shuffles):
        long_text = f"{prose(0, 20)} " * 100
        texts = [
            f"{long_text} {doc_id}" if doc_id % 50 else abusive(doc_id)
            for doc_id in range(500)
        ] + [long_text] * 250
        docs = create_documents_df(spark, texts).coalesce(2)
        lexicon = toxicity.fit_toxicity_model(
            docs, docs.filter("doc_id < 500 and doc_id % 50 = 0"), prior=0.02
        ).lexicon
        assert TextBlock.of(["snarf"]).hashes().view(np.int64)[0] in lexicon.features
        assert 0 < sum(shuffles) < sum(map(len, texts)) / 10

    def test_bloom_filter_false_positives_do_not_change_weights(
        self, spark, monkeypatch
    ):
        texts = [
            prose(doc_id, 30) if doc_id % 5 else abusive(doc_id, 30)
            for doc_id in range(300)
        ]
        docs = create_documents_df(spark, texts + texts[::3]).coalesce(2)
        positives_df = docs.filter("doc_id % 5 = 0 and doc_id >= 150")
        baseline_model = toxicity.fit_toxicity_model(docs, positives_df, prior=0.2)
        monkeypatch.setattr(bloom, "MAX_BLOCKS", 1)
        saturated_filter_model = toxicity.fit_toxicity_model(
            docs, positives_df, prior=0.2
        )
        assert baseline_model.lexicon.features.equals(
            saturated_filter_model.lexicon.features
        )
        assert (
            baseline_model.weights.any()
            and baseline_model.weights.tolist()
            == saturated_filter_model.weights.tolist()
        )

    def test_negative_class_risk_is_clamped_at_zero(self):
        positive_mask = np.array([True, False, False])
        logits = np.array([3.0, 3.0, -3.0])
        assert toxicity.risk_gradient(logits, positive_mask, prior=0.4)[1] > 0
        assert toxicity.risk_gradient(logits, positive_mask, prior=0.6)[1] == 0

    def test_handles_edge_cases(self, spark, odd_docs, no_docs, model):
        docs = with_conflicting_columns(odd_docs, "score", "predicted")
        scored_rows = toxicity.score_toxicity(docs, model).collect()
        assert [row.predicted for row in scored_rows] == [0] * len(EDGE_CASE_ROWS)
        assert (
            0
            < scored_rows[0].score
            == scored_rows[1].score
            == min(row.score for row in scored_rows)
        )
        assert toxicity.drop_toxic(docs, model).collect() == docs.collect()
        untrained_model = toxicity.fit_toxicity_from_labels(
            no_docs, create_df(spark, LABELS_SCHEMA, [(1, None, None)])
        )
        assert (
            toxicity.drop_toxic(
                create_documents_df(spark, [abusive(1)]).union(no_docs), untrained_model
            ).count()
            == 1
        )

    def test_filtering_on_prediction_evaluates_udf_once(self, odd_docs, model):
        assert (
            get_physical_plan(
                toxicity.score_toxicity(odd_docs, model).filter("predicted = 0")
            ).count("ArrowEvalPython")
            == 1
        )

    def test_held_out_recall_and_false_positive_rate(self, spark, data_root):
        sf_dir = str(data_root / "sf0.1")
        labels_df = queries.read_table(spark, sf_dir, "labels")
        predictions, labels = collect_held_out_pairs(
            queries.toxicity_scores(spark, sf_dir), labels_df, "predicted", "toxic"
        )
        assert (
            predictions[labels == 1].mean() > 0.85
            and predictions[labels == 0].mean() < 0.01
        )


class TestQuality:
    def test_ambiguous_text_uses_site_prior_with_corpus_fallback(
        self, spark, as_if_large
    ):
        rng = Random(0)
        quality_rates = {
            ("good", "/"): 0.95,
            ("farm", "/"): 0.05,
            ("mixed", "/news"): 0.9,
            ("mixed", None): 0.1,
        }
        site_rows = [
            (*site, 0.98 if rng.random() < quality_rates[site] else 0.02)
            for site in quality_rates
            for _ in range(200)
        ]
        eval_rows = [
            *((*site, 0.5) for site in quality_rates),
            ("farm", "/new", 0.5),
            (None, None, 0.5),
            ("farm", "/", 0.999),
        ]
        scored_df = create_df(
            spark,
            SCORED_SCHEMA,
            [(doc_id, *row) for doc_id, row in enumerate(eval_rows + site_rows)],
        )

        good, farm, news, null_path, new_path, new_host, high_confidence, *_ = (
            collect_column_by_id(quality.apply_site_priors(scored_df, 0.5), "score")
        )
        assert min(good, news) > 0.8 and max(farm, null_path, new_path) < 0.2
        assert new_host == pytest.approx(0.5, abs=0.03) and high_confidence > 0.9

    def test_noisy_site_estimates_shrink_to_corpus_prior(self, spark):
        rng = Random(0)
        rows = [
            (doc_id, f"host{doc_id % 300}", "/", float(rng.random() < 0.7))
            for doc_id in range(1500)
        ]
        posteriors = collect_column_by_id(
            quality.apply_site_priors(create_df(spark, SCORED_SCHEMA, rows), 0.7),
            "host_posterior",
        )
        assert 0.6 < min(posteriors) <= max(posteriors) < 0.8

    def test_handles_edge_cases(self, spark, odd_docs, no_docs):
        texts = [
            prose(doc_id, 20 + doc_id) if doc_id % 3 else "### ".join(words(doc_id, 40))
            for doc_id in range(90)
        ]
        labels_df = create_df(
            spark,
            LABELS_SCHEMA,
            [
                *((doc_id, int(doc_id % 3 > 0), 0) for doc_id in range(90)),
                (None, 1, 0),
                (0, None, 0),
            ],
        )
        model = quality.fit_quality_model(
            with_conflicting_columns(
                create_documents_df(spark, texts), "quality", "statistics"
            ),
            labels_df,
        )
        docs = with_conflicting_columns(odd_docs, "score", "host", "path", "n", "good")
        results = collect_sorted_tuples(
            quality.score_quality(docs, model, "source", "lang"), "doc_id", "kept"
        )
        assert results == [
            (1, False),
            (2, False),
            (3, False),
            (4, True),
            (4, True),
            (6, True),
            (None, True),
        ]
        assert not quality.score_quality(
            no_docs, quality.fit_quality_model(no_docs, labels_df), "source", "lang"
        ).collect()

    def test_parses_host_and_first_path_segment_from_url(self, spark):
        urls = [
            "https://WWW.Example.com/news/2025/1?page=2",
            "http://example.org/index.html",
            "not a url",
            None,
        ]
        url_parts = evaluate(
            spark, F.array(*quality.parse_host_and_path("value")), urls
        )
        assert url_parts == [
            ["example.com", "news"],
            ["example.org", ""],
            [None, None],
            [None, None],
        ]

    def test_held_out_recall_and_false_positive_rate(self, spark, data_root):
        sf_dir = str(data_root / "sf0.1")
        labels_df = queries.read_table(spark, sf_dir, "labels")
        predictions, labels = collect_held_out_pairs(
            queries.quality_scores(spark, sf_dir), labels_df, "kept", "quality"
        )
        assert (
            predictions[labels == 1].mean() > 0.98
            and predictions[labels == 0].mean() < 0.1
        )
