"""Tests for the quality rules against a pure-Python reference implementation."""

import re
from collections import Counter
from random import Random

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_column_by_id,
    create_documents_df,
    prose,
    run_reference_sql,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_tuples
from tillworks.llm import queries
from tillworks.llm.rules import RESULT_COLUMNS, Rule, apply_rules


def compute_expected_counts(text: str | None) -> tuple:
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    fails_rules = len(tokens) < 50 or 100 * len(repeated_positions) > 50 * len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        fails_rules,
    )


def test_counts_match_python_reference(spark):
    rng, fragments = Random(0), [
        "a ",
        "b ",
        "A ",
        "é😀 ",
        "#",
        "|\n",
        "\n",
        "a\n",
        "\r\n",
        "\x0b",
        "\xa0",
        " ",
    ]
    texts = [
        "".join(rng.choices(fragments[: rng.randint(2, 12)], k=rng.randrange(90)))
        for _ in range(400)
    ]
    results = collect_sorted_tuples(
        apply_rules(create_documents_df(spark, texts)), "doc_id", *RESULT_COLUMNS[:6]
    )
    assert results == [
        (doc_id, *compute_expected_counts(text)) for doc_id, text in enumerate(texts)
    ]


def test_each_rule_flags_expected_violation(spark):
    lines = [prose(seed, 12) for seed in range(8)]
    expected = {
        prose(1, 50): [],
        prose(1, 49): ["n_words"],
        f"{prose(1, 40)} {prose(1, 40)}": ["repeat_word_ratio"],
        " ".join(word if len(word) < 4 else word * 4 for word in words(1, 80)): [
            "mean_word_length"
        ],
        prose(1).replace(" the ", "### the "): ["symbols_per_word"],
        prose(1, 80, "ru"): ["stop_word_ratio"],
        prose(1, 200) + "\nRead more" * 5: ["duplicate_line_ratio"],
        "\n".join(f"• {line}" for line in lines): ["bullet_line_ratio"],
        "...\n".join(lines): ["ellipsis_line_ratio"],
        "\n".join(
            f"{word}{position} the" for position, word in enumerate(words(1, 40))
        ): ["words_per_line"],
    }
    results = collect_sorted_tuples(
        apply_rules(create_documents_df(spark, expected)),
        "doc_id",
        "failed_rules",
        "kept",
    )
    assert [row[1:] for row in results] == [
        (failed_rules, not failed_rules) for failed_rules in expected.values()
    ]


def test_supports_custom_rules_and_stop_words(spark):
    docs = create_documents_df(
        spark, [prose(1, 80, "ru"), prose(1, 81, "ru"), prose(1, 10, "ru")]
    )
    rules = [Rule("stop_word_ratio", least=0.2), Rule("n_words", most=80)]
    assert collect_column_by_id(
        apply_rules(docs, rules, {"и", "на", "не"}), "kept"
    ) == [True, False, False]
    with pytest.raises(ValueError, match="Unknown measures"):
        apply_rules(docs, [Rule("beauty", least=1)])


def test_handles_edge_cases(odd_docs, no_docs):
    result_df = apply_rules(
        with_conflicting_columns(odd_docs, "kept", "N_WORDS", "words")
    )
    assert result_df.columns == [
        *odd_docs.columns,
        "words",
        "odd.name",
        *RESULT_COLUMNS,
    ]
    assert [tuple(row) for row in result_df.select(*RESULT_COLUMNS[:6]).collect()] == [
        compute_expected_counts(row[1]) for row in EDGE_CASE_ROWS
    ]
    assert not apply_rules(no_docs).collect()


def test_query_matches_reference_sql_in_one_pass_without_shuffles_or_udfs(
    spark, corpus
):
    result_df = queries.quality_rule_verdicts(spark, str(corpus))
    assert_same_rows(
        result_df.toArrow(), run_reference_sql(queries.quality_rule_verdicts, corpus)
    )
    plan = get_physical_plan(result_df.filter("kept AND n_symbols = 0"))
    assert (
        not re.search("Exchange|Python|Arrow", plan)
        and plan.count("sort_array(transform(sequence") == 1
    )
