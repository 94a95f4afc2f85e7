"""Heuristic quality rules, defined as thresholds and compiled into a single projection of built-in functions."""

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.lists import let
from tillworks.llm.columns import sanitize_text


class Rule(NamedTuple):
    """Thresholds for one metric. A document fails if `measure` is below `least` or above `most`."""

    measure: str
    least: float | None = None
    most: float | None = None


BASE_RULES = (Rule("n_words", least=50), Rule("repeat_word_ratio", most=0.5))
"""Mandatory rules, always applied in addition to the configured ones."""

RULES = (
    Rule("mean_word_length", least=3, most=12),
    Rule("symbols_per_word", most=0.1),
    Rule("stop_word_ratio", least=0.06),
    Rule("duplicate_line_ratio", most=0.5),
    Rule("bullet_line_ratio", most=0.9),
    Rule("ellipsis_line_ratio", most=0.3),
    Rule("words_per_line", least=3),
)

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset(
    "the of and to a in is that for it as was with be by on not this are or from at have "
    "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als "
    "de la le et les des en un du une que est pour qui dans par sur au pas avec "
    "de la que el en y a los se del las un por con no una su para es al lo".split()
)

RESULT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
    "kept",
    "failed_rules",
)

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_BULLET_PATTERN = r"^\s*+[-*•‣◦]\s"
_ELLIPSIS_PATTERN = r"(?:\.\.\.|…)\s*+\z"
_POSITION_BITS = 31


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
    text_col: str = "text",
) -> DataFrame:
    """Add the `RESULT_COLUMNS`: five counts over the full text, the pass/fail flags, and the failed metric names.

    Thresholds are inclusive. A null or empty text has counts and ratios of 0, so it fails the base rules. All rows
    are preserved, including duplicates and rows with nulls; existing result columns are overwritten. Requires no
    shuffle or Python UDF, and takes O(n log n) time for a text of n words.
    """
    results = let(
        _compute_counts(sanitize_text(text_col), stop_words),
        lambda counts: _evaluate_rules(counts, rules),
    )
    # A generator is evaluated once per row; a plain struct would be inlined into every downstream filter on its fields.
    return docs.drop(*RESULT_COLUMNS).select("*", F.inline(F.array(results)))


def _compute_counts(text: Column, stop_words: Collection[str]) -> Column:
    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(_get_case_variants(stop_words)))
            ),
            "n_lines": F.size(lines),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: line.rlike(_BULLET_PATTERN))
            ),
            "n_ellipsis_lines": F.size(F.filter(lines, _ends_in_ellipsis)),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)
    )
    return let(
        all_words,
        lambda words: let(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


def _get_case_variants(words: Collection[str]) -> list[str]:
    return sorted(
        {
            variant
            for word in words
            for variant in (word, word.capitalize(), word.upper())
        }
    )


def _ends_in_ellipsis(line: Column) -> Column:
    return (line.contains("...") | line.contains("…")) & line.rlike(_ELLIPSIS_PATTERN)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Each trigram's hash and position are packed into one integer, so a cheap sort finds the few candidate duplicates.
    The candidates are then sorted by their words to rule out hash collisions and make the count exact.
    """

    def get_trigram(pos: Column) -> list[Column]:
        return [words[pos], words[pos + 1], words[pos + 2]]

    def encode_trigram(pos: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_trigram(pos)), _POSITION_BITS).bitwiseOR(pos)

    def decode_trigram(code: Column) -> Column:
        pos = code.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(pos)).alias("words"), pos.alias("place")
        )

    codes = F.transform(F.sequence(F.lit(0), F.size(words) - 3), encode_trigram)
    candidates = _filter_duplicates_by_key(
        codes, lambda code: F.shiftright(code, _POSITION_BITS)
    )
    duplicates = _filter_duplicates_by_key(
        F.transform(candidates, decode_trigram), lambda entry: entry["words"]
    )
    positions = F.flatten(
        F.transform(
            duplicates, lambda entry: F.sequence(entry["place"], entry["place"] + 2)
        )
    )
    return F.when(F.size(words) > 3, F.size(F.array_distinct(positions))).otherwise(0)


def _filter_duplicates_by_key(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements whose key occurs more than once. Sorting the elements must make equal keys adjacent."""

    def keep_adjacent_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda value, i: (key(value) == key(F.get(ordered, i - 1)))
            | (key(value) == key(F.get(ordered, i + 1))),
        )

    return let(F.sort_array(values), keep_adjacent_duplicates)


def _compute_metrics(counts: Column) -> dict[str, Column]:
    def ratio(numerator: str, denominator: str) -> Column:
        return counts[numerator] / F.greatest(counts[denominator], F.lit(1))

    return {
        "n_words": counts["n_words"],
        "mean_word_length": ratio("word_chars", "n_words"),
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "stop_word_ratio": ratio("n_stop_words", "n_words"),
        "repeat_word_ratio": ratio("n_repeat_words", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "duplicate_line_ratio": ratio("n_dup_lines", "n_lines"),
        "bullet_line_ratio": ratio("n_bullet_lines", "n_lines"),
        "ellipsis_line_ratio": ratio("n_ellipsis_lines", "n_lines"),
    }


def _evaluate_rules(counts: Column, rules: Sequence[Rule]) -> Column:
    measures = _compute_metrics(counts)
    if unknown := [rule.measure for rule in rules if rule.measure not in measures]:
        raise ValueError(f"Unknown measures {unknown}; choose from {list(measures)}.")

    def is_violated(rule: Rule) -> Column:
        return (measures[rule.measure] < F.lit(rule.least)) | (
            measures[rule.measure] > F.lit(rule.most)
        )

    def get_failed_rules(rule_set: Sequence[Rule]) -> Column:
        return F.array_compact(
            F.array(*(F.when(is_violated(rule), rule.measure) for rule in rule_set))
        )

    failed_rules = get_failed_rules([*BASE_RULES, *rules])
    results = {
        "base_failed": F.size(get_failed_rules(BASE_RULES)) > 0,
        "kept": F.size(failed_rules) == 0,
    }
    results["failed_rules"] = failed_rules
    return F.struct(
        *(results.get(name, counts[name]).alias(name) for name in RESULT_COLUMNS)
    )
