"""Substring joins between texts and search terms or keywords, without a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillworks.operators.lookup import lookup
from tillworks.operators.staging import stage

MAX_INLINE_TERMS = 256
"""Maximum number of terms to inline as a literal and test directly against each text."""


def join_on_substring(
    df: DataFrame,
    text_col: str,
    terms: DataFrame,
    term_col: str,
    spread_by: str,
    max_inline_terms: int = MAX_INLINE_TERMS,
) -> DataFrame:
    """Inner join `df` to `terms` where `text_col` contains `term_col`.

    A short term list is inlined as a literal, which avoids a shuffle. A longer one uses an equi-join on character
    n-grams, with hot n-grams salted by the `spread_by` column. Both strategies are exact and match terms literally.
    The two DataFrames must not share column names.
    """
    terms = terms.filter(F.col(term_col).isNotNull())
    json_rows = terms.select(F.to_json(F.struct("*"))).take(max_inline_terms + 1)
    if len(json_rows) > max_inline_terms:
        return _join_on_ngrams(df, text_col, stage(terms), term_col, spread_by)
    terms_array = F.from_json(
        F.lit(f"[{','.join(row[0] for row in json_rows)}]"), ArrayType(terms.schema)
    )
    return df.select(
        "*",
        F.inline(
            F.filter(
                terms_array, lambda entry: F.col(text_col).contains(entry[term_col])
            )
        ),
    )


def _join_on_ngrams(
    df: DataFrame, text_col: str, terms: DataFrame, term_col: str, spread_by: str
) -> DataFrame:
    """Join each term's prefix to text n-grams of the same length, then check the candidates against the full term.

    Prefix lengths are powers of two. Each join key therefore covers over half of its term, which keeps false
    positives rare, and only a few n-gram lengths are needed per text.
    """
    prefix_length = F.pow(F.lit(2), F.length(F.bin(F.length(term_col))) - 1).cast("int")
    keyed_terms = terms.withColumn("_fragment", F.left(term_col, prefix_length))
    lengths = [
        row[0] for row in keyed_terms.select(F.length("_fragment")).distinct().collect()
    ]

    def extract_ngrams(length: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.length(text_col) - length + 1, F.lit(1))
        )
        return F.transform(starts, lambda start: F.substr(text_col, start, length))

    ngrams = F.array_distinct(F.flatten(F.transform(F.lit(lengths), extract_ngrams)))
    candidates = lookup(
        df.withColumn("_fragment", F.explode(ngrams)),
        keyed_terms,
        ["_fragment"],
        spread_by,
        "inner",
    )
    return candidates.filter(F.col(text_col).contains(F.col(term_col))).drop(
        "_fragment"
    )
