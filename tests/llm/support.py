"""Helpers for building small test corpora. All texts, words and insults are synthetic."""

from collections.abc import Callable, Iterable
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df
from tillworks.statements import statement

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

SYLLABLES = {
    "en": ("th", "er", "ing", "wh", "ly", "ed", "an", "sh"),
    "de": ("sch", "ung", "keit", "ü", "pf", "ei", "tz", "ge"),
    "ru": ("ов", "ни", "ст", "ая", "ко", "ле", "щи", "ра"),
}


def words(seed: int, count: int, language: str = "en") -> list[str]:
    """Generate synthetic words, with a stop word at every fourth position."""
    rng, syllables = Random(seed), SYLLABLES[language]
    stop_words = {
        "en": ("the", "of", "and"),
        "de": ("der", "und", "von"),
        "ru": ("и", "на", "не"),
    }[language]
    return [
        (
            "".join(rng.choices(syllables, k=rng.randint(2, 4)))
            if position % 4
            else rng.choice(stop_words)
        )
        for position in range(count)
    ]


def prose(seed: int, count: int = 80, language: str = "en") -> str:
    return " ".join(words(seed, count, language))


def abusive(seed: int, count: int = 60) -> str:
    """Generate text containing three synthetic insults."""
    rng, tokens = Random(seed), words(seed, count)
    for position in rng.sample(range(count), 3):
        tokens[position] = rng.choice(["grumblax", "Vorpish", "snarf"]) + rng.choice(
            ["", "es", "ing"]
        )
    return " ".join(tokens)


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from `texts`, with sequential IDs starting at 0."""
    return create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text, "en", "site") for doc_id, text in enumerate(texts)],
    )


def collect_column_by_id(df: DataFrame, column: str) -> list:
    return [row[column] for row in sorted(df.select("doc_id", column).collect())]


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns whose names collide with an operator's output or intermediate columns."""
    return df.withColumns(
        {name: F.lit("unrelated") for name in (*column_names, "odd.name")}
    )


EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "site"),
    (3, " \t\r\n", "en", None),
    (4, prose(4), None, "site"),
    (4, prose(4), None, "site"),
    (None, prose(5), "en", "site"),
    (6, prose(6, 60_000), "en", "site"),
]
"""Rows covering nulls in every column, blank texts, a duplicate row and a very long text."""


def run_reference_sql(query: Callable, data_dir: Path) -> pa.Table:
    """Run the query's reference SQL in DuckDB and return the result."""
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            if (path := data_dir / f"{table}.parquet").exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return connection.sql(statement(query)).to_arrow_table()
