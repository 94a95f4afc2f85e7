"""Build packed training sequences from raw documents: drop toxic, unknown-language and near-duplicate texts, then pack.

Each stage reads the full output of the previous stage from Parquet in the session's checkpoint directory, so
losing an executor only reruns tasks of the current stage. The three filter stages preserve the input columns,
regardless of their names. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tillworks.llm import language, near_duplicates, packing, toxicity
from tillworks.llm.bpe import ByteBpe
from tillworks.llm.queries import BYTE_TOKENIZER, read_table, tokenizer_path
from tillworks.operators.staging import stage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on the `labels` table in `sf_dir` and drop documents predicted toxic. Null and empty texts are kept."""
    return toxicity.drop_toxic(
        docs,
        toxicity.fit_toxicity_from_labels(docs, read_table(spark, sf_dir, "labels")),
    )


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the `lang` column and drop texts with no letters or in unknown scripts.

    An unknown language written in a known script is not reliably dropped. Documents with a null `lang` are
    classified by their text like any other.
    """
    return language.filter_by_language(docs, language.fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity of five-word shingles, keeping the smallest ID in each group.

    Repeated rows are reduced to a single copy.
    """
    return near_duplicates.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and return each piece's position in a 2,048-token sequence. Null text is treated as empty."""
    return packing.pack_pieces(
        packing.split_into_pieces(docs, ByteBpe(tokenizer_path(BYTE_TOKENIZER)))
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unidentified),
    ("near_dedup", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
