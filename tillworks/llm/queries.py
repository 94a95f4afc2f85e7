"""Queries that run each corpus operator with production settings over a full table in a corpus folder.

The folder contains `documents` (doc_id, text, lang, source), `labels` (doc_id, quality, toxic) for a subset of the
documents, and `embeddings` (vec_id, embedding), each stored as `<table>.parquet`. Tokenizer files are loaded from
`tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.llm import (
    bpe,
    language,
    licenses,
    packing,
    quality,
    rules,
    search,
    toxicity,
)
from tillworks.llm.columns import fold
from tillworks.llm.near_duplicates import find_duplicate_groups
from tillworks.llm.resemblance import JaccardMatcher
from tillworks.llm.token_counts import SentencePieceCounter, count_tokens

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    tokenizer = bpe.ByteBpe(tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))
    return bpe.round_trip(read_table(spark, folder, "documents"), tokenizer).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licences detected in each document and their match positions."""
    return licenses.scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id", "licenses", "matches"
    )


def exact_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """For every 50th embedding, return the top five other embeddings by inner product after quantisation."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", search.quantise("embedding").alias("vector")
    )
    return search.top_k(vectors, vectors.filter(F.col("vec_id") % 50 == 0), 5)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, using an 85% Jaccard threshold on five-word shingles."""
    return find_duplicate_groups(
        read_table(spark, folder, "documents"), JaccardMatcher(percent=85)
    )


def token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counter = SentencePieceCounter(tokenizer_path(PIECE_TOKENIZER, tokenizer_dir))
    counts = count_tokens(read_table(spark, folder, "documents"), counter)
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, using `source` as the host and `lang` as the path.

    A fifth of the documents are `held_out`: their labels are excluded from training.
    """
    docs = read_table(spark, folder, "documents")
    held_out = fold("doc_id", 5) == 0
    model = quality.fit_quality_model(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    scored = quality.score_quality(docs, model, host="source", path="lang").withColumn(
        "held_out", held_out
    )
    return scored.select(
        "doc_id",
        "kept",
        "score",
        "text_score",
        "host_posterior",
        "path_posterior",
        "held_out",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity. A fifth are `held_out`: their labels and texts are excluded from training."""
    docs = read_table(spark, folder, "documents")
    held_out = fold("doc_id", 5) == 0
    labels = read_table(spark, folder, "labels")
    model = toxicity.fit_toxicity_from_labels(
        docs.filter(~held_out), labels.filter(~held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are `held_out` from training."""
    docs = read_table(spark, folder, "documents")
    held_out = fold("doc_id", 4) == 2
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and the heuristic rules it fails."""
    return rules.apply_rules(read_table(spark, folder, "documents")).select(
        "doc_id", *rules.RESULT_COLUMNS
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each piece's sequence id and offset."""
    tokenizer = bpe.ByteBpe(tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))
    return packing.pack_pieces(
        packing.split_into_pieces(read_table(spark, folder, "documents"), tokenizer)
    )
