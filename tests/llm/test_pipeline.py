"""Per-stage and end-to-end tests for the corpus pipeline."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    SYLLABLES,
    abusive,
    prose,
    with_conflicting_columns,
)
from tests.support import create_arrow_table, create_df
from tillworks.operators.staging import stage

CLEAN_DOCS = [
    (doc_id, prose(doc_id, 60, lang), lang, "site")
    for doc_id, lang in enumerate([*SYLLABLES] * 80, 100)
]
TOXIC_DOCS = [(doc_id, abusive(doc_id), "en", "site") for doc_id in range(1000, 1060)]
DUPLICATE_DOCS = [
    (2000, CLEAN_DOCS[0][1].capitalize(), "en", "site"),
    (2001, f"{CLEAN_DOCS[1][1]} und", "de", "site"),
]
UNIDENTIFIED_DOCS = [
    (3000, "12 345 - 678", "en", "site"),
    (3001, "Σήμερα άνοιξε μια νέα βιβλιοθήκη.", None, "site"),
]
LABELS = [(row[0], 1, int(row in TOXIC_DOCS)) for row in (CLEAN_DOCS + TOXIC_DOCS)[::2]]


def write_corpus(output_dir, docs: list[tuple], labels: list[tuple]) -> str:
    pq.write_table(
        create_arrow_table(DOCUMENTS_SCHEMA, docs), output_dir / "documents.parquet"
    )
    pq.write_table(
        create_arrow_table("doc_id bigint, quality int, toxic int", labels),
        output_dir / "labels.parquet",
    )
    return str(output_dir)


def get_sorted_ids(*row_lists) -> list:
    return sorted(
        (row[0] for rows in row_lists for row in rows), key=lambda doc_id: doc_id or 0
    )


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    sf_dir = write_corpus(tmp_path, [], LABELS)
    raw_df = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        CLEAN_DOCS + TOXIC_DOCS + DUPLICATE_DOCS + UNIDENTIFIED_DOCS + EDGE_CASE_ROWS,
    ).coalesce(2)
    docs = with_conflicting_columns(
        raw_df, "score", "toxic", "lang_pred", "kept", "component_id", "length"
    )
    unique_edge_case_rows = EDGE_CASE_ROWS[4:]
    expected_ids = {
        "toxicity": get_sorted_ids(
            CLEAN_DOCS, DUPLICATE_DOCS, UNIDENTIFIED_DOCS, EDGE_CASE_ROWS
        ),
        "language_id": get_sorted_ids(CLEAN_DOCS, DUPLICATE_DOCS, EDGE_CASE_ROWS[3:]),
        "near_dedup": get_sorted_ids(CLEAN_DOCS, unique_edge_case_rows),
    }
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for stage_name, transform in filter_stages:
        input_df = docs
        docs = stage(transform(spark, docs, sf_dir))
        assert docs.dtypes == input_df.dtypes
        assert (
            get_sorted_ids(docs.select("doc_id").collect()) == expected_ids[stage_name]
        )
    assert (
        get_sorted_ids(pack(spark, docs, sf_dir).filter("piece = 0").collect())
        == expected_ids["near_dedup"]
    )


def test_drops_toxic_documents_without_shuffling_corpus(
    spark, tmp_path, as_if_large, shuffles
):
    long_docs = [
        (doc_id, f"{text} " * 30, lang, source)
        for doc_id, text, lang, source in CLEAN_DOCS
    ]
    docs = create_df(spark, DOCUMENTS_SCHEMA, long_docs + TOXIC_DOCS).coalesce(2)
    filtered_table = corpus_pipeline.drop_toxic(
        spark, docs, write_corpus(tmp_path, [], LABELS)
    ).toArrow()
    assert sorted(filtered_table["doc_id"].to_pylist()) == get_sorted_ids(long_docs)
    assert 0 < sum(shuffles) < filtered_table["text"].nbytes / 5


@pytest.mark.parametrize(
    ("docs", "expected"),
    [
        (CLEAN_DOCS + TOXIC_DOCS + DUPLICATE_DOCS + UNIDENTIFIED_DOCS, CLEAN_DOCS),
        ([], []),
    ],
)
def test_end_to_end_run_packs_only_clean_documents(spark, tmp_path, docs, expected):
    packed_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, docs, LABELS if docs else [])
    )
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert get_sorted_ids(packed_df.collect()) == get_sorted_ids(expected)
