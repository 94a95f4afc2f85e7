from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tests.llm.support import DOCUMENTS_SCHEMA, EDGE_CASE_ROWS
from tests.support import create_df, measure_shuffle_bytes
from tillworks.llm.bpe import ByteBpe
from tillworks.llm.queries import BYTE_TOKENIZER, tokenizer_path


@pytest.fixture(scope="session")
def corpus(data_root) -> Path:
    return data_root / "sf0.01"


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    return create_df(spark, DOCUMENTS_SCHEMA, EDGE_CASE_ROWS).coalesce(2)


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return create_df(spark, DOCUMENTS_SCHEMA, [])


@pytest.fixture
def shuffles(spark, monkeypatch) -> list[int]:
    """Record the bytes shuffled for each `toArrow` call in the test."""
    shuffle_bytes, df_class = [], type(spark.range(0))
    original_to_arrow = df_class.toArrow

    def to_arrow_and_record_shuffle(df: DataFrame) -> pa.Table:
        table = original_to_arrow(df)
        shuffle_bytes.append(measure_shuffle_bytes(df))
        return table

    monkeypatch.setattr(df_class, "toArrow", to_arrow_and_record_shuffle)
    return shuffle_bytes


@pytest.fixture(scope="session")
def tokenizer() -> ByteBpe:
    return ByteBpe(tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture(scope="session")
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))
