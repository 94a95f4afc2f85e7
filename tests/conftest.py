import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tests.support import LandingFolder, get_physical_plan, planned_as_large
from tillworks.session import get_session
from tillworks.sinks.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Use a non-UTC zone with daylight saving time so tests catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = get_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(data_dir)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> LandingFolder:
    return LandingFolder(spark, tmp_path / "landing")


@pytest.fixture
def run_plans(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Record the physical plan of every DataFrame the test collects or writes to Parquet."""
    plans, df_class = [], type(spark.range(0))
    original_write = DataFrameWriter.parquet
    original_collect = df_class.collect

    def record_plan_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    def record_plan_and_collect(df: DataFrame) -> list:
        plans.append(get_physical_plan(df))
        return original_collect(df)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    monkeypatch.setattr(df_class, "collect", record_plan_and_collect)
    return plans


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with planned_as_large(spark):
        yield
