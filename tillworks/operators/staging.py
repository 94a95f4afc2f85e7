"""Helpers that truncate lineage by writing intermediate results to the cluster's shared checkpoint folder."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillworks.folders import Location, OwnedFolder

_STAGING_WRITE_OPTIONS = {
    "compression": "snappy",
    "parquet.enable.dictionary": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

_staged_folders: ContextVar[list[OwnedFolder] | None] = ContextVar(
    "staged_folders", default=None
)


def new_scratch_folder(spark: SparkSession) -> OwnedFolder:
    """An unused folder below `spark.checkpoint.dir`. Only a local session may leave that setting unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillworks-"))
        checkpoint_dir = sc.getCheckpointDir()
    return (Location(spark, checkpoint_dir) / "tillworks").new_folder()


@contextmanager
def staging_scope() -> Iterator[None]:
    """Delete data staged inside the block when the block exits, rather than at application exit."""
    folders: list[OwnedFolder] = []
    token = _staged_folders.set(folders)
    try:
        yield
    finally:
        _staged_folders.reset(token)
        for folder in folders:
            folder.remove()


def stage_and_measure(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the DataFrame like `stage`, and also return the number of bytes written.

    Dictionary encoding is disabled: it slows writes, and with repeated strings the file size could
    greatly understate the data size.
    """
    folder = new_scratch_folder(df.sparkSession)
    if (scope_folders := _staged_folders.get()) is None:
        folder.remove_at_exit()
    else:
        scope_folders.append(folder)
    df.write.options(**_STAGING_WRITE_OPTIONS).parquet(folder.path, mode="append")
    return df.sparkSession.read.schema(df.schema).parquet(folder.path), folder.size()


def stage(df: DataFrame) -> DataFrame:
    """Eagerly materialize the DataFrame to Parquet and read it back.

    Unlike a cache, the staged copy survives executor loss, and downstream steps read only the columns they need.
    """
    return stage_and_measure(df)[0]
