"""Helpers for applying a function to blocks of a text column on the executors."""

from collections.abc import Callable, Iterator
from io import BytesIO
from pathlib import Path
from uuid import uuid4
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import tillworks
from tillworks.functions import ColumnOrName
from tillworks.llm.arrays import change_mask
from tillworks.llm.columns import sanitize_text
from tillworks.llm.texts import TextBlock
from tillworks.operators.staging import new_scratch_folder

BLOCK_BYTES = 2 << 20
"""Target number of text bytes that a task processes at once. Longer texts are not split, so blocks can be larger."""

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_applications_with_package: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors once per application, so it need not be installed there."""
    sc = spark.sparkContext
    if sc.applicationId in _applications_with_package:
        return
    root = Path(tillworks.__file__).parent
    archive = BytesIO()
    with ZipFile(archive, "w") as zip_file:
        for module in root.rglob("*.py"):
            zip_file.writestr(
                module.relative_to(root.parent).as_posix(), module.read_bytes()
            )
    folder = new_scratch_folder(spark)
    folder.remove_at_exit()
    name = f"tillworks-{folder.name}.zip"
    folder.publish(name, archive.getvalue())
    sc.addPyFile((folder / name).path)
    _applications_with_package.add(sc.applicationId)


def iter_block_slices(
    offsets: np.ndarray, block_size: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Yield slices of consecutive segments that start within the same window of `block_size` elements."""
    block_starts = np.flatnonzero(change_mask(offsets[:-1] // block_size)).tolist()
    return map(slice, block_starts, [*block_starts[1:], len(offsets) - 1])


def iter_text_blocks(strings: pa.Array) -> Iterator[tuple[slice, TextBlock]]:
    """Split the strings into blocks, yielding (row slice, block) pairs."""
    return (
        (rows, TextBlock.of(strings[rows]))
        for rows in iter_block_slices(TextBlock.of(strings).offsets)
    )


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[TextBlock], pa.Array],
    return_type: str,
    text: ColumnOrName,
) -> Column:
    """Apply `func` to blocks of a text column in an Arrow UDF, without a shuffle.

    `func` is broadcast along with its model or vocabulary, whose size the caller must bound. Each Python
    worker deserialises it once and reuses its cached results across tasks.

    If the session has no Arrow batch byte limit, this sets it to two blocks. Both the executor and its Python
    worker retain the memory allocated for their largest batch, and larger batches are no faster.
    """
    ship_package(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, 2 * BLOCK_BYTES)
    broadcast_func = spark.sparkContext.broadcast(func)

    @F.arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, texts in iter_text_blocks(batch):
                yield broadcast_func.value(texts)
            pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic, or a filter on its result is pushed below the projection and it runs twice.
    return process_batches.asNondeterministic()(sanitize_text(text))


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Compute the struct once per row and add its fields as columns."""
    temp_col = f"fields_{uuid4().hex}"
    struct_df = df.withColumn(temp_col, struct)
    return struct_df.withColumns(
        {
            field: struct_df[temp_col][field]
            for field in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)
