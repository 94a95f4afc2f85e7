"""Projection helpers shared across jobs."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworks.functions import ColumnOrName, column


def explode_lines(df: DataFrame, lines_col: ColumnOrName) -> DataFrame:
    """Explode an array into one row per element, adding `line` and a 1-based `line_no` to the input columns."""
    with_lines_df = df.withColumn("_lines", column(lines_col))
    exploded_df = with_lines_df.select(
        "*", F.posexplode("_lines").alias("line_no", "line")
    )
    return exploded_df.withColumn("line_no", F.col("line_no") + 1).drop("_lines")


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like `withColumn`, but evaluate an expensive expression such as JSON parsing only once.

    Spark inlines a regular column's expression into every filter that references it. It cannot inline the
    output of a generator.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match `schema`, filling missing columns with null."""
    quoted_cols = {name: f"`{name}`" for name in df.columns}
    dtypes = {field.name: field.dataType.simpleString() for field in schema}
    casts = (
        f"CAST({quoted_cols.get(name, 'NULL')} AS {dtype}) AS `{name}`"
        for name, dtype in dtypes.items()
    )
    return df.selectExpr(*casts)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return conform_to_schema(spark.range(0).limit(0), schema)


def create_df_from_values(
    spark: SparkSession, **columns: Iterable[object]
) -> DataFrame:
    """Create a small DataFrame from caller-supplied values, such as ids or search terms."""
    return spark.createDataFrame(
        pa.table({name: list(values) for name, values in columns.items()})
    )
