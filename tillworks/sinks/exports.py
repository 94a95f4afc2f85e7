"""Export DataFrames to external systems in any format that Spark can write."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

_FLAT_FORMATS = ("csv", "jdbc")
# Write a header, escape quotes by doubling them as spreadsheets expect, and preserve whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def serialize_nested_columns(df: DataFrame) -> DataFrame:
    """Serialize all array, map and struct columns to JSON strings."""
    nested_cols = (
        field.name
        for field in df.schema
        if isinstance(field.dataType, ArrayType | MapType | StructType)
    )
    return df.withColumns({name: F.to_json(name) for name in nested_cols})


def export_rows(
    df: DataFrame,
    path: str | None,
    format: str,
    options: Mapping[str, str] | None = None,
    append: bool = False,
) -> None:
    """Write to a new folder or database table, or to an existing one if `append` is set. Never overwrites."""
    writer = (
        serialize_nested_columns(df) if format in _FLAT_FORMATS else df
    ).write.format(format)
    writer.options(**{**(_CSV_OPTIONS if format == "csv" else {}), **(options or {})})
    writer.save(path, mode="append" if append else "errorifexists")
