"""Readers for CSV exports, stored either as files or as records in a landing table.

Both return one string column per required header, regardless of column order in the source file, plus a
`refused` column that is true for records from a file with a missing required header.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.encodings import parse_csv_fields
from tillworks.functions.lists import let
from tillworks.functions.text import matches
from tillworks.operators.lookup import lookup
from tillworks.operators.projection import with_column_evaluated_once
from tillworks.operators.staging import stage_and_measure

_OPEN_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
_UNCLOSED_QUOTE_PATTERN = (
    rf'(?:(?:{_OPEN_QUOTED_FIELD_PATTERN}"|(?!"))[^,]*+,)*+{_OPEN_QUOTED_FIELD_PATTERN}'
)


def read_export_records(
    df: DataFrame, export_name: str, headers: Sequence[str]
) -> DataFrame:
    """Parse one export's landed records into columns. Each distinct header line is parsed only once."""
    df = df.filter(F.col("export_name") == export_name)
    positions_df = (
        df.select("header_line")
        .distinct()
        .withColumn("places", _header_positions(headers))
    )
    joined_df = lookup(df, positions_df, ["header_line"], spread_by="record_id")
    parsed_df = with_column_evaluated_once(
        joined_df, "fields", parse_csv_fields("record_line")
    )
    return parsed_df.selectExpr("record_id", "file_name", *_named_field_exprs(headers))


def read_export_files(
    spark: SparkSession, path: str, headers: Sequence[str]
) -> DataFrame:
    """Recursively read UTF-8 CSV files with headers from `path`. Supports uncompressed, `.gz` and `.bz2` files.

    A first pass extracts each file's header and detects fields with embedded newlines. Multiline mode needs
    one task per file, so it is enabled only when such a field exists; otherwise large files are split.
    """
    lines_df = spark.read.text(path, recursiveFileLookup=True).select(
        "value",
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("place"),
    )
    files_df, size_bytes = stage_and_measure(
        lines_df.groupBy("file_path").agg(
            F.min_by(
                "value", F.when(F.col("file_block_start") == 0, F.col("place"))
            ).alias("header_line"),
            F.bool_or(
                F.col("value").contains('"') & matches("value", _UNCLOSED_QUOTE_PATTERN)
            ).alias("multi_line"),
        )
    )
    num_cols, multi_line = files_df.agg(
        F.max(F.size(parse_csv_fields("header_line"))), F.bool_or("multi_line")
    ).first()
    if num_cols is None:
        raise FileNotFoundError(f"No export files in {path}")

    schema = ", ".join(f"field_{index} string" for index in range(num_cols))
    df = spark.read.csv(
        path,
        schema,
        header=True,
        escape='"',
        multiLine=multi_line,
        recursiveFileLookup=True,
    )
    df = df.select(
        "_metadata.file_path",
        "_metadata.file_name",
        F.array(*df.columns).alias("fields"),
    )
    positions_df = files_df.select(
        "file_path", _header_positions(headers).alias("places")
    )
    joined_df = lookup(
        df, positions_df, ["file_path"], spread_by="fields", at_most_bytes=size_bytes
    )
    return joined_df.selectExpr("file_name", *_named_field_exprs(headers))


def _header_positions(headers: Sequence[str]) -> Column:
    """Return the zero-based index of each header in `header_line`, or -1 if it is missing."""

    def find_positions(file_headers: Column) -> Column:
        return F.transform(
            F.lit(list(headers)),
            lambda name: F.array_position(file_headers, name).cast("int") - 1,
        )

    return let(parse_csv_fields("header_line"), find_positions)


def _named_field_exprs(headers: Sequence[str]) -> list[str]:
    field_exprs = (
        f"get(fields, places[{index}]) AS `{name}`"
        for index, name in enumerate(headers)
    )
    return ["array_contains(places, -1) AS refused", *field_exprs]
