"""Reader for paginated shop API responses, stored as one JSON array per file."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.encodings import is_json_array, parse_json_object
from tillworks.functions.numbers import integer
from tillworks.functions.times import timestamp_literal
from tillworks.operators.projection import with_column_evaluated_once
from tillworks.operators.rejects import build_reject_reasons

PAGE_CAPACITY = 1_000_000
"""The number of `fetch_id` values reserved for each page."""

_PAGE_NUMBER_PATTERN = r"(?:/page=(?=[0-9]+/[^/]*\z)|(?=[0-9]+\.json\z))([0-9]+)"
_PULL_PATTERN = r"/pull=([^/]*)/"
_PAGE_OUT_OF_RANGE_PATTERN = r"(?:invalid_page_number|page_out_of_range)\z"


def read_pages(
    spark: SparkSession,
    path: str,
    document_schema: str,
    pulled_at: datetime | None = None,
) -> DataFrame:
    """Read all pages under `path` into one row per array element, with `fetch_id`, `fetched_at` and `file`.

    The page number comes from the file path, as in `orders-17.json` or `page=17/orders.json`. Page numbers must
    increase across pulls, as they determine the latest fetch of a document. The fetch time comes from a directory
    such as `pull=2025-03-17` or `pull=2025-03-17T0930`, and defaults to `pulled_at`.

    IDs and quantities may be quoted. An element that has no ID or does not match the schema is flagged in
    `reasons` and keeps its raw text in `element`. A page that is not a JSON array fails the read, unless it is the
    API's page-out-of-range response: skipping it would make a full refresh delete that page's documents.
    """
    pages = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    elements = pages.selectExpr("value", "_metadata.file_path AS file").select(
        "file",
        F.coalesce(
            integer(F.regexp_extract("file", _PAGE_NUMBER_PATTERN, 1)),
            _raise_file_error("No page number"),
        ).alias("page"),
        _fetched_at(pulled_at).alias("fetched_at"),
        F.posexplode(_parse_page_elements()).alias("position", "element"),
    )
    string_schema = f"{document_schema.replace('bigint', 'string')}, flawed string"
    parsed = F.from_json(
        "element", string_schema, {"columnNameOfCorruptRecord": "flawed"}
    )
    position = F.when(F.col("position") < PAGE_CAPACITY, F.col("position")).otherwise(
        _raise_file_error("Too many documents")
    )
    documents = with_column_evaluated_once(
        elements,
        "document",
        parsed.try_cast(f"struct<{document_schema}, flawed string>"),
    ).select(
        (F.col("page") * PAGE_CAPACITY + position).alias("fetch_id"),
        "fetched_at",
        "document.*",
        "file",
        "element",
    )
    is_malformed = F.isnotnull("flawed")
    flagged = documents.select(
        "*",
        build_reject_reasons(
            {"odd_document": is_malformed, "no_id": ~is_malformed & F.isnull("id")}
        ),
    )
    return flagged.withColumn(
        "element", F.when(F.isnotnull("reasons"), F.col("element"))
    ).drop("flawed")


def _raise_file_error(message: str) -> Column:
    return F.raise_error(F.concat(F.lit(f"{message} in "), "file"))


def _parse_page_elements() -> Column:
    return (
        F.when(is_json_array("value"), F.from_json("value", "array<string>"))
        .when(
            parse_json_object("value", "code string")["code"].rlike(
                _PAGE_OUT_OF_RANGE_PATTERN
            ),
            F.array(),
        )
        .otherwise(_raise_file_error("The pull is incomplete: no list of documents"))
    )


def _fetched_at(default: datetime | None) -> Column:
    pull_time_text = F.regexp_replace(
        F.regexp_extract("file", _PULL_PATTERN, 1), r"T([0-9]{2})([0-9]{2})\z", " $1:$2"
    )
    pull_time = F.coalesce(
        pull_time_text.try_cast("timestamp_ntz"),
        _raise_file_error("No readable time of the pull"),
    )
    return F.when(F.col("file").rlike(_PULL_PATTERN), pull_time).otherwise(
        timestamp_literal(default) if default else None
    )
