"""Restore orders from legacy flat dumps of the serving table and reconcile them against the shop."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.encodings import parse_json_array
from tillworks.functions.lists import let
from tillworks.functions.nulls import non_empty
from tillworks.functions.numbers import integer
from tillworks.functions.times import trunc_to_month, time
from tillworks.sources.exports import read_export_records
from tillworks.sources.schemas import BILLING_ADDRESS_FIELDS

_BILLING_FIELDS = ("first_name", "last_name", "city", "country")

DUMP_EXPORT = "serving_orders"
DUMP_HEADERS = (
    "id",
    "created_date",
    *(f"billing_{field}" for field in _BILLING_FIELDS),
    "line_items",
)


def decode_lines(text: str) -> Column:
    """Parse a JSON array of line items into `name` and `quantity` structs. Malformed JSON yields an empty array.

    Older dumps store each field as an array, in which case the first element is used.
    """

    def extract_field(element: Column, name: str) -> Column:
        def first_if_array(value: Column) -> Column:
            values = F.when(
                value.startswith("["),
                F.from_json(element, f"{name} array<string>")[name],
            )
            return let(
                values,
                lambda array: F.when(array.isNull(), value).otherwise(F.get(array, 0)),
            )

        return let(F.from_json(element, f"{name} string")[name], first_if_array)

    def parse_line_item(element: Column) -> Column:
        return F.struct(
            extract_field(element, "name").alias("name"),
            integer(extract_field(element, "quantity")).alias("quantity"),
        )

    return F.transform(parse_json_array(text), parse_line_item)


def decode_meta(text: str) -> Column:
    """Parse a JSON array of metadata into `key` and `value` structs. Malformed JSON yields an empty array."""
    return F.transform(
        parse_json_array(text),
        lambda entry: F.from_json(entry, "key string, value string"),
    )


def to_nested_documents(flat_df: DataFrame) -> DataFrame:
    """Convert flat rows from a serving table or its dump to the shop's nested document schema.

    Columns such as `billing_city` are nested into `billing` and `shipping` structs, with empty fields set to null.
    The JSON in `line_items` and `meta_data` is parsed. Columns missing from the input are omitted.
    """
    df = flat_df
    for address_type in ("billing", "shipping"):
        if field_by_column := {
            name: name.removeprefix(f"{address_type}_")
            for name in flat_df.columns
            if _is_address_column(address_type, name)
        }:
            address = F.struct(
                *(
                    non_empty(name).alias(field)
                    for name, field in field_by_column.items()
                )
            )
            df = df.withColumn(address_type, address).drop(*field_by_column)
    decoders = {"line_items": decode_lines, "meta_data": decode_meta}
    return df.withColumns(
        {
            name: decode(name)
            for name, decode in decoders.items()
            if name in flat_df.columns
        }
    )


def _is_address_column(address_type: str, column: str) -> bool:
    return (
        column.startswith(f"{address_type}_")
        and column.removeprefix(f"{address_type}_") in BILLING_ADDRESS_FIELDS
    )


def restore_orders(export_records: DataFrame) -> DataFrame:
    """Return one nested order per valid dump record, without deduplicating."""
    records = read_export_records(export_records, DUMP_EXPORT, DUMP_HEADERS).filter(
        ~F.col("refused")
    )
    order_id = integer("id").alias("order_id")
    created_date = time("created_date").alias("created_date")
    return to_nested_documents(records).select(
        "record_id", order_id, created_date, "billing", "line_items"
    )


def reconcile_orders(orders: DataFrame, replica: DataFrame, since: date) -> DataFrame:
    """Compare monthly row counts and date ranges from `since` onward, and count orders missing from the replica."""
    source = orders.select(
        F.col("id").alias("order_id"), time("date_created").alias("created_date")
    )
    source, replica = (
        df.select("order_id", "created_date").filter(F.col("created_date") >= since)
        for df in (source, replica)
    )
    replica_ids = (
        replica.select("order_id").distinct().withColumn("copied", F.lit(True))
    )
    source = source.join(replica_ids, "order_id", "left").selectExpr(
        "created_date AS source", "copied IS NULL AS missing"
    )
    combined = source.unionByName(
        replica.selectExpr("created_date AS replica"), allowMissingColumns=True
    )

    def build_aggregates(column: str) -> list[Column]:
        agg_funcs = {"count": F.count, "earliest": F.min, "latest": F.max}
        return [
            agg_func(column).alias(f"{column}_{name}")
            for name, agg_func in agg_funcs.items()
        ]

    return combined.groupBy(
        trunc_to_month(F.coalesce("source", "replica")).alias("month")
    ).agg(
        *build_aggregates("source"),
        *build_aggregates("replica"),
        F.count_if("missing").alias("missing_in_replica"),
    )
