"""Parse webhook payloads from JSON or form-encoded bodies into a common schema."""

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.encodings import (
    parse_form_values,
    is_json_object,
    parse_json_object,
)
from tillworks.functions.lists import let
from tillworks.functions.nulls import fill_null
from tillworks.operators.projection import with_column_evaluated_once

_SCALAR_FIELDS = (
    "id",
    "status",
    "currency",
    "total",
    "payment_method",
    "payment_method_title",
    "billing_period",
    "next_payment_date",
    "next_payment_date_gmt",
)
_OBJECT_FIELDS = {
    "billing": (
        "first_name",
        "last_name",
        "city",
        "state",
        "postcode",
        "country",
        "email",
        "phone",
    ),
    "contact": ("email", "first_name"),
}
_LINE_ITEMS_SCHEMA = "array<struct<name string, product_id string, quantity string, meta_data array<struct<key string>>>>"


def _string_fields_ddl(names: tuple[str, ...]) -> str:
    return ", ".join(f"{name} string" for name in names)


_NESTED_DDL = ", ".join(
    f"{name} struct<{_string_fields_ddl(fields)}>"
    for name, fields in _OBJECT_FIELDS.items()
)

PAYLOAD_SCHEMA = f"{_string_fields_ddl(_SCALAR_FIELDS)}, {_NESTED_DDL}, line_items {_LINE_ITEMS_SCHEMA}"


def _select_by_content_type(json_value: Column, form_value: Column) -> Column:
    content_type = F.col("content_type")
    body = F.col("body")
    has_json_field = body.contains('"')
    return F.when(
        content_type.contains("application/json"), F.when(has_json_field, json_value)
    ).when(
        content_type.contains("application/x-www-form-urlencoded") & (body != ""),
        form_value,
    )


def _parse_form_payload() -> Column:
    """Parse a form-encoded body into the payload schema, mapping the key `a[b]` to field `b` of struct `a`."""
    nested_keys = {
        name: [f"{name}[{field}]" for field in fields]
        for name, fields in _OBJECT_FIELDS.items()
    }

    def build_payload(form: Column) -> Column:
        structs = (
            F.struct(*(form[key] for key in keys)) for keys in nested_keys.values()
        )
        return F.struct(
            *(form[name] for name in _SCALAR_FIELDS), *structs, F.lit(None)
        ).cast(f"struct<{PAYLOAD_SCHEMA}>")

    return let(
        parse_form_values("body", [*_SCALAR_FIELDS, *chain(*nested_keys.values())]),
        build_payload,
    )


def has_payload() -> Column:
    """Check whether the body is a non-empty JSON object or a non-empty form, according to its content type."""
    return fill_null(
        _select_by_content_type(is_json_object("body"), F.lit(True)), False
    )


def with_payload(deliveries: DataFrame) -> DataFrame:
    """Add the `payload` struct column, which is null for deliveries without a payload."""
    return with_column_evaluated_once(
        deliveries,
        "payload",
        _select_by_content_type(
            parse_json_object("body", PAYLOAD_SCHEMA), _parse_form_payload()
        ),
    )
