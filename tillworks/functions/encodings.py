"""Parsers for JSON, URL-encoded form and CSV string columns. Malformed input yields null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tillworks.functions import ColumnOrName
from tillworks.functions.lists import let
from tillworks.functions.nulls import empty_if_null

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed",
}
_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'


def _is_single_json_element(text: ColumnOrName) -> Column:
    return F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1


def _parse_as_json_member(text: ColumnOrName, schema: str) -> Column:
    return F.from_json(
        F.concat(F.lit('{"value":'), text, F.lit(',"whole":true}')),
        schema,
        _STRICT_JSON_OPTIONS,
    )


def _is_valid_json(text: ColumnOrName) -> Column:
    """Validate the text as both an object member and an array element, since Spark ignores trailing content.

    Only whitespace can follow a value in both contexts: in an array, `]` closes it and a comma adds an element,
    while an object allows only `}` or a comma.
    """
    return _parse_as_json_member(text, "whole boolean")[
        "whole"
    ] & _is_single_json_element(text)


def is_json_object(text: ColumnOrName) -> Column:
    """Return true if the text is a single JSON object; otherwise false or null."""
    return F.rlike(text, F.lit(r"\A\s*\{")) & _is_valid_json(text)


def is_json_array(text: ColumnOrName) -> Column:
    """Return true if the text is a single JSON array; otherwise false or null."""
    return F.rlike(text, F.lit(r"\A\s*\[")) & _is_valid_json(text)


def parse_json_object(text: ColumnOrName, schema: str) -> Column:
    """Parse a JSON object into a struct, or return null if the text is not a single object.

    Declare scalars as strings so that quoted and unquoted values parse the same. Fields and array elements that
    do not match the schema become null. Only malformed input or input with a type mismatch is reparsed.
    """

    def value_or_fallback(parsed: Column) -> Column:
        is_valid = (
            parsed["whole"] & parsed["flawed"].isNull() & _is_single_json_element(text)
        )
        return F.when(is_valid, parsed["value"]).when(is_json_object(text), fallback)

    fallback = _parse_nested_json(text, StructType.fromDDL(schema))
    return let(
        _parse_as_json_member(
            text, f"value struct<{schema}>, whole boolean, flawed string"
        ),
        value_or_fallback,
    )


def _parse_nested_json(text: ColumnOrName, schema: StructType) -> Column:
    """Parse each nested field and array element separately, since Spark nulls an array if one element is invalid."""

    def parse_fields(*fields: StructField) -> Column:
        return F.from_json(text, StructType(list(fields)), _STRICT_JSON_OPTIONS)

    def extract_field(field: StructField, scalars: Column) -> Column:
        match field.dataType:
            case StringType():
                return scalars[field.name]
            case ArrayType(elementType=StructType() as element_type):
                elements = parse_fields(
                    StructField(field.name, ArrayType(StringType()))
                )[field.name]
                return F.transform(
                    elements,
                    lambda x: F.when(
                        x.startswith("{"), _parse_nested_json(x, element_type)
                    ),
                )
        return parse_fields(field)[field.name]

    raw_fields = parse_fields(
        *(StructField(name, StringType()) for name in schema.names)
    )
    return let(
        raw_fields,
        lambda scalars: F.struct(
            *(extract_field(field, scalars).alias(field.name) for field in schema)
        ),
    )


def parse_json_array(text: ColumnOrName) -> Column:
    """Parse a JSON array into an array of strings. The result is empty if the text is not a single array."""
    return empty_if_null(
        F.when(
            is_json_array(text),
            F.from_json(text, "array<string>", _STRICT_JSON_OPTIONS),
        )
    )


def parse_form_values(text: ColumnOrName, names: list[str]) -> Column:
    """Parse URL-encoded text into a map from each of `names` to its first value, or null if missing."""

    def decode_pair(pair: Column) -> Column:
        name = F.url_decode(F.substring_index(pair, "=", 1))
        value = F.url_decode(F.regexp_extract(pair, r"(?s)=(.*)", 1))
        return F.struct(name.alias("name"), value.alias("value"))

    def get_first_values(pairs: Column) -> Column:
        return F.transform(
            keys,
            lambda name: F.get(
                pairs["value"], F.array_position(pairs["name"], name) - 1
            ),
        )

    keys = F.lit(names)
    escaped_text = F.regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25")
    return F.map_from_arrays(
        keys,
        let(F.transform(F.split(escaped_text, "&"), decode_pair), get_first_values),
    )


def parse_csv_fields(line: ColumnOrName) -> Column:
    """Split a CSV record into fields. Quoted fields may contain commas, newlines and doubled quotes."""

    def unquote(field: Column) -> Column:
        unquoted = F.replace(
            F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(
            field
        )

    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CSV_FIELD_PATTERN), 1
    )
    return F.when(
        F.contains(line, F.lit('"')), F.transform(raw_fields, unquote)
    ).otherwise(F.split(line, ","))
