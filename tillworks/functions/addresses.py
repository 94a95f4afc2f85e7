"""Column expressions for postal addresses."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.functions.lists import let
from tillworks.functions.nulls import fill_null
from tillworks.functions.text import matches, words


def address_columns(
    address_type: str,
    fields: Iterable[str],
    get_column: Callable[[str], Column] = F.col,
) -> list[Column]:
    """Flatten fields of a document's `billing` or `shipping` struct into columns such as `billing_city`."""
    return [
        get_column(f"{address_type}.{field}").alias(f"{address_type}_{field}")
        for field in fields
    ]


def split_street(address: Column) -> Column:
    """Parse an address struct into `street`, house `number` and `addition`, each '' when missing.

    "Kerkstraat 12 A" ends in a number and an addition. In any other line of two or more words the last word
    is the number, and the addition is the second address line.
    """

    def is_number(token: Column) -> Column:
        return matches(token, "-*+[0-9][0-9-]*+")

    def parse_tokens(tokens: Column) -> Column:
        count = F.size(tokens)
        ends_in_addition = is_number(F.get(tokens, count - 2)) & ~is_number(
            F.get(tokens, count - 1)
        )
        street_token_count = (
            F.when(count < 2, count)
            .when(ends_in_addition, count - 2)
            .otherwise(count - 1)
        )
        return let(
            street_token_count,
            lambda length: F.struct(
                F.array_join(F.slice(tokens, 1, length), " ").alias("street"),
                fill_null(F.get(tokens, length), "").alias("number"),
                F.coalesce(
                    F.get(tokens, length + 1), address["address_2"], F.lit("")
                ).alias("addition"),
            ),
        )

    return let(
        words(F.replace(fill_null(address["address_1"], ""), F.lit(","))), parse_tokens
    )
