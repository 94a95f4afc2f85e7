"""Row-level validation of orders, product lines and shipping lines in the landing zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.lists import select_struct_fields
from tillworks.functions.nulls import fill_null
from tillworks.functions.times import time
from tillworks.operators.projection import explode_lines
from tillworks.operators.rejects import build_reject_reasons
from tillworks.sinks.run import Run
from tillworks.sinks.tables import Change, Table
from tillworks.sources.landing import Landing

ORDER_ELEMENTS = Table(
    "order_elements", "fetch_id bigint, element string, line_no int, order_id bigint"
)


def order_reject_reasons() -> Column:
    return build_reject_reasons(
        {
            "bad_created": F.isnull(time("date_created")),
            "bad_modified": F.isnull(time("date_modified")),
        }
    )


def line_reject_reasons() -> Column:
    """Return the reject reasons for the product line in the `line` column."""
    return build_reject_reasons(
        {
            "no_id": fill_null("line.id", 0) == 0,
            "no_name": fill_null("line.name", "") == "",
            "bad_quantity": fill_null("line.quantity", 0) < 1,
        }
    )


def shipping_line_reject_reasons() -> Column:
    """Return the reject reasons for the shipping line in the `line` column."""
    return build_reject_reasons({"no_id": fill_null("line.id", 0) == 0})


def validate_order_elements(order_docs: DataFrame) -> DataFrame:
    """Return one row per order, product line and shipping line in each fetch, with its reject `reasons`."""

    def select_results(
        df: DataFrame, element_type: str, reject_reasons: Column
    ) -> DataFrame:
        return df.select(
            "fetch_id",
            F.lit(element_type).alias("element"),
            "line_no",
            F.col("id").alias("order_id"),
            reject_reasons,
        )

    orders = select_results(
        order_docs.withColumn("line_no", F.lit(0)), "order", order_reject_reasons()
    )
    product_lines = select_results(
        explode_lines(
            order_docs, select_struct_fields("line_items", "id", "name", "quantity")
        ),
        "line",
        line_reject_reasons(),
    )
    shipping_lines = select_results(
        explode_lines(order_docs, select_struct_fields("shipping_lines", "id")),
        "shipping",
        shipping_line_reject_reasons(),
    )
    return orders.union(product_lines).union(shipping_lines)


def validate_orders(run: Run, pull: Landing) -> Change:
    """Write the pull's valid order elements to `order_elements` and the invalid ones to its rejects."""
    return run.replace(ORDER_ELEMENTS, validate_order_elements(pull.read("order_docs")))
