"""Extract each delivery's subject and attempt metrics for the webhook log."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.functions.nulls import first_non_empty, non_empty, empty_if_null
from tillworks.functions.numbers import amount, identifier, sum_integers

SUBJECT_SCHEMA = """has_payload boolean, customer_id bigint, order_id bigint, subscription_id bigint,
    billing_email string, billing_first_name string, billing_last_name string, product_ids array<string>,
    product_names array<string>, order_total decimal(18,2), currency string, payment_method string"""
ATTEMPT_METRICS_SCHEMA = "retry_count int, processing_ms bigint, error_type string"

_BILLING_FIELDS = ("email", "first_name", "last_name")


def attempt_metrics_columns() -> list[Column]:
    """Derive the `ATTEMPT_METRICS_SCHEMA` columns from `attempts`. The error type comes from the last attempt."""
    return [
        F.greatest(F.size("attempts") - 1, F.lit(0)).alias("retry_count"),
        sum_integers("attempts.elapsed_ms").alias("processing_ms"),
        F.try_element_at("attempts.error_type", F.lit(-1)).alias("error_type"),
    ]


def subject_columns() -> list[Column]:
    """Derive the `SUBJECT_SCHEMA` columns from `payload`.

    Payloads carry no entity type, so it is inferred. A payload with line items, a total or a currency is a sale:
    a subscription if it has a billing schedule, otherwise an order. Anything else is a customer.
    """

    def line_item_values(field: str, *excluded: str) -> Column:
        return F.nullif(
            F.filter(
                f"payload.line_items.{field}", lambda value: ~value.isin(*excluded)
            ),
            F.array(),
        )

    has_lines = F.size(empty_if_null("payload.line_items")) > 0
    is_sale = (
        has_lines | first_non_empty("payload.total", "payload.currency").isNotNull()
    )
    is_recurring = first_non_empty(
        "payload.billing_period", "payload.next_payment_date"
    ).isNotNull()
    subject_id = identifier("payload.id")
    return [
        F.col("payload").isNotNull().alias("has_payload"),
        F.when(~is_sale, subject_id).alias("customer_id"),
        F.when(is_sale & ~is_recurring, subject_id).alias("order_id"),
        F.when(is_sale & is_recurring, subject_id).alias("subscription_id"),
        *(
            F.col(f"payload.billing.{field}").alias(f"billing_{field}")
            for field in _BILLING_FIELDS
        ),
        line_item_values("product_id", "", "0").alias("product_ids"),
        line_item_values("name", "").alias("product_names"),
        amount("payload.total").alias("order_total"),
        F.col("payload.currency"),
        F.coalesce(
            non_empty("payload.payment_method_title"), "payload.payment_method"
        ).alias("payment_method"),
    ]
