"""Derive shop and ad platform actions from deliveries. Each payload is evaluated independently."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.encodings import parse_form_values
from tillworks.functions.nulls import fill_null
from tillworks.functions.numbers import identifier, integer
from tillworks.functions.text import email_key, non_blank, trim
from tillworks.functions.times import exact_time
from tillworks.operators.lookup import lookup

DEFAULT_GIFT_PRODUCT = 107586

# The payment methods whose next payment is brought forward, and by how many days.
EARLY_PAYMENT_METHODS = ("iDEAL", "Bancontact")
EARLY_PAYMENT_DAYS = 7

# Maps the ad platform's match keys to their source billing fields.
AUDIENCE_FIELDS = {
    "email": "email",
    "phone": "phone",
    "fn": "first_name",
    "ln": "last_name",
    "ct": "city",
    "st": "state",
    "zip": "postcode",
    "country": "country",
}


def build_gift_orders(
    deliveries: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    default_product_id: int = DEFAULT_GIFT_PRODUCT,
) -> DataFrame:
    """Build the gift order and `outcome` for each contact event. Contacts without an account get guest id 0."""
    requested_product_id = integer(
        parse_form_values("query_string", ["product_id"])["product_id"]
    )
    email = F.col("payload.contact.email")
    gifts = deliveries.select(
        "delivery_id",
        F.when(non_blank(email).isNotNull(), email).alias("email"),
        email_key(email).alias("account_email"),
        fill_null(non_blank("payload.contact.first_name"), " ").alias("first_name"),
        fill_null(requested_product_id, default_product_id).alias("product_id"),
    )
    accounts = customers.filter(F.col("role") == "customer").groupBy(
        email_key("email").alias("account_email")
    )
    gifts = lookup(
        gifts,
        accounts.agg(F.min("id").alias("account")),
        ["account_email"],
        spread_by="delivery_id",
    )
    known_products = products.selectExpr("id AS product_id", "true AS known").distinct()
    gifts = lookup(gifts, known_products, ["product_id"], spread_by="delivery_id")

    outcome = (
        F.when(F.isnull("email"), "no_email")
        .when(F.isnull("known"), "unknown_product")
        .otherwise("created")
    )
    customer_id = F.when(outcome == "created", fill_null("account", 0))
    return gifts.select(
        "delivery_id",
        outcome.alias("outcome"),
        "email",
        "first_name",
        "product_id",
        customer_id.alias("customer_id"),
    )


def compute_payment_shifts(
    deliveries: DataFrame, days: int = EARLY_PAYMENT_DAYS
) -> DataFrame:
    """Determine whether each subscription's next payment moves `days` earlier, with the old and new timestamps."""
    subscription_id = identifier("payload.id")
    due_at = exact_time(F.col("payload.next_payment_date_gmt"))
    is_early_method = F.col("payload.payment_method_title").isin(*EARLY_PAYMENT_METHODS)
    old_due_at = F.when(is_early_method & subscription_id.isNotNull(), due_at)
    return deliveries.select(
        "delivery_id",
        subscription_id.alias("subscription_id"),
        F.when(old_due_at.isNotNull(), "moved")
        .when(is_early_method, "error")
        .otherwise("no_action")
        .alias("outcome"),
        old_due_at.alias("old_next_payment"),
        (old_due_at - F.make_dt_interval(F.lit(days))).alias("new_next_payment"),
        "received_at",
    )


def hash_audience_fields(deliveries: DataFrame) -> DataFrame:
    """Compute the SHA-256 of each trimmed, lower-cased billing field for deliveries with an e-mail address."""
    hashes = (
        F.sha2(F.lower(trim(fill_null(f"payload.billing.{field}", ""))), 256).alias(key)
        for key, field in AUDIENCE_FIELDS.items()
    )
    return deliveries.filter(non_blank("payload.billing.email").isNotNull()).select(
        "delivery_id", *hashes
    )
