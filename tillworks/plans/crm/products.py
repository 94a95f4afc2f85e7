"""Derive field updates and tags for a buyer's CRM contact from the products they ordered."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.lists import keys_where_true
from tillworks.functions.nulls import fill_null
from tillworks.functions.numbers import parse_amount_or_zero, integer
from tillworks.functions.text import translate
from tillworks.operators.projection import explode_lines
from tillworks.plans.catalog.labels import offer_columns, with_labels

FIELDS_ROUTE = "update_ac_product_fields"
TAGS_ROUTE = "add_ac_product_tag"

# CRM field ids: units bought per family, units bought per offer type, and the families in the latest order.
FAMILY_FIELDS = {
    "K4": 8,
    "W4": 9,
    "M4": 10,
    "B12": 14,
    "C12": 15,
    "F12": 17,
    "P28": 18,
    "S": 19,
    "G12": 20,
}
OFFER_FIELDS = {"discounted": 11, "bump": 12, "upsell": 22}
LAST_ORDERED_FIELD = 13

# CRM tag ids, keyed by primary category in priority order. The first category present in an order is its
# primary category, which determines the tag for each category in that order.
CATEGORY_TAGS = {
    "Challenge": {"Challenge": 101, "Frisdrank": 137},
    "Originals": {"Originals": 102, "Starter": 136, "Frisdrank": 137},
    "Starter": {"Starter": 114, "Frisdrank": 138},
    "Frisdrank": {"Frisdrank": 112},
}

_DELIVERY_COLUMNS = ["delivery_id", "contact_id", "received_at"]


def extract_order_lines(
    deliveries: DataFrame, labels: DataFrame, labels_bytes: int | None = None
) -> DataFrame:
    """Explode the line items of deliveries already matched to a contact, and add product labels."""
    lines = explode_lines(deliveries, "payload.line_items").select(
        *_DELIVERY_COLUMNS,
        "line_no",
        integer("line.product_id").alias("product_id"),
        parse_amount_or_zero("line.quantity").cast("bigint").alias("quantity"),
        *offer_columns("line.meta_data.key"),
    )
    return with_labels(lines, labels, "delivery_id", labels_bytes)


def compute_field_increments(
    lines: DataFrame, use_pack_size: bool = False
) -> DataFrame:
    """Sum the units `added` per contact and counter `field`. Lines without a family contribute 0.

    A multipack counts as one unit, consistent with existing CRM counts, unless `use_pack_size` is set.
    """
    offer_fields = (
        F.when(F.col(flag), field_id) for flag, field_id in OFFER_FIELDS.items()
    )
    line_fields = lines.withColumn(
        "field", F.explode(F.array(translate("family", FAMILY_FIELDS), *offer_fields))
    )
    units_per_item = fill_null("pack_size", 1) if use_pack_size else 1
    units = F.when(
        F.col("family").isNotNull(), F.col("quantity") * units_per_item
    ).otherwise(0)
    per_field = line_fields.filter(F.col("field").isNotNull()).groupBy(
        "contact_id", "field"
    )
    return per_field.agg(F.sum(units).alias("added"), F.count("*").alias("lines"))


def summarize_ordered_families(lines: DataFrame) -> DataFrame:
    """Concatenate family codes in line order, such as 'P_K4,P_S', for each delivery that maps to a counter field."""
    counted_lines = lines.filter(F.greatest(F.col("family").isNotNull(), *OFFER_FIELDS))
    sorted_families = F.sort_array(
        F.collect_list(
            F.struct("line_no", F.concat(F.lit("P_"), "family").alias("code"))
        )
    )
    return counted_lines.groupBy(*_DELIVERY_COLUMNS).agg(
        F.array_join(sorted_families["code"], ",").alias("last_ordered")
    )


def derive_category_tags(lines: DataFrame) -> DataFrame:
    """Return one row per delivery and `tag_id`, based on the categories in the order."""
    category_flags = lines.groupBy(*_DELIVERY_COLUMNS).agg(
        *(F.bool_or(F.col("category") == name).alias(name) for name in CATEGORY_TAGS)
    )
    tags_by_primary_category = (
        F.when(
            F.col(primary_category),
            keys_where_true({tag: F.col(category) for category, tag in tags.items()}),
        )
        for primary_category, tags in CATEGORY_TAGS.items()
    )
    return category_flags.select(
        *_DELIVERY_COLUMNS,
        F.explode(F.coalesce(*tags_by_primary_category)).alias("tag_id"),
    )
