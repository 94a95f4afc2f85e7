"""Label products by SKU keywords, and order lines by their product."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.lists import contains_value
from tillworks.functions.numbers import integer
from tillworks.operators.containment import join_on_substring
from tillworks.operators.lookup import lookup
from tillworks.plans.catalog.skus import derive_sku_catalog
from tillworks.sources.landing import Landing

# Base product name for each family, in match priority order.
BASE_PRODUCTS = {
    "S": "Starter",
    "P28": "Probiotica",
    "W4": "Waterkefir",
    "K4": "Kombucha",
    "M4": "Mix Originals",
    "G12": "Gember",
    "C12": "Citroen",
    "B12": "Bloem",
    "F12": "Frisdrank Mix",
}

# Metadata keys that mark a line as added by a checkout offer (bump) or a cart offer (upsell).
BUMP_KEY = "_bump_purchase"
UPSELL_KEY = "_fkcart_upsell"


def classify_skus(catalog: DataFrame, rules: DataFrame) -> DataFrame:
    """Derive each SKU's category, family, pack size, discount flag and base product.

    Within a rule set, the matching rule with the lowest id takes precedence. The base product is matched on the
    upper-cased SKU using the priority order of `BASE_PRODUCTS`, so it may differ from the family.
    """
    sku_variants = catalog.selectExpr(
        "sku",
        "product_id",
        "stack(2, sku, true, upper(sku), false) AS (text, as_written)",
    )
    matches = join_on_substring(
        sku_variants, "text", rules, "keyword", spread_by="product_id"
    )

    def matches_rule_set(rule_set: str) -> Column:
        return F.col("as_written") & (F.col("rule_set") == rule_set)

    def resolve_label(rule_set: str) -> Column:
        return F.min_by("label", F.when(matches_rule_set(rule_set), F.col("rule_id")))

    upper_case_family = F.when(
        ~F.col("as_written") & (F.col("rule_set") == "family"), F.col("label")
    )
    base_products = (
        F.when(F.bool_or(upper_case_family == family), name)
        for family, name in BASE_PRODUCTS.items()
    )
    with_unmatched = matches.unionByName(
        catalog.select("sku", "product_id"), allowMissingColumns=True
    )
    return with_unmatched.groupBy("sku", "product_id").agg(
        resolve_label("category").alias("category"),
        resolve_label("family").alias("family"),
        integer(resolve_label("pack_size")).try_cast("int").alias("pack_size"),
        (F.count_if(matches_rule_set("discount")) > 0).alias("discounted"),
        F.coalesce(*base_products, F.lit("unknown")).alias("base_product"),
    )


def build_product_labels(landing: Landing) -> DataFrame:
    """Classify the current product catalogue, returning at most one row per product id."""
    return classify_skus(
        derive_sku_catalog(landing.current("product_docs")), landing.read("sku_rules")
    )


def with_labels(
    lines: DataFrame, labels: DataFrame, spread_by: str, labels_bytes: int | None = None
) -> DataFrame:
    """Join labels to lines on `product_id`. Unknown products get null labels and are not discounted."""
    selected_labels = labels.select(
        "product_id", "category", "family", "pack_size", "discounted"
    )
    return lookup(
        lines, selected_labels, ["product_id"], spread_by, at_most_bytes=labels_bytes
    ).fillna({"discounted": False})


def offer_columns(meta_keys: str) -> list[Column]:
    """Return the `bump` and `upsell` offer flags derived from a line's metadata keys."""
    return [
        contains_value(meta_keys, BUMP_KEY).alias("bump"),
        contains_value(meta_keys, UPSELL_KEY).alias("upsell"),
    ]
