"""Catalogue jobs and product lists, exposed as queries on a landing folder."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.plans.catalog import labels, skus
from tillworks.sinks.warehouse import Warehouse
from tillworks.sources.landing import Landing


def build_sku_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the catalogue as JSON and read it back, adding the product count per SKU."""
    warehouse = Warehouse.scratch(spark)
    published = skus.read_catalog_file(
        spark, warehouse.execute(skus.publish_catalog, Landing(spark, data_dir))
    )
    return published.join(warehouse.read(skus.SKU_CATALOG).drop("product_id"), "sku")


def classify_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every catalogue SKU using the keyword rules."""
    return labels.build_product_labels(Landing(spark, data_dir))


def subscription_product_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published products that can be added to a subscription."""
    return skus.filter_subscription_products(
        Landing(spark, data_dir).current("product_docs")
    )
