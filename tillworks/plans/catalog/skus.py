"""Build the catalogue that maps SKUs to product ids, and read and write its JSON export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.folders import Location
from tillworks.functions.nulls import non_empty, fill_null, empty_if_null
from tillworks.functions.numbers import parse_amount_or_zero
from tillworks.operators.rejects import flag_missing_values
from tillworks.operators.staging import new_scratch_folder
from tillworks.plans.pulls import read_latest_documents
from tillworks.sinks.run import Run
from tillworks.sinks.tables import Table
from tillworks.sources.landing import Landing

SKU_CATALOG = Table(
    "sku_catalog", "sku string, product_id bigint, products bigint", key=("sku",)
)


def derive_sku_catalog(products: DataFrame) -> DataFrame:
    """Return the most recently fetched product id and the product count per SKU. SKUs are not normalised."""
    by_sku = products.filter(F.col("sku") != "").groupBy("sku")
    return by_sku.agg(
        F.max_by("id", "fetch_id").alias("product_id"), F.count("*").alias("products")
    )


def write_catalog_file(catalog: DataFrame, folder: str, files: int = 1) -> None:
    """Write the SKU-to-product-id mapping as one JSON object, or shard it into `files` objects.

    Each object has one entry per line and is never held in memory. Tasks sort and write range partitions in
    parallel, and the part files are concatenated byte for byte. The folder must not already contain files.
    """
    output_dir = Location(catalog.sparkSession, folder)
    staging_dir = new_scratch_folder(catalog.sparkSession)
    if output_dir.names():
        raise FileExistsError(folder)
    try:
        lines = _build_partitioned_json_lines(catalog, files)
        lines.write.options(maxRecordsPerFile=0, compression="none").partitionBy(
            "file"
        ).text(staging_dir.path)
        for file_index in range(files):
            partition_dir = staging_dir / f"file={file_index}"
            part_names = sorted(
                partition_dir.names(), key=lambda name: int(name.split("-")[1])
            )
            output_dir.concatenate(
                f"part-{file_index:05d}.txt",
                (partition_dir / name for name in part_names),
            )
    finally:
        staging_dir.remove()


def _build_partitioned_json_lines(catalog: DataFrame, files: int) -> DataFrame:
    """Build the JSON lines for each `file`, including braces, sorted within and across partitions."""
    entry = F.regexp_replace(
        F.to_json(F.create_map(fill_null("sku", ""), "product_id")), r"\A\{|\}\z", ""
    )
    entries = catalog.select(
        F.pmod(F.xxhash64("sku"), F.lit(files)).alias("file"),
        "sku",
        entry.alias("entry"),
    )
    closing_braces = catalog.sparkSession.range(0, files, 1, 1).selectExpr(
        "id AS file", "NULL AS sku", "'}' AS entry"
    )
    first_skus = entries.groupBy("file").agg(F.min("sku").alias("first"))
    lines = entries.union(closing_braces).join(F.broadcast(first_skus), "file", "left")
    prefix = (
        F.when(F.col("sku").eqNullSafe(F.col("first")), "{")
        .when(F.isnotnull("sku"), ",")
        .otherwise("")
    )
    sort_keys = ["file", F.asc_nulls_last("sku")]
    return (
        lines.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("file", F.concat(prefix, "entry"))
    )


def read_catalog_file(spark: SparkSession, path: str) -> DataFrame:
    """Read `sku` and `product_id` from a catalogue file or a folder of catalogue files.

    Lines are parsed independently and in parallel, so an entry that spans two lines fails the read.
    """
    members = F.regexp_replace("value", r"\A[\s{,]+|[\s,}]+\z", "")
    entries = F.from_json(
        F.concat(F.lit("{"), members, F.lit("}")),
        "map<string,bigint>",
        {"mode": "FAILFAST"},
    )
    return spark.read.text(path).select(F.explode(entries).alias("sku", "product_id"))


def publish_catalog(run: Run, landing: Landing, files: int = 1) -> str:
    """Rebuild the catalogue table and file, and return the output folder. Products without a SKU are rejected."""
    sku = non_empty("sku").alias("sku")
    products = read_latest_documents(run, landing, "product_docs").select(
        "id", "fetch_id", "name", sku
    )
    write_result = run.replace(
        SKU_CATALOG,
        derive_sku_catalog(
            run.screen(SKU_CATALOG, flag_missing_values(products, "sku"))
        ),
    )
    folder = run.report_folder("sku_catalog")
    write_catalog_file(write_result.written.rows(), folder, files)
    return folder


def filter_subscription_products(products: DataFrame) -> DataFrame:
    """Return the published products that staff can add to a subscription."""
    return products.filter(
        (F.col("type") == "subscription") & (F.col("status") == "publish")
    ).select(
        F.col("id").alias("product_id"),
        "name",
        fill_null("sku", "").alias("sku"),
        fill_null("short_description", "").alias("description"),
        parse_amount_or_zero("price").alias("price"),
        parse_amount_or_zero("regular_price").alias("regular_price"),
        fill_null("stock_status", "instock").alias("stock_status"),
        "stock_quantity",
        empty_if_null(F.array_compact("images.src")).alias("image_urls"),
    )
