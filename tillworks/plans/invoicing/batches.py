"""Match order lines to production batches, and trace each batch to its orders.

The provider reports an order's batches using its own SKUs and descriptions, which differ from the shop's. Each
line is therefore fuzzy-matched to the batch in its order whose product description is closest to the line's name.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.nulls import fill_null
from tillworks.functions.similarity import partial_match_score
from tillworks.functions.text import email_key, non_blank
from tillworks.functions.times import time
from tillworks.operators.lookup import lookup
from tillworks.operators.projection import explode_lines
from tillworks.operators.ranking import first_per_key
from tillworks.operators.staging import stage, stage_and_measure
from tillworks.sources.provider import latest_response_first, parse_responses


def get_product_descriptions(responses: DataFrame) -> DataFrame:
    """Return the latest non-empty description for each provider SKU."""
    stock = parse_responses(responses, "product_stock").selectExpr(
        "answer.Sku AS sku",
        "answer.Description AS product_text",
        "fetched_at",
        "response_id",
    )
    descriptions = stock.filter((F.col("sku") != "") & (F.col("product_text") != ""))
    return first_per_key(descriptions, ["sku"], latest_response_first()).select(
        "sku", "product_text"
    )


def _get_latest_batch_lines(parsed_responses: DataFrame) -> DataFrame:
    latest_responses = first_per_key(
        parsed_responses, ["order_id"], latest_response_first()
    )
    return explode_lines(latest_responses, "answer.BatchLines").selectExpr(
        "order_id", "line_no", "line.Sku AS sku", "line.BatchContent.Title AS title"
    )


def order_batches(responses: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Return one row per order and product description, based on the order's latest response.

    `batch` is the last batch title listed for the description, and `place` is its first line number.
    """
    parsed_responses = parse_responses(responses, "order_batches").filter(
        F.col("answer").isNotNull()
    )
    batch_lines = lookup(
        _get_latest_batch_lines(parsed_responses).filter(F.col("title") != ""),
        descriptions,
        ["sku"],
        "order_id",
        "inner",
    )
    return batch_lines.groupBy("order_id", "product_text").agg(
        F.max_by("title", "line_no").alias("batch"), F.min("line_no").alias("place")
    )


def match_batches(lines: DataFrame, batches: DataFrame) -> DataFrame:
    """Add the best matching `batch` and its `score` to lines that have an `order_id`, `line_no` and `name`.

    Each line is compared only with batches from the same order. Names and descriptions repeat across orders,
    so each distinct pair is scored once. The batch is null if no candidate has a positive similarity score.
    """
    candidates = stage(lines.join(batches, "order_id", "left"))
    # Fix the partition count: the pairs are small but expensive to score, and Spark would coalesce them into one task.
    num_partitions = lines.sparkSession.sparkContext.defaultParallelism
    pairs = (
        candidates.select("name", "product_text")
        .dropna()
        .distinct()
        .repartition(num_partitions, "product_text", "name")
    )
    pair_scores = pairs.withColumn(
        "score", partial_match_score(F.lower("name"), F.lower("product_text"))
    )
    scored_candidates = lookup(
        candidates, pair_scores, ["name", "product_text"], spread_by="order_id"
    )
    best_matches = first_per_key(
        scored_candidates, ["order_id", "line_no"], [F.desc("score"), "place"]
    )
    return best_matches.select(
        *lines.columns,
        F.when(F.col("score") > 0, F.col("batch")).alias("batch"),
        fill_null("score", 0.0).alias("score")
    )


def build_recall_trace(responses: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row per shipped SKU, batch and order, with buyer details and the batch's order and buyer counts.

    The provider is the source of truth for recalls, so orders missing from the shop are kept with null details.
    """
    batch_responses = parse_responses(responses, "order_batches").filter(
        F.isnotnull("answer.BatchLines")
    )
    batch_keys = [non_blank("sku").alias("sku"), non_blank("title").alias("batch")]
    shipped_batches = (
        _get_latest_batch_lines(batch_responses)
        .select(*batch_keys, "order_id")
        .dropna()
        .distinct()
    )
    buyers = orders.select(
        F.col("id").alias("order_id"),
        F.lit(True).alias("order_known"),
        email_key("billing.email").alias("email"),
        time("date_created").alias("date_created"),
        "shipping.postcode",
        "shipping.country",
    )
    trace, size_bytes = stage_and_measure(
        shipped_batches.join(buyers, "order_id", "left").fillna({"order_known": False})
    )
    batch_counts = F.count("*").alias("batch_orders"), F.count_distinct("email").alias(
        "batch_buyers"
    )
    return lookup(
        trace,
        trace.groupBy("sku", "batch").agg(*batch_counts),
        ["sku", "batch"],
        "order_id",
        at_most_bytes=size_bytes,
    )
