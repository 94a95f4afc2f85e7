"""Load stock per SKU and day from the provider's stock list and product stock responses."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.nulls import first_non_empty, fill_null
from tillworks.functions.numbers import integer
from tillworks.functions.text import non_blank
from tillworks.functions.times import date_sequence
from tillworks.operators.ranking import first_per_key
from tillworks.operators.rejects import is_accepted, flag_missing_values
from tillworks.plans.relational.tables import DAILY_STOCK, STOCK
from tillworks.sinks.run import Run
from tillworks.sinks.tables import Change
from tillworks.sources.landing import Landing
from tillworks.sources.provider import (
    STOCK_MEASURES,
    latest_response_first,
    parse_responses,
)

STOCK_DAYS = 7


def build_stock_list_rows(responses: DataFrame) -> DataFrame:
    """Build one row per stock list response. Most fields fall back to an alternative field name when empty."""
    on_hand = fill_null(
        first_non_empty("answer.stock_quantity", "answer.quantity"), "0"
    )
    reserved = fill_null(
        first_non_empty("answer.reserved_quantity", "answer.reserved"), "0"
    )
    available = F.coalesce(
        first_non_empty("answer.available_quantity", "answer.available"), on_hand
    )
    df = parse_responses(responses, "stock_list").select(
        "response_id",
        "fetched_at",
        non_blank(first_non_empty("answer.sku", "answer.product_sku")).alias("sku"),
        F.to_date("fetched_at").alias("stock_date"),
        non_blank(first_non_empty("answer.product_name", "answer.name")).alias(
            "product_name"
        ),
        integer("answer.product_id").alias("product_id"),
        integer(on_hand).alias("stock_quantity"),
        integer(reserved).alias("reserved_quantity"),
        integer(available).alias("available_quantity"),
        non_blank(first_non_empty("answer.location_code", "answer.location")).alias(
            "location_code"
        ),
        non_blank("answer.location_name").alias("location_name"),
        non_blank(first_non_empty("answer.warehouse_code", "answer.warehouse")).alias(
            "warehouse_code"
        ),
    )
    return flag_missing_values(
        df, "sku", "stock_quantity", "reserved_quantity", "available_quantity"
    )


def build_product_stock_rows(responses: DataFrame) -> DataFrame:
    """Build one row per product stock response. Missing measures default to 0; unparseable ones reject the row."""
    df = parse_responses(responses, "product_stock").select(
        "response_id",
        "fetched_at",
        non_blank("answer.Sku").alias("sku"),
        F.to_date("fetched_at").alias("stock_date"),
        non_blank("answer.Description").alias("product_name"),
        integer("answer.ProductId").alias("product_id"),
        *(
            integer(fill_null(f"answer.Stock.{field}", "0")).alias(column)
            for field, column in STOCK_MEASURES.items()
        ),
    )
    return flag_missing_values(df, "sku", *STOCK_MEASURES.values())


def get_standard_names(rules: DataFrame) -> DataFrame:
    """Return the standard product name for each SKU that has one."""
    rules_by_sku = rules.filter(F.col("rule_set") == "stock_name").groupBy(
        F.col("keyword").alias("sku")
    )
    return rules_by_sku.agg(F.min_by("label", "rule_id").alias("standardised_product"))


def get_latest_stock(skus: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the twelve measures from each given SKU's latest valid response. `answered` is false if it has none."""
    latest_df = first_per_key(
        build_product_stock_rows(responses),
        ["sku"],
        [is_accepted().desc(), *latest_response_first()],
    )
    return skus.join(latest_df.filter(is_accepted()), "sku", "left").select(
        *skus.columns,
        F.isnotnull("fetched_at").alias("answered"),
        "fetched_at",
        *STOCK_MEASURES.values(),
    )


def refresh_stock(
    run: Run, pull: Landing, as_of: datetime | None = None, days: int = STOCK_DAYS
) -> Change:
    """Overwrite each date from `days` days before `as_of` through `as_of` with the latest stock snapshot.

    The provider only reports current stock, so the snapshot is used to backfill missed days. An empty stock list
    is a no-op. If `as_of` is None, each response is assigned to its fetch date.
    """
    valid_df = run.screen(STOCK, build_stock_list_rows(pull.read("provider_responses")))
    if as_of is None:
        return run.merge(
            STOCK, first_per_key(valid_df, STOCK.key, latest_response_first())
        )
    first_day = as_of.date() - timedelta(days=days)
    last_day = as_of.date()
    snapshot_df = first_per_key(valid_df, ["sku"], latest_response_first())
    backfill_df = snapshot_df.withColumn(
        "stock_date", F.explode(date_sequence(first_day, last_day))
    )
    return run.merge(
        STOCK, backfill_df, window=F.col("stock_date").between(first_day, last_day)
    )


def load_daily_stock(
    run: Run, pull: Landing, first_day: date | None = None, last_day: date | None = None
) -> Change:
    """Overwrite each day in the range with its latest response per SKU. Days with no valid response are unchanged."""
    responses = pull.read("provider_responses")
    if first_day:
        responses = responses.filter(F.col("fetched_at") >= first_day)
    if last_day:
        responses = responses.filter(F.col("fetched_at") < last_day + timedelta(days=1))
    valid_df = run.screen(DAILY_STOCK, build_product_stock_rows(responses))
    latest_df = first_per_key(valid_df, DAILY_STOCK.key, latest_response_first())
    enriched_df = latest_df.join(
        get_standard_names(pull.read("sku_rules")), "sku", "left"
    )
    return run.replace_children(
        DAILY_STOCK, enriched_df, parents=valid_df.select("stock_date").distinct()
    )
