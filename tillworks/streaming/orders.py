"""Streaming upserts of order documents into the wide orders table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillworks.functions.lists import select_struct_fields
from tillworks.plans.wide.tables import FETCHED_ORDERS, LINE_FIELDS, build_wide_orders
from tillworks.sinks.run import Run
from tillworks.sinks.warehouse import Warehouse
from tillworks.streaming.batches import start_stream

STREAMED_ORDERS = FETCHED_ORDERS.with_columns("fetches bigint")


def _get_latest_fetch(versions: DataFrame, key: str = "order_id") -> DataFrame:
    """Return each order's latest fetch, with `fetches` summed over all its rows. Each task shuffles one row per order."""
    latest_row = F.max_by(F.struct(*versions.drop(key, "fetches").columns), "fetch_id")
    per_order = versions.groupBy(key).agg(
        latest_row.alias("last"), F.sum("fetches").alias("fetches")
    )
    return per_order.select(key, "last.*", "fetches")


def merge_orders(
    warehouse: Warehouse, fetches: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert a stream of order documents into the wide table. A late-arriving fetch never overwrites a newer one."""

    def upsert_batch(run: Run, batch: DataFrame) -> None:
        latest_fetches = _get_latest_fetch(
            batch.withColumn("fetches", F.lit(1)), key="id"
        )
        run.accumulate(
            STREAMED_ORDERS,
            build_wide_orders(latest_fetches, "fetch_id", "fetches"),
            _get_latest_fetch,
        )

    # Prune columns up front: a micro-batch includes every column of its stream, even unused ones.
    pruned = fetches.drop("meta_data", "shipping_lines").withColumn(
        "line_items", select_struct_fields("line_items", *LINE_FIELDS)
    )
    return start_stream(warehouse, "merge_orders", pruned, upsert_batch, every)
