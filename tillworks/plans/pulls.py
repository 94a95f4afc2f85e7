"""Shared helpers for jobs that load a pull of shop documents."""

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession

from tillworks.defaults import PULL_START
from tillworks.functions.times import timestamp_literal, time
from tillworks.sinks.run import Run
from tillworks.sinks.tables import Table
from tillworks.sinks.warehouse import Warehouse
from tillworks.sources.landing import Landing, current, current_where
from tillworks.sources.schemas import TABLE_SCHEMAS


def read_fetches(run: Run, pull: Landing, table_name: str) -> DataFrame:
    """Read the pull's fetched records. Pages are parsed once, and invalid records go to `<table_name>_rejects`."""
    if not pull.pages:
        return pull.read(table_name)
    source_table = Table(table_name, TABLE_SCHEMAS[table_name])
    return run.screen(source_table, pull.page_elements(table_name)).select(
        source_table.schema.names
    )


def read_latest_documents(run: Run, pull: Landing, table_name: str) -> DataFrame:
    """Read the most recently fetched version of each document in the pull."""
    return current(read_fetches(run, pull, table_name))


def read_recent_orders(
    run: Run,
    pull: Landing,
    as_of: datetime | None,
    days: int,
    by: Sequence[str] = ("date_created",),
) -> DataFrame:
    """Read orders whose `by` timestamps are all later than `as_of` minus `days`, or all orders if `as_of` is None."""
    if as_of is None:
        return read_latest_documents(run, pull, "order_docs")
    cutoff = timestamp_literal(as_of - timedelta(days=days))
    return current_where(
        read_fetches(run, pull, "order_docs"),
        reduce(and_, (time(field) > cutoff for field in by)),
    )


def replay_pulls[R](
    spark: SparkSession, data_dir: str, job: Callable[..., R], **options: object
) -> R:
    """Load a scratch warehouse with the earlier pulls, then run the job with `options` on the latest pull."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.execute(job, landing.before(PULL_START))
    return warehouse.execute(job, landing.since(PULL_START), **options)
