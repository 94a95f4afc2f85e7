"""The landing zone for raw input, with one Parquet table per record type."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworks.functions.text import email_key
from tillworks.functions.times import timestamp_literal
from tillworks.operators.lookup import lookup, can_broadcast
from tillworks.operators.projection import create_df_from_values
from tillworks.operators.ranking import first_per_key
from tillworks.operators.rejects import is_accepted
from tillworks.operators.staging import stage_and_measure
from tillworks.sources.pages import read_pages
from tillworks.sources.schemas import (
    DOCUMENT_SCHEMAS,
    EVENT_TIME_COLUMNS,
    TABLE_SCHEMAS,
)


def current(fetches_df: DataFrame) -> DataFrame:
    """Deduplicate to the latest fetched version of each document."""
    return first_per_key(fetches_df, ["id"], [F.desc("fetch_id")])


def current_where(fetches_df: DataFrame, condition: Column) -> DataFrame:
    """Return the latest document versions that match a highly selective condition.

    Only matching fetches are shuffled in full. The rest contribute just `id` and `fetch_id`, to check
    whether a candidate has been superseded.
    """
    latest_ids_df = fetches_df.groupBy(F.col("id").alias("_id")).agg(
        F.max("fetch_id").alias("_last")
    )
    is_latest = (F.col("id") == F.col("_id")) & (F.col("fetch_id") >= F.col("_last"))
    return current(fetches_df.filter(condition)).join(
        latest_ids_df, is_latest, "left_semi"
    )


@dataclass(frozen=True)
class Landing:
    """Reader for the tables at `<folder>/<name>.parquet`, optionally filtered to a fetch time range.

    If `pages` is set, shop documents are read from the JSON pages in `<pages>/<name>/` instead. For pages whose
    path does not identify a pull, the fetch time defaults to the start of the range.
    """

    spark: SparkSession
    folder: str
    pages: str | None = None
    fetched_since: datetime | None = None
    fetched_before: datetime | None = None

    def since(self, start: datetime | None) -> Landing:
        return replace(self, fetched_since=start)

    def before(self, end: datetime | None) -> Landing:
        return replace(self, fetched_before=end)

    def read(self, name: str) -> DataFrame:
        """Read a table, applying the fetch time range if it has a `fetched_at` column."""
        if self.pages and name in DOCUMENT_SCHEMAS:
            return (
                self.page_elements(name)
                .filter(is_accepted())
                .select(StructType.fromDDL(TABLE_SCHEMAS[name]).names)
            )
        return self._in_period(
            self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
                f"{self.folder}/{name}.parquet"
            )
        )

    def page_elements(self, name: str) -> DataFrame:
        """Read all elements from a document table's JSON pages, flagging invalid documents with `reasons`."""
        return self._in_period(
            read_pages(
                self.spark,
                f"{self.pages}/{name}",
                DOCUMENT_SCHEMAS[name],
                self.fetched_since,
            )
        )

    def _in_period(self, df: DataFrame) -> DataFrame:
        if self.fetched_since and "fetched_at" in df.columns:
            df = df.filter(F.col("fetched_at") >= timestamp_literal(self.fetched_since))
        if self.fetched_before and "fetched_at" in df.columns:
            df = df.filter(F.col("fetched_at") < timestamp_literal(self.fetched_before))
        return df

    def current(self, name: str) -> DataFrame:
        """Return the latest fetched version of each document in a table."""
        return current(self.read(name))

    def current_where(self, name: str, condition: Column) -> DataFrame:
        """Return the latest document versions in a table that match a highly selective condition."""
        return current_where(self.read(name), condition)

    def current_among(self, name: str, ids_df: DataFrame) -> DataFrame:
        """Return the latest documents for the single-column `ids_df`, which may contain duplicate or unknown ids.

        A small id set is broadcast to filter the scan, so other documents are not shuffled. A large one is joined
        after deduplication, which removes skew from hot ids and leaves the documents partitioned by the join key.
        """
        distinct_ids_df, size_bytes = stage_and_measure(ids_df.toDF("id").distinct())
        if can_broadcast(self.spark, size_bytes):
            return current(self.read(name).join(F.broadcast(distinct_ids_df), "id"))
        return self.current(name).join(distinct_ids_df, "id")

    def current_for_addresses(
        self, name: str, email_col: str, emails_df: DataFrame
    ) -> DataFrame:
        """Return the latest documents whose `email_col`, in any version, matches a normalized address in `emails_df`.

        For a small set of addresses, this takes two scans and shuffles only the matching documents.
        """
        df = self.read(name).select(
            "id", "fetch_id", email_key(email_col).alias("email")
        )
        matched_df = lookup(
            df,
            emails_df.toDF("email").distinct(),
            ["email"],
            spread_by="fetch_id",
            how="inner",
        )
        return self.current_among(name, matched_df.select("id"))

    def events(self, name: str, since: datetime | None = None) -> DataFrame:
        """Read an event table (deliveries, monitor runs or requests), excluding events before `since`."""
        return (
            self.read(name).filter(
                F.col(EVENT_TIME_COLUMNS[name]) >= timestamp_literal(since)
            )
            if since
            else self.read(name)
        )

    def requests(self, kind: str, since: datetime | None = None) -> DataFrame:
        """Read staff service requests of the given kind."""
        return self.events("service_requests", since).filter(F.col("kind") == kind)

    def requested(
        self, kind: str, column: str, instead: Collection[object] = ()
    ) -> DataFrame:
        """Select `column` from requests of the given kind, or build it from the override values in `instead`."""
        return (
            create_df_from_values(self.spark, **{column: instead})
            if instead
            else self.requests(kind).select(column)
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a streaming file source."""
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The braces make the path a glob, so the file source accepts a single file as well as a folder.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")
