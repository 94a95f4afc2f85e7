"""Table write operations for a single job run.

Writes are copy-on-write: each goes to a new folder, and only folders with updated or deleted rows are rewritten.
Rows flagged with `reasons` are appended to the rejects table in the same pass.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Collection
from dataclasses import replace
from threading import Lock
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworks.operators.concurrency import run_concurrently
from tillworks.operators.projection import conform_to_schema
from tillworks.operators.rejects import REASONS_COLUMN, is_accepted
from tillworks.operators.staging import stage
from tillworks.sinks.tables import (
    AMENDMENTS,
    Change,
    Snapshot,
    Table,
    source_folder_column,
)
from tillworks.sinks.versions import Version

_DEFAULT_PARTITION = "all"
_REJECTED = "rejected"
_SHUFFLE_TASK_THRESHOLD = 64
_WRITERS_PER_PARTITION = 16
_SMALL_FOLDER_BYTES = 128 * 1024 * 1024
_ROWS_PER_AMENDMENT = 10


def rejects_table_name(table: Table) -> str:
    return f"{table.name}_rejects"


def _repartition_for_write(df: DataFrame) -> DataFrame:
    """Rebalance before a partitioned write to avoid creating one file per task per partition.

    This requires a shuffle, so it is skipped when the session has few shuffle partitions. Each partition is
    salted across several writers, and Spark splits large ones further.
    """
    if (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        <= _SHUFFLE_TASK_THRESHOLD
    ):
        return df
    salt = F.pmod(F.xxhash64("*"), F.lit(_WRITERS_PER_PARTITION))
    return (
        df.withColumn("_writer", salt)
        .hint("rebalance", "part", "_writer")
        .drop("_writer")
    )


def _collect_folders(df: DataFrame) -> list[str]:
    return df.agg(F.collect_set("_folder")).first()[0]


class Run:
    """The pending writes of one run, invisible to other readers until the warehouse commits them atomically.

    `counts` holds per-table metrics for the run log: records read, accepted and rejected, and rows
    written, inserted and updated.
    """

    def __init__(self, start: Version):
        self.id = uuid4().hex
        self.start = start
        self.spark = start.root.spark
        self.tables: dict[str, Snapshot] = {}
        self.batches: dict[str, int] = {}
        self.counts: dict[str, Counter[str]] = defaultdict(Counter)
        self.reports: dict[str, str] = {}
        self._bookkeeping = Lock()

    def read(self, table: Table) -> DataFrame:
        """Read the table, including this run's uncommitted writes."""
        return self._version().rows(table)

    def has_rows(self, table: Table) -> bool:
        return bool(self._snapshot(table))

    def read_near(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Read the table, pruned to the partitions of `keys_df` and its min/max range on the first key column."""
        snapshot = self._snapshot(table)
        key_field = table.schema[table.key[0]]
        if not snapshot:
            return snapshot.rows()
        # Collect the bounds as strings, because timestamps gain a time zone on a round trip through Python.
        bound_exprs = (
            agg_fn(key_field.name).cast("string") for agg_fn in (F.min, F.max)
        )
        partitions, *bounds = keys_df.agg(
            F.collect_set(self._partition(table)), *bound_exprs
        ).first()
        in_range = F.col(key_field.name).between(
            *(F.lit(bound).cast(key_field.dataType) for bound in bounds)
        )
        return self._version().rows(
            table, lambda source: source.only(partitions).rows().filter(in_range)
        )

    def read_matching(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Read the rows that match `keys_df`, using a semi join on all of its columns."""
        return self.read_near(table, keys_df).join(
            keys_df, keys_df.columns, "left_semi"
        )

    def screen(self, table: Table, df: DataFrame) -> DataFrame:
        """Write flagged rows to the rejects table and return the accepted rows."""
        observation = Observation()
        df = stage(df.observe(observation, F.count_if(is_accepted()).alias("accepted")))
        self._write(table, df.filter(~is_accepted()), StructType())
        self._count(
            table,
            read=observation.get["accepted"],
            accepted=observation.get["accepted"],
        )
        return df.filter(is_accepted()).drop(REASONS_COLUMN)

    def append(self, table: Table, df: DataFrame) -> Change:
        """Append rows to the table."""
        written = self._write(table, df, self._snapshot(table).schema)
        with self._bookkeeping:
            return self._apply(table, written, kept=self._snapshot(table))

    def append_new(self, table: Table, df: DataFrame) -> Change:
        """Append only rows whose key is not already in the table, so reruns are idempotent."""
        if self._snapshot(table):
            staged_df = stage(conform_to_schema(df, table.schema))
            df = staged_df.join(
                self.read_near(table, staged_df), list(table.key), "left_anti"
            )
        return self.append(table, df)

    def replace(
        self, table: Table, df: DataFrame, keep_if_empty: bool = False
    ) -> Change:
        """Overwrite the table. With `keep_if_empty`, an empty input preserves the existing rows."""
        snapshot = self._settled(table)
        written = self._write(table, df, snapshot.schema)
        return self._apply(
            table,
            written,
            kept=snapshot if keep_if_empty and not written else snapshot.only(()),
        )

    def merge(
        self, table: Table, df: DataFrame, window: Column | None = None
    ) -> Change:
        """Upsert whole rows by key. The input must have one row per key.

        Existing rows that match the `window` predicate are also deleted, unless there are no rows to write.
        """
        snapshot = self._settled(table)
        key = list(table.key)
        written = self._write(table, df, snapshot.schema)
        updated_count, affected_folders = 0, []
        if candidates := snapshot.only(written.partitions):
            matched_df = (
                candidates.rows()
                .select(*key, source_folder_column())
                .join(written.rows(), key, "left_semi")
            )
            updated_count, affected_folders = matched_df.agg(
                F.count_distinct(*key), F.collect_set("_folder")
            ).first()
        if snapshot and written and window is not None:
            affected_folders += _collect_folders(
                snapshot.rows().filter(window).select(source_folder_column())
            )

        def drop_replaced_rows(existing_df: DataFrame) -> DataFrame:
            outside_window_df = (
                existing_df
                if window is None
                else existing_df.filter(~window.eqNullSafe(True))
            )
            return outside_window_df.join(written.rows(), key, "left_anti")

        self._count(table, updated=updated_count)
        counts = self.counts[table.name]
        counts["inserted"] = counts["written"] - counts["updated"]
        return self._apply(
            table,
            written,
            kept=self._rewrite(table, affected_folders, drop_replaced_rows),
        )

    def replace_children(
        self, table: Table, df: DataFrame, parents: DataFrame
    ) -> Change:
        """Delete the rows that match `parents` on all of its columns, then insert `df`."""
        snapshot = self._settled(table)

        def delete_children() -> Snapshot:
            if not snapshot:
                return snapshot
            keys_df, key = stage(parents), parents.columns
            if not (pruned := snapshot.only(self._partitions_of(table, keys_df))):
                return snapshot
            folders = _collect_folders(
                pruned.rows()
                .select(*key, source_folder_column())
                .join(keys_df, key, "left_semi")
            )
            return self._rewrite(
                table,
                folders,
                lambda existing_df: existing_df.join(keys_df, key, "left_anti"),
            )

        written, kept = self.together(
            lambda: self._write(table, df, snapshot.schema), delete_children
        )
        return self._apply(table, written, kept)

    def amend(self, table: Table, df: DataFrame) -> DataFrame:
        """Upsert using merge-on-read, so cost scales with the input size. Return the written rows.

        Rows are appended to the amendments table, which is applied at read time and merged in by `compact`.
        """
        target = table.amendments if self.has_rows(table) else table
        if target.name in self.tables and self.has_rows(target):
            raise RuntimeError(f"A run can amend {table.name} only once.")
        versioned_df = df.withColumn("revision", F.lit(self.start.number))
        return self.append(target, versioned_df).written.rows().drop("revision")

    def accumulate(
        self, table: Table, df: DataFrame, combine: Callable[[DataFrame], DataFrame]
    ) -> tuple[DataFrame, DataFrame]:
        """Combine `df` (one row per key) with existing rows and upsert. Return those keys' rows before and after.

        `combine` receives the union of new and existing rows, distinguished by `is_stored`, and must reduce it
        to one row per key.
        """
        if not self.has_rows(table):
            return self.read(table), self.amend(table, df)
        new_df = stage(conform_to_schema(df, table.schema))
        stored_df = conform_to_schema(
            self.read_matching(table, new_df.select(*table.key)), table.schema
        )
        union_df = new_df.withColumn("is_stored", F.lit(False)).union(
            stored_df.withColumn("is_stored", F.lit(True))
        )
        return stored_df, self.amend(table, combine(union_df))

    def compact(self, name: str) -> None:
        """Compact the small folders left by appends in each partition. Large folders are skipped.

        Amendments are merged in once they reach 10% of the base table's row count, to limit write amplification.
        """
        table = self._version().table(name.removesuffix(AMENDMENTS))
        if amendments := self._snapshot(table.amendments):
            if (
                amendments.rows().count() * _ROWS_PER_AMENDMENT
                >= self._snapshot(table).rows().count()
            ):
                self._settled(table)
        for target in (table, table.amendments):
            if small_folders := self._snapshot(target).small_folders(
                _SMALL_FOLDER_BYTES
            ):
                self.tables[target.name] = self._rewrite(
                    target, small_folders, lambda df: df
                )

    def changed(self) -> set[str]:
        """Return the names of the tables that this run has written or amended."""
        return {name.removesuffix(AMENDMENTS) for name in self.tables}

    def report_folder(self, name: str) -> str:
        """Return a new folder for this run's report files. Its path is recorded in the run log."""
        self.reports[name] = (self.start.root / "_reports" / name).new_folder().path
        return self.reports[name]

    def together(self, *steps: Callable[[], object]) -> list:
        """Run independent steps concurrently and return their results. Only appends may target the same table."""
        return run_concurrently(self.spark, *steps)

    def _version(self) -> Version:
        return replace(self.start, tables={**self.start.tables, **self.tables})

    def _snapshot(self, table: Table) -> Snapshot:
        return self._version().snapshot(table)

    def _settled(self, table: Table) -> Snapshot:
        """Merge any pending amendments into the base table and return its snapshot."""
        if amendments := self._version().tables.get(table.amendments.name):
            amended_df = self._version().amended_rows(table)
            saved_counts = self.counts[table.name].copy()
            self.tables[table.amendments.name] = amendments.only(())
            self.merge(table, amended_df)
            self.counts[table.name] = saved_counts
        return self._snapshot(table)

    def _apply(self, table: Table, written: Snapshot, kept: Snapshot) -> Change:
        result = Change(table.key, self._snapshot(table), written, kept)
        self.tables[table.name] = kept + written
        return result

    def _count(self, table: Table, **counts: int) -> None:
        with self._bookkeeping:
            self.counts[table.name].update(counts)

    def _partition(self, table: Table) -> Column:
        expression = self._snapshot(table).partition_by
        return (
            F.expr(f"coalesce(CAST({expression} AS string), 'none')")
            if expression
            else F.lit(_DEFAULT_PARTITION)
        )

    def _partitions_of(self, table: Table, df: DataFrame) -> set[str]:
        """Return the existing partitions that may contain rows of `df`."""
        partitions = set(self._snapshot(table).partitions)
        if len(partitions) <= 1:
            return partitions
        return partitions & {
            row[0] for row in df.select(self._partition(table)).distinct().collect()
        }

    def _rewrite(
        self,
        table: Table,
        folders: Collection[str],
        filter_fn: Callable[[DataFrame], DataFrame],
    ) -> Snapshot:
        """Rewrite the given folders with only the rows that `filter_fn` retains, and return the new snapshot."""
        affected, unaffected = self._snapshot(table).split(set(folders))
        if not affected:
            return unaffected
        return (
            unaffected
            + self._store(
                table, conform_to_schema(filter_fn(affected.rows()), unaffected.schema)
            )[0]
        )

    def _write(self, table: Table, df: DataFrame, schema: StructType) -> Snapshot:
        """Write rows conformed to `schema`, update the counts, and route flagged rows to the rejects table."""
        if REASONS_COLUMN not in df.columns:
            written, count, _ = self._store(table, conform_to_schema(df, schema))
            self._count(table, written=count)
            return written

        df = df.withColumn("run_id", F.lit(self.id))
        lineage_fields = [
            field for field in df.schema if field.name not in schema.names
        ]
        written, count, rejected = self._store(
            table, conform_to_schema(df, StructType([*schema, *lineage_fields]))
        )
        self._count(
            table,
            read=count,
            rejected=rejected,
            accepted=count - rejected,
            written=count - rejected,
        )
        with self._bookkeeping:
            rejects_table = Table(
                rejects_table_name(table), written.schema.toNullable().toDDL()
            )
            self._apply(
                rejects_table,
                written.only([_REJECTED]),
                kept=self._snapshot(rejects_table),
            )
        return replace(written.without([_REJECTED]), schema=schema)

    def _store(self, table: Table, df: DataFrame) -> tuple[Snapshot, int, int]:
        """Write `df` to a new folder and return its snapshot, total row count and rejected row count."""
        snapshot = self._snapshot(table)
        partition_col = self._partition(table)
        if REASONS_COLUMN in df.columns:
            partition_col = F.when(is_accepted(), partition_col).otherwise(_REJECTED)
        output_df = df.withColumn("part", partition_col)
        metrics = Observation()
        observed_df = (
            _repartition_for_write(output_df) if snapshot.partition_by else output_df
        ).observe(
            metrics,
            F.count("*").alias("rows"),
            F.count_if(F.col("part") == _REJECTED).alias("rejects"),
        )
        folder = (self.start.root / table.name).new_folder()
        observed_df.write.partitionBy("part").parquet(folder.path)
        partitions = {
            name.removeprefix("part="): [f"{table.name}/{folder.name}/{name}"]
            for name in folder.names()
        }
        return (
            replace(snapshot, schema=df.schema, partitions=partitions),
            metrics.get["rows"],
            metrics.get["rejects"],
        )
