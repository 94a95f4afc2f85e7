"""Table definitions and snapshots of their underlying Parquet folders."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworks.folders import Location
from tillworks.operators.projection import create_empty_df

AMENDMENTS = "_amendments"


def partition_by_id_range(column: str) -> str:
    """Partition by id range. Each range spans 2^18 ids or 1.5% to 3% of the id value, whichever is larger.

    Ids increase over time, so recent rows fall in the last few partitions regardless of table size. Unlike a
    date, an id never moves a row to another partition, and the partition count is capped at about 1,400.
    """
    low_bits = f"greatest(18, length(bin({column})) - 6)"
    return f"shiftleft(shiftright({column}, {low_bits}), {low_bits})"


def partition_by_hash(column: str, num_buckets: int) -> str:
    """Partition evenly into hash buckets, for keys with no useful ordering."""
    return f"pmod(xxhash64({column}), {num_buckets})"


def partition_by_month(column: str) -> str:
    """Partition by the calendar month of a date or timestamp."""
    return f"year({column}) * 100 + month({column})"


@dataclass(frozen=True)
class Table:
    """A table definition: name, DDL schema, merge key and SQL partition expression.

    For merge targets, `partition_by` must depend only on key columns. Partitioning is fixed once the table
    is first written.
    """

    name: str
    columns: str
    key: tuple[str, ...] = ()
    partition_by: str | None = None

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    def with_columns(self, columns: str) -> Table:
        """Return a copy with additional columns, which read as null for rows written without them."""
        return replace(self, columns=f"{self.columns}, {columns}")

    @cached_property
    def amendments(self) -> Table:
        """The merge-on-read change table that streams append to. The highest `revision` per key takes precedence."""
        return replace(
            self.with_columns("revision bigint"), name=self.name + AMENDMENTS
        )


@dataclass(frozen=True)
class Snapshot:
    """All or part of a table's data, as a mapping from partitions to immutable folders under `root`."""

    root: Location
    schema: StructType
    partition_by: str | None = None
    partitions: Mapping[str, list[str]] = field(default_factory=dict)
    key: tuple[str, ...] = ()

    def __bool__(self) -> bool:
        return bool(self.partitions)

    def __add__(self, other: Snapshot) -> Snapshot:
        merged = {
            name: self.partitions.get(name, []) + folders
            for name, folders in other.partitions.items()
        }
        return replace(self, partitions={**self.partitions, **merged})

    def only(self, names: Collection[str]) -> Snapshot:
        return replace(
            self,
            partitions={
                name: self.partitions[name] for name in names if name in self.partitions
            },
        )

    def without(self, names: Collection[str]) -> Snapshot:
        return self.only([name for name in self.partitions if name not in names])

    def folders(self) -> list[str]:
        return [folder for folders in self.partitions.values() for folder in folders]

    def small_folders(self, max_bytes: int) -> set[str]:
        """Return folders smaller than `max_bytes`, from partitions with more than one such folder."""
        fragmented = (
            folders for folders in self.partitions.values() if len(folders) > 1
        )
        candidates = (
            [path for path in folders if (self.root / path).size() < max_bytes]
            for folders in fragmented
        )
        return {path for folders in candidates if len(folders) > 1 for path in folders}

    def split(self, folders: Collection[str]) -> tuple[Snapshot, Snapshot]:
        """Split into two snapshots: the given folders and the remaining ones."""
        selected, remaining = {}, {}
        for name, partition_folders in self.partitions.items():
            for folder in partition_folders:
                (selected if folder in folders else remaining).setdefault(
                    name, []
                ).append(folder)
        return replace(self, partitions=selected), replace(self, partitions=remaining)

    def rows(self) -> DataFrame:
        if not self:
            return create_empty_df(self.root.spark, self.schema)
        paths = [(self.root / folder).path for folder in self.folders()]
        return self.root.spark.read.schema(self.schema).parquet(*paths)


def source_folder_column() -> Column:
    """Return each row's source folder as `_folder`. Must be selected directly from `Snapshot.rows()`."""
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    return F.regexp_extract(path, r"([^/]+/[^/]+/[^/]+)/[^/]+\z", 1).alias("_folder")


@dataclass(frozen=True)
class Change:
    """The result of a write: snapshots of the previous table state, the written rows and the retained rows."""

    key: tuple[str, ...]
    before: Snapshot
    written: Snapshot
    kept: Snapshot

    def written_with_actions(self) -> DataFrame:
        """Return the written rows, with `action` set to 'insert' for new keys and 'update' for existing keys."""
        old_keys_df = (
            self.before.only(self.written.partitions)
            .rows()
            .select(*self.key)
            .distinct()
        )
        joined_df = self.written.rows().join(
            old_keys_df.withColumn("action", F.lit("update")), list(self.key), "left"
        )
        return joined_df.fillna({"action": "insert"})

    def with_actions(self) -> DataFrame:
        """Return the table after the write, with `action` set to 'insert', 'update' or 'keep'."""
        return (
            self.kept.rows()
            .withColumn("action", F.lit("keep"))
            .unionByName(self.written_with_actions())
        )

    def deleted(self) -> DataFrame:
        """Return the rows whose key was deleted by the write."""
        rewritten = [
            name
            for name, paths in self.before.partitions.items()
            if self.kept.partitions.get(name) != paths
        ]
        after_df = (self.kept + self.written).only(rewritten).rows()
        return (
            self.before.only(rewritten)
            .rows()
            .join(after_df, list(self.key), "left_anti")
        )
