"""The commit log: numbered manifest files listing each table's folders. Publishing a manifest commits a run."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworks.folders import Location
from tillworks.operators.projection import conform_to_schema
from tillworks.operators.ranking import first_per_key
from tillworks.sinks.tables import Snapshot, Table

VERSIONS_PER_FOLDER = 1000
"""A stream commits about 500,000 times a year. Sharding the log keeps finding the latest commit fast."""


def _version_folder(root: Location, index: int) -> Location:
    return root / "_versions" / f"{index:09d}"


def _find_latest_commit_file(root: Location) -> Location | None:
    """Return the latest commit file, if any. The last folder may be empty if its first commit did not finish."""
    last_index = int((root / "_versions").last_name("[0-9]*") or -1)
    for index in range(last_index, -1, -1):
        if name := _version_folder(root, index).last_name("[0-9]*.json"):
            return _version_folder(root, index) / name
    return None


def _snapshot(
    root: Location,
    schema: dict,
    partition_by: str,
    partitions: dict,
    key: Sequence[str] = (),
) -> Snapshot:
    return Snapshot(
        root, StructType.fromJson(schema), partition_by, partitions, tuple(key)
    )


@dataclass(frozen=True)
class Version:
    """A warehouse version: its table snapshots and the last micro-batch written by each stream."""

    root: Location
    number: int = 0
    tables: Mapping[str, Snapshot] = field(default_factory=dict)
    batches: Mapping[str, int] = field(default_factory=dict)

    @classmethod
    def latest(cls, root: Location) -> Version:
        if not (commit_file := _find_latest_commit_file(root)):
            return cls(root)
        manifest = json.loads(commit_file.first_line())
        tables = {
            name: _snapshot(root, **metadata)
            for name, metadata in manifest["tables"].items()
        }
        return cls(root, manifest["number"], tables, manifest["batches"])

    def table(self, name: str) -> Table:
        """Build a table definition from stored metadata, for callers that only have the table name."""
        if name not in self.tables:
            raise LookupError(f"There is no table {name} in {self.root.path}")
        snapshot = self.tables[name]
        return Table(name, snapshot.schema.toDDL(), snapshot.key, snapshot.partition_by)

    def snapshot(self, table: Table) -> Snapshot:
        """Return the table's snapshot, evolving the stored schema to include newly declared columns."""
        snapshot = self.tables.get(
            table.name, Snapshot(self.root, table.schema, table.partition_by)
        )
        new_columns = [
            column
            for column in table.schema
            if column.name not in snapshot.schema.names
        ]
        return replace(
            snapshot, schema=StructType([*snapshot.schema, *new_columns]), key=table.key
        )

    def rows(
        self, table: Table, read_fn: Callable[[Snapshot], DataFrame] = Snapshot.rows
    ) -> DataFrame:
        """Read the table with its amendments applied. `read_fn` may filter the rows, but only by key."""
        base_df = read_fn(self.snapshot(table))
        if not self.tables.get(table.amendments.name):
            return base_df
        amended_df = self.amended_rows(table, read_fn)
        return (
            base_df.join(amended_df, list(table.key), "left_anti")
            .select(base_df.columns)
            .union(amended_df)
        )

    def amended_rows(
        self, table: Table, read_fn: Callable[[Snapshot], DataFrame] = Snapshot.rows
    ) -> DataFrame:
        """Return the latest amendment for each key."""
        latest_df = first_per_key(
            read_fn(self.snapshot(table.amendments)), table.key, [F.desc("revision")]
        )
        return conform_to_schema(latest_df, self.snapshot(table).schema)

    def publish_next(
        self, tables: Mapping[str, Snapshot], batches: Mapping[str, int]
    ) -> None:
        """Atomically commit the tables and batches as the next version. Fails if that version already exists."""
        number = self.number + 1
        manifest = {
            "number": number,
            "tables": {
                name: {
                    "schema": snapshot.schema.jsonValue(),
                    "partition_by": snapshot.partition_by,
                    "partitions": snapshot.partitions,
                    "key": snapshot.key,
                }
                for name, snapshot in {**self.tables, **tables}.items()
            },
            "batches": {**self.batches, **batches},
        }
        _version_folder(self.root, number // VERSIONS_PER_FOLDER).publish(
            f"{number:012d}.json", json.dumps(manifest)
        )
