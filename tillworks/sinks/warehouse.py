"""A warehouse of Parquet tables with atomic commits and a run log."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from datetime import UTC, datetime
from string import Formatter
from threading import Lock
from typing import Concatenate

from pyspark.sql import DataFrame, SparkSession

from tillworks.folders import Location
from tillworks.operators.staging import new_scratch_folder, staging_scope
from tillworks.session import run_settings
from tillworks.sinks.run import Run, rejects_table_name
from tillworks.sinks.tables import AMENDMENTS, Table
from tillworks.sinks.versions import Version

_RUN_LOG_SCHEMA = """run_id string, job string, event string, logged_at timestamp, message string,
    counts map<string, map<string, bigint>>, reports map<string, string>, day date"""

# Some file systems let a rename overwrite an existing file, so commits within a process are serialized.
_commit_lock = Lock()


class ConcurrentWriteError(RuntimeError):
    """Raised when another run modified a table that this run was writing. The job is safe to retry."""


class Warehouse:
    """A collection of tables under one root path.

    Spark cannot overwrite a folder that it is reading or roll back a partial overwrite. A run therefore writes
    only new folders, and commits them with a single manifest file once all its work has succeeded.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = Location(spark, path)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty temporary warehouse in the shared checkpoint folder, deleted on application exit."""
        folder = new_scratch_folder(spark)
        folder.remove_at_exit()
        return cls(spark, folder.path)

    def version(self) -> Version:
        return Version.latest(self.root)

    def read(self, table: Table) -> DataFrame:
        """Read the table's committed rows. The result is empty if the table has never been written."""
        return self.version().rows(table)

    def rejects(self, table: Table) -> DataFrame:
        """Read the table's rejected records, with their `reasons` and the `run_id` of the load."""
        return self.read(self.version().table(rejects_table_name(table)))

    def sql(self, statement: str) -> DataFrame:
        """Run a SQL statement against a single committed version. Reference tables in braces, e.g. `{orders}`."""
        version = self.version()

        def read_table(name: str) -> DataFrame:
            return (
                self.run_log()
                if name == "run_log"
                else version.rows(version.table(name))
            )

        table_names = {name for _, name, _, _ in Formatter().parse(statement) if name}
        return self.spark.sql(
            statement, **{name: read_table(name) for name in table_names}
        )

    def run_log(self) -> DataFrame:
        """Read the run log: one row per start, end or failure event. End events include per-table row counts.

        The log is partitioned by `day`, in UTC.
        """
        return self.spark.read.schema(_RUN_LOG_SCHEMA).json(
            (self.root / "_runs" / "log").path
        )

    def unused_folders(self) -> list[str]:
        """List orphaned folders left by rewrites and failed runs, without deleting them."""
        referenced = {
            folder
            for snapshot in self.version().tables.values()
            for folder in snapshot.folders()
        }

        def find_orphans(write_dir: str) -> list[str]:
            partitions = {
                f"{write_dir}/{name}" for name in (self.root / write_dir).names()
            }
            return (
                sorted(partitions - referenced)
                if partitions & referenced
                else [write_dir]
            )

        write_dirs = (
            f"{table}/{folder}"
            for table in self.root.names()
            for folder in (self.root / table).names()
        )
        return [
            (self.root / folder).path
            for write_dir in write_dirs
            for folder in find_orphans(write_dir)
        ]

    def execute[**P, R](
        self, job: Callable[Concatenate[Run, P], R], *args: P.args, **kwargs: P.kwargs
    ) -> R:
        """Execute `job(run, ...)` as a single run, logged under the job's name."""
        with self.run(job.__name__) as run:
            return job(run, *args, **kwargs)

    @contextmanager
    def run(self, job: str) -> Iterator[Run]:
        """Start a run and commit its writes when the block exits. If the block raises, nothing is committed."""
        run = Run(self.version())
        entry = {"run_id": run.id, "job": job}
        self._log(**entry, event="started")
        try:
            with run_settings(self.spark), staging_scope():
                yield run
            self._commit(run)
        except Exception as error:
            self._log(
                **entry, event="failed", message=f"{type(error).__name__}: {error}"
            )
            raise
        self._log(**entry, event="ended", counts=run.counts, reports=run.reports)

    def _commit(self, run: Run) -> None:
        """Commit optimistically on top of the latest version. Fails if another run changed the same tables."""
        names = [name + suffix for name in run.changed() for suffix in ("", AMENDMENTS)]
        while True:
            with _commit_lock, suppress(FileExistsError):
                latest = self.version()
                if conflicts := [
                    name
                    for name in names
                    if latest.tables.get(name) != run.start.tables.get(name)
                ]:
                    raise ConcurrentWriteError(
                        f"Changed by another run: {', '.join(conflicts)}"
                    )
                return latest.publish_next(run.tables, run.batches)

    def _log(self, **entry: object) -> None:
        now = datetime.now(UTC)
        line = json.dumps({**entry, "logged_at": now.isoformat()})
        (self.root / "_runs" / "log" / f"day={now.date()}").publish(
            f"{entry['run_id']}-{entry['event']}.json", line
        )
