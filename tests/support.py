"""Helpers for building small test inputs and comparing results. All people and addresses in the tests are fictional."""

import csv
import json
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks.sinks.tables import Table
from tillworks.sinks.warehouse import Warehouse
from tillworks.sources.landing import Landing
from tillworks.sources.schemas import TABLE_SCHEMAS

EARLIER = datetime(2025, 3, 10)
LATEST = datetime(2025, 3, 18)


def create_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts (which may omit columns). `schema` is DDL or a landing table name."""
    return spark.createDataFrame(
        create_arrow_table(TABLE_SCHEMAS.get(schema, schema), rows)
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls last."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is None, value) for value in row],
    )


def evaluate(
    spark: SparkSession, expression: Column, values: Iterable, data_type: str = "string"
) -> list:
    """Evaluate an expression over the `value` column for each input value."""
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(expression).collect()]


@contextmanager
def planned_as_large(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins and AQE partition coalescing so small inputs are planned like large ones."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Return the total uncompressed shuffle size in bytes for a DataFrame that has already been collected."""
    total_bytes = 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        elif node.nodeName() == "Exchange":
            total_bytes += node.metrics().apply("dataSize").value()
        nodes.extend(map(node.children().apply, range(node.children().size())))
    return total_bytes


def get_queued_calls(
    warehouse: Warehouse, outbox: Table
) -> list[tuple[str, str, dict]]:
    """Return the method, resource and decoded payload of each call in an outbox, in send order."""
    rows = (
        warehouse.read(outbox)
        .orderBy("sequence", "event_at", "position", "resource", "payload")
        .collect()
    )
    return [(row.method, row.resource, json.loads(row.payload)) for row in rows]


def read_report_rows(report_dir: str) -> list[dict[str, str]]:
    """Read the records from all CSV files in a report directory."""
    files = sorted(Path(report_dir).glob("*.csv"))
    return [
        record
        for file in files
        for record in csv.DictReader(file.read_text().splitlines(keepends=True))
    ]


def get_latest_counts(warehouse: Warehouse, table: Table) -> dict[str, int]:
    """Return the row counts recorded for a table by the latest completed run."""
    return _get_latest_run(warehouse).counts[table.name]


def get_latest_report_path(warehouse: Warehouse, name: str) -> str:
    """Return the directory of a report written by the latest completed run."""
    return _get_latest_run(warehouse).reports[name]


def _get_latest_run(warehouse: Warehouse) -> Row:
    return (
        warehouse.run_log().where("event = 'ended'").orderBy("logged_at").collect()[-1]
    )


class LandingFolder:
    """A landing directory for tests to populate. Tables start empty, and IDs auto-increment unless provided."""

    def __init__(self, spark: SparkSession, path: Path):
        self.path = path
        self.landing = Landing(spark, str(path))
        self._numbers = count(1)
        for table in TABLE_SCHEMAS:
            (path / f"{table}.parquet").mkdir(parents=True)
            self.add(table)

    def add(self, table: str, *rows: dict) -> None:
        """Append the rows to a landing table as a single Parquet file."""
        key_column = TABLE_SCHEMAS[table].split()[0]
        default_timestamps = dict.fromkeys(
            ("fetched_at", "received_at", "requested_at", "started_at"), LATEST
        )
        records = [
            {key_column: next(self._numbers), **default_timestamps, **row}
            for row in rows
        ]
        file = self.path / f"{table}.parquet" / f"{next(self._numbers)}.parquet"
        pq.write_table(create_arrow_table(TABLE_SCHEMAS[table], records), file)


def run_sql(statement: str, data_dir: Path) -> pa.Table:
    """Run a SQL statement in DuckDB with the landing tables registered as views."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = data_dir / f"{table}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(statement).to_arrow_table()


def _normalize_value(value: object) -> object:
    if isinstance(value, float):
        return float(f"{value:.11g}")
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    return value


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns and rows, counting duplicates and ignoring row order. Doubles must match to 11 digits."""
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    actual_rows, expected_rows = (
        Counter(map(_normalize_value, table.to_pylist()))
        for table in (actual, expected)
    )
    extra = sorted(actual_rows - expected_rows, key=repr)
    missing = sorted(expected_rows - actual_rows, key=repr)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:3]}\n{len(missing)} lacking: {missing[:3]}"
