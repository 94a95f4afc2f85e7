"""Generate a dirty copy of the sample tables to simulate worst-case landing data.

All corruption is synthetic: nulls at every nesting level, edge-case strings, timestamps and numbers, JSON fields
of the wrong type, duplicate deliveries and runs, and hot keys that account for a third of the rows.
"""

import json
import re
from collections.abc import Callable
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tillworks.sources.schemas import TABLE_SCHEMAS

HOT_EMAIL = "hot@example.com"

_CORRUPTION_RATE = 0.03
_FILES_PER_TABLE = 3
_NON_NULLABLE_COLUMNS = {
    *(
        "fetch_id",
        "fetched_at",
        "id",
        "contact_id",
        "response_id",
        "resource",
        "request_id",
        "requested_at",
        "kind",
    ),
    *("record_id", "export_name", "file_name", "header_line", "record_line"),
    *("delivery_id", "received_at", "route", "run_id", "started_at", "monitor"),
}
_EDGE_CASE_STRINGS = (
    "",
    " ",
    "\t\n",
    "NULL",
    "0",
    "-7",
    "1e3",
    "12,50",
    "29.995",
    "%_",
    "é'\"\\",
    "😀",
    "2025-02-30",
)
_EDGE_CASE_TIMESTAMPS = (
    "0001-01-01",
    "1582-10-10 00:00",
    "9999-12-31T23:59:59",
    "02/18/2025 09:00:00.5+01:00",
)
_EDGE_CASE_AMOUNTS = (
    "99999999999.99",
    "-99999999.995",
    "-0.005",
    "+5",
    ".5",
    "1e-40",
    "１２",
)
_EDGE_CASE_INTEGERS = (0, -1, 1, 200, 2**31 - 1, -(2**31) + 1)
_EDGE_CASE_JSON_VALUES = ([], {}, True, 1.5, 7, "x", [None], {"a": 1})


def _corrupt_value(value: object, rng: Random) -> object:
    if rng.random() < _CORRUPTION_RATE:
        return None
    if isinstance(value, dict):
        return {name: _corrupt_value(member, rng) for name, member in value.items()}
    if isinstance(value, list):
        elements = [_corrupt_value(element, rng) for element in value]
        return (
            rng.choice(([], elements * 2))
            if rng.random() < _CORRUPTION_RATE
            else elements
        )
    if isinstance(value, str) and rng.random() < _CORRUPTION_RATE:
        return rng.choice(
            (
                f"\N{NO-BREAK SPACE}{value}\n",
                value.upper(),
                rng.choice(_EDGE_CASE_STRINGS),
            )
        )
    if isinstance(value, str) and rng.random() < _CORRUPTION_RATE:
        if re.fullmatch(r"[0-9]+\.[0-9]+", value):
            return rng.choice(_EDGE_CASE_AMOUNTS)
        if re.fullmatch(r"[0-9-]{10}T[0-9:]{8}", value):
            return rng.choice(_EDGE_CASE_TIMESTAMPS)
    if type(value) is int and rng.random() < _CORRUPTION_RATE:
        return rng.choice(_EDGE_CASE_INTEGERS)
    return value


def _corrupt_types(value: object, rng: Random) -> object:
    if rng.random() < _CORRUPTION_RATE / 2:
        return rng.choice(_EDGE_CASE_JSON_VALUES)
    if isinstance(value, dict):
        return {name: _corrupt_types(member, rng) for name, member in value.items()}
    return (
        [_corrupt_types(element, rng) for element in value]
        if isinstance(value, list)
        else value
    )


def _corrupt_json(
    text: str | None, rng: Random, inject_hot_keys: Callable[[dict], None]
) -> str | None:
    try:
        document = json.loads(text)
    except (TypeError, ValueError):
        return text
    if isinstance(document, dict):
        inject_hot_keys(document)
    corrupted = _corrupt_types(_corrupt_value(document, rng), rng)
    return json.dumps(corrupted, ensure_ascii=rng.random() < 0.5, separators=(",", ":"))


def _corrupt_csv_record(line: str, rng: Random) -> str:
    if '"' in line:
        return line
    fields = (_corrupt_value(field, rng) or "" for field in line.split(","))
    return ",".join(
        '"' + field.replace('"', '""') + '"' if set(field) & set(',"\n') else field
        for field in fields
    )


def _corrupt_and_skew_row(row: dict, hot_keys: dict, rng: Random) -> dict:
    """Corrupt the row and replace each key value with its hot key with probability 1/3."""

    def inject_hot_keys(document: dict) -> None:
        for name in hot_keys.keys() & document.keys():
            if document[name] is not None and rng.random() < 1 / 3:
                document[name] = hot_keys[name]
        if isinstance(document.get("billing"), dict) and rng.random() < 1 / 3:
            document["billing"]["email"] = HOT_EMAIL

    inject_hot_keys(row)
    if "body" in row:
        row["body"] = _corrupt_json(row["body"], rng, inject_hot_keys)
    if "record_line" in row:
        row["record_line"] = _corrupt_csv_record(row["record_line"], rng)
    return {
        name: value if name in _NON_NULLABLE_COLUMNS else _corrupt_value(value, rng)
        for name, value in row.items()
    }


def write_dirty_copy(source: Path, target: Path, seed: int = 1) -> None:
    """Write a dirty copy of each table as multiple Parquet files, with rows in random order."""
    rng = Random(seed)
    for name in TABLE_SCHEMAS:
        table = pq.read_table(source / f"{name}.parquet")
        rows = table.to_pylist()
        if name != "sku_rules":
            key_column = table.column_names[0]
            deduplicated = (
                {row[key_column]: row for row in rows}.values()
                if name != "order_costs"
                else rows
            )
            hot_keys = {
                "id": 1_000_001,
                "order_id": 1_000_001,
                "subscription_id": 1_000_001,
                "customer_id": 1001,
            }
            rows = [
                _corrupt_and_skew_row(row, {**hot_keys, "email": HOT_EMAIL}, rng)
                for row in deduplicated
            ]
        if name in ("webhook_deliveries", "monitor_runs", "order_costs"):
            rows += rng.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 2)
        rng.shuffle(rows)
        (target / f"{name}.parquet").mkdir(parents=True)
        for file_index in range(_FILES_PER_TABLE):
            part = pa.Table.from_pylist(
                rows[file_index::_FILES_PER_TABLE], table.schema
            )
            pq.write_table(part, target / f"{name}.parquet" / f"{file_index}.parquet")
