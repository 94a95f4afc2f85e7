"""Transactional outbox for external API calls.

Tasks never call an API directly, since a task retry would duplicate the call. A job enqueues its calls in the
same commit as its other writes. A sender dispatches them ordered by `sequence` (which increases across runs),
`event_at` and `position`, and forwards the idempotency key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions import ColumnOrName
from tillworks.sinks.run import Run
from tillworks.sinks.tables import Table

_OUTBOX_SCHEMA = """idempotency_key string, sequence bigint, event_at timestamp_ntz, position bigint, method string,
    resource string, payload string"""
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"}


def outbox_table(name: str) -> Table:
    """Return the table definition for `<name>_outbox`."""
    return Table(f"{name}_outbox", _OUTBOX_SCHEMA, key=("idempotency_key",))


NOTIFICATION_OUTBOX = outbox_table("notification")


def build_outbox_rows(
    run: Run,
    df: DataFrame,
    method: Column | str,
    resource: Column | str,
    payload: Column,
    cause: Sequence[ColumnOrName],
    event_at: Column | None = None,
    position: Column | int = 0,
) -> DataFrame:
    """Build one outbox row per input row. `method` and `resource` are columns or literals; `payload` is a struct.

    `cause` lists the columns that distinguish otherwise identical calls, such as the originating request id.
    `event_at` and `position` are required when a run can emit several calls that overwrite each other.
    """
    calls_df = df.select(
        F.lit(method).alias("method"),
        F.lit(resource).alias("resource"),
        F.to_json(payload, _JSON_OPTIONS).alias("payload"),
        F.struct(*cause).alias("cause"),
        F.lit(event_at).cast("timestamp_ntz").alias("event_at"),
        F.lit(position).alias("position"),
    )
    return calls_df.select(
        F.sha2(F.to_json(F.struct("resource", "payload", "cause")), 256).alias(
            "idempotency_key"
        ),
        F.lit(run.start.number + 1).alias("sequence"),
        "event_at",
        "position",
        "method",
        "resource",
        "payload",
    )
