"""Exactly-once streaming writes to a warehouse."""

from collections.abc import Callable
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillworks.operators.ranking import deduplicate_by_key
from tillworks.sinks.run import Run
from tillworks.sinks.tables import Table
from tillworks.sinks.warehouse import ConcurrentWriteError, Warehouse

type BatchWriter = Callable[[Run, DataFrame], object]

COMPACT_EVERY = 50
"""Compaction interval in batches. Each append adds directories to a table, and compaction merges the small ones."""

MAX_COMMIT_ATTEMPTS = 3
"""The maximum number of attempts to commit a batch when it conflicts with concurrent writes."""


def start_stream(
    warehouse: Warehouse,
    job_name: str,
    stream: DataFrame,
    write_batch: BatchWriter,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that passes each micro-batch's new and updated rows to `write_batch` in one warehouse run.

    `every` is the trigger interval, such as "1 minute"; without it, the stream stops once all available data is
    processed. Each commit records the batch ID, so a batch that Spark replays after a restart is written only once.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with warehouse.run(job_name) as run:
            if batch_id > run.start.batches.get(query_id, -1):
                write_batch(run, batch)
                run.batches[query_id] = batch_id
                if (batch_id + 1) % COMPACT_EVERY == 0:
                    run.together(
                        *(partial(run.compact, name) for name in run.changed())
                    )
            else:
                # Force evaluation with a no-op write: Spark saves a batch's state only if the batch is computed.
                batch.write.format("noop").mode("append").save()

    def commit_with_retry(batch: DataFrame, batch_id: int) -> None:
        for _ in range(MAX_COMMIT_ATTEMPTS - 1):
            with suppress(ConcurrentWriteError):
                return commit_batch(batch, batch_id)
        return commit_batch(batch, batch_id)

    checkpoint = warehouse.root / "_streams" / job_name
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint.path
    )
    writer = writer.foreachBatch(commit_with_retry)
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()


def deduplicate_batch(run: Run, batch: DataFrame, seen_table: Table) -> DataFrame:
    """Deduplicate the batch on the key of `seen_table`, and drop rows whose key is already in that table.

    IDs increase over time, so only the table's latest files are read.
    """
    seen_ids = run.read_near(seen_table, batch)
    return deduplicate_by_key(batch, seen_table.key).join(
        seen_ids, list(seen_table.key), "left_anti"
    )
