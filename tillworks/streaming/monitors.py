"""Streaming alerts and daily statistics from monitor runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillworks.plans.monitoring import alerts, checks, reports
from tillworks.sinks.run import Run
from tillworks.sinks.tables import Table, partition_by_id_range, partition_by_month
from tillworks.sinks.warehouse import Warehouse
from tillworks.streaming.batches import BatchWriter, deduplicate_batch, start_stream

_COUNT_COLUMNS = ("checks", "status_changes", "reactivations", "errors")

WEBHOOK_DAILY_STATS = Table(
    "webhook_daily_stats",
    f"window_start timestamp_ntz, webhook_name string, {', '.join(f'{name} bigint' for name in _COUNT_COLUMNS)}",
    key=("window_start", "webhook_name"),
    partition_by=partition_by_month("window_start"),
)
SYSTEM_DAILY_STATS = Table(
    "system_daily_stats",
    """window_start timestamp_ntz, monitor_type string, samples bigint, avg_cpu decimal(18,2),
    avg_memory decimal(18,2), avg_response_ms decimal(18,2), critical_count bigint, cpu_sum decimal(24,2),
    cpu_count bigint, memory_sum decimal(24,2), memory_count bigint, response_ms_sum bigint,
    response_ms_count bigint""",
    key=("window_start", "monitor_type"),
    partition_by=partition_by_month("window_start"),
)


def _start_deduplicated_stream(
    warehouse: Warehouse,
    job_name: str,
    runs: DataFrame,
    write_batch: BatchWriter,
    every: str | None,
) -> StreamingQuery:
    """Pass each monitor run to `write_batch` once, tracking processed IDs in the table `<job_name>_seen`."""
    seen_table = Table(
        f"{job_name}_seen",
        "run_id bigint",
        key=("run_id",),
        partition_by=partition_by_id_range("run_id"),
    )

    def write_new_runs(run: Run, batch: DataFrame) -> None:
        new_runs = deduplicate_batch(run, batch, seen_table)
        run.together(
            lambda: write_batch(run, new_runs), lambda: run.append(seen_table, new_runs)
        )

    return start_stream(warehouse, job_name, runs, write_new_runs, every)


def raise_alerts(
    warehouse: Warehouse, runs: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append the alerts raised by a stream of monitor runs, and resolve each when its run arrives marked as reviewed."""
    return start_stream(
        warehouse,
        "raise_alerts",
        runs.filter(alerts.has_alerts()),
        alerts.keep_register,
        every,
    )


def count_webhook_checks(
    warehouse: Warehouse, runs: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain counts per webhook and monitoring day. A late-arriving run counts towards the day it started."""

    def merge_counts(partial_counts: DataFrame) -> DataFrame:
        return partial_counts.groupBy(*WEBHOOK_DAILY_STATS.key).agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
        )

    def write_batch(run: Run, new_runs: DataFrame) -> None:
        daily_stats = reports.webhook_stats(
            reports.with_window_start(
                checks.build_webhook_checks(new_runs), "checked_at"
            ),
            "window_start",
        )
        run.accumulate(WEBHOOK_DAILY_STATS, daily_stats, merge_counts)

    return _start_deduplicated_stream(
        warehouse,
        "count_webhook_checks",
        runs.filter(F.col("monitor") == "webhooks"),
        write_batch,
        every,
    )


def average_system_samples(
    warehouse: Warehouse, runs: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain average metrics per monitoring day. Sums and counts are stored so late runs can always be merged."""

    def merge_totals(partial_totals: DataFrame) -> DataFrame:
        totals = (F.sum(name).alias(name) for name in reports.SYSTEM_TOTALS)
        return reports.with_means(
            partial_totals.groupBy(*SYSTEM_DAILY_STATS.key).agg(*totals)
        )

    def write_batch(run: Run, new_runs: DataFrame) -> None:
        daily_totals = reports.aggregate_system_totals(
            reports.with_window_start(
                checks.build_system_samples(new_runs), "monitored_at"
            ),
            "window_start",
        )
        run.accumulate(
            SYSTEM_DAILY_STATS, reports.with_means(daily_totals), merge_totals
        )

    return _start_deduplicated_stream(
        warehouse,
        "average_system_samples",
        runs.filter(F.col("monitor") == "system"),
        write_batch,
        every,
    )
