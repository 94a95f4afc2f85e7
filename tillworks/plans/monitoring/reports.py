"""Daily monitoring statistics and the daily health report."""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.nulls import fill_null
from tillworks.functions.numbers import safe_divide
from tillworks.operators.staging import stage
from tillworks.plans.monitoring import alerts, checks
from tillworks.sinks.exports import export_rows
from tillworks.sinks.outbox import NOTIFICATION_OUTBOX, build_outbox_rows
from tillworks.sinks.run import Run
from tillworks.sinks.tables import Change, Table
from tillworks.sources.landing import Landing

# Maps each digest issue to the report column that is summed for its total.
ISSUES = {
    "active alerts": "alerts",
    "webhook reactivations": "reactivations",
    "critical system events": "critical_count",
}

_METRIC_COLUMNS = {
    "cpu": "cpu_percent",
    "memory": "memory_percent",
    "response_ms": "response_ms",
}
SYSTEM_TOTALS = (
    "samples",
    "critical_count",
    *(f"{name}_{suffix}" for name in _METRIC_COLUMNS for suffix in ("sum", "count")),
)
SYSTEM_STATS = (
    "monitor_type",
    "samples",
    *(f"avg_{name}" for name in _METRIC_COLUMNS),
    "critical_count",
)

HEALTH_DIGEST = Table(
    "health_digest", "issue string, total bigint, message string, notify boolean"
)


def with_window_start(df: DataFrame, timestamp_column: str) -> DataFrame:
    """Add the `window_start` of the daily tumbling window, which runs from 09:00 to 09:00."""
    return df.withColumn(
        "window_start",
        F.window(timestamp_column, "1 day", startTime="9 hours")["start"],
    )


def webhook_stats(webhook_checks: DataFrame, *group_columns: str) -> DataFrame:
    """Count checks, status changes, reactivations and errors per webhook."""
    return webhook_checks.groupBy(*group_columns, "webhook_name").agg(
        F.count("*").alias("checks"),
        F.count_if("status_changed").alias("status_changes"),
        F.count_if(F.col("action_taken") == "reactivated").alias("reactivations"),
        F.count("error_message").alias("errors"),
    )


def aggregate_system_totals(samples: DataFrame, *group_columns: str) -> DataFrame:
    """Compute `SYSTEM_TOTALS` per monitor type. Unlike means, these are additive across batches."""
    return samples.groupBy(*group_columns, "monitor_type").agg(
        F.count("*").alias("samples"),
        F.count_if(F.col("status") == "critical").alias("critical_count"),
        *(
            F.sum(column).alias(f"{metric}_sum")
            for metric, column in _METRIC_COLUMNS.items()
        ),
        *(
            F.count(column).alias(f"{metric}_count")
            for metric, column in _METRIC_COLUMNS.items()
        ),
    )


def with_means(totals: DataFrame) -> DataFrame:
    """Add the mean of each metric, rounded to two decimal places."""
    means = {
        f"avg_{name}": safe_divide(F.col(f"{name}_sum"), F.col(f"{name}_count"))
        for name in _METRIC_COLUMNS
    }
    return totals.withColumns(means)


def system_stats(samples: DataFrame, *group_columns: str) -> DataFrame:
    """Compute the metric means and critical sample count per monitor type."""
    return with_means(aggregate_system_totals(samples, *group_columns)).select(
        *group_columns, *SYSTEM_STATS
    )


def health_report(
    landing: Landing, open_alerts: DataFrame, as_of: datetime
) -> DataFrame:
    """Union the last 24 hours' webhook and system statistics with counts of all open alerts, labelled by `section`."""
    recent_runs = checks.read_distinct_runs(landing, since=as_of - timedelta(days=1))
    sections = {
        "webhook_stats": webhook_stats(checks.build_webhook_checks(recent_runs)),
        "system_stats": system_stats(checks.build_system_samples(recent_runs)),
        "active_alerts": alerts.count_alerts(open_alerts),
    }
    report_date = F.lit(as_of.date()).alias("date")
    labelled_sections = (
        df.select(report_date, F.lit(name).alias("section"), "*")
        for name, df in sections.items()
    )
    return reduce(
        lambda report, section: report.unionByName(section, allowMissingColumns=True),
        labelled_sections,
    )


def digest(report: DataFrame) -> DataFrame:
    """Return one row per issue with its total. `notify` is true on every row if any total is positive."""
    totals = report.agg(
        *(fill_null(F.sum(column), 0).alias(column) for column in ISSUES.values())
    )
    issue_structs = (
        F.struct(F.lit(issue).alias("issue"), F.col(column).alias("total"))
        for issue, column in ISSUES.items()
    )
    issue_rows = totals.select(
        F.inline(F.array(*issue_structs)),
        (F.greatest(*ISSUES.values()) > 0).alias("notify"),
    )
    message = F.when(F.col("total") > 0, F.format_string("%d %s", "total", "issue"))
    return issue_rows.select("issue", "total", message.alias("message"), "notify")


def report_health(
    run: Run, landing: Landing, as_of: datetime, from_register: bool = False
) -> Change:
    """Write the report as JSON Lines and overwrite the digest. Queue a notification only if there is an issue.

    If `from_register` is set, open alerts come from the alerts table and only the last day's runs are read.
    """
    open_alerts = (
        alerts.read_unresolved_alerts(run)
        if from_register
        else alerts.get_open_alerts(landing.read("monitor_runs"))
    )
    report = stage(health_report(landing, open_alerts, as_of))
    write_result, _ = run.together(
        lambda: run.replace(HEALTH_DIGEST, digest(report)),
        lambda: export_rows(report, run.report_folder("health"), "json"),
    )

    messages = F.array_compact(
        F.array(
            *(
                F.max(F.when(F.col("issue") == issue, F.col("message")))
                for issue in ISSUES
            )
        )
    )
    notification = write_result.written.rows().agg(
        F.lit(as_of.date()).alias("date"), messages.alias("issues")
    )
    outbox_rows = build_outbox_rows(
        run,
        notification.filter(F.size("issues") > 0),
        "POST",
        "health_report",
        F.struct("date", "issues"),
        ["date"],
    )
    run.append_new(NOTIFICATION_OUTBOX, outbox_rows)
    return write_result
