"""Alerts raised by monitor runs. They stay unresolved in the alerts table until staff review their run."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.nulls import fill_null
from tillworks.functions.text import translate
from tillworks.functions.times import timestamp_literal
from tillworks.operators.ranking import first_per_key, add_row_numbers
from tillworks.operators.staging import stage
from tillworks.plans.monitoring import checks
from tillworks.sinks.run import Run
from tillworks.sinks.tables import Change, Table, partition_by_id_range
from tillworks.sources.landing import Landing

# The alert type and severity of each cause.
CAUSES = {
    "monitor_failed": ["webhook_down", "critical"],
    "list_failed": ["api_failure", "high"],
    "update_failed": ["webhook_down", "high"],
    "refused": ["webhook_down", "medium"],
    "missing": ["webhook_down", "high"],
    "host": ["vm_critical", "high"],
    "app": ["app_error", "high"],
}
# Staff-facing title and description templates for each cause.
MESSAGE_TEMPLATES = {
    "monitor_failed": [
        "Webhook Monitor Failed",
        "Algemene fout in webhook monitoring: %s",
    ],
    "list_failed": ["Shop API Error", "Failed to fetch webhooks: %s"],
    "update_failed": ["Webhook Update Failed: %s", "Fout bij updaten webhook %s"],
    "refused": ["Failed to Reactivate Webhook: %s", "Fout bij heractiveren %s: %s"],
    "missing": ["Missing Required Webhooks", "Ontbrekende webhooks: %s"],
    "host": ["VM Resources Critical", "CPU: %s%%, Memory: %s%%"],
    "app": ["Webhook App Unhealthy", "App status: %s, Error: %s"],
}
SEVERITIES = ["critical", "high", "medium", "low"]

SUMMARY_COLUMNS = (
    "run_id",
    "cause",
    "hook_no",
    "triggered_at",
    "alert_type",
    "severity",
)

_ALERT_SCHEMA = """run_id bigint, cause string, hook_no int, triggered_at timestamp_ntz, alert_type string, severity string,
    title string, description string, source string"""

ALERTS = Table(
    "alerts",
    f"{_ALERT_SCHEMA}, is_resolved boolean, resolved_at timestamp_ntz, environment string",
    key=("run_id", "cause", "hook_no"),
    partition_by=partition_by_id_range("run_id"),
)
OPEN_ALERTS = Table(
    "open_alerts", f"{_ALERT_SCHEMA}, alert_rank bigint, group_count bigint"
)


def _alert_struct(
    cause: str, source: Column, *values: Column, hook_no: Column | int = 0
) -> Column:
    message_args = F.array(*(value.cast("string") for value in values)).alias("values")
    return F.struct(
        F.lit(cause).alias("cause"),
        F.lit(hook_no).alias("hook_no"),
        source.alias("source"),
        message_args,
    )


def _hook_alert(entry: Column) -> Column:
    hook, position = entry["item"], entry["position"]
    name = hook["name"]
    retry_code = hook["retry_code"]
    no_response_alert, refused_alert = (
        _alert_struct(cause, name, name, retry_code, hook_no=position)
        for cause in ("update_failed", "refused")
    )
    alert = F.when(retry_code.isNull(), no_response_alert).when(
        retry_code != 200, refused_alert
    )
    return F.when(~hook["status"].eqNullSafe("active"), alert)


def _webhook_alerts() -> Column:
    host = F.col("hostname")
    missing_names = checks.missing_hook_names()
    joined_names = F.array_join(F.sort_array(missing_names), ", ")
    missing_hooks_alert = F.when(
        F.size(missing_names) > 0, _alert_struct("missing", joined_names, joined_names)
    )
    return (
        F.when(
            F.col("failure").isNotNull(),
            F.array(_alert_struct("monitor_failed", host, F.col("failure"))),
        )
        .when(
            checks.list_failed(),
            F.array(_alert_struct("list_failed", host, F.col("list_code"))),
        )
        .otherwise(
            F.concat(
                F.transform(checks.required_hooks(), _hook_alert),
                F.array(missing_hooks_alert),
            )
        )
    )


def _system_alerts() -> Column:
    host = F.col("hostname")
    status = checks.application_status(checks.first_connected_probe())
    error = F.when(status == "unreachable", "No endpoints responded").otherwise(
        "Unknown"
    )
    return F.array(
        F.when(
            checks.host_is_critical(),
            _alert_struct("host", host, F.col("cpu_percent"), F.col("memory_percent")),
        ),
        F.when(status != "healthy", _alert_struct("app", host, status, error)),
    )


def _raised_alerts() -> Column:
    monitor = F.col("monitor")
    return F.array_compact(
        F.when(monitor == "webhooks", _webhook_alerts()).when(
            monitor == "system", _system_alerts()
        )
    )


def has_alerts() -> Column:
    """Return whether a monitor run raises any alerts. Most runs raise none."""
    return F.size(_raised_alerts()) > 0


def extract_alerts(runs: DataFrame) -> DataFrame:
    """Return one row per alert, with its `cause`, `source` (webhook or host) and message template `values`."""
    timestamp_columns = F.col("started_at").alias("triggered_at"), "reviewed_at"
    alerts = runs.select(
        "run_id", F.inline(_raised_alerts()), *timestamp_columns, checks.environment()
    )
    type_and_severity = translate("cause", CAUSES)
    return alerts.withColumns(
        {"alert_type": type_and_severity[0], "severity": type_and_severity[1]}
    )


def with_alert_messages(alerts: DataFrame) -> DataFrame:
    """Add each alert's `title` and `description`."""
    message_args = [fill_null(F.get("values", index), "None") for index in range(2)]
    title, description = (
        F.printf(translate("cause", MESSAGE_TEMPLATES)[index], *message_args)
        for index in range(2)
    )
    return alerts.withColumns({"title": title, "description": description})


def get_open_alerts(runs: DataFrame) -> DataFrame:
    """Return the alerts of unreviewed runs. Alerts are rare, so it is cheaper to deduplicate after extraction."""
    return (
        extract_alerts(runs.filter(F.isnull("reviewed_at")))
        .select(*SUMMARY_COLUMNS)
        .distinct()
    )


def count_alerts(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy("alert_type", "severity").agg(F.count("*").alias("alerts"))


def rank_alerts(alerts: DataFrame) -> DataFrame:
    """Rank alerts by severity, then newest first, and add the alert count per type and severity."""
    severity_rank = F.array_position(F.lit(SEVERITIES), F.col("severity"))
    ranked, _ = add_row_numbers(
        alerts,
        [severity_rank, F.desc("triggered_at"), "run_id", "cause", "hook_no"],
        "alert_rank",
    )
    # Safe to broadcast: there is at most one group per cause.
    group_counts = F.broadcast(
        count_alerts(ranked).withColumnRenamed("alerts", "group_count")
    )
    return ranked.join(group_counts, ["alert_type", "severity"]).select(
        *ranked.columns, "group_count"
    )


def keep_register(run: Run, runs: DataFrame) -> None:
    """Append new alerts from `runs` as unresolved, then resolve the stored alerts of reviewed runs.

    Alerts are never duplicated, deleted or reopened, so a run can be reingested with or without `reviewed_at`.
    """
    alerts = stage(
        first_per_key(
            extract_alerts(runs), ALERTS.key, [F.asc_nulls_last("reviewed_at")]
        )
    )
    run.append_new(
        ALERTS, with_alert_messages(alerts).withColumn("is_resolved", F.lit(False))
    )
    reviewed = alerts.filter(F.isnotnull("reviewed_at")).select(
        *ALERTS.key, "reviewed_at"
    )
    to_resolve = (
        run.read_near(ALERTS, reviewed)
        .filter(~F.col("is_resolved"))
        .join(reviewed, list(ALERTS.key))
    )
    run.amend(
        ALERTS,
        to_resolve.withColumns(
            {"is_resolved": F.lit(True), "resolved_at": F.col("reviewed_at")}
        ),
    )


def register_alerts(run: Run, landing: Landing, since: datetime | None = None) -> None:
    """Update the alerts table from monitor runs started or reviewed at or after `since` (all runs by default)."""
    runs = landing.read("monitor_runs")
    keep_register(
        run,
        (
            runs.filter(
                F.greatest("started_at", "reviewed_at") >= timestamp_literal(since)
            )
            if since
            else runs
        ),
    )


def read_unresolved_alerts(run: Run) -> DataFrame:
    return run.read(ALERTS).filter(~F.col("is_resolved"))


def list_open_alerts(run: Run) -> Change:
    """Overwrite `open_alerts` with the stored unresolved alerts, ranked and counted. Reads no monitor runs."""
    return run.replace(OPEN_ALERTS, rank_alerts(read_unresolved_alerts(run)))
