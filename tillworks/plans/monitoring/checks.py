"""Transform monitor runs into webhook checks and system samples."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.lists import first_where, with_positions
from tillworks.functions.nulls import non_empty, fill_null, empty_if_null
from tillworks.functions.numbers import percentage
from tillworks.operators.ranking import deduplicate_by_key
from tillworks.sinks.run import Run
from tillworks.sinks.tables import Change, Table, partition_by_month
from tillworks.sources.landing import Landing

DEFAULT_ENVIRONMENT = "development"

# Usage thresholds above which a host's status is 'critical' or 'warning'.
CRITICAL_USAGE_PERCENT = 90
WARNING_CPU_PERCENT = 75
WARNING_MEMORY_PERCENT = 80

WEBHOOK_CHECKS = Table(
    "webhook_checks",
    """run_id bigint, webhook_name string, hook_no int, checked_at timestamp_ntz, webhook_id bigint,
    previous_status string, current_status string, action_taken string, status_changed boolean,
    webhook_url string, response_ms int, error_message string, environment string""",
    key=("run_id", "webhook_name", "hook_no"),
    partition_by=partition_by_month("checked_at"),
)
SYSTEM_SAMPLES = Table(
    "system_samples",
    """run_id bigint, monitor_type string, monitored_at timestamp_ntz, status string, cpu_percent decimal(5,2),
    memory_percent decimal(5,2), disk_percent decimal(18,2), endpoint string, status_code int, response_ms int,
    environment string, hostname string, network_latency int, details string""",
    key=("run_id", "monitor_type"),
    partition_by=partition_by_month("monitored_at"),
)

_CHECK_FIELDS = (
    "webhook_name",
    "hook_no",
    "webhook_id",
    "previous_status",
    "current_status",
    "action_taken",
    "webhook_url",
    "response_ms",
    "error_message",
)


def read_distinct_runs(landing: Landing, since: datetime | None = None) -> DataFrame:
    """Read and deduplicate monitor runs. Filters on `monitor` are still pushed down to the scan."""
    return deduplicate_by_key(
        landing.events("monitor_runs", since), ["run_id", "monitor"]
    )


def environment() -> Column:
    return fill_null("environment", DEFAULT_ENVIRONMENT).alias("environment")


def list_failed() -> Column:
    """Return whether the request to list the shop's webhooks failed."""
    return ~F.col("list_code").eqNullSafe(200)


def required_hooks() -> Column:
    """Return the webhooks whose name is in `required_names`, with their positions in `hooks`."""
    return F.filter(
        with_positions("hooks"),
        lambda hook: F.array_contains("required_names", hook["item"]["name"]),
    )


def missing_hook_names() -> Column:
    """Return the distinct required webhook names that are missing from `hooks`."""
    return F.array_except(
        F.array_compact(empty_if_null("required_names")), empty_if_null("hooks.name")
    )


def host_is_critical() -> Column:
    return fill_null(
        F.greatest("cpu_percent", "memory_percent") > CRITICAL_USAGE_PERCENT, False
    )


def first_connected_probe() -> Column:
    """Return the first probe that connected, which determines the event application's status."""
    return first_where("probes", lambda probe: probe["connected"])


def application_status(probe: Column) -> Column:
    return (
        F.when(probe.isNull(), "unreachable")
        .when(probe["status_code"] < 500, "healthy")
        .otherwise("unhealthy")
    )


def _check_struct(**values: object) -> Column:
    values = {"hook_no": 0, "webhook_id": 0, **values}
    return F.struct(*(F.lit(values.get(field)).alias(field) for field in _CHECK_FIELDS))


def _hook_check(entry: Column) -> Column:
    """Build one webhook's check. If it was inactive, a null `retry_code` means reactivation got no response."""
    hook = entry["item"]
    is_inactive = ~hook["status"].eqNullSafe("active")
    previous_status = fill_null(hook["status"], "unknown")
    retry_code = hook["retry_code"]
    action = (
        F.when(~is_inactive, "already_active")
        .when(retry_code == 200, "reactivated")
        .otherwise("failed_to_reactivate")
    )
    return _check_struct(
        webhook_name=hook["name"],
        hook_no=entry["position"],
        webhook_id=hook["id"],
        previous_status=F.when(is_inactive, previous_status),
        current_status=F.when(~is_inactive | (retry_code == 200), "active")
        .when(retry_code.isNull(), "error")
        .otherwise(previous_status),
        action_taken=action,
        webhook_url=hook["delivery_url"],
        response_ms=hook["retry_ms"],
        error_message=F.when(
            is_inactive & retry_code.isNull(),
            "The call to reactivate the webhook broke",
        ),
    )


def build_webhook_checks(runs: DataFrame) -> DataFrame:
    """Build one check per required webhook, present or missing, or one error row if the run or listing failed."""
    list_error = F.format_string("Listing the webhooks gave HTTP %s", "list_code")
    missing_hook_checks = F.transform(
        missing_hook_names(),
        lambda name: _check_struct(webhook_name=name, current_status="missing"),
    )
    checks = (
        F.when(
            F.col("failure").isNotNull(),
            F.array(
                _check_struct(
                    webhook_name="MONITOR_ERROR",
                    current_status="error",
                    error_message=F.col("failure"),
                )
            ),
        )
        .when(
            list_failed(),
            F.array(
                _check_struct(
                    webhook_name="API_ERROR",
                    current_status="error",
                    error_message=list_error,
                )
            ),
        )
        .otherwise(
            F.concat(F.transform(required_hooks(), _hook_check), missing_hook_checks)
        )
    )
    check_rows = runs.filter(F.col("monitor") == "webhooks").select(
        "run_id",
        F.col("started_at").alias("checked_at"),
        environment(),
        F.inline(checks),
    )
    return check_rows.withColumn(
        "status_changed",
        fill_null(non_empty("previous_status") != F.col("current_status"), False),
    )


def _details_json() -> Column:
    """Serialize the run's extra metrics as a JSON object, or null if empty. Duplicate keys keep their first value."""
    keys = F.col("extra_metrics.key")
    unique_metrics = F.filter(
        "extra_metrics",
        lambda metric, index: F.array_position(keys, metric["key"]) == index + 1,
    )
    return F.nullif(F.to_json(F.map_from_entries(unique_metrics)), F.lit("{}"))


def build_system_samples(runs: DataFrame) -> DataFrame:
    """Build two samples per system run: 'vm_health' for the host and 'webhook_app' for the event application."""
    is_warning = (F.col("cpu_percent") > WARNING_CPU_PERCENT) | (
        F.col("memory_percent") > WARNING_MEMORY_PERCENT
    )
    host_status = (
        F.when(host_is_critical(), "critical")
        .when(is_warning, "warning")
        .otherwise("healthy")
    )
    host_metrics = {
        "cpu_percent": F.col("cpu_percent"),
        "memory_percent": F.col("memory_percent"),
        "disk_percent": percentage(F.col("disk_used"), F.col("disk_total")),
        "network_latency": F.col("network_latency"),
        "details": _details_json(),
    }
    is_host = F.col("monitor_type") == "vm_health"
    probe = F.col("probe")
    system_runs = runs.filter(F.col("monitor") == "system").withColumn(
        "probe", first_connected_probe()
    )
    return system_runs.withColumn(
        "monitor_type", F.explode(F.lit(["vm_health", "webhook_app"]))
    ).select(
        "run_id",
        "monitor_type",
        F.col("started_at").alias("monitored_at"),
        F.when(is_host, host_status)
        .otherwise(application_status(probe))
        .alias("status"),
        *(F.when(is_host, value).alias(name) for name, value in host_metrics.items()),
        *(
            F.when(~is_host, probe[name]).alias(name)
            for name in ("endpoint", "status_code", "response_ms")
        ),
        environment(),
        "hostname",
    )


def log_webhook_checks(
    run: Run, landing: Landing, since: datetime | None = None
) -> Change:
    """Append the checks of required webhooks from monitor runs, skipping those already in the table."""
    return run.append_new(
        WEBHOOK_CHECKS, build_webhook_checks(read_distinct_runs(landing, since))
    )


def log_system_samples(
    run: Run, landing: Landing, since: datetime | None = None
) -> Change:
    """Append host and application health samples from monitor runs, skipping those already in the table."""
    return run.append_new(
        SYSTEM_SAMPLES, build_system_samples(read_distinct_runs(landing, since))
    )


def get_latest_checks(checks: DataFrame, limit: int = 50) -> DataFrame:
    return checks.orderBy(
        F.desc("checked_at"), F.desc("run_id"), "hook_no", "webhook_name"
    ).limit(limit)


def get_host_trend(samples: DataFrame) -> DataFrame:
    """Return all host samples, newest first."""
    host_samples = samples.filter(F.col("monitor_type") == "vm_health")
    usage_columns = ("cpu_percent", "memory_percent", "disk_percent")
    host_metrics = host_samples.select(
        "run_id", "monitored_at", "hostname", "status", *usage_columns
    )
    return host_metrics.orderBy(F.desc("monitored_at"), F.desc("run_id"))
