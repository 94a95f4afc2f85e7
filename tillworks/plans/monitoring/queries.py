"""Monitoring jobs and reports exposed as queries over a landing directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillworks.defaults import AS_OF
from tillworks.plans.monitoring import alerts, checks, reports
from tillworks.sinks.warehouse import Warehouse
from tillworks.sources.landing import Landing


def _load_system_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        Warehouse.scratch(spark)
        .execute(checks.log_system_samples, Landing(spark, data_dir))
        .written.rows()
    )


def webhook_monitor_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and reactivation result of every required webhook in each run."""
    webhook_checks = (
        Warehouse.scratch(spark)
        .execute(checks.log_webhook_checks, Landing(spark, data_dir))
        .written.rows()
    )
    return webhook_checks.drop(
        "webhook_url", "response_ms", "error_message", "environment"
    )


def recent_webhook_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most recent webhook checks."""
    return checks.get_latest_checks(webhook_monitor_checks(spark, data_dir))


def system_health_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the health of the host and the event application in each run."""
    return _load_system_samples(spark, data_dir).drop(
        "hostname", "network_latency", "details"
    )


def host_health_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all host samples, newest first."""
    return checks.get_host_trend(_load_system_samples(spark, data_dir))


def system_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean CPU, memory and response time, and the critical sample count, per daily window ending at 09:00."""
    samples = checks.build_system_samples(
        checks.read_distinct_runs(Landing(spark, data_dir))
    )
    return reports.system_stats(
        reports.with_window_start(samples, "monitored_at"), "window_start"
    )


def open_alerts_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all unresolved alerts, ranked by severity and then newest first."""
    return alerts.rank_alerts(
        alerts.get_open_alerts(Landing(spark, data_dir).read("monitor_runs"))
    )


def open_alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unresolved alerts by type and severity."""
    return alerts.count_alerts(
        alerts.get_open_alerts(Landing(spark, data_dir).read("monitor_runs"))
    )


def alert_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored alerts with titles and descriptions, marked as resolved if staff have reviewed their run."""
    warehouse = Warehouse.scratch(spark)
    warehouse.execute(alerts.register_alerts, Landing(spark, data_dir))
    return warehouse.read(alerts.ALERTS).drop("source")


def daily_health_report(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the daily health digest: three issue totals and whether a notification is needed."""
    return (
        Warehouse.scratch(spark)
        .execute(reports.report_health, Landing(spark, data_dir), as_of)
        .written.rows()
    )
