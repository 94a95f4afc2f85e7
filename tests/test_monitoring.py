"""Tests for health checks, alerts and the daily health report."""

import json
from datetime import datetime
from pathlib import Path

from tests.support import (
    create_df,
    get_latest_report_path,
    get_queued_calls,
    collect_sorted_tuples,
)
from tillworks.defaults import AS_OF
from tillworks.plans.monitoring import alerts, checks, reports
from tillworks.sinks.outbox import NOTIFICATION_OUTBOX

THIS_MORNING = datetime(2025, 3, 20, 8)
REACHABLE_PROBES = [
    {"connected": False},
    {"connected": True, "status_code": 404, "response_ms": 20},
]


def make_system_run(**fields) -> dict:
    return {
        "monitor": "system",
        "started_at": THIS_MORNING,
        "probes": REACHABLE_PROBES,
        **fields,
    }


def make_webhook_run(*hooks: tuple, required: str = "a b c d e") -> dict:
    hook_records = [
        {"name": name, "status": status, "retry_code": code}
        for name, status, code in hooks
    ]
    return {
        "monitor": "webhooks",
        "started_at": THIS_MORNING,
        "list_code": 200,
        "required_names": required.split(),
        "hooks": hook_records,
    }


def test_most_severe_metric_determines_host_status(spark):
    readings = [(75, 80), (76, 10), (None, 81), (95, 85), (None, None)]
    runs = [
        make_system_run(run_id=id, cpu_percent=cpu, memory_percent=memory)
        for id, (cpu, memory) in enumerate(readings)
    ]
    samples_df = checks.build_system_samples(
        create_df(spark, "monitor_runs", runs)
    ).filter("monitor_type = 'vm_health'")
    statuses = [
        status for _, status in collect_sorted_tuples(samples_df, "run_id", "status")
    ]
    assert statuses == ["healthy", "warning", "warning", "critical", "healthy"]


def test_checks_required_webhooks_and_alerts_on_each_failure(spark):
    hooks = [
        ("a", "active", None),
        ("b", "paused", 200),
        ("c", "paused", 500),
        ("d", None, None),
        ("x", "paused", 500),
    ]
    runs_df = create_df(spark, "monitor_runs", [make_webhook_run(*hooks)])

    assert collect_sorted_tuples(
        checks.build_webhook_checks(runs_df),
        "webhook_name",
        "current_status",
        "action_taken",
        "status_changed",
    ) == [
        ("a", "active", "already_active", False),
        ("b", "active", "reactivated", True),
        ("c", "paused", "failed_to_reactivate", False),
        ("d", "error", "failed_to_reactivate", True),
        ("e", "missing", None, False),
    ]
    alert_rows = collect_sorted_tuples(
        alerts.extract_alerts(runs_df), "cause", "source", "severity"
    )
    assert alert_rows == [
        ("missing", "e", "high"),
        ("refused", "c", "medium"),
        ("update_failed", "d", "high"),
    ]


def test_samples_are_logged_once_with_extra_metrics_as_json(folder, warehouse):
    metrics = [
        {"key": "load", "value": "1"},
        {"key": None, "value": "2"},
        {"key": "load", "value": "3"},
    ]
    folder.add("monitor_runs", *[make_system_run(run_id=1, extra_metrics=metrics)] * 2)
    for _ in range(2):
        warehouse.execute(checks.log_system_samples, folder.landing)

    samples = collect_sorted_tuples(
        warehouse.read(checks.SYSTEM_SAMPLES),
        "monitor_type",
        "status",
        "details",
        "environment",
    )
    assert samples == [
        ("vm_health", "healthy", '{"load":"1"}', "development"),
        ("webhook_app", "healthy", None, "development"),
    ]


def test_overlapping_periods_log_each_check_once(folder, warehouse):
    def add_runs(*days: int) -> None:
        runs = (
            {
                **make_webhook_run(required="a"),
                "run_id": day,
                "started_at": datetime(2025, 3, day),
            }
            for day in days
        )
        folder.add("monitor_runs", *runs)

    add_runs(1, 2, 4)
    warehouse.execute(
        checks.log_webhook_checks, folder.landing, since=datetime(2025, 3, 2)
    )
    add_runs(3, 4, 5)
    warehouse.execute(
        checks.log_webhook_checks, folder.landing, since=datetime(2025, 3, 3)
    )
    assert collect_sorted_tuples(warehouse.read(checks.WEBHOOK_CHECKS), "run_id") == [
        (2,),
        (3,),
        (4,),
        (5,),
    ]


def test_healthy_day_writes_report_without_notification(folder, warehouse):
    folder.add(
        "monitor_runs",
        make_system_run(cpu_percent=10),
        make_webhook_run(("a", "active", None), required="a"),
    )
    warehouse.execute(reports.report_health, folder.landing, AS_OF)

    files = Path(get_latest_report_path(warehouse, "health")).glob("*.json")
    report = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    assert sorted(entry["section"] for entry in report) == [
        "system_stats",
        "system_stats",
        "webhook_stats",
    ]
    assert {entry["date"] for entry in report} == {"2025-03-20"}
    assert (
        collect_sorted_tuples(
            warehouse.read(reports.HEALTH_DIGEST), "total", "message", "notify"
        )
        == [(0, None, False)] * 3
    )
    assert get_queued_calls(warehouse, NOTIFICATION_OUTBOX) == []


def test_issue_notification_is_queued_once(folder, warehouse):
    last_week_run = make_system_run(memory_percent=99, started_at=datetime(2025, 3, 13))
    folder.add(
        "monitor_runs",
        last_week_run,
        make_system_run(cpu_percent=91, reviewed_at=AS_OF),
    )
    for _ in range(2):
        warehouse.execute(reports.report_health, folder.landing, AS_OF)

    payload = {
        "date": "2025-03-20",
        "issues": ["1 active alerts", "1 critical system events"],
    }
    assert get_queued_calls(warehouse, NOTIFICATION_OUTBOX) == [
        ("POST", "health_report", payload)
    ]


def test_review_resolves_stored_alert_and_replay_does_not_reopen_it(folder, warehouse):
    high_cpu_run = make_system_run(run_id=1, cpu_percent=95)
    failed_webhook_run = {
        **make_webhook_run(("a", "off", 500), required="a"),
        "run_id": 2,
    }
    for runs in (
        [high_cpu_run, failed_webhook_run],
        [{**high_cpu_run, "reviewed_at": AS_OF}],
        [high_cpu_run],
    ):
        folder.add("monitor_runs", *runs)
        warehouse.execute(alerts.register_alerts, folder.landing, since=THIS_MORNING)

    assert collect_sorted_tuples(
        warehouse.read(alerts.ALERTS),
        "run_id",
        "title",
        "description",
        "is_resolved",
        "resolved_at",
    ) == [
        (1, "VM Resources Critical", "CPU: 95.00%, Memory: None%", True, AS_OF),
        (
            2,
            "Failed to Reactivate Webhook: a",
            "Fout bij heractiveren a: 500",
            False,
            None,
        ),
    ]
    warehouse.execute(alerts.list_open_alerts)
    assert collect_sorted_tuples(
        warehouse.read(alerts.OPEN_ALERTS), "run_id", "alert_rank", "group_count"
    ) == [(2, 1, 1)]


def test_report_from_alerts_table_excludes_alerts_resolved_later(folder, warehouse):
    first_run, second_run = (
        make_system_run(run_id=id, cpu_percent=95, started_at=datetime(2025, 3, 1))
        for id in (1, 2)
    )
    for runs in ([first_run, second_run], [{**first_run, "reviewed_at": AS_OF}]):
        folder.add("monitor_runs", *runs)
        warehouse.execute(alerts.register_alerts, folder.landing)
    warehouse.execute(reports.report_health, folder.landing, AS_OF, from_register=True)

    payload = {"date": "2025-03-20", "issues": ["1 active alerts"]}
    assert get_queued_calls(warehouse, NOTIFICATION_OUTBOX) == [
        ("POST", "health_report", payload)
    ]
