"""Tests for webhook delivery outcome, handler log and latency reports."""

from datetime import date, datetime
from math import ceil, floor
from random import Random

import pytest

from tests.support import create_df, collect_sorted_tuples
from tillworks.plans.deliveries import handling


def make_delivery(id: int, *errors: str | None, **fields) -> dict:
    attempts = [{"error_type": error, "elapsed_ms": 100} for error in errors]
    return {
        "delivery_id": id,
        "content_type": "application/json",
        "body": '{"id": 1}',
        "attempts": attempts,
        **fields,
    }


def test_classifies_deliveries_by_attempt_outcome(folder, warehouse):
    folder.add(
        "webhook_deliveries",
        *[make_delivery(1, "Timeout", None, "Timeout")] * 2,
        make_delivery(2, "Timeout"),
        make_delivery(3, *["Timeout"] * 6, None),
        make_delivery(4, "PermissionError", None),
        make_delivery(5, None, body=""),
    )
    warehouse.execute(handling.sort_outcomes, folder.landing)

    successes, retries, failures = (
        collect_sorted_tuples(warehouse.read(table))
        for table in handling.OUTCOME_TABLES
    )
    assert successes == [(1, "success", 200, 1, 200, 5)]
    assert retries == [(2, "pending", None, 0, 100, 0)]
    assert failures == [
        (3, "gave_up", 503, 5, 600, 5 + 10 + 20 + 40 + 80),
        (4, "unauthorized", 401, 0, 100, 0),
        (5, "invalid", 400, 0, 0, 0),
    ]


def test_logs_start_end_and_error_events_idempotently(folder, warehouse):
    lines = [
        "2025-03-18 10:00:00 - INFO - Script started",
        "2025-03-18 10:00:01 - INFO - working",
        "2025-03-18 10:00:02 - ERROR - e-mail - not found\n",
        "2025-02-30 10:00:03 - ERROR - on a day that never was",
        "2025-03-18 10:00:04 - INFO - Script ended",
    ]
    slow_attempts = [{"elapsed_ms": 100 * 3600 * 1000}, {"elapsed_ms": 61_999}]
    without_run_id = make_delivery(2, log_lines=lines)
    folder.add(
        "webhook_deliveries",
        make_delivery(1, run_id=7, log_lines=lines, attempts=slow_attempts),
        without_run_id,
    )
    for _ in range(2):
        warehouse.execute(handling.log_handler_runs, folder.landing)

    log_rows = collect_sorted_tuples(
        warehouse.read(handling.HANDLER_LOG), "line_no", "message", "duration"
    )
    assert log_rows == [
        (1, "Script started", None),
        (3, "e-mail - not found", None),
        (5, "Script ended", "100:01:01"),
    ]


@pytest.mark.parametrize("count", [1, 7, 30_000])
def test_latency_percentile_rank_error_is_within_half_a_percent(spark, count):
    rng = Random(6)
    latencies = sorted(int(rng.lognormvariate(6, 1.5)) for _ in range(count))
    sunday_fields = {"route": "r", "received_at": datetime(2025, 3, 23, 23, 59)}
    rows = [
        {"delivery_id": id, "attempts": [{"elapsed_ms": ms}, {}], **sunday_fields}
        for id, ms in enumerate(latencies)
    ]
    deliveries_df = create_df(
        spark,
        "webhook_deliveries",
        [*rows, *rows[-5:], {"delivery_id": -1, **sunday_fields, "route": "idle"}],
    )
    (stats,) = handling.estimate_latency_percentiles(
        deliveries_df.repartition(8)
    ).collect()

    assert (stats.week_start, stats.attempts, stats.max_ms) == (
        date(2025, 3, 17),
        count,
        latencies[-1],
    )
    for quantile, estimate in (
        (0.5, stats.p50_ms),
        (0.95, stats.p95_ms),
        (0.99, stats.p99_ms),
    ):
        assert (
            estimate
            in latencies[
                max(floor((quantile - 0.005) * count) - 1, 0) : ceil(
                    (quantile + 0.005) * count
                )
            ]
        )
