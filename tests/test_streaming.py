"""Tests for streaming jobs across micro-batches, with late data, duplicates and restarts."""

import base64
import hashlib
import hmac
import json
from collections.abc import Callable
from datetime import datetime, timedelta
from itertools import product
from pathlib import Path
from shutil import copy

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tests.support import (
    EARLIER,
    LATEST,
    LandingFolder,
    assert_same_rows,
    get_queued_calls,
    run_sql,
    collect_sorted_tuples,
)
from tillworks.plans.crm import snapshot
from tillworks.plans.deliveries import accounts
from tillworks.plans.monitoring.alerts import ALERTS
from tillworks.plans.monitoring.queries import system_daily_stats
from tillworks.plans.wide.merges import correct_orders
from tillworks.sinks.run import Run
from tillworks.sinks.tables import Table
from tillworks.sinks.warehouse import Warehouse
from tillworks.sources.landing import Landing
from tillworks.sources.schemas import TABLE_SCHEMAS
from tillworks.statements import statement
from tillworks.streaming import crm_handlers, monitors, orders, queries, shop_handlers
from tillworks.streaming.batches import start_stream
from tillworks.streaming.router import (
    DEAD_LETTERS,
    WEBHOOK_LOG,
    HandlerBatch,
    Route,
    start_processor,
)
from tillworks.streaming.routes import process_deliveries

ADA = {"email": "ada@example.com"}


def remove_last_batch_commit(warehouse: Warehouse) -> None:
    """Simulate a crash after the last micro-batch was written but before Spark committed it to the checkpoint."""
    for commits_dir in Path(warehouse.root.path).glob("_streams/*/commits"):
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda file: int(file.name))
        for file in commits_dir.glob(f"*{last_commit.name}*"):
            file.unlink()


def stream_in_parts(
    spark: SparkSession,
    source: Path,
    target: Path,
    table_name: str,
    start_query: Callable[[Warehouse, Landing], StreamingQuery],
) -> Warehouse:
    """Stream a table in three out-of-order parts, restarting and replaying the last micro-batch after each.

    The parts overlap for every table except order_docs.
    """
    (target / f"{table_name}.parquet").mkdir()
    for other_table in TABLE_SCHEMAS.keys() - {table_name}:
        copy(source / f"{other_table}.parquet", target)
    rows = pq.read_table(source / f"{table_name}.parquet")
    warehouse = Warehouse(spark, str(target / "warehouse"))
    add_duplicates = table_name != "order_docs"
    for part in (2, 0, 1):
        indices = [
            index
            for index in range(len(rows))
            if index % 3 == part or (add_duplicates and index % 10 == 0)
        ]
        pq.write_table(
            rows.take(indices), target / f"{table_name}.parquet" / f"{part}.parquet"
        )
        start_query(warehouse, Landing(spark, str(target))).awaitTermination()
        remove_last_batch_commit(warehouse)
    start_query(warehouse, Landing(spark, str(target))).awaitTermination()
    return warehouse


def assert_matches_query(query: Callable, actual_df: DataFrame, source: Path) -> None:
    expected = run_sql(statement(query), source)
    assert_same_rows(actual_df.select(expected.column_names).toArrow(), expected)


@pytest.fixture(scope="module")
def source(data_root) -> Path:
    return data_root / "sf0.01"


@pytest.fixture(scope="module")
def processed(spark, source, tmp_path_factory) -> Warehouse:
    def start_query(warehouse: Warehouse, landing: Landing) -> StreamingQuery:
        return process_deliveries(
            warehouse, landing, landing.stream("webhook_deliveries")
        )

    return stream_in_parts(
        spark,
        source,
        tmp_path_factory.mktemp("deliveries"),
        "webhook_deliveries",
        start_query,
    )


class TestBatchingDoesNotMatter:
    @pytest.mark.parametrize(
        ("query", "table"),
        [
            (queries.webhook_router_stream, WEBHOOK_LOG),
            (queries.webhook_audit_log_stream, WEBHOOK_LOG),
            (queries.webhook_handler_results_stream, WEBHOOK_LOG),
            (queries.crm_last_ordered_stream, crm_handlers.LAST_ORDERED),
            (queries.crm_product_tags_stream, crm_handlers.PRODUCT_TAGS),
            (queries.subscription_counter_stream, crm_handlers.COUNTERS),
            (queries.subscription_tag_stream, crm_handlers.SUBSCRIBER_TAGS),
            (queries.gift_order_stream, shop_handlers.GIFT_ORDERS),
            (queries.payment_date_shift_stream, shop_handlers.PAYMENT_SHIFTS),
            (queries.audience_hash_stream, shop_handlers.AUDIENCE),
        ],
    )
    def test_event_processor_matches_reference_sql(
        self, processed, source, query, table
    ):
        assert_matches_query(query, processed.read(table), source)

    def test_product_counters_match_reference_sql(self, processed, source):
        changed_df = crm_handlers.filter_changed_fields(
            processed.read(crm_handlers.PRODUCT_FIELDS)
        )
        assert_matches_query(queries.crm_product_fields_stream, changed_df, source)

    def test_latest_call_per_field_and_tag_matches_reference_sql(
        self, processed, source
    ):
        latest_calls_df = snapshot.get_latest_calls(processed.read(snapshot.CRM_OUTBOX))
        assert_matches_query(queries.crm_calls_stream, latest_calls_df, source)

    def test_outbox_idempotency_keys_are_unique(self, processed):
        for outbox in (
            snapshot.CRM_OUTBOX,
            shop_handlers.SHOP_OUTBOX,
            shop_handlers.AUDIENCE_OUTBOX,
        ):
            keys = collect_sorted_tuples(processed.read(outbox), "idempotency_key")
            assert 0 < len(keys) == len(set(keys))

    @pytest.mark.parametrize(
        ("job", "name", "query", "table"),
        [
            (
                monitors.raise_alerts,
                "monitor_runs",
                queries.monitor_alert_stream,
                ALERTS,
            ),
            (
                monitors.count_webhook_checks,
                "monitor_runs",
                queries.webhook_daily_stats_stream,
                monitors.WEBHOOK_DAILY_STATS,
            ),
            (
                monitors.average_system_samples,
                "monitor_runs",
                queries.system_daily_stats_stream,
                monitors.SYSTEM_DAILY_STATS,
            ),
            (
                orders.merge_orders,
                "order_docs",
                queries.wide_order_merge_stream,
                orders.STREAMED_ORDERS,
            ),
        ],
    )
    def test_monitor_and_order_streams_match_reference_sql(
        self, spark, source, tmp_path, job, name, query, table
    ):
        warehouse = stream_in_parts(
            spark,
            source,
            tmp_path,
            name,
            lambda target, landing: job(target, landing.stream(name)),
        )
        assert_matches_query(query, warehouse.read(table), source)


def event(route: str, minute: int = 0, **payload) -> dict:
    body = json.dumps({"billing": ADA, **payload})
    received_at = LATEST + timedelta(minutes=minute)
    return {
        "route": route,
        "received_at": received_at,
        "content_type": "application/json",
        "body": body,
    }


class TestProcessor:
    @pytest.fixture
    def process(self, folder, warehouse) -> Callable[..., None]:
        """Return a function that lands and processes deliveries. Ada's contact is seeded with field 8 = 5 and tag 102."""
        fields = [{"id": 80, "field": 8, "value": "5"}]
        folder.add(
            "crm_contacts",
            {"contact_id": 1, **ADA, "field_values": fields, "tag_ids": [102]},
        )
        folder.add("product_docs", {"id": 1, "sku": "KB8"}, {"id": 2, "sku": "FZ12"})
        rules = [
            ("family", "K4", "KB"),
            ("category", "Originals", "KB"),
            ("category", "Frisdrank", "FZ"),
        ]
        folder.add(
            "sku_rules",
            *(
                dict(zip(("rule_set", "label", "keyword"), rule, strict=True))
                for rule in rules
            ),
        )

        def land_and_process(*deliveries: dict, **options) -> None:
            folder.add("webhook_deliveries", *deliveries)
            stream_df = folder.landing.stream("webhook_deliveries")
            process_deliveries(
                warehouse, folder.landing, stream_df, **options
            ).awaitTermination()

        return land_and_process

    def test_order_updates_contact_counters_and_tags(self, process, warehouse):
        bump_item = {
            "product_id": "1",
            "quantity": "2.9",
            "meta_data": [{"key": "_bump_purchase"}],
        }
        line_items = [
            bump_item,
            {"product_id": 1, "quantity": 3},
            *[{"product_id": 2, "quantity": 1}] * 3,
        ]
        process(
            event("update_ac_product_fields", line_items=line_items),
            event("add_ac_product_tag", line_items=line_items),
        )

        def build_field_payload(field_id: int, value: str) -> dict:
            return {
                "fieldValue": {"contact": 1, "field": field_id, "value": value},
                "useDefaults": False,
            }

        assert get_queued_calls(warehouse, snapshot.CRM_OUTBOX) == [
            ("POST", "contactTags", {"contactTag": {"contact": 1, "tag": 137}}),
            ("POST", "fieldValues", build_field_payload(12, "2")),
            ("POST", "fieldValues", build_field_payload(13, "P_K4,P_K4")),
            ("PUT", "fieldValues/80", build_field_payload(8, "10")),
        ]

    def test_late_event_is_applied_in_event_time_order(self, process, warehouse):
        process(event("increase_ac_abo_field", minute=2, status="active"))
        process(event("decrease_ac_abo_field", minute=1, status="expired"))
        assert collect_sorted_tuples(
            warehouse.read(crm_handlers.COUNTERS),
            "increases",
            "decreases",
            "final_value",
        ) == [(1, 1, 1)]

    def test_contact_snapshot_refresh_does_not_double_count_events(
        self, process, folder, warehouse
    ):
        order_event = event(
            "update_ac_product_fields", line_items=[{"product_id": 1, "quantity": 2}]
        )
        for _ in range(2):
            process(event("increase_ac_abo_field", status="active"), order_event)
            warehouse.execute(snapshot.refresh_contacts, folder.landing)
        assert collect_sorted_tuples(
            warehouse.read(snapshot.CONTACTS), "field_values"
        ) == [([(80, 8, "9"), (None, 13, "P_K4"), (None, 21, "2")],)]

    def test_log_records_handler_result_per_delivery(
        self, process, warehouse, run_plans
    ):
        process(
            event("add_product", contact=ADA),
            event("move_next_payment_date", payment_method_title="iDEAL"),
            event("move_next_payment_date"),
            event("update_ac_product_fields", line_items=[{"product_id": 2}]),
            event("add_ac_product_tag"),
        )
        assert [
            row[1:]
            for row in collect_sorted_tuples(
                warehouse.read(WEBHOOK_LOG), "delivery_id", "handler_result", "status"
            )
        ] == [
            ("unknown_product", "error"),
            ("error", "error"),
            (None, "info"),
            ("no_products", "warning"),
            ("done", "success"),
        ]
        assert (
            sum("as_written" in plan for plan in run_plans) == 1
        ), "The products are labelled once for all handlers."

    def test_late_payment_event_does_not_override_newer_event(self, process, warehouse):
        def build_shift_event(minute: int, day: int) -> dict:
            payload = {"next_payment_date_gmt": f"2024-03-{day}T08:00:00"}
            return event(
                "move_next_payment_date",
                minute,
                id=9,
                payment_method_title="iDEAL",
                **payload,
            )

        process(build_shift_event(3, 30), build_shift_event(2, 20))
        process(build_shift_event(1, 10))
        queued_dates = [
            update["next_payment_date"][:10]
            for _, _, update in get_queued_calls(warehouse, shop_handlers.SHOP_OUTBOX)
        ]
        assert queued_dates == ["2024-03-13", "2024-03-23", "2024-03-23"]

    def test_queues_gift_orders_payment_shifts_and_audience_uploads(
        self, process, warehouse
    ):
        form = {
            "content_type": "application/x-www-form-urlencoded",
            "body": "contact[email]=bo%40example.com",
        }
        subscription = {"id": 9, "next_payment_date_gmt": "2024-03-05T08:00:00"}
        process(
            {"route": "add_product", "query_string": "product_id=2", **form},
            {"route": "add_product", **form},
            event(
                "move_next_payment_date", payment_method_title="iDEAL", **subscription
            ),
            event(
                "move_next_payment_date", payment_method_title="ideal", **subscription
            ),
            event(
                "add_new_customers_to_facebook_audience",
                billing={"email": " Ada@example.com"},
            ),
        )

        (_, _, gift), shift_call = get_queued_calls(
            warehouse, shop_handlers.SHOP_OUTBOX
        )
        assert (gift["customer_id"], gift["line_items"]) == (
            0,
            [{"product_id": 2, "quantity": 1}],
        )
        assert (gift["status"], gift["set_paid"], gift["payment_method"]) == (
            "completed",
            True,
            "bacs",
        )
        assert shift_call == (
            "PUT",
            "subscriptions/9",
            {"next_payment_date": "2024-02-27 08:00:00"},
        )
        ((_, _, upload),) = get_queued_calls(warehouse, shop_handlers.AUDIENCE_OUTBOX)
        assert upload["data"] == [
            [
                hashlib.sha256(value).hexdigest()
                for value in [b"ada@example.com", *[b""] * 7]
            ]
        ]

    def test_gift_orders_match_indexed_and_newly_fetched_accounts(
        self, process, folder, warehouse
    ):
        def land_customers(*customers: tuple) -> None:
            fields = ("fetch_id", "id", "email", "role")
            folder.add(
                "customer_docs",
                *(dict(zip(fields, customer)) for customer in customers),
            )

        ada, bo, cy, di, ed = (
            f"{name}@example.com" for name in ("ada", "bo", "cy", "di", "ed")
        )
        land_customers(
            (1, 11, ada.upper(), "customer"),
            (2, 12, bo, "customer"),
            (3, 13, bo, "customer"),
            (4, 14, ed, "editor"),
        )
        warehouse.execute(accounts.index_accounts, folder.landing)
        land_customers((5, 12, cy, "customer"), (6, 15, di, "customer"))
        gift_requests = (
            event("add_product", contact={"email": email})
            for email in (ada, bo, cy, di, ed)
        )
        process(
            *(
                {**delivery, "query_string": "product_id=2"}
                for delivery in gift_requests
            )
        )

        gifts = collect_sorted_tuples(
            warehouse.read(shop_handlers.GIFT_ORDERS), "email", "customer_id"
        )
        assert gifts == [(ada, 11), (bo, 13), (cy, 12), (di, 15), (ed, 0)]

    def test_payment_shifts_for_same_subscription_are_queued_in_delivery_order(
        self, process, warehouse
    ):
        due_dates = ["2024-03-20T08:00:00", "2024-03-10T08:00:00"]
        subscription = {"id": 9, "payment_method_title": "Bancontact"}
        process(
            *(
                event(
                    "move_next_payment_date",
                    next_payment_date_gmt=due_date,
                    **subscription,
                )
                for due_date in due_dates
            )
        )
        queued_dates = [
            update["next_payment_date"]
            for _, _, update in get_queued_calls(warehouse, shop_handlers.SHOP_OUTBOX)
        ]
        assert queued_dates == ["2024-03-13 08:00:00", "2024-03-03 08:00:00"]

    def test_unknown_invalid_and_unsigned_deliveries_are_dead_lettered(
        self, process, warehouse
    ):
        # Dummy signing key, used only in this test.
        secret = "made-up-key"
        tag_event = event("add_abo_tag", status="active")
        signature = base64.b64encode(
            hmac.digest(secret.encode(), tag_event["body"].encode(), "sha256")
        ).decode()
        ping = {"route": "add_product", "body": "ping"}
        unverified_events = [
            event("elsewhere"),
            ping,
            event("add_ac_product_tag", billing={}),
        ]
        process(
            {**tag_event, "signature": signature},
            tag_event,
            *unverified_events,
            verify=["add_abo_tag"],
            secret=secret,
        )

        outcomes = [
            outcome
            for _, outcome in collect_sorted_tuples(
                warehouse.read(WEBHOOK_LOG), "delivery_id", "outcome"
            )
        ]
        assert outcomes == [
            "dispatched",
            "bad_signature",
            "unknown_route",
            "invalid_payload",
            "no_email",
        ]
        assert [
            fault
            for _, fault in collect_sorted_tuples(
                warehouse.read(DEAD_LETTERS), "delivery_id", "fault"
            )
        ] == outcomes[1:4]
        assert collect_sorted_tuples(
            warehouse.read(crm_handlers.SUBSCRIBER_TAGS), "deliveries"
        ) == [(1,)]

    @pytest.mark.parametrize(
        "options",
        [{"verify": ["add_abo_tag"]}, {"verify": ["typo"], "secret": "made-up"}],
    )
    def test_rejects_invalid_signature_verification_options(self, process, options):
        with pytest.raises(ValueError):
            process(**options)


def test_custom_handler_failure_causes_no_data_loss(folder, warehouse):
    refunds_table = Table("refunds", "delivery_id bigint")
    pending_errors = ["The shop is down"]

    def record_refunds(run: Run, batch: HandlerBatch) -> None:
        run.append(refunds_table, batch.dispatched)
        if pending_errors:
            raise ConnectionError(pending_errors.pop())

    def run_processor() -> None:
        routes = [Route("refund", (record_refunds,), acts_on={"status": ["refunded"]})]
        deliveries_df = folder.landing.stream("webhook_deliveries")
        start_processor(
            warehouse, folder.landing, deliveries_df, routes
        ).awaitTermination()

    folder.add(
        "webhook_deliveries",
        event("refund", status="refunded"),
        event("refund", status="completed"),
    )
    with pytest.raises(StreamingQueryException, match="The shop is down"):
        run_processor()
    assert (
        warehouse.read(WEBHOOK_LOG).isEmpty()
        and warehouse.read(refunds_table).isEmpty()
    )
    run_processor()
    assert (
        warehouse.read(WEBHOOK_LOG).count(),
        warehouse.read(refunds_table).count(),
    ) == (2, 1)


def test_micro_batch_is_retried_after_write_conflict(spark, folder, warehouse):
    ids_table = Table("ids", "id bigint")
    concurrent_writes = [spark.range(1)]

    def write_batch(run: Run, batch_df: DataFrame) -> None:
        run.append(ids_table, batch_df)
        if concurrent_writes:
            warehouse.execute(Run.append, ids_table, concurrent_writes.pop())

    folder.add("order_docs", {"id": 7})
    start_stream(
        warehouse, "copy_ids", folder.landing.stream("order_docs"), write_batch
    ).awaitTermination()
    assert collect_sorted_tuples(warehouse.read(ids_table)) == [(0,), (7,)]


def test_running_stream_compacts_small_folders(folder, warehouse, monkeypatch):
    monkeypatch.setattr("tillworks.streaming.batches.COMPACT_EVERY", 5)
    for run_id in (1, 2, 1, 3):
        folder.add("monitor_runs", {"run_id": run_id, "monitor": "system"})
    monitors.raise_alerts(
        warehouse, folder.landing.stream("monitor_runs", files_per_batch=1)
    ).awaitTermination()

    assert collect_sorted_tuples(warehouse.read(ALERTS), "run_id") == [(1,), (2,), (3,)]
    assert len(warehouse.version().tables[ALERTS.name].folders()) == 1


def test_late_samples_are_not_dropped_after_future_dated_sample(
    spark, folder, warehouse
):
    for readings in ([(0, 10)], [(365, 1)], [(-60, 5), (0, 20), (0, None), (0, 40)]):
        runs = (
            {"started_at": LATEST + timedelta(days), "cpu_percent": cpu}
            for days, cpu in readings
        )
        folder.add("monitor_runs", *({"monitor": "system", **run} for run in runs))
        monitors.average_system_samples(
            warehouse, folder.landing.stream("monitor_runs")
        ).awaitTermination()

    streamed_df = warehouse.read(monitors.SYSTEM_DAILY_STATS)
    batch_df = system_daily_stats(spark, str(folder.path))
    vm_stats = collect_sorted_tuples(
        streamed_df.filter("monitor_type = 'vm_health'"),
        "window_start",
        "samples",
        "avg_cpu",
    )
    assert [(samples, str(cpu)) for _, samples, cpu in vm_stats] == [
        (1, "5.00"),
        (4, "23.33"),
        (1, "1.00"),
    ]
    assert collect_sorted_tuples(
        streamed_df, *batch_df.columns
    ) == collect_sorted_tuples(batch_df)


def test_stream_and_correction_job_share_wide_orders_table(folder, warehouse):
    def stream_order(fetch_id: int, status: str, fetched_at: datetime) -> None:
        folder.add(
            "order_docs",
            {"fetch_id": fetch_id, "id": 1, "status": status, "fetched_at": fetched_at},
        )
        orders.merge_orders(
            warehouse, folder.landing.stream("order_docs")
        ).awaitTermination()

    stream_order(10, "completed", LATEST)
    warehouse.execute(correct_orders, folder.landing)
    stream_order(5, "pending", EARLIER)
    assert collect_sorted_tuples(
        warehouse.read(orders.STREAMED_ORDERS), "fetch_id", "status", "fetches"
    ) == [(10, "completed", 2)]
    warehouse.execute(correct_orders, folder.landing.before(LATEST))
    assert collect_sorted_tuples(
        warehouse.read(orders.STREAMED_ORDERS), "fetch_id", "status", "fetches"
    ) == [(10, "completed", 2)]


def test_bytes_written_are_independent_of_state_size(spark, tmp_path):
    def measure_bytes_for_ten_events(num_contacts: int) -> int:
        folder = LandingFolder(spark, tmp_path / f"landing{num_contacts}")
        root = tmp_path / f"warehouse{num_contacts}"
        folder.add(
            "crm_contacts",
            *(
                {"contact_id": id, "email": f"{id}@example.com"}
                for id in range(num_contacts)
            ),
        )
        payload = {
            "status": "active",
            "line_items": [{"meta_data": [{"key": "_bump_purchase"}]}],
        }
        sizes = []
        for ids in (range(num_contacts), range(0, num_contacts, num_contacts // 5)):
            contact_routes = product(
                ids, ("increase_ac_abo_field", "update_ac_product_fields")
            )
            events = (
                event(route, id, billing={"email": f"{id}@example.com"}, **payload)
                for id, route in contact_routes
            )
            folder.add("webhook_deliveries", *events)
            deliveries_df = folder.landing.stream("webhook_deliveries")
            process_deliveries(
                Warehouse(spark, str(root)), folder.landing, deliveries_df
            ).awaitTermination()
            sizes.append(sum(file.stat().st_size for file in root.rglob("*.parquet")))
        return sizes[1] - sizes[0]

    assert measure_bytes_for_ten_events(10_000) == pytest.approx(
        measure_bytes_for_ten_events(1000), rel=0.1
    )


def test_daily_monitoring_window_ends_at_9am(folder, warehouse):
    start_times = [datetime(2025, 3, 19, 8, 59, 59), datetime(2025, 3, 19, 9)]
    folder.add(
        "monitor_runs",
        *(
            {"monitor": "webhooks", "started_at": start, "list_code": 401}
            for start in start_times
        ),
    )
    monitors.count_webhook_checks(
        warehouse, folder.landing.stream("monitor_runs")
    ).awaitTermination()
    daily_stats = collect_sorted_tuples(
        warehouse.read(monitors.WEBHOOK_DAILY_STATS),
        "window_start",
        "webhook_name",
        "errors",
    )
    assert daily_stats == [
        (datetime(2025, 3, 18, 9), "API_ERROR", 1),
        (datetime(2025, 3, 19, 9), "API_ERROR", 1),
    ]
