"""Tests for customer service jobs: serving tables, search, edits and fulfilment."""

import json
import re
from datetime import date, datetime

import pytest

from tests.support import (
    EARLIER,
    LATEST,
    create_df,
    get_latest_counts,
    get_queued_calls,
    collect_sorted_tuples,
)
from tillworks.plans.service import (
    desk,
    edits,
    fulfilment,
    queries,
    replica,
    search,
    serving,
)
from tillworks.plans.wide.merges import backfill_subscriptions, correct_orders
from tillworks.plans.wide.tables import WIDE_ORDERS
from tillworks.sinks.run import Run

ADDRESS = {
    "first_name": "Ada",
    "last_name": "de Vries",
    "address_1": "Kerkstraat 12 A",
    "city": "Ede",
    "postcode": "1234 AB",
    "country": "NL",
}


class TestServingCopy:
    @pytest.fixture(autouse=True)
    def wide_orders(self, folder, warehouse):
        lines = [{"name": "Kombucha", "quantity": 2}, {"name": "Gember"}]
        orders = [
            {"id": id, "date_created": f"2025-01-0{id}", "line_items": lines}
            for id in (1, 2, 3)
        ]
        folder.add("order_docs", *orders, {"id": 4})
        warehouse.execute(correct_orders, folder.landing)

    def test_publishes_latest_orders_with_all_line_items_as_json(self, warehouse):
        warehouse.execute(serving.sync_orders, limit=2)
        published = collect_sorted_tuples(
            warehouse.read(serving.SERVING_ORDERS), "id", "line_items"
        )
        assert [id for id, _ in published] == [2, 3]
        assert json.loads(published[0][1]) == [
            {"name": "Kombucha", "quantity": 2},
            {"name": "Gember"},
        ]

    def test_empty_wide_table_does_not_overwrite_serving_table(self, warehouse):
        warehouse.execute(serving.sync_orders, limit=None)
        warehouse.execute(
            Run.replace, WIDE_ORDERS, warehouse.read(WIDE_ORDERS).limit(0)
        )
        warehouse.execute(serving.sync_orders)
        assert warehouse.read(serving.SERVING_ORDERS).count() == 4


class TestCustomers:
    @pytest.fixture(autouse=True)
    def ada_and_bo(self, folder):
        ada = {"first_name": "Ada", "last_name": "Bos", "email": " Ada@example.com"}
        billing_terms = {
            "billing_interval": 2,
            "billing_period": "week",
            "total": "30",
            "next_payment_date_gmt": "2025-04-01",
        }
        subscriptions = [
            (1, "active", ada),
            (2, "paused", ada),
            (3, "on-hold", {"email": "bo@example.com"}),
        ]
        folder.add(
            "subscription_docs",
            *(
                {"id": i, "status": s, "billing": b, **billing_terms}
                for i, s, b in subscriptions
            ),
        )
        order = {"billing": {**ada, "email": "ada@EXAMPLE.com"}, "total": "10"}
        lines = [{"name": "Gember"}]
        folder.add(
            "order_docs",
            {
                "id": 11,
                "status": "completed",
                "date_created": "2025-02-01",
                "line_items": lines,
                **order,
            },
            {"id": 12, "status": "failed", "date_created": "2025-03-02", **order},
        )

    def test_populates_screens_from_serving_tables_only(
        self, folder, warehouse, run_plans
    ):
        for job in (backfill_subscriptions, correct_orders):
            warehouse.execute(job, folder.landing)
        warehouse.execute(serving.sync_serving_copy)
        searches = [
            ("subscription_name", "BOS"),
            ("order_email", "ada@example.com"),
            ("order_name", "nobody"),
        ]
        view_requests = (
            {"kind": "view_subscription", "subscription_id": id} for id in (3, 3, 9)
        )
        folder.add(
            "service_requests",
            *({"kind": kind, "term": term} for kind, term in searches),
            *view_requests,
        )
        run_plans.clear()
        warehouse.execute(desk.answer_lookups, folder.landing)
        warehouse.execute(desk.fill_home_screen, date(2025, 3, 20))

        assert not [plan for plan in run_plans if "fetch_id" in plan]
        assert collect_sorted_tuples(
            warehouse.read(desk.LOOKUP_RESULTS).drop("kind")
        ) == [
            ("3", 1, 3, None, "Gepauzeerd", 30, "2 weken", None, None),
            (
                "BOS",
                1,
                2,
                "Ada Bos",
                "paused",
                None,
                "2 weken",
                datetime(2025, 3, 2),
                None,
            ),
            (
                "BOS",
                2,
                1,
                "Ada Bos",
                "Actief",
                30,
                "2 weken",
                datetime(2025, 3, 2),
                None,
            ),
            ("ada@example.com", 1, 12, "Ada Bos", "Mislukt", 10, None, None, []),
            (
                "ada@example.com",
                2,
                11,
                "Ada Bos",
                "Voltooid",
                10,
                None,
                None,
                [("Gember", None)],
            ),
        ]
        assert collect_sorted_tuples(warehouse.read(desk.EMPTY_LOOKUPS)) == [
            ("order_name", "nobody"),
            ("view_subscription", "9"),
        ]
        page_df = warehouse.read(desk.SUBSCRIPTION_PAGE)
        assert collect_sorted_tuples(page_df, "status_display") == [
            ("Actief",),
            ("On-hold",),
            ("paused",),
        ]
        assert collect_sorted_tuples(warehouse.read(desk.ORDER_PAGE), "record_id") == [
            (11,),
            (12,),
        ]
        assert collect_sorted_tuples(warehouse.read(desk.HOME_FIGURES)) == [
            ("active_subscriptions", 1, 30),
            ("on_hold_subscriptions", 1, 30),
            ("orders_this_month", 1, 10),
            ("subscriptions", 3, 60),
        ]

    def test_returns_one_overview_row_per_customer_and_one_row_per_record(
        self, spark, folder
    ):
        folder.add(
            "order_costs",
            *({"order_id": id, "cost": 4, "revenue": 10} for id in (11, 12)),
        )
        folder.add(
            "crm_contacts",
            *({"contact_id": id, "email": "ADA@example.com"} for id in (8, 7)),
        )
        first_order_at = datetime(2025, 2, 1)
        last_order_at = datetime(2025, 3, 2)
        next_payment_at = datetime(2025, 4, 1)
        assert collect_sorted_tuples(
            queries.customer_overview(spark, str(folder.path))
        ) == [
            (
                "ada@example.com",
                2,
                first_order_at,
                last_order_at,
                1,
                10,
                1,
                6,
                2,
                1,
                next_payment_at,
                7,
            ),
            ("bo@example.com", 0, None, None, 0, 0, 0, None, 1, 0, None, None),
        ]
        ada_records_df = queries.customer_records(spark, str(folder.path)).filter(
            "email = 'ada@example.com'"
        )
        assert collect_sorted_tuples(ada_records_df, "record_id") == [
            (1,),
            (2,),
            (11,),
            (12,),
        ]

    def test_search_deduplicates_orders_once(
        self, spark, folder, as_if_large, run_plans
    ):
        assert (
            len(
                queries.search_orders(
                    spark, str(folder.path), ["ada@example.com"], ["bos"]
                ).collect()
            )
            == 4
        )
        assert len(re.findall(r"FileScan parquet \[fetch_id", "".join(run_plans))) == 1


def test_import_margins_truncates_table_when_source_is_empty(folder, warehouse, spark):
    warehouse.execute(
        Run.append, serving.ORDER_MARGINS, create_df(spark, "order_id bigint", [(1,)])
    )
    warehouse.execute(serving.import_margins, folder.landing)
    assert warehouse.read(serving.ORDER_MARGINS).isEmpty()
    assert get_latest_counts(warehouse, serving.ORDER_MARGINS) == {"written": 0}


def test_converts_flat_rows_to_nested_documents(spark):
    legacy_lines_json = (
        '[{"name": ["A", "B"], "quantity": ["2", 3]}, {"name": [], "quantity": 1.5}]'
    )
    schema = "billing_city string, billing_period string, shipping_city string, line_items string, meta_data string"
    # Synthetic test data: the second row's JSON is deliberately malformed.
    flat_df = create_df(
        spark,
        schema,
        [
            ("Ede", "week", "", legacy_lines_json, '[{"key": "k", "value": 1}]'),
            ("", "", "", "[{", ""),
        ],
    )
    nested_df = replica.to_nested_documents(flat_df)
    assert collect_sorted_tuples(
        nested_df,
        "billing_period",
        "billing.city",
        "shipping",
        "line_items",
        "meta_data",
    ) == [
        ("", None, (None,), [], []),
        ("week", "Ede", (None,), [("A", 2), (None, None)], [("k", "1")]),
    ]


class TestSearch:
    @pytest.fixture
    def people(self, spark):
        contacts = [
            ("Anna Maria", "de Vries", "100%@example.com"),
            ("ANNA", None, "a_b@example.com"),
            ("Bo", "Anna", None),
        ]
        billing_records = [
            dict(zip(("first_name", "last_name", "email"), contact, strict=True))
            for contact in contacts
        ]
        return create_df(
            spark,
            "subscription_docs",
            [
                {"id": id, "billing": billing}
                for id, billing in enumerate(billing_records, 1)
            ],
        )

    @pytest.mark.parametrize(
        ("kind", "term", "ids"),
        [
            ("subscription_name", " anna ", [1, 2, 3]),
            ("subscription_name", "maria   DE vries", [1]),
            ("subscription_name", "vries anna", []),
            ("subscription_email", "%", [1]),
            ("subscription_email", "_", [2]),
            ("subscription_email", " ", []),
        ],
    )
    def test_terms_are_literal_and_case_insensitive(
        self, spark, people, kind, term, ids
    ):
        requests_df = create_df(
            spark, "service_requests", [{"kind": kind, "term": term}] * 2
        )
        assert [
            id
            for (id,) in collect_sorted_tuples(
                search.search_subscriptions(people, requests_df), "subscription_id"
            )
        ] == ids

    def test_email_suggestions_are_correct_with_thousands_of_terms(self, spark, people):
        terms = ["a_", "A_B", "100", *(f"nobody{index}" for index in range(3000))]
        requests_df = create_df(
            spark,
            "service_requests",
            [{"kind": "email_prefix", "term": term} for term in terms],
        )
        suggestions = collect_sorted_tuples(
            search.suggest_emails(people, requests_df), "term", "email"
        )
        assert suggestions == [
            ("100", "100%@example.com"),
            ("A_B", "a_b@example.com"),
            ("a_", "a_b@example.com"),
        ]


class TestGivenTermsAndIds:
    @pytest.fixture(autouse=True)
    def two_customers(self, folder):
        for id, name in enumerate(("Ada", "Bo"), 1):
            billing = {"first_name": name, "email": f"{name}@example.com"}
            folder.add("subscription_docs", {"id": id, "billing": billing})
            folder.add("order_docs", {"id": 10 * id, "billing": billing})
            folder.add("product_docs", {"id": 100 * id, "name": f"Box for {name}"})
        kinds = (
            "subscription_name",
            "order_name",
            "product_search",
            "email_prefix",
            "view_subscription",
        )
        folder.add(
            "service_requests",
            *({"kind": kind, "term": "ada", "subscription_id": 1} for kind in kinds),
        )

    @pytest.mark.parametrize(
        ("query", "given", "column", "expected"),
        [
            (
                queries.search_subscriptions,
                {"emails": ["bo@"], "names": ["BO"]},
                "subscription_id",
                [2, 2],
            ),
            (
                queries.search_orders,
                {"emails": ["bo@example.com", "ada@"]},
                "order_id",
                [20],
            ),
            (queries.search_products, {"terms": ["for bo"]}, "product_id", [200]),
            (
                queries.email_suggestions,
                {"prefixes": ["bo"]},
                "email",
                ["Bo@example.com"],
            ),
            (
                queries.subscription_cards,
                {"subscription_ids": [2, 2, 9]},
                "subscription_id",
                [2],
            ),
            (
                queries.subscription_order_history,
                {"subscription_ids": [2, 9]},
                "order_id",
                [20],
            ),
            (queries.order_details, {"order_ids": [20, 9]}, "subscription_ids", [[2]]),
        ],
    )
    def test_explicit_arguments_override_landed_requests(
        self, spark, folder, query, given, column, expected
    ):
        assert collect_sorted_tuples(
            query(spark, str(folder.path), **given), column
        ) == list(zip(expected))


def test_order_page_matches_same_page_of_full_listing(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    expected_df = (
        queries.order_listing(spark, data_dir).filter("page = 77").orderBy("row_no")
    )
    assert (
        queries.order_page(spark, data_dir, 77).select("order_id").collect()
        == expected_df.select("order_id").collect()
    )


class TestEdits:
    @pytest.fixture(autouse=True)
    def subscription(self, folder):
        lines = [
            {"id": 51, "product_id": 1, "quantity": 1},
            {"id": 52, "product_id": 2, "quantity": 1},
        ]
        folder.add(
            "subscription_docs",
            {"id": 5, "line_items": lines, "shipping_lines": [{"id": 9}]},
        )

    @staticmethod
    def ask(folder, kind: str, *requests: dict) -> None:
        folder.add(
            "service_requests",
            *({"kind": kind, "subscription_id": 5, **request} for request in requests),
        )

    def test_queues_latest_valid_value_of_each_field_once(self, folder, warehouse):
        self.ask(
            folder,
            "edit_schedule",
            {"status": "on-hold", "next_payment_date": "2025-04-01"},
            {"billing_interval": 4, "next_payment_date": "2025-04-31", "status": ""},
            {"subscription_id": 6, "status": "active"},
        )
        for _ in range(2):
            warehouse.execute(edits.apply_schedule_edits, folder.landing)

        schedule = {
            "billing_interval": 4,
            "billing_period": "week",
            "next_payment_date": "2025-04-01 00:00:00",
        }
        calls = get_queued_calls(warehouse, edits.SUBSCRIPTION_OUTBOX)
        assert calls == [("PUT", "subscriptions/5", {"status": "on-hold", **schedule})]
        rejected = collect_sorted_tuples(
            warehouse.rejects(edits.SCHEDULE_EDITS), "subscription_id", "reasons"
        )
        assert rejected == [(6, ["unknown_subscription"])] * 2

    def test_since_excludes_earlier_requests(self, folder, warehouse):
        self.ask(
            folder,
            "edit_schedule",
            {"status": "on-hold", "requested_at": EARLIER},
            {"expiry_date": "2025-05-01"},
        )
        warehouse.execute(edits.apply_edits, folder.landing, since=LATEST)
        updates = [
            update
            for _, _, update in get_queued_calls(warehouse, edits.SUBSCRIPTION_OUTBOX)
        ]
        assert updates == [{"end_date": "2025-05-01 00:00:00"}]

    def test_queues_only_latest_complete_address_per_address_type(
        self, folder, warehouse
    ):
        new_address = {**ADDRESS, "city": "Epe"}
        self.ask(
            folder,
            "edit_address",
            {"shipping": ADDRESS},
            {"shipping": new_address, "billing": ADDRESS},
        )
        outcomes_df = warehouse.execute(edits.apply_address_edits, folder.landing)

        assert collect_sorted_tuples(
            outcomes_df, "side", "outcome", "missing_fields"
        ) == [
            ("billing", "invalid", ["email"]),
            ("shipping", "applied", []),
            ("shipping", "superseded", []),
        ]
        expected_address = {**new_address, "company": "", "address_2": "", "state": ""}
        assert get_queued_calls(warehouse, edits.SUBSCRIPTION_OUTBOX) == [
            ("PUT", "subscriptions/5", {"shipping": expected_address})
        ]

    def test_requested_product_list_produces_single_update(self, folder, warehouse):
        requested_products = [
            {"product_id": 2, "quantity": 3, "price": "10"},
            {"product_id": 3, "quantity": 1, "price": "5"},
        ]
        shipping = [{"total": "4.95"}]
        self.ask(
            folder,
            "edit_products",
            {"products": requested_products * 2, "shipping_lines": shipping},
            {"products": []},
        )
        warehouse.execute(edits.apply_product_edits, folder.landing)

        ((_, _, update),) = get_queued_calls(warehouse, edits.SUBSCRIPTION_OUTBOX)
        lines = [
            (line.get("id"), line["product_id"], line["quantity"], line["total"])
            for line in update["line_items"]
        ]
        assert lines == [(51, 1, 0, "0.00"), (52, 2, 3, "30.00"), (None, 3, 1, "5.00")]
        flat_rate = {
            "id": 9,
            "method_id": "flat_rate",
            "method_title": "Verzendkosten",
            "total": "4.95",
        }
        assert update["shipping_lines"] == [flat_rate]
        assert collect_sorted_tuples(
            warehouse.rejects(edits.PRODUCT_EDITS), "reasons"
        ) == [(["no_products"],)]

    def test_queues_schedule_address_and_product_edits(self, spark, folder):
        self.ask(
            folder,
            "edit_schedule",
            {"status": "active", "expiry_date": "2025-06-01", "expiry_time": "12:30"},
        )
        self.ask(folder, "edit_address", {"shipping": ADDRESS})
        self.ask(
            folder,
            "edit_products",
            {"products": [{"product_id": 1, "quantity": 2, "price": "7.25"}]},
        )
        calls = collect_sorted_tuples(
            queries.queued_subscription_updates(spark, str(folder.path)),
            "method",
            "resource",
            "payload",
        )

        lines = [
            {
                "id": 51,
                "product_id": 1,
                "quantity": 2,
                "subtotal": "14.50",
                "total": "14.50",
            },
            {
                "id": 52,
                "product_id": 2,
                "quantity": 0,
                "subtotal": "0.00",
                "total": "0.00",
            },
        ]
        assert {call[:2] for call in calls} == {("PUT", "subscriptions/5")}
        assert [json.loads(payload) for _, _, payload in calls] == [
            {"line_items": lines, "shipping_lines": [{"id": 9, "total": "0.00"}]},
            {"shipping": {**ADDRESS, "company": "", "address_2": "", "state": ""}},
            {"status": "active", "end_date": "2025-06-01 12:30:00"},
        ]


class TestFulfilment:
    @pytest.fixture(autouse=True)
    def requested_orders(self, folder):
        billing = {**ADDRESS, "company": "Example BV"}
        pending_order = {
            "status": "pending",
            "shipping": ADDRESS,
            "billing": billing,
            "line_items": [{"quantity": 2}],
        }
        provider_metadata = [{"key": fulfilment.PROVIDER_ID_KEY, "value": "77"}]
        orders = [
            pending_order,
            {**pending_order, "status": "completed"},
            {**pending_order, "meta_data": provider_metadata},
        ]
        folder.add(
            "order_docs", *({"id": id, **order} for id, order in enumerate(orders, 1))
        )
        requested_shipments = [
            (1, "2025-03-17"),
            (1, "soon"),
            (1, "2025-03-21"),
            (1, None),
            (2, None),
            (3, None),
            (4, None),
        ]
        requests = (
            {"kind": "forward_order", "order_id": id, "shipment_date": day}
            for id, day in requested_shipments
        )
        folder.add("service_requests", *requests)

    def test_reports_first_failed_eligibility_check_per_request(self, spark, folder):
        requests = (
            queries.fulfilment_eligibility(spark, str(folder.path))
            .orderBy("request_id")
            .collect()
        )
        first_order_outcomes = [
            "past_date",
            "bad_date",
            "eligible",
            "already_forwarded",
        ]
        other_order_outcomes = ["wrong_status", "already_forwarded", "unknown_order"]
        assert [
            request.outcome for request in requests
        ] == first_order_outcomes + other_order_outcomes

    def test_forward_orders_is_idempotent(self, folder, warehouse):
        for _ in range(2):
            warehouse.execute(fulfilment.forward_orders, folder.landing)

        ((method, _, shipment),) = get_queued_calls(
            warehouse, fulfilment.FULFILMENT_OUTBOX
        )
        assert (method, shipment["WebshopOrderId"]) == ("POST", "1")
        assert shipment["PlannedShipmentDate"] == "2025-03-21T22:00:00.000Z"
        assert shipment["Lines"] == [{"Sku": "", "OrderedQuantity": 2}]
        assert shipment["ConsumerDetails"]["B2B"]
        delivery_address = list(shipment["ConsumerDetails"]["DeliveryAddress"].values())
        assert delivery_address == [
            "Ada",
            "de Vries",
            "Kerkstraat",
            "12",
            "A",
            "1234 AB",
            "Ede",
            "NL",
        ]
        ((_, resource, order_update),) = get_queued_calls(
            warehouse, fulfilment.ORDER_OUTBOX
        )
        assert resource == "orders/1"
        assert [entry["value"] for entry in order_update["meta_data"]] == [
            "1",
            "blocked",
            "2025-03-21",
        ]

    def test_adds_tracking_columns_once_and_populates_them_for_forwarded_orders(
        self, folder, warehouse
    ):
        warehouse.execute(correct_orders, folder.landing)
        warehouse.execute(serving.sync_orders)
        warehouse.execute(fulfilment.forward_orders, folder.landing)
        for expected_written in (1, 0):
            warehouse.execute(fulfilment.mark_forwarded)
            assert (
                get_latest_counts(warehouse, serving.SERVING_ORDERS)["written"]
                == expected_written
            )

        orders_df = warehouse.read(serving.SERVING_ORDERS)
        assert len(orders_df.columns) == len(serving.SERVING_ORDERS.schema) + 12
        tracking = collect_sorted_tuples(
            orders_df,
            "id",
            "fulfilment_status",
            "fulfilment_ship_date",
            "shipping_city",
        )
        assert tracking == [
            (1, "blocked", date(2025, 3, 21), "Ede"),
            (2, None, None, None),
            (3, None, None, None),
        ]
