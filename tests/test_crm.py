"""Tests for CRM contact updates derived from orders and subscriptions."""

import json
from datetime import timedelta

import pytest

from tests.support import LATEST, create_df, collect_sorted_tuples
from tillworks.plans.crm import products, queries, subscriptions

LINES_SCHEMA = """delivery_id bigint, contact_id bigint, received_at timestamp_ntz, line_no int, quantity bigint,
    category string, family string, pack_size int, discounted boolean, bump boolean, upsell boolean"""


def create_lines_df(spark, *lines: dict):
    defaults = {
        "delivery_id": 1,
        "contact_id": 1,
        "quantity": 1,
        "discounted": False,
        "bump": False,
        "upsell": False,
    }
    return create_df(
        spark,
        LINES_SCHEMA,
        [
            {**defaults, "line_no": line_no, **line}
            for line_no, line in enumerate(lines, 1)
        ],
    )


@pytest.mark.parametrize(
    ("categories", "tags"),
    [
        ("Challenge Originals Starter Frisdrank", [101, 137]),
        ("Originals Starter Frisdrank", [102, 136, 137]),
        ("Originals Frisdrank Frisdrank Frisdrank", [102, 137]),
        ("Starter Frisdrank", [114, 138]),
        ("Frisdrank", [112]),
        ("Unheard-of", []),
    ],
)
def test_highest_priority_category_determines_tags(spark, categories, tags):
    lines_df = create_lines_df(
        spark, *({"category": category} for category in categories.split()), {}
    )
    assert [
        tag
        for (tag,) in collect_sorted_tuples(
            products.derive_category_tags(lines_df), "tag_id"
        )
    ] == tags


@pytest.mark.parametrize(("use_pack_size", "units"), [(False, 2), (True, 6)])
def test_units_increment_every_applicable_field(spark, use_pack_size, units):
    pack_line = {
        "family": "K4",
        "pack_size": 3,
        "quantity": 2,
        "discounted": True,
        "bump": True,
    }
    increments_df = products.compute_field_increments(
        create_lines_df(spark, pack_line, {"upsell": True}, {}), use_pack_size
    )
    assert collect_sorted_tuples(increments_df, "field", "added") == [
        (8, units),
        (11, units),
        (12, units),
        (22, 0),
    ]


def test_families_are_listed_in_line_order_with_duplicates(spark):
    first_delivery_lines = [
        {"family": "S"},
        {},
        {"family": "K4", "quantity": 0},
        {"family": "S"},
    ]
    lines_df = create_lines_df(
        spark,
        *first_delivery_lines,
        {"delivery_id": 2, "bump": True},
        {"delivery_id": 3},
    )
    assert collect_sorted_tuples(
        products.summarize_ordered_families(lines_df), "delivery_id", "last_ordered"
    ) == [(1, "P_S,P_K4,P_S"), (2, "")]


@pytest.fixture
def contacts(spark):
    def make_contact(id: int, email: str, *counts: str) -> dict:
        return {
            "contact_id": id,
            "email": email,
            "field_values": [{"field": 21, "value": count} for count in counts],
        }

    duplicates = [
        make_contact(2, " Ada@example.com", "1", "7"),
        make_contact(3, "ada@example.com", "9"),
    ]
    return create_df(
        spark,
        "crm_contacts",
        [
            *duplicates,
            make_contact(4, "bo@example.com", " 2"),
            make_contact(5, " ", "3"),
        ],
    )


def test_counter_starts_from_first_contact_value_and_is_clamped_at_zero(
    spark, contacts
):
    decrement = (subscriptions.DECREASE_ROUTE, "expired")
    increment = (subscriptions.INCREASE_ROUTE, "active")
    mismatched = (subscriptions.INCREASE_ROUTE, "expired")
    deliveries = [
        {
            "delivery_id": 100 - minute,
            "received_at": LATEST + timedelta(minutes=minute),
            "route": route,
            "content_type": "application/json",
            "body": json.dumps(
                {"status": status, "billing": {"email": "ADA@example.com"}}
            ),
        }
        for minute, (route, status) in enumerate(
            [decrement, decrement, mismatched, increment]
        )
    ]
    history_df = subscriptions.build_counter_history(
        create_df(spark, "webhook_deliveries", deliveries * 2), contacts
    )
    rows = collect_sorted_tuples(
        history_df, "received_at", "contact_id", "value_before", "value_after"
    )
    assert [row[1:] for row in rows] == [(2, 1, 0), (2, 0, 0), (2, 0, 1)]


def test_detects_counter_drift_with_or_without_matching_contact(spark, contacts):
    statuses = [
        ("ada", "on-hold"),
        ("ada", "cancelled"),
        ("bo", "active"),
        ("cas", "processing"),
    ]
    documents = [
        {"billing": {"email": f"{name}@example.com"}, "status": status}
        for name, status in statuses
    ]
    drift_df = subscriptions.find_counter_drift(
        contacts, create_df(spark, "subscription_docs", documents)
    )
    assert collect_sorted_tuples(drift_df) == [
        ("bo@example.com", 4, 0, 1, -1),
        ("cas@example.com", None, 0, 1, -1),
    ]


def test_reports_missing_events_per_route_for_sold_orders(spark, folder):
    sold = {
        "status": "processing",
        "date_created": "2025-01-19T09:00:01",
        "billing": {"email": "Ada@example.com"},
    }
    too_old = {**sold, "date_created": "2025-01-19T09:00:00"}
    failed = {**sold, "status": "failed"}
    folder.add(
        "order_docs",
        *({"id": id, **order} for id, order in enumerate([sold, too_old, failed], 1)),
    )
    folder.add("crm_contacts", {"contact_id": 7, "email": "ada@example.com"})
    # Synthetic payloads: the second body is intentionally truncated.
    bodies = {products.FIELDS_ROUTE: '{"id": "1"}', products.TAGS_ROUTE: '{"id": 1'}
    deliveries = (
        {"route": route, "content_type": "application/json", "body": body}
        for route, body in bodies.items()
    )
    folder.add("webhook_deliveries", *deliveries)
    missed_df = queries.missed_order_events(spark, str(folder.path)).drop(
        "date_created"
    )
    assert collect_sorted_tuples(missed_df) == [
        (1, "add_ac_product_tag", "ada@example.com", 7)
    ]
