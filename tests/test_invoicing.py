"""Tests for invoice generation, VAT calculation and matching product batches to invoice lines."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import get_queued_calls, collect_sorted_tuples
from tillworks.plans.invoicing import invoices, queries
from tillworks.sinks.outbox import NOTIFICATION_OUTBOX


def make_order(id: int, **fields) -> dict:
    return {
        "id": id,
        "status": "completed",
        "customer_id": 2,
        "date_created": "2024-12-31T23:59:59",
        **fields,
    }


def make_stock_response(sku: str, description: str) -> dict:
    return {
        "resource": "product_stock",
        "body": json.dumps({"Sku": sku, "Description": description}),
    }


def batches(*sku_title_pairs: tuple[str, str]) -> dict:
    lines = [
        {"Sku": sku, "BatchContent": {"Title": title}} for sku, title in sku_title_pairs
    ]
    return {
        "resource": "order_batches",
        "order_id": 1,
        "body": json.dumps({"BatchLines": lines}),
    }


def test_vat_is_derived_from_gross_total_by_country(folder, warehouse):
    totals = [
        ("NL", "109.00"),
        ("BE", "53"),
        ("DE", "50"),
        ("nl", "109"),
        ("NL", "-0.06"),
    ]
    folder.add(
        "order_docs",
        *(
            make_order(id, billing={"country": c}, total=total)
            for id, (c, total) in enumerate(totals)
        )
    )
    warehouse.execute(
        invoices.invoice_orders, folder.landing, order_ids=[0, 1, 2, 3, 4, 4, 99]
    )

    assert collect_sorted_tuples(
        warehouse.read(invoices.INVOICES), "invoice_number", "country_name", "vat"
    ) == [
        (0, "Nederland", 9),
        (1, "België", 3),
        (2, "DE", 0),
        (3, "nl", 0),
        (4, "Nederland", Decimal("0.00")),
    ]
    assert collect_sorted_tuples(warehouse.read(invoices.UNKNOWN_ORDERS)) == [(99,)]


def test_monthly_run_invoices_previous_month_orders_once(folder, warehouse):
    roles = {1: "subscriber", 2: "customer", 3: "customer"}
    folder.add(
        "customer_docs",
        *(
            {"id": id, "role": role, "email": "Ada@example.com"}
            for id, role in roles.items()
        )
    )
    billing = {
        "first_name": "anne-marie",
        "last_name": "o'neil",
        "address_1": "laan 12a",
    }
    folder.add(
        "order_docs",
        make_order(
            1,
            billing=billing,
            line_items=[
                {"name": "kombucha 4x", "subtotal": "1.10"},
                {"subtotal": "2.20"},
            ],
        ),
        make_order(2, date_created="2025-01-01T00:00:00"),
        make_order(3, status="processing"),
        make_order(4, customer_id=1),
    )
    emails = [" ada@example.com", "ADA@example.com", "nobody@example.com"]
    for run_date in (date(2025, 1, 2), date(2025, 1, 31)):
        warehouse.execute(
            invoices.invoice_last_month,
            folder.landing,
            run_date,
            emails,
            mail_to="books@example.com",
        )

    headers = collect_sorted_tuples(
        warehouse.read(invoices.INVOICES),
        "invoice_date",
        "customer_name",
        "address",
        "subtotal",
    )
    assert headers == [("31-12-2024", "Anne-Marie O'Neil", "Laan 12A", Decimal("3.30"))]
    assert collect_sorted_tuples(
        warehouse.read(invoices.INVOICE_LINES), "line_no", "description"
    ) == [(1, "Kombucha 4X"), (2, "")]
    assert collect_sorted_tuples(warehouse.read(invoices.UNKNOWN_ACCOUNTS)) == [
        ("nobody@example.com",)
    ]
    assert [
        payload["invoice_number"]
        for _, _, payload in get_queued_calls(warehouse, NOTIFICATION_OUTBOX)
    ] == [1]


def test_invoice_line_matches_batch_with_most_similar_description(folder, warehouse):
    folder.add(
        "provider_responses",
        make_stock_response("K", "Kombucha Original"),
        make_stock_response("W", "Waterkefir Original"),
    )
    error_response = {
        "resource": "order_batches",
        "order_id": 1,
        "body": "<html>502</html>",
    }
    latest = batches(("K", "k-1"), ("W", "w-1"), ("K", "k-2"), ("unknown", "u-1"))
    folder.add("provider_responses", batches(("K", "outdated")), latest, error_response)
    names = ["WATERKEFIR", "Kombuxha", "original", "zzz", ""]
    folder.add(
        "order_docs", make_order(1, line_items=[{"name": name} for name in names])
    )
    warehouse.execute(invoices.invoice_orders, folder.landing, order_ids=[1])

    lines = warehouse.read(invoices.INVOICE_LINES).orderBy("line_no").collect()
    assert [line.batch for line in lines] == ["w-1", "k-2", "k-2", None, None]
    assert [line.score for line in lines] == pytest.approx([100, 87.5, 100, 0, 0])


def test_full_run_invoices_each_order_once_and_scans_each_input_once(
    folder, warehouse, as_if_large, run_plans
):
    folder.add(
        "customer_docs", {"id": 2, "role": "customer", "email": "ada@example.com"}
    )
    lines = [{"name": "kombucha"}, {"name": "zzz"}]
    folder.add(
        "order_docs",
        make_order(1, line_items=lines),
        make_order(2),
        make_order(3, status="pending", line_items=lines[:1]),
    )
    folder.add(
        "provider_responses",
        make_stock_response("K", "Kombucha Original"),
        batches(("K", "k-1")),
    )
    for _ in range(2):
        run_plans.clear()
        warehouse.execute(
            invoices.invoice_all_due,
            folder.landing,
            date(2025, 1, 2),
            ["ada@example.com"],
            [1, 3, 9],
        )

    assert "".join(run_plans).count("FileScan parquet [response_id") == 2
    assert sum("FileScan parquet [fetch_id" in plan for plan in run_plans) == 3
    invoices_df = invoices.assemble_invoices(
        warehouse.read(invoices.INVOICES), warehouse.read(invoices.INVOICE_LINES)
    )
    assert collect_sorted_tuples(
        invoices_df,
        "invoice_number",
        "origin",
        "account_email",
        "lines.batch",
        "lines_without_batch",
    ) == [
        (1, "both", "ada@example.com", ["k-1", None], 1),
        (2, "monthly", "ada@example.com", [], 0),
        (3, "listed", None, [None], 1),
    ]
    assert collect_sorted_tuples(warehouse.read(invoices.LINES_WITHOUT_BATCH)) == [
        (1, 2, "Zzz"),
        (3, 1, "Kombucha"),
    ]
    assert collect_sorted_tuples(warehouse.read(invoices.UNKNOWN_ORDERS)) == [(9,)]


def test_recall_trace_includes_all_orders_for_batch(spark, folder):
    folder.add(
        "order_docs",
        make_order(
            1, billing={"email": " Ada@example.com"}, shipping={"country": "NL"}
        ),
    )
    busy_response = {
        "resource": "order_batches",
        "order_id": 1,
        "body": '{"Message": "Busy"}',
    }
    latest = batches((" K", "k-1 "), ("K", "k-1"), ("K", " "))
    folder.add(
        "provider_responses",
        batches(("K", "outdated")),
        latest,
        busy_response,
        {**latest, "order_id": 7},
    )
    assert collect_sorted_tuples(
        queries.batch_recall_trace(spark, str(folder.path))
    ) == [
        (
            "K",
            "k-1",
            1,
            True,
            "ada@example.com",
            datetime(2024, 12, 31, 23, 59, 59),
            None,
            "NL",
            2,
            1,
        ),
        ("K", "k-1", 7, False, None, None, None, None, 2, 1),
    ]
