"""Tests for wide table backfills and corrections."""

from decimal import Decimal

from tests.support import EARLIER, LATEST, get_latest_counts, collect_sorted_tuples
from tillworks.defaults import AS_OF
from tillworks.plans.wide import merges
from tillworks.plans.wide.tables import WIDE_ORDERS, WIDE_SUBSCRIPTIONS


def test_wide_tables_have_fifty_columns():
    assert len(WIDE_ORDERS.schema) == len(WIDE_SUBSCRIPTIONS.schema) == 50


def test_backfill_loads_whole_years_and_can_be_rerun(folder, warehouse):
    created_dates = [
        "2021-12-31T23:59:59",
        "2022-01-01T00:00:00",
        "2023-12-31T23:59:59-05:00",
        "2024-01-01",
        None,
    ]
    folder.add(
        "order_docs",
        *(
            {"id": id, "date_created": created_at}
            for id, created_at in enumerate(created_dates)
        )
    )
    warehouse.execute(merges.backfill_orders, folder.landing, 2022, 2022)
    warehouse.execute(merges.backfill_orders, folder.landing, 2022, 2023)

    assert collect_sorted_tuples(warehouse.read(WIDE_ORDERS), "order_id") == [
        (1,),
        (2,),
    ]
    assert collect_sorted_tuples(warehouse.read(merges.BACKFILLED_YEARS)) == [
        (2022, 0, 1),
        (2023, 1, 0),
    ]
    assert (
        collect_sorted_tuples(warehouse.rejects(WIDE_ORDERS), "order_id", "reasons")
        == [(4, ["no_date_created"])] * 2
    )


def test_line_item_arrays_stay_aligned_and_text_is_preserved(folder, warehouse):
    line_items = [
        {"name": "'t Bos", "total": "x"},
        None,
        {"quantity": 2, "total": "1.005"},
    ]
    folder.add(
        "order_docs", {"id": 1, "customer_note": ' "Hi"\n', "line_items": line_items}
    )
    warehouse.execute(merges.correct_orders, folder.landing)

    row = warehouse.read(WIDE_ORDERS).first()
    assert (row.customer_note, row.discount_code) == (' "Hi"\n', [])
    assert list(
        zip(
            row.lineitems_product_name,
            row.lineitems_quantity,
            row.lineitems_total,
            strict=True,
        )
    ) == [
        ("'t Bos", None, None),
        (None, None, None),
        (None, 2, Decimal("1.01")),
    ]


def test_correction_updates_only_orders_in_lookback_window(folder, warehouse):
    orders = [
        {"id": 1, "date_created": "2025-03-13T09:00:00"},
        {"id": 2, "date_created": "2025-03-13T09:00:01"},
    ]
    folder.add(
        "order_docs",
        *({**order, "status": "pending", "fetched_at": EARLIER} for order in orders),
        *orders
    )
    warehouse.execute(merges.correct_orders, folder.landing.before(LATEST))

    warehouse.execute(merges.correct_orders, folder.landing.since(LATEST), AS_OF)
    assert collect_sorted_tuples(warehouse.read(WIDE_ORDERS), "order_id", "status") == [
        (1, "pending"),
        (2, None),
    ]
    warehouse.execute(
        merges.correct_orders, folder.landing.since(LATEST), AS_OF, days=8
    )
    assert collect_sorted_tuples(warehouse.read(WIDE_ORDERS), "order_id", "status") == [
        (1, None),
        (2, None),
    ]


def test_subscription_correction_defaults_missing_line_item_values_to_zero(
    folder, warehouse
):
    folder.add(
        "subscription_docs",
        *({"id": id, "line_items": [{}], "fetched_at": EARLIER} for id in (1, 2))
    )
    folder.add("subscription_docs", *({"id": id, "line_items": [{}]} for id in (2, 3)))
    warehouse.execute(merges.backfill_subscriptions, folder.landing.before(LATEST))
    warehouse.execute(merges.correct_subscriptions, folder.landing.since(LATEST))

    prices = collect_sorted_tuples(
        warehouse.read(WIDE_SUBSCRIPTIONS), "subscription_id", "lineitems_price"
    )
    assert prices == [(1, [None]), (2, [0]), (3, [0])]
    counts = get_latest_counts(warehouse, WIDE_SUBSCRIPTIONS)
    assert [counts[name] for name in ("read", "inserted", "updated", "rejected")] == [
        2,
        1,
        1,
        0,
    ]
