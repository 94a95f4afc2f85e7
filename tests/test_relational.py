"""Tests for CSV loads, warehouse refreshes and upserts, including repeated runs against the same tables."""

import json
from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.support import (
    EARLIER,
    LATEST,
    assert_same_rows,
    get_latest_counts,
    collect_sorted_tuples,
)
from tillworks.defaults import AS_OF, PULL_START
from tillworks.plans.relational import (
    csv_loads,
    queries,
    refresh,
    stock,
    tables,
    upserts,
    validation,
)
from tillworks.sinks.tables import Table
from tillworks.sources.landing import Landing
from tillworks.statements import statement

OLD = "2024-06-01T10:00:00"
RECENT = "2025-03-15T10:00:00"


def make_order(
    id: int, created: str = RECENT, lines: tuple[int, ...] = (), **overrides
) -> dict:
    line_items = [
        {"id": line_id, "name": "Kombucha", "quantity": 1, "total": "2.50"}
        for line_id in lines
    ]
    return {
        "id": id,
        "date_created": created,
        "date_modified": created,
        "line_items": line_items,
        **overrides,
    }


def make_response(resource: str, day: int, **body) -> dict:
    return {
        "resource": resource,
        "fetched_at": datetime(2025, 3, day, 8),
        "body": json.dumps(body),
    }


def snapshot_tables(warehouse) -> dict[str, list[tuple]]:
    """Return the sorted rows of each table by table name, excluding reject tables."""
    stored_tables = warehouse.version().tables
    return {
        name: collect_sorted_tuples(table.rows())
        for name, table in stored_tables.items()
        if not name.endswith("_rejects")
    }


class TestCsvLoads:
    @pytest.fixture
    def export(self, tmp_path) -> str:
        header = "ShippingItemID,OrderID,ShippingMethod,ShippingCost,ShippingTax"
        (tmp_path / "csv").mkdir()
        (tmp_path / "csv" / "sound.csv").write_text(
            f'{header}\n1,10," Post, NL ",4.955,x\n0,10,Post,1,1\n'
        )
        (tmp_path / "csv" / "lacking.csv").write_text(
            "ShippingItemID,OrderID,ShippingMethod\n2,10,Post\n"
        )
        return str(tmp_path / "csv")

    def test_rejects_invalid_records_and_files_and_loads_valid_records(
        self, warehouse, export
    ):
        warehouse.execute(csv_loads.load_export_files, "order_shipping", export)
        loaded = collect_sorted_tuples(
            warehouse.read(tables.ORDER_SHIPPING).drop("record_id", "line_no")
        )
        assert loaded == [(10, 1, "Post, NL", Decimal("4.96"), 0)]
        rejected = collect_sorted_tuples(
            warehouse.rejects(tables.ORDER_SHIPPING), "file_name", "reasons"
        )
        assert rejected == [
            ("lacking.csv", ["refused_file"]),
            ("sound.csv", ["no_shipping_item_id"]),
        ]
        assert get_latest_counts(warehouse, tables.ORDER_SHIPPING) == {
            "read": 3,
            "accepted": 1,
            "rejected": 2,
            "written": 1,
        }

    @pytest.mark.parametrize(("truncate", "rows"), [(False, 2), (True, 1)])
    def test_second_load_appends_unless_truncate_is_set(
        self, warehouse, export, truncate, rows
    ):
        for _ in range(2):
            warehouse.execute(
                csv_loads.load_export_files, "order_shipping", export, truncate
            )
        assert warehouse.read(tables.ORDER_SHIPPING).count() == rows

    @pytest.mark.parametrize("table", csv_loads.EXPORTS)
    def test_csv_files_and_landed_records_load_same_rows(
        self, spark, warehouse, data_root, tmp_path, table
    ):
        records_by_header = defaultdict(list)
        for record in pq.read_table(
            data_root / "sf0.01" / "export_records.parquet"
        ).to_pylist():
            if record["export_name"] == table:
                records_by_header[record["header_line"]].append(record["record_line"])
        (tmp_path / "csv").mkdir()
        for index, (header, records) in enumerate(records_by_header.items()):
            (tmp_path / "csv" / f"{index}.csv").write_text(
                "\n".join([header, *records]), newline=""
            )

        from_files = warehouse.execute(
            csv_loads.load_export_files, table, str(tmp_path / "csv")
        )
        from_records = warehouse.execute(
            csv_loads.load_export_records, Landing(spark, f"{data_root}/sf0.01"), table
        )
        assert_same_rows(
            *(
                load.written.rows().drop("record_id").toArrow()
                for load in (from_files, from_records)
            )
        )

    def test_unknown_table_error_includes_table_name(self, warehouse, export):
        with pytest.raises(ValueError, match="no export of invoices"):
            warehouse.execute(csv_loads.load_export_files, "invoices", export)


class TestRefresh:
    @pytest.fixture
    def pull(self, folder, warehouse) -> Landing:
        """Load orders 1-3 and product 1; return a pull that updates orders 1-2, omits 3, and adds order 4 and product 2."""
        existing_orders = [
            make_order(1, OLD, (11,)),
            make_order(2, RECENT, (21, 22)),
            make_order(3, RECENT, (31,)),
        ]
        folder.add(
            "order_docs",
            *({**document, "fetched_at": EARLIER} for document in existing_orders),
        )
        folder.add(
            "order_docs",
            make_order(1, OLD, (), status="late"),
            make_order(2, RECENT, (22, 0)),
            make_order(4, RECENT, (41,)),
        )
        folder.add(
            "product_docs",
            {"id": 1, "name": "Gone", "fetched_at": EARLIER},
            {"id": 2, "name": " New "},
        )
        warehouse.execute(refresh.refresh_warehouse, folder.landing.before(PULL_START))
        return folder.landing.since(PULL_START)

    def test_replaces_recent_orders_and_line_items_idempotently(self, warehouse, pull):
        warehouse.execute(refresh.refresh_warehouse, pull, AS_OF)
        statuses = collect_sorted_tuples(
            warehouse.read(tables.ORDERS), "order_id", "order_status"
        )
        assert statuses == [(id, "unknown") for id in (1, 2, 3, 4)]
        assert collect_sorted_tuples(
            warehouse.read(tables.ORDER_ITEMS), "order_item_id"
        ) == [(11,), (22,), (31,), (41,)]
        assert collect_sorted_tuples(
            warehouse.rejects(tables.ORDER_ITEMS), "order_id", "line_no"
        ) == [(2, 2)]
        assert collect_sorted_tuples(
            warehouse.read(tables.PRODUCTS), "name", "status"
        ) == [("New", "publish")]

        first_snapshot = snapshot_tables(warehouse)
        warehouse.execute(refresh.refresh_warehouse, pull, AS_OF)
        assert snapshot_tables(warehouse) == first_snapshot

    def test_supports_skipping_steps_and_extending_lookback_window(
        self, warehouse, pull
    ):
        warehouse.execute(
            refresh.refresh_warehouse, pull, AS_OF, skip=["products"], order_days=365
        )
        assert collect_sorted_tuples(warehouse.read(tables.PRODUCTS), "name") == [
            ("Gone",)
        ]
        assert collect_sorted_tuples(
            warehouse.read(tables.ORDERS).filter("order_id = 1"), "order_status"
        ) == [("late",)]
        with pytest.raises(ValueError, match="Cannot skip"):
            warehouse.execute(refresh.refresh_warehouse, pull, AS_OF, skip=["produce"])

    def test_failure_in_one_table_leaves_all_tables_unchanged(
        self, warehouse, pull, folder
    ):
        before = snapshot_tables(warehouse)
        # Synthetic test file, deliberately corrupt.
        (folder.path / "customer_docs.parquet" / "corrupt.parquet").write_text(
            "not Parquet"
        )
        with pytest.raises(Exception, match="corrupt.parquet"):
            warehouse.execute(refresh.refresh_warehouse, pull, AS_OF)
        assert snapshot_tables(warehouse) == before

    def test_deletes_missing_orders_only_when_enabled_and_pull_is_not_empty(
        self, warehouse, pull
    ):
        warehouse.execute(
            refresh.refresh_orders, pull.since(AS_OF), AS_OF, drop_vanished=True
        )
        assert collect_sorted_tuples(warehouse.read(tables.ORDERS), "order_id") == [
            (1,),
            (2,),
            (3,),
        ]
        warehouse.execute(refresh.refresh_orders, pull, AS_OF, drop_vanished=True)
        assert collect_sorted_tuples(warehouse.read(tables.ORDERS), "order_id") == [
            (1,),
            (2,),
            (4,),
        ]

    def test_upsert_retains_line_items_removed_from_source_order(self, warehouse, pull):
        for _ in range(2):
            warehouse.execute(upserts.upsert_order_items, pull, AS_OF)
            assert collect_sorted_tuples(
                warehouse.read(tables.ORDER_ITEMS), "order_item_id"
            ) == [(11,), (21,), (22,), (31,), (41,)]
        counts = get_latest_counts(warehouse, tables.ORDER_ITEMS)
        assert counts == {
            "read": 3,
            "accepted": 2,
            "rejected": 1,
            "written": 2,
            "inserted": 0,
            "updated": 2,
        }

    def test_deduplicates_each_document_type_once(
        self, folder, warehouse, as_if_large, run_plans
    ):
        warehouse.execute(refresh.refresh_warehouse, folder.landing, skip=["stock"])
        assert "".join(run_plans).count("FileScan parquet [fetch_id") == 4

    def test_rejects_malformed_documents_and_fails_on_error_page(
        self, spark, warehouse, tmp_path
    ):
        ada, bo = (
            {"id": id, "role": "customer", "email": f"{id}@example.com"}
            for id in (1, 2)
        )
        pages_dir = tmp_path / "customer_docs"
        landing = Landing(spark, "unused", str(tmp_path))
        pages_dir.mkdir()
        (pages_dir / "1.json").write_text(
            json.dumps(
                [ada, {"role": "customer"}, {**ada, "id": 3, "billing": []}, 7, None]
            )
        )
        (pages_dir / "2.json").write_text(json.dumps([bo]))
        warehouse.execute(refresh.refresh_customers, landing)

        assert collect_sorted_tuples(
            warehouse.read(tables.CUSTOMERS), "customer_id"
        ) == [(1,), (2,)]
        rejects_df = warehouse.sql(
            "SELECT fetch_id % 10, reasons[0] FROM {customer_docs_rejects}"
        )
        assert collect_sorted_tuples(rejects_df) == [
            (1, "no_id"),
            (2, "odd_document"),
            (3, "odd_document"),
            (4, "no_id"),
        ]
        assert get_latest_counts(warehouse, Table("customer_docs", ""))["rejected"] == 4

        (pages_dir / "2.json").write_text('{"code": "rate_limited"}')
        with pytest.raises(Exception, match="incomplete"):
            warehouse.execute(refresh.refresh_customers, landing)
        assert collect_sorted_tuples(
            warehouse.read(tables.CUSTOMERS), "customer_id"
        ) == [(1,), (2,)]

    def test_load_metrics_match_table_row_counts(self, spark, pull, folder):
        metrics = collect_sorted_tuples(
            queries.refresh_load_metrics(spark, str(folder.path)).filter(
                "written + rejected > 0"
            )
        )
        assert metrics == [("order_items", 1, 2), ("orders", 0, 2), ("products", 0, 1)]


class TestStock:
    def test_latest_stock_list_covers_eight_days_and_empty_list_is_noop(
        self, folder, warehouse
    ):
        folder.add(
            "provider_responses",
            make_response("stock_list", 12, sku="A", quantity=1),
            make_response("stock_list", 14, sku="B", quantity=2),
            make_response(
                "stock_list", 19, product_sku=" A ", stock_quantity=5, available=0
            ),
            make_response("stock_list", 20, sku="A", quantity="many"),
        )
        warehouse.execute(stock.refresh_stock, folder.landing.before(PULL_START))
        warehouse.execute(
            stock.refresh_stock, folder.landing.since(datetime(2025, 3, 20)), AS_OF
        )
        assert warehouse.read(tables.STOCK).count() == 2

        warehouse.execute(stock.refresh_stock, folder.landing.since(PULL_START), AS_OF)
        rows = collect_sorted_tuples(
            warehouse.read(tables.STOCK),
            "sku",
            "stock_date",
            "stock_quantity",
            "available_quantity",
        )
        assert rows == [
            ("A", date(2025, 3, 12), 1, 1),
            *(("A", date(2025, 3, day), 5, 0) for day in range(13, 21)),
        ]
        assert get_latest_counts(warehouse, tables.STOCK)["rejected"] == 1

    def test_daily_load_overwrites_only_loaded_dates(self, folder, warehouse):
        def make_stock_response(day: int, sku: str, units: int) -> dict:
            return make_response(
                "product_stock", day, Sku=sku, Stock={"StockAll": units}
            )

        folder.add(
            "provider_responses",
            make_stock_response(10, "A", 1),
            make_stock_response(11, "A", 2),
            make_stock_response(11, "B", 3),
        )
        warehouse.execute(stock.load_daily_stock, folder.landing)
        folder.add(
            "provider_responses",
            {
                **make_stock_response(11, "A", 9),
                "fetched_at": datetime(2025, 3, 11, 23),
            },
        )
        folder.add("provider_responses", make_stock_response(12, "A", 4))
        incremental_pull = folder.landing.since(datetime(2025, 3, 11, 12))
        warehouse.execute(
            stock.load_daily_stock,
            incremental_pull,
            date(2025, 3, 10),
            date(2025, 3, 11),
        )

        rows = collect_sorted_tuples(
            warehouse.read(tables.DAILY_STOCK),
            "sku",
            "stock_date",
            "stock_all",
            "stock_open",
        )
        assert rows == [("A", date(2025, 3, 10), 1, 0), ("A", date(2025, 3, 11), 9, 0)]


def test_customer_upsert_retains_old_row_when_email_changes(folder, warehouse):
    account = {
        "id": 1,
        "role": "customer",
        "date_modified": OLD,
        "billing": {"first_name": "Ada"},
    }
    folder.add(
        "customer_docs", {**account, "email": "Old@example.com", "fetched_at": EARLIER}
    )
    folder.add(
        "customer_docs",
        {**account, "email": "new@example.com "},
        {**account, "id": 2, "email": " "},
    )
    for pull in (
        folder.landing.before(LATEST),
        folder.landing.since(LATEST),
        folder.landing.since(LATEST),
    ):
        warehouse.execute(upserts.upsert_customers, pull)

    customers = collect_sorted_tuples(
        warehouse.read(tables.CUSTOMERS), "email", "first_name"
    )
    assert customers == [("new@example.com", "Ada"), ("old@example.com", "Ada")]
    assert (
        collect_sorted_tuples(
            warehouse.rejects(tables.CUSTOMERS), "customer_id", "reasons"
        )
        == [(2, ["no_email"])] * 2
    )


def test_known_only_upserts_existing_subscriptions_and_reports_missing_ones(
    folder, warehouse
):
    folder.add(
        "subscription_docs",
        *(make_order(id, lines=(id * 10 + 1,), fetched_at=EARLIER) for id in (1, 2)),
    )
    folder.add(
        "subscription_docs", make_order(1, lines=(12,)), make_order(3, lines=(31,))
    )
    warehouse.execute(upserts.upsert_subscription_items, folder.landing.before(LATEST))
    warehouse.execute(
        upserts.upsert_subscription_items, folder.landing.since(LATEST), known_only=True
    )

    assert collect_sorted_tuples(
        warehouse.read(tables.SUBSCRIPTION_ITEMS), "subscription_item_id"
    ) == [(11,), (12,), (21,)]
    assert collect_sorted_tuples(warehouse.read(tables.UNANSWERED_SUBSCRIPTIONS)) == [
        (2,)
    ]


def test_every_order_element_is_accepted_or_quarantined(folder, warehouse):
    lines = [{"id": 1, "name": " ", "quantity": 1}, None]
    folder.add(
        "order_docs",
        make_order(
            1, "yesterday", line_items=lines, shipping_lines=[{"id": 0}, {"id": 5}]
        ),
    )
    warehouse.execute(validation.validate_orders, folder.landing)

    assert collect_sorted_tuples(
        warehouse.read(validation.ORDER_ELEMENTS), "element", "line_no"
    ) == [("line", 1), ("shipping", 2)]
    assert collect_sorted_tuples(
        warehouse.rejects(validation.ORDER_ELEMENTS), "element", "line_no", "reasons"
    ) == [
        ("line", 2, ["no_id", "no_name", "bad_quantity"]),
        ("order", 0, ["bad_created", "bad_modified"]),
        ("shipping", 1, ["no_id"]),
    ]
