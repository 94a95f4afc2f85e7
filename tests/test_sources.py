"""Tests for source readers: CSV files, JSON pages, document tables and webhook payloads."""

import bz2
import gzip
import json
import re
from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import (
    EARLIER,
    LATEST,
    create_df,
    get_physical_plan,
    collect_sorted_tuples,
)
from tillworks.sources.exports import read_export_files, read_export_records
from tillworks.sources.landing import Landing
from tillworks.sources.payloads import has_payload, with_payload

JSON = "application/json; charset=UTF-8"
FORM = "application/x-www-form-urlencoded"


class TestExports:
    FILES = {
        "plain.csv": (
            "A,B",
            ["1,x", '2,"with ""quotes"", a comma\nand a newline"', "3", "4,y,surplus"],
        ),
        "turned.csv": ("Extra,B,A", ["?,é,5"]),
        "lacking.csv": ("A,b", ["6,z"]),
    }
    EXPECTED = [
        ("1", "x", False),
        ("2", 'with "quotes", a comma\nand a newline', False),
        ("3", None, False),
        ("4", "y", False),
        ("5", "é", False),
        ("6", None, True),
    ]

    def test_resolves_columns_by_header_name(self, spark, tmp_path):
        for name, (header, records) in self.FILES.items():
            (tmp_path / name).write_text(
                "\n".join([header, *records, ""]), encoding="utf-8-sig"
            )
        assert (
            collect_sorted_tuples(
                read_export_files(spark, str(tmp_path), ["A", "B"]), "A", "B", "refused"
            )
            == self.EXPECTED
        )

    @pytest.mark.parametrize(
        ("suffix", "pack"), [(".gz", gzip.compress), (".bz2", bz2.compress)]
    )
    def test_reads_compressed_files(self, spark, tmp_path, suffix, pack):
        for name, (header, records) in self.FILES.items():
            (tmp_path / (name + suffix)).write_bytes(
                pack("\n".join([header, *records, ""]).encode())
            )
        assert (
            collect_sorted_tuples(
                read_export_files(spark, str(tmp_path), ["A", "B"]), "A", "B", "refused"
            )
            == self.EXPECTED
        )

    def test_reads_each_data_file_once_despite_special_characters_in_path(
        self, spark, tmp_path
    ):
        names = [
            "a1.csv",
            "a[1].csv",
            "a*.csv",
            "a {copy}.csv",
            "100%25 é+.csv",
            "day=1/deeper.csv",
        ]
        (tmp_path / "day=1").mkdir()
        for index, name in enumerate([*names, "_SUCCESS", ".hidden.csv"]):
            (tmp_path / name).write_text(f"A\n{index}\n")
        result_df = read_export_files(spark, str(tmp_path), ["A"])
        assert collect_sorted_tuples(result_df, "A") == [
            (str(index),) for index in range(len(names))
        ]

    def test_splits_large_file_without_multiline_fields_across_partitions(
        self, spark, tmp_path
    ):
        (tmp_path / "large.csv").write_text(
            "B,A\n" + "".join(f'"x, ""y""",{index:04}\n' for index in range(2000))
        )
        session = spark.newSession()
        session.conf.set("spark.sql.files.maxPartitionBytes", "8k")
        result_df = read_export_files(session, str(tmp_path), ["A", "B"]).withColumn(
            "task", F.spark_partition_id()
        )
        rows = collect_sorted_tuples(result_df, "A", "B", "task")
        assert [row[:2] for row in rows] == [
            (f"{index:04}", 'x, "y"') for index in range(2000)
        ]
        assert len({partition_id for _, _, partition_id in rows}) > 2

    def test_landed_records_parse_to_same_rows_as_csv_files(self, spark):
        landed_records = [
            {
                "export_name": export,
                "file_name": name,
                "header_line": header,
                "record_line": record,
            }
            for name, (header, records) in self.FILES.items()
            for record in records
            for export in ("wanted", "other")
        ]
        records = read_export_records(
            create_df(spark, "export_records", landed_records), "wanted", ["A", "B"]
        )
        assert collect_sorted_tuples(records, "A", "B", "refused") == self.EXPECTED

    def test_empty_directory_raises_file_not_found(self, spark, tmp_path):
        with pytest.raises(FileNotFoundError):
            read_export_files(spark, str(tmp_path), ["A"])


class TestPages:
    @staticmethod
    def landing(spark, tmp_path, pages: dict[str, str]) -> Landing:
        for name, page in pages.items():
            (tmp_path / "order_docs" / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / "order_docs" / name).write_text(page)
        return Landing(spark, "unused", pages=str(tmp_path))

    def test_deduplication_keeps_document_from_latest_page(self, spark, tmp_path):
        pages = {
            "orders-9.json": [
                {"id": 1, "status": "pending"},
                {"status": "without id"},
                {"id": 2, "total": 5.5},
            ],
            "orders-10.json": [
                {
                    "id": "1",
                    "status": "completed",
                    "line_items": [{"quantity": "2", "taxes": [1]}],
                }
            ],
            "orders-11.json": {"code": "page_out_of_range"},
            "orders-12.json": [],
        }
        landing = self.landing(
            spark,
            tmp_path,
            {name: json.dumps(page, indent=1) for name, page in pages.items()},
        )
        fields = ("id", "status", "total", "line_items.quantity", "line_items.taxes")
        orders_df = landing.current("order_docs").select(*fields)
        assert collect_sorted_tuples(orders_df) == [
            (1, "completed", None, [2], ["[1]"]),
            (2, None, "5.5", None, None),
        ]

    # Synthetic test data: the first page's JSON is deliberately malformed.
    @pytest.mark.parametrize(
        ("name", "page", "problem"),
        [
            ("1.json", '[{"id": 1}, {"id', "incomplete"),
            ("1.json", '{"code": "rate_limited"}', "incomplete"),
            ("orders.json", '[{"id": 1}]', "No page number"),
            ("1.json", '[{"id": 1}, {"id": 2}, {"id": 3}]', "Too many documents"),
            ("pull=monday/1.json", '[{"id": 1}]', "No readable time"),
        ],
    )
    def test_read_fails_on_invalid_page(
        self, spark, tmp_path, monkeypatch, name, page, problem
    ):
        monkeypatch.setattr("tillworks.sources.pages.PAGE_CAPACITY", 2)
        with pytest.raises((PySparkException, Py4JJavaError), match=problem):
            self.landing(spark, tmp_path, {name: page}).read("order_docs").collect()

    def test_derives_fetched_at_from_pull_directory(self, spark, tmp_path):
        names = ("pull=2025-03-10/1.json", "pull=2025-03-19T0930/2.json", "3.json")
        landing = self.landing(
            spark,
            tmp_path,
            {name: f'[{{"id": {id}}}]' for id, name in enumerate(names, 1)},
        )
        rows = collect_sorted_tuples(
            landing.since(LATEST).read("order_docs"), "id", "fetched_at"
        )
        assert rows == [(2, datetime(2025, 3, 19, 9, 30)), (3, LATEST)]
        assert collect_sorted_tuples(
            landing.before(LATEST).read("order_docs"), "id", "fetched_at"
        ) == [(1, EARLIER)]


class TestLanding:
    @pytest.fixture
    def landing(self, folder) -> Landing:
        folder.add(
            "order_docs",
            {"id": 1, "status": "pending", "fetched_at": EARLIER},
            {"id": 1, "status": "completed"},
            {"id": 2, "status": "completed", "fetched_at": EARLIER},
            {"id": 2, "status": "pending"},
            {"id": 3, "status": "pending", "fetched_at": EARLIER},
        )
        return folder.landing

    def test_current_returns_latest_documents_within_time_range(self, landing):
        assert collect_sorted_tuples(
            landing.since(LATEST).current("order_docs"), "id", "status"
        ) == [(1, "completed"), (2, "pending")]
        assert collect_sorted_tuples(
            landing.before(LATEST).current("order_docs"), "id"
        ) == [(1,), (2,), (3,)]

    def test_current_where_ignores_superseded_versions(self, landing):
        assert collect_sorted_tuples(
            landing.current_where("order_docs", F.col("status") == "pending"), "id"
        ) == [(2,), (3,)]

    def test_current_among_handles_duplicate_and_unmatched_ids(self, spark, landing):
        ids_df = create_df(spark, "order_id bigint", [(1,), (1,), (7,), (None,)])
        assert collect_sorted_tuples(
            landing.current_among("order_docs", ids_df), "id", "status"
        ) == [(1, "completed")]

    def test_small_id_list_is_broadcast_joined_before_shuffle(self, spark, landing):
        plan = get_physical_plan(landing.current_among("order_docs", spark.range(2)))
        assert "BroadcastHashJoin" in plan.partition("Exchange hashpartitioning")[2]

    def test_large_id_list_shuffles_documents_once(self, spark, landing, as_if_large):
        result_df = landing.current_among(
            "order_docs",
            create_df(spark, "order_id bigint", [(1,), (1,), (7,), (None,)]),
        )
        assert collect_sorted_tuples(result_df, "id", "status") == [(1, "completed")]
        assert (
            "Broadcast" not in get_physical_plan(result_df)
            and get_physical_plan(result_df).count("Exchange") == 2
        )

    def test_email_lookup_returns_only_current_documents(self, spark, folder):
        fetches = [
            (1, " Ada@example.com"),
            (2, "ada@example.com"),
            (2, "moved@example.com"),
            (3, "bo@example.com"),
        ]
        folder.add(
            "customer_docs",
            *({"id": id, "email": email} for id, email in fetches),
            {"id": 4},
        )
        emails_df = create_df(
            spark, "email string", [("ada@example.com",), ("ada@example.com",), (None,)]
        )
        result_df = folder.landing.current_for_addresses(
            "customer_docs", "email", emails_df
        )
        assert collect_sorted_tuples(result_df, "id", "email") == [
            fetches[0],
            fetches[2],
        ]

    def test_scan_uses_predicate_pushdown_and_column_pruning(self, spark, landing):
        spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
        plan = get_physical_plan(
            landing.since(datetime(2025, 3, 17))
            .current("order_docs")
            .select("billing.email")
        )
        spark.conf.unset("spark.sql.maxMetadataStringLength")
        assert "GreaterThanOrEqual(fetched_at" in plan
        read_schema = re.search(r"ReadSchema: (.*)", plan)[1]
        assert (
            read_schema
            == "struct<fetch_id:bigint,fetched_at:timestamp_ntz,id:bigint,billing:struct<email:string>>"
        )


@pytest.mark.parametrize(
    ("content_type", "body", "expected"),
    [
        (
            JSON,
            '{"id": 7, "billing": {"email": "a@example.com"}}',
            ("7", "a@example.com"),
        ),
        (JSON, '{"id": "7", "billing": []}', ("7", None)),
        (JSON, '{"webhook_id": 1}', (None, None)),
        (
            FORM,
            "id=7&id=8&billing%5Bemail%5D=a%2Bb+c%40example.com",
            ("7", "a+b c@example.com"),
        ),
        (FORM, "ping", (None, None)),
        (JSON, "{ }", None),
        (JSON, '{"id": 7', None),
        (JSON, '[{"id": 7}]', None),
        (FORM, "", None),
        ("text/plain", '{"id": 7}', None),
        (None, None, None),
    ],
)
def test_parses_webhook_payload_by_content_type(spark, content_type, body, expected):
    delivery_df = with_payload(
        create_df(spark, "content_type string, body string", [(content_type, body)])
    )
    payload, payload_present = delivery_df.select("payload", has_payload()).first()
    assert payload_present == (expected is not None)
    assert (
        payload and (payload.id, payload.billing and payload.billing.email)
    ) == expected
