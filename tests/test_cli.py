"""End-to-end CLI tests, from argument parsing to output tables."""

import json
import shlex
from collections.abc import Callable
from inspect import signature

import pytest

from tests.support import EARLIER, read_report_rows, collect_sorted_tuples
from tillworks.cli import main, build_parser
from tillworks.jobs import BATCH_JOBS, STREAMING_JOBS
from tillworks.queries import QUERIES
from tillworks.streaming.router import WEBHOOK_LOG


@pytest.fixture
def tillworks(folder, warehouse, capsys) -> Callable[[str], str]:
    """Provide a CLI runner that expands LANDING and WAREHOUSE to the test's path options and returns stdout."""

    def run(command: str) -> str:
        placeholders = {
            "LANDING": ["--landing", str(folder.path)],
            "WAREHOUSE": ["--warehouse", warehouse.root.path],
        }
        main(
            [
                arg
                for token in shlex.split(command)
                for arg in placeholders.get(token, [token])
            ]
        )
        return capsys.readouterr().out

    return run


def test_every_parameter_has_cli_option(capsys):
    parser = build_parser()
    injected_params = {
        "run",
        "warehouse",
        "spark",
        "pull",
        "data_dir",
        "deliveries",
        "runs",
        "fetches",
    }
    for group, functions in (
        ("job", BATCH_JOBS),
        ("stream", STREAMING_JOBS),
        ("query", QUERIES.values()),
    ):
        for function in functions:
            with pytest.raises(SystemExit):
                parser.parse_args([group, function.__name__, "--help"])
            usage, param_names = (
                capsys.readouterr().out,
                signature(function).parameters.keys() - injected_params,
            )
            assert all(f"--{name.replace('_', '-')}" in usage for name in param_names)


def test_job_output_can_be_queried_and_exported_with_sql(tillworks, folder, tmp_path):
    recent_order = {"date_created": "2025-03-15", "total": "5"}
    folder.add(
        "order_docs",
        {"id": 1, **recent_order, "fetched_at": EARLIER},
        {"id": 2, **recent_order},
        {"id": 3, "total": "7"},
    )
    stdout = tillworks(
        "job refresh_warehouse WAREHOUSE LANDING --since 2025-03-17 --as-of 2025-03-20T09 --skip stock"
    )
    assert json.loads(stdout)["counts"]["orders"] == {
        "inserted": 1,
        "updated": 0,
        "written": 1,
    }

    tillworks("job refresh_orders WAREHOUSE LANDING")
    tillworks("compact WAREHOUSE orders")
    assert "orders: record_id, order_id, order_date" in tillworks("tables WAREHOUSE")
    tillworks(
        f"sql 'SELECT sum(order_total) AS total FROM {{orders}}' WAREHOUSE --output {tmp_path}/sum --format csv"
    )
    assert read_report_rows(f"{tmp_path}/sum") == [{"total": "17.00"}]


def test_query_prints_first_rows(tillworks, folder):
    folder.add(
        "subscription_docs",
        *({"id": id, "status": "active", "total": f"1.{id}"} for id in (1, 2)),
    )
    stdout = tillworks(
        "query subscription_price_audit LANDING --exempt-ids 1 --target-price 9.99"
    )
    assert "1.200000" in stdout and "1.100000" not in stdout


def test_stream_reads_secret_from_file(tillworks, folder, warehouse, tmp_path):
    # Dummy key, used only in this test.
    (tmp_path / "key").write_text("made-up-key\n")
    folder.add("webhook_deliveries", {"route": "add_product", "signature": "forged"})
    tillworks(
        f"stream process_deliveries WAREHOUSE LANDING --verify add_product --secret-file {tmp_path}/key"
    )
    assert collect_sorted_tuples(warehouse.read(WEBHOOK_LOG), "outcome") == [
        ("bad_signature",)
    ]


def test_search_uses_terms_option(tillworks, folder):
    folder.add(
        "product_docs", {"id": 1, "name": "Kombucha"}, {"id": 2, "name": "Waterkefir"}
    )
    stdout = tillworks("query search_products LANDING --terms KEFIR")
    assert "Waterkefir" in stdout and "Kombucha" not in stdout
