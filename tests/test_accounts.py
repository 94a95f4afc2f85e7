"""Tests for the index of customers by email address."""

from tests.support import create_df, collect_sorted_tuples
from tillworks.plans.deliveries import accounts
from tillworks.sinks.run import Run


def test_lookup_prunes_to_one_index_partition_and_skips_indexed_fetches(
    spark, folder, warehouse, run_plans
):
    customers = [
        {"fetch_id": id, "id": id, "email": f"Buyer{id}@example.com"}
        for id in range(1, 21)
    ]
    folder.add("customer_docs", *customers, {"fetch_id": 21, "id": 3, "email": " "})
    warehouse.execute(accounts.index_accounts, folder.landing)

    def look_up(run: Run, email: str | None) -> tuple[list[tuple], int]:
        accounts_df = accounts.read_current_accounts(
            run, folder.landing, create_df(spark, "email string", [(email,)])
        )
        return collect_sorted_tuples(accounts_df, "id"), sum(
            accounts.ACCOUNTS.name in file for file in accounts_df.inputFiles()
        )

    assert warehouse.execute(look_up, "buyer7@example.com") == ([(7,)], 1)
    assert any("GreaterThan(fetch_id,21)" in plan for plan in run_plans)
    assert warehouse.execute(look_up, "buyer3@example.com")[0] == []
    assert warehouse.execute(look_up, None) == ([], 0)
