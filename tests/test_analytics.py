"""Tests for the price audit, the KPIs, and the accuracy of the estimates and models."""

from bisect import bisect_left, bisect_right
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import (
    create_df,
    get_latest_report_path,
    get_queued_calls,
    read_report_rows,
    collect_sorted_tuples,
)
from tillworks.plans.analytics import (
    churn,
    demand,
    identity,
    queries,
    sales,
    subscriptions,
)
from tillworks.sinks.outbox import NOTIFICATION_OUTBOX

MONDAY = date(2025, 2, 17)


def make_subscription(
    id: int, price: str = "29.99", total: str = "34.94", **fields
) -> dict:
    line = {
        "name": "Kombucha",
        "price": price,
        "subtotal": "29.99",
        "total": "29.99",
        "quantity": 2,
    }
    return {
        "id": id,
        "status": "active",
        "line_items": [line],
        "shipping_total": "4.95",
        "total": total,
        **fields,
    }


class TestPriceAudit:
    @pytest.fixture(autouse=True)
    def subscribed(self, folder):
        wrong_price_and_total = make_subscription(
            2, "27.50", "60", billing={"first_name": "Ada"}
        )
        folder.add(
            "subscription_docs",
            make_subscription(1, "29.990000"),
            wrong_price_and_total,
            make_subscription(3, "29.990001"),
        )
        folder.add(
            "subscription_docs",
            make_subscription(4, "1", status="on-hold"),
            make_subscription(4889, "1"),
        )

    def test_writes_findings_report_and_queues_email(self, folder, warehouse):
        warehouse.execute(
            subscriptions.audit_prices, folder.landing, mail_to="audit@example.com"
        )
        report_path = get_latest_report_path(warehouse, "price_audit")
        assert sorted(
            tuple(finding.values()) for finding in read_report_rows(report_path)
        ) == [
            ("2", "0", "Ada ", "Totaal", "60.000000"),
            ("2", "1", "Ada ", "Kombucha", "27.500000"),
            ("3", "1", " ", "Kombucha", "29.990001"),
        ]
        ((_, _, payload),) = get_queued_calls(warehouse, NOTIFICATION_OUTBOX)
        assert payload == {
            "to": "audit@example.com",
            "findings": 3,
            "report": report_path,
        }

    def test_target_price_and_exempt_ids_are_configurable(self, spark, folder):
        findings_df = queries.subscription_price_audit(
            spark, str(folder.path), Decimal("1"), exempt_ids=[2, 3]
        )
        assert collect_sorted_tuples(findings_df, "subscription_id", "line_no") == [
            (1, 1)
        ]


def test_kpis_reflect_daily_snapshots_and_are_exported_once(folder, warehouse):
    def with_fetch_day(day: int, document: dict) -> dict:
        return {**document, "fetched_at": datetime(2025, 3, day, 23)}

    monthly = make_subscription(1, billing_interval=3, billing_period="month")
    folder.add(
        "subscription_docs",
        with_fetch_day(2, monthly),
        with_fetch_day(3, make_subscription(2)),
        with_fetch_day(4, {**monthly, "status": "cancelled"}),
    )
    warehouse.execute(
        subscriptions.export_key_figures,
        folder.landing,
        date(2025, 3, 1),
        date(2025, 3, 3),
    )
    warehouse.execute(
        subscriptions.export_key_figures,
        folder.landing,
        date(2025, 3, 1),
        date(2025, 3, 4),
    )

    kpis = collect_sorted_tuples(
        warehouse.read(subscriptions.SUBSCRIPTION_KPIS),
        "snapshot_date",
        "product_total",
        "avg_week_frequency",
    )
    assert [(float(total), weeks) for _, total, weeks in kpis] == [
        (0, 0),
        (29.99, 13),
        (59.98, 13),
        (29.99, 0),
    ]
    assert [
        row["Datum"]
        for row in read_report_rows(get_latest_report_path(warehouse, "key_figures"))
    ] == ["2025-03-04"]


def test_monthly_renewals_preserve_day_of_month(spark):
    def make_renewal(sku: str, due_date: str, interval: int, period: str) -> dict:
        schedule = {
            "next_payment_date_gmt": due_date,
            "billing_interval": interval,
            "billing_period": period,
        }
        return make_subscription(
            1, line_items=[{"sku": sku, "quantity": 1}], **schedule
        )

    active = [
        make_renewal("M", "2023-12-31", 1, "month"),
        make_renewal("W", "2025-01-30", 4, "week"),
    ]
    active += [
        make_renewal("never", "2025-01-01", 2**62, "year"),
        make_renewal("odd", "2025-02-02", 1, "fortnight"),
    ]
    demand_df = demand.forecast_renewal_demand(
        create_df(spark, "subscription_docs", active),
        date(2025, 2, 1),
        date(2025, 3, 31),
    )
    renewal_days = [
        (sku, day.month, day.day)
        for sku, day in collect_sorted_tuples(demand_df, "sku", "day")
    ]
    assert renewal_days == [("M", 2, 28), ("M", 3, 31), ("W", 2, 27), ("W", 3, 27)]


def test_guest_orders_do_not_link_emails(spark):
    pairs = [
        ("a", 1),
        ("B ", 1),
        ("b", 2),
        ("c", 2),
        ("c", 0),
        ("d", 0),
        (" ", 1),
        (" ", 3),
        ("e", 3),
    ]
    orders_df = create_df(
        spark,
        "order_docs",
        [{"billing": {"email": email}, "customer_id": id} for email, id in pairs],
    )
    clusters_df = identity.cluster_emails(
        identity.extract_identity_pairs(
            orders_df, orders_df, create_df(spark, "customer_docs", [])
        )
    )
    assert collect_sorted_tuples(clusters_df) == [
        *((email, "a", 3, 2) for email in "abc"),
        ("d", "d", 1, 0),
        ("e", "e", 1, 1),
    ]


def test_buyer_estimates_are_close_to_exact_counts(spark):
    rng = Random(7)
    months = [
        date(2023 + offset // 12, offset % 12 + 1, 1)
        for offset in range(15)
        if offset != 5
    ]
    buyers = {
        month: [rng.randrange(30_000) for _ in range(rng.choice([3, 6000]))]
        for month in months
    }
    valid_rows = [
        (f"{month}", f"B{buyer}@example.com" + " " * (buyer % 2))
        for month in months
        for buyer in buyers[month]
    ]
    invalid_rows = [("never", "a@example.com"), ("2030-01-01", " ")]
    orders_df = create_df(
        spark, "date_created string, email string", valid_rows + invalid_rows
    )
    estimates = collect_sorted_tuples(
        sales.estimate_monthly_buyers(
            orders_df.withColumn("billing", F.struct("email"))
        )
    )

    assert [(month, count) for month, count, _, _ in estimates] == [
        (month, len(buyers[month])) for month in months
    ]
    for month, _, monthly_estimate, trailing_estimate in estimates:
        trailing_buyers = {
            buyer
            for other in months
            if month.replace(month.year - 1) < other <= month
            for buyer in buyers[other]
        }
        assert monthly_estimate == pytest.approx(len(set(buyers[month])), rel=0.03)
        assert trailing_estimate == pytest.approx(len(trailing_buyers), rel=0.03)


class TestForecast:
    @staticmethod
    def forecast(
        spark, sales_per_week: list[tuple[str | None, int, int]]
    ) -> list[tuple]:
        sunday_noon = datetime.combine(MONDAY, datetime.min.time()) + timedelta(
            days=6, hours=12
        )
        lines = [
            (family, sunday_noon + timedelta(weeks=week), units)
            for family, week, units in sales_per_week
        ]
        sales_df = create_df(
            spark, "family string, sold_at timestamp_ntz, quantity bigint", lines
        )
        return collect_sorted_tuples(demand.forecast_family_demand(sales_df, MONDAY))

    @pytest.fixture
    def growing(self) -> list[tuple]:
        rng = Random(8)
        scales = {"A": 1, "B": 3}
        trend = (
            (family, week, scale * (400 + 8 * week))
            for family, scale in scales.items()
            for week in range(-40, 4)
        )
        return [
            (family, week, round(rng.gauss(units, units / 50)))
            for family, week, units in trend
        ]

    def test_outperforms_recent_mean_baseline_on_trending_sales(self, spark, growing):
        rows = self.forecast(spark, growing)
        assert len(rows) == 8
        forecast_error = sum(
            abs(forecast - actual) for _, _, actual, _, forecast in rows
        )
        assert forecast_error < 0.5 * sum(
            abs(baseline - actual) for _, _, actual, baseline, _ in rows
        )

    def test_ignores_sales_after_cutoff_and_invalid_lines(self, spark, growing):
        dirty_sales = [
            *growing,
            ("A", 0, 10_000),
            ("new", 1, 5),
            (None, -1, 500),
            ("A", -1, -500),
        ]
        assert [row[4] for row in self.forecast(spark, dirty_sales)] == [
            row[4] for row in self.forecast(spark, growing)
        ]

    def test_constant_sales_produce_constant_forecast(self, spark):
        rows = self.forecast(spark, [("steady", week, 7) for week in range(-30, 0)])
        assert [row[2:] for row in rows] == [(0, 7, 7)] * 4

    def test_forecasts_zero_for_family_without_recent_sales(self, spark):
        rows = self.forecast(spark, [("gone", -60, 9), ("fading", -26, 900)])
        assert [row[2:] for row in rows] == [(0, 0, 0)] * 8

    def test_error_is_comparable_to_recent_mean_baseline_on_sample_data(
        self, spark, data_root
    ):
        rows = collect_sorted_tuples(
            queries.family_demand_forecast(spark, str(data_root / "sf0.1"))
        )
        forecast_error = sum(
            abs(forecast - actual) for _, _, actual, _, forecast in rows
        )
        assert forecast_error <= 1.2 * sum(
            abs(baseline - actual) for _, _, actual, baseline, _ in rows
        )


class TestChurn:
    @staticmethod
    def area_under_curve(scored_df) -> float:
        test_rows = collect_sorted_tuples(
            scored_df.filter("split = 'test'"), "score", "churned"
        )
        negatives = [score for score, churned in test_rows if not churned]
        positives = [score for score, churned in test_rows if churned]
        u_statistic = (
            sum(
                bisect_left(negatives, score) + bisect_right(negatives, score)
                for score in positives
            )
            / 2
        )
        return u_statistic / (len(negatives) * len(positives))

    @staticmethod
    def scores(spark, flip_held_out: bool = False):
        rng, earlier_docs, later_docs = Random(9), [], []
        for id in range(20_000):
            method = rng.choice(["card", "invoice", None, f"rare-{id}"])
            churned = rng.random() < (0.5 if method == "invoice" else 0.05)
            earlier_docs.append(
                {
                    "id": id,
                    "status": "active",
                    "payment_method": method,
                    "date_created": "unknown",
                }
            )
            later_docs.append(
                {
                    "id": id,
                    "status": (
                        "expired"
                        if churned != (flip_held_out and id % 5 == 0)
                        else None
                    ),
                }
            )
        snapshots = (
            create_df(spark, "subscription_docs", docs)
            for docs in (earlier_docs, later_docs)
        )
        return churn.scores(churn.build_labeled_examples(*snapshots, MONDAY))

    def test_learns_synthetic_signal_without_test_label_leakage(self, spark):
        scored_df = self.scores(spark)
        flipped_df = self.scores(spark, flip_held_out=True)
        # The true churn probabilities achieve an AUC of 0.81 on these rows.
        assert self.area_under_curve(scored_df) > 0.79
        assert scored_df.filter("score BETWEEN 0 AND 1").count() == 20_000
        assert collect_sorted_tuples(
            scored_df, "subscription_id", "score"
        ) == collect_sorted_tuples(flipped_df, "subscription_id", "score")

    def test_auc_is_better_than_random_on_sample_data(self, spark, data_root):
        assert (
            self.area_under_curve(
                queries.subscription_churn_scores(spark, str(data_root / "sf0.1"))
            )
            > 0.6
        )


def test_cohort_retention_counts_churn_in_subscription_end_month(spark, folder):
    cohort_start = {"start_date_gmt": "2025-01-31T12:00:00"}
    end_states = [
        {"status": "active", "end_date_gmt": "2025-02-01"},
        {"status": "cancelled", "date_modified": "2025-03-01"},
        {"status": "expired", "end_date_gmt": "2024-01-01"},
        {"status": "cancelled", "end_date_gmt": "2025-03-25"},
        {"status": "trash"},
    ]
    folder.add(
        "subscription_docs",
        *({"id": id, **cohort_start, **state} for id, state in enumerate(end_states)),
        {"id": 9},
    )
    assert collect_sorted_tuples(
        queries.subscription_cohort_retention(spark, str(folder.path))
    ) == [
        (date(2025, 1, 1), 0, 4, 1, 3, 0.75),
        (date(2025, 1, 1), 1, 4, 0, 3, 0.75),
        (date(2025, 1, 1), 2, 4, 1, 2, 0.5),
    ]
