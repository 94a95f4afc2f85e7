"""Subscription price audit and KPIs."""

from collections.abc import Collection
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions import labels
from tillworks.functions.lists import select_struct_fields
from tillworks.functions.nulls import fill_null, empty_if_null
from tillworks.functions.numbers import (
    MONEY_TYPE,
    UNIT_PRICE_TYPE,
    parse_amount_or_zero,
    sum_amounts,
    sum_integers,
    sum_money,
    unit_price,
)
from tillworks.functions.text import full_name, translate
from tillworks.functions.times import date_sequence
from tillworks.operators.ranking import first_per_key
from tillworks.operators.staging import stage
from tillworks.sinks.exports import export_rows
from tillworks.sinks.outbox import NOTIFICATION_OUTBOX, build_outbox_rows
from tillworks.sinks.run import Run
from tillworks.sinks.tables import Change, Table
from tillworks.sources.landing import Landing

# The expected unit price for subscribers, and the subscriptions exempt because they have custom pricing.
TARGET_PRICE = Decimal("29.99")
EXEMPT_IDS = (4889, 7074, 34540)

# Billing period lengths in units of 1/84 week, so that a day and a month (52/12 weeks) are both integers.
_PERIOD_LENGTHS = {"day": 12, "week": 84, "month": 364, "year": 4368}

# Report headers, using the KPI names familiar to staff.
KPI_HEADERS = {
    "snapshot_date": "Datum",
    "total_subscription_products": "Abo Producten",
    "avg_subscription_quantity": "Gem. Abo Producten",
    "product_total": "Totale Abo Waarde",
    "avg_subscription_value": "Gem. Abo Waarde",
    "avg_product_value": "Gem. Product Waarde",
    "avg_shipping_paid_per_product": "Gem. Verzendkosten",
    "avg_week_frequency": "Gem. Frequentie",
}

PRICE_FINDINGS = Table(
    "price_findings",
    "subscription_id bigint, line_no int, customer_name string, product string, price decimal(18,6)",
)
SUBSCRIPTION_KPIS = Table(
    "subscription_key_figures",
    """snapshot_date date, total_subscription_products bigint, avg_subscription_quantity double,
    product_total decimal(18,2), avg_subscription_value double, avg_product_value double,
    avg_shipping_paid_per_product double, avg_week_frequency double""",
    key=("snapshot_date",),
)


def find_price_discrepancies(
    subscriptions_df: DataFrame,
    target_price: Decimal = TARGET_PRICE,
    exempt_ids: Collection[int] = EXEMPT_IDS,
) -> DataFrame:
    """Find unit prices that differ from the target and totals that do not reconcile in active subscriptions.

    A total should equal the line subtotals plus shipping. A mismatch is reported as line 0, named 'Totaal'.
    """

    def check_price(
        line_no: Column, product: Column, price: Column, expected: Column
    ) -> Column:
        finding = F.struct(
            line_no.alias("line_no"),
            product.alias("product"),
            price.cast(UNIT_PRICE_TYPE).alias("price"),
        )
        return F.when(price != expected, finding)

    def check_line(line: Column, index: Column) -> Column:
        return check_price(
            index + 1,
            line["name"],
            fill_null(unit_price(line["price"]), 0),
            F.lit(target_price),
        )

    line_findings = empty_if_null(
        F.transform(select_struct_fields("line_items", "name", "price"), check_line)
    )
    expected_total = sum_amounts("line_items.subtotal") + parse_amount_or_zero(
        "shipping_total"
    )
    findings = F.array_compact(
        F.concat(
            line_findings,
            F.array(
                check_price(
                    F.lit(0),
                    F.lit("Totaal"),
                    parse_amount_or_zero("total"),
                    expected_total,
                )
            ),
        )
    )
    audited_df = subscriptions_df.filter(
        (F.col("status") == "active") & ~F.col("id").isin(list(exempt_ids))
    )
    return audited_df.select(
        F.col("id").alias("subscription_id"),
        full_name(
            fill_null("billing.first_name", ""), fill_null("billing.last_name", "")
        ).alias("customer_name"),
        F.inline(findings),
    )


def audit_prices(
    run: Run,
    landing: Landing,
    target_price: Decimal = TARGET_PRICE,
    exempt_ids: Collection[int] = EXEMPT_IDS,
    mail_to: str | None = None,
) -> Change:
    """Find mispriced subscriptions, export a CSV report, and queue an email notification if `mail_to` is set."""
    result = run.replace(
        PRICE_FINDINGS,
        find_price_discrepancies(
            landing.current("subscription_docs"), target_price, exempt_ids
        ),
    )
    report_dir = run.report_folder("price_audit")
    export_rows(result.written.rows(), report_dir, "csv")
    if mail_to:
        summary_df = result.written.rows().agg(
            F.count("*").alias("findings"), F.lit(report_dir).alias("report")
        )
        payload = F.struct(F.lit(mail_to).alias("to"), "findings", "report")
        run.append(
            NOTIFICATION_OUTBOX,
            build_outbox_rows(
                run, summary_df, "POST", "price_audit", payload, cause=["report"]
            ),
        )
    return result


def summarize_by_status(subscriptions_df: DataFrame) -> DataFrame:
    """Aggregate subscription count and value by status, and add the dashboard's four headline metrics.

    `value_with_shipping` double-counts shipping, which the totals already include, to match the dashboard's
    existing behavior.
    """
    by_status_df = stage(
        subscriptions_df.groupBy(fill_null("status", "unknown").alias("status")).agg(
            F.count("*").alias("subscriptions"),
            sum_money(parse_amount_or_zero("total")).alias("total_value"),
            sum_money(parse_amount_or_zero("shipping_total")).alias("shipping_value"),
        )
    )

    def value_if_status(status: str, column: str) -> Column:
        return F.when(F.col("status") == status, F.col(column))

    headline_metrics = F.struct(
        F.sum("subscriptions").alias("all_count"),
        fill_null(F.sum(value_if_status("active", "subscriptions")), 0).alias(
            "active_count"
        ),
        sum_money(value_if_status("active", "total_value")).alias("active_value"),
        sum_money(value_if_status("on-hold", "total_value")).alias("on_hold_value"),
    )
    return by_status_df.withColumn(
        "headline", by_status_df.agg(headline_metrics).scalar()
    ).select(
        "status",
        labels.status_label("status", labels.SUBSCRIPTION_DASHBOARD_LABELS).alias(
            "status_display"
        ),
        "subscriptions",
        "total_value",
        "shipping_value",
        (F.col("total_value") + F.col("shipping_value"))
        .cast(MONEY_TYPE)
        .alias("value_with_shipping"),
        "headline.*",
    )


def _build_validity_intervals(
    fetches_df: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return the subscription versions in effect during the date range, each valid from `day` through `until`."""
    dated_df = fetches_df.withColumn(
        "day", F.greatest(F.to_date("fetched_at"), F.lit(first_day))
    )
    daily_df = first_per_key(
        dated_df.filter(F.col("day") <= last_day), ["id", "day"], [F.desc("fetch_id")]
    )
    window = Window.partitionBy("id").orderBy("day")
    effective_df = daily_df.withColumn("best", F.max("fetch_id").over(window)).filter(
        F.col("fetch_id") == F.col("best")
    )
    return effective_df.withColumn(
        "until", fill_null(F.date_sub(F.lead("day").over(window), 1), last_day)
    )


def key_figures(fetches_df: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Compute seven daily KPIs for active subscriptions, using only the data fetched as of each day.

    Subscriptions are aggregated by validity interval before the intervals are exploded into days, so the
    per-subscription work does not grow with the length of the date range.
    """
    cycle_length = F.col("billing_interval").cast("decimal(20,0)") * translate(
        "billing_period", _PERIOD_LENGTHS
    )
    measures = {
        "subscriptions": F.lit(1),
        "units": sum_integers("line_items.quantity"),
        "value": sum_amounts("line_items.total"),
        "shipping": parse_amount_or_zero("shipping_total"),
        "cycle_length": cycle_length,
        "cycles": cycle_length.isNotNull().cast("int"),
    }
    agg_exprs = [F.sum(name).alias(name) for name in measures]
    measures_df = fetches_df.withColumns(measures).select(
        "id", "fetch_id", "fetched_at", "status", *measures
    )
    intervals_df = (
        _build_validity_intervals(measures_df, first_day, last_day)
        .filter(F.col("status") == "active")
        .groupBy("day", "until")
        .agg(*agg_exprs)
    )
    exploded_df = intervals_df.select(
        F.explode(F.sequence("day", "until")).alias("snapshot_date"), *measures
    )
    calendar_df = fetches_df.sparkSession.range(1).select(
        F.explode(date_sequence(first_day, last_day)).alias("snapshot_date")
    )
    daily_df = (
        exploded_df.unionByName(calendar_df, allowMissingColumns=True)
        .groupBy("snapshot_date")
        .agg(*agg_exprs)
    )

    def divide_or_zero(dividend: str, divisor: Column | str) -> Column:
        return fill_null(F.try_divide(F.col(dividend).cast("double"), divisor), 0.0)

    return daily_df.select(
        "snapshot_date",
        fill_null("units", 0).alias("total_subscription_products"),
        divide_or_zero("units", "subscriptions").alias("avg_subscription_quantity"),
        fill_null("value", 0).cast(MONEY_TYPE).alias("product_total"),
        divide_or_zero("value", "subscriptions").alias("avg_subscription_value"),
        divide_or_zero("value", "units").alias("avg_product_value"),
        divide_or_zero("shipping", "units").alias("avg_shipping_paid_per_product"),
        divide_or_zero("cycle_length", F.col("cycles") * _PERIOD_LENGTHS["week"]).alias(
            "avg_week_frequency"
        ),
    )


def export_key_figures(
    run: Run, landing: Landing, first_day: date, last_day: date
) -> Change:
    """Append the KPIs for each new date in the range, and export those rows as a CSV report with Dutch headers."""
    result = run.append_new(
        SUBSCRIPTION_KPIS,
        key_figures(landing.read("subscription_docs"), first_day, last_day),
    )
    export_rows(
        result.written.rows().withColumnsRenamed(KPI_HEADERS),
        run.report_folder("key_figures"),
        "csv",
    )
    return result
