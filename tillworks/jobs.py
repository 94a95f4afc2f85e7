"""Registry of the jobs that modify a warehouse, under the names used by the CLI and the run log."""

from collections.abc import Callable

from pyspark.sql.streaming import StreamingQuery

from tillworks.plans.analytics import subscriptions
from tillworks.plans.catalog import skus
from tillworks.plans.crm import snapshot
from tillworks.plans.deliveries import accounts, handling
from tillworks.plans.invoicing import invoices
from tillworks.plans.monitoring import alerts, checks, reports
from tillworks.plans.relational import csv_loads, refresh, stock, upserts, validation
from tillworks.plans.service import desk, edits, fulfilment, serving
from tillworks.plans.wide import merges
from tillworks.streaming import monitors, orders, routes

BATCH_JOBS: tuple[Callable[..., object], ...] = (
    csv_loads.load_export_files,
    csv_loads.load_export_records,
    csv_loads.load_all_export_records,
    refresh.refresh_warehouse,
    refresh.refresh_customers,
    refresh.refresh_products,
    refresh.refresh_subscriptions,
    refresh.refresh_subscription_items,
    refresh.refresh_subscription_shipping,
    refresh.refresh_orders,
    refresh.refresh_order_items,
    refresh.refresh_order_shipping,
    stock.refresh_stock,
    stock.load_daily_stock,
    upserts.upsert_customers,
    upserts.upsert_customers_from_orders,
    upserts.upsert_products,
    upserts.upsert_subscriptions,
    upserts.upsert_subscription_items,
    upserts.upsert_orders,
    upserts.upsert_order_items,
    upserts.upsert_order_shipping,
    validation.validate_orders,
    merges.backfill_orders,
    merges.backfill_subscriptions,
    merges.correct_orders,
    merges.correct_subscriptions,
    serving.sync_subscriptions,
    serving.sync_orders,
    serving.sync_serving_copy,
    serving.sync_products,
    serving.import_margins,
    desk.answer_lookups,
    desk.fill_home_screen,
    edits.apply_edits,
    fulfilment.forward_orders,
    fulfilment.mark_forwarded,
    invoices.invoice_last_month,
    invoices.invoice_orders,
    invoices.invoice_all_due,
    snapshot.refresh_contacts,
    skus.publish_catalog,
    subscriptions.audit_prices,
    subscriptions.export_key_figures,
    accounts.index_accounts,
    handling.sort_outcomes,
    handling.log_handler_runs,
    checks.log_webhook_checks,
    checks.log_system_samples,
    alerts.register_alerts,
    alerts.list_open_alerts,
    reports.report_health,
)
"""Each job takes a `Run` as its first argument. Run a job by passing it to `Warehouse.execute`."""

STREAMING_JOBS: dict[Callable[..., StreamingQuery], str] = {
    routes.process_deliveries: "webhook_deliveries",
    monitors.raise_alerts: "monitor_runs",
    monitors.count_webhook_checks: "monitor_runs",
    monitors.average_system_samples: "monitor_runs",
    orders.merge_orders: "order_docs",
}
"""Maps each job to its source landing table. A job takes a `Warehouse` first, and a stream of that table."""
