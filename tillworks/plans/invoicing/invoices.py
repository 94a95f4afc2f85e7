"""Invoice generation, monthly for requested accounts or for a list of orders. The order id is the invoice number."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.lists import select_struct_fields
from tillworks.functions.nulls import fill_null, empty_if_null
from tillworks.functions.numbers import (
    amount,
    parse_amount_or_zero,
    sum_amounts,
    unit_price,
)
from tillworks.functions.text import email_key, full_name, title_case
from tillworks.functions.times import previous_month_start, trunc_to_month, time
from tillworks.operators.lookup import broadcast_if_small, lookup
from tillworks.operators.projection import explode_lines
from tillworks.operators.staging import stage
from tillworks.plans.invoicing import vat
from tillworks.plans.invoicing.batches import (
    order_batches,
    get_product_descriptions,
    match_batches,
)
from tillworks.sinks.outbox import NOTIFICATION_OUTBOX, build_outbox_rows
from tillworks.sinks.run import Run
from tillworks.sinks.tables import Table
from tillworks.sources.landing import Landing

LINE_LABEL = "Bio"

INVOICES = Table(
    "invoices",
    """invoice_number bigint, origin string, account_email string, customer_id bigint, invoice_date string,
    company string, customer_name string, address string, postcode string, city string, country_name string,
    vat_rate int, subtotal decimal(18,2), shipping_total decimal(18,2), total decimal(18,2), vat decimal(18,2)""",
    key=("invoice_number",),
)
INVOICE_LINES = Table(
    "invoice_lines",
    """order_id bigint, line_no int, description string, label string, quantity bigint, price decimal(18,6),
    subtotal decimal(18,2), batch string, score double""",
    key=("order_id", "line_no"),
)
LINES_WITHOUT_BATCH = Table(
    "invoice_lines_without_batch", "order_id bigint, line_no int, description string"
)
UNKNOWN_ACCOUNTS = Table("unknown_invoice_accounts", "account_email string")
UNKNOWN_ORDERS = Table("unknown_invoice_orders", "order_id bigint")


def _header_columns() -> list[Column]:
    def billing(field: str) -> Column:
        return fill_null(f"billing.{field}", "")

    total = parse_amount_or_zero("total")
    rate = vat.vat_rate(vat.billing_country())
    return [
        F.col("id").alias("invoice_number"),
        F.col("customer_id"),
        fill_null(
            F.date_format(F.to_date(time("date_created")), "dd-MM-yyyy"), ""
        ).alias("invoice_date"),
        title_case(billing("company")).alias("company"),
        title_case(full_name(billing("first_name"), billing("last_name"))).alias(
            "customer_name"
        ),
        title_case(billing("address_1")).alias("address"),
        billing("postcode").alias("postcode"),
        title_case(billing("city")).alias("city"),
        vat.country_name(vat.billing_country()).alias("country_name"),
        rate.alias("vat_rate"),
        sum_amounts("line_items.subtotal").alias("subtotal"),
        parse_amount_or_zero("shipping_total").alias("shipping_total"),
        total.alias("total"),
        vat.vat_from_gross(total, rate).alias("vat"),
    ]


def build_invoice_drafts(orders: DataFrame) -> DataFrame:
    """Build one draft invoice per order, with its address, totals and nested `lines`."""
    lines = select_struct_fields("line_items", "name", "quantity", "price", "subtotal")
    return orders.select(*_header_columns(), lines.alias("lines"))


def build_invoice_lines(invoices: DataFrame, batches: DataFrame) -> DataFrame:
    """Explode draft invoices into numbered lines and assign each the best match among its order's `batches`."""
    lines = explode_lines(invoices, "lines").select(
        F.col("invoice_number").alias("order_id"),
        "line_no",
        "line.name",
        "line.quantity",
        unit_price("line.price").alias("price"),
        amount("line.subtotal").alias("subtotal"),
    )
    display_columns = {
        "description": title_case(fill_null("name", "")),
        "label": F.lit(LINE_LABEL),
    }
    return match_batches(lines, batches).withColumns(display_columns).drop("name")


def find_accounts(emails: DataFrame, customers: DataFrame) -> DataFrame:
    """Map each distinct `account_email` to a `customer_id` or null, preferring customers over subscribers."""
    min_ids_by_role = (
        F.min(F.when(F.col("role") == role, F.col("id")))
        for role in ("customer", "subscriber")
    )
    customers_by_email = customers.groupBy(email_key("email").alias("account_email"))
    accounts = customers_by_email.agg(F.coalesce(*min_ids_by_role).alias("customer_id"))
    requested_emails = (
        emails.select(email_key("email").alias("account_email")).dropna().distinct()
    )
    return requested_emails.join(accounts, "account_email", "left")


def assemble_invoices(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Join each invoice header to its sorted `lines` and its `lines_without_batch` count."""
    line = F.struct(
        "line_no", "description", "label", "quantity", "price", "subtotal", "batch"
    )
    lines_by_invoice = lines.groupBy(F.col("order_id").alias("invoice_number")).agg(
        F.sort_array(F.collect_list(line)).alias("lines"),
        F.count_if(F.isnull("batch")).alias("lines_without_batch"),
    )
    filled_columns = {
        "lines": empty_if_null("lines"),
        "lines_without_batch": fill_null("lines_without_batch", 0),
    }
    return headers.join(lines_by_invoice, "invoice_number", "left").withColumns(
        filled_columns
    )


def _build_monthly_drafts(
    run: Run, landing: Landing, run_date: date, emails: Collection[str]
) -> DataFrame:
    requested_emails = landing.requested(
        "invoice_customer", "term", instead=emails
    ).toDF("email")
    accounts = stage(find_accounts(requested_emails, landing.current("customer_docs")))
    is_due = (F.col("status") == "completed") & (
        trunc_to_month(time("date_created")) == previous_month_start(run_date)
    )
    drafts = build_invoice_drafts(landing.current_where("order_docs", is_due))
    invoices, _ = run.together(
        lambda: lookup(
            drafts,
            accounts.dropna(),
            ["customer_id"],
            spread_by="invoice_number",
            how="inner",
        ),
        lambda: run.replace(UNKNOWN_ACCOUNTS, accounts.filter(F.isnull("customer_id"))),
    )
    return invoices.withColumn("origin", F.lit("monthly"))


def _build_drafts_for_orders(
    run: Run, landing: Landing, order_ids: Collection[int]
) -> DataFrame:
    requested_ids = landing.requested("invoice_order", "order_id", instead=order_ids)
    invoices = stage(
        build_invoice_drafts(landing.current_among("order_docs", requested_ids))
    )
    matched_ids = invoices.selectExpr("invoice_number AS order_id")
    run.replace(
        UNKNOWN_ORDERS,
        requested_ids.distinct().join(matched_ids, "order_id", "left_anti"),
    )
    return invoices.withColumn("origin", F.lit("listed"))


def _issue_invoices(
    run: Run, landing: Landing, invoices: DataFrame, mail_to: str | None
) -> None:
    """Append new invoices with their lines and batches, and queue an email for each if `mail_to` is set."""
    responses = landing.read("provider_responses")
    new_invoices, descriptions = run.together(
        lambda: stage(invoices.join(run.read(INVOICES), "invoice_number", "left_anti")),
        lambda: stage(get_product_descriptions(responses)),
    )

    def write_lines() -> None:
        order_ids = broadcast_if_small(
            new_invoices.selectExpr("invoice_number AS order_id")
        )
        batches = order_batches(
            responses.join(order_ids, "order_id", "left_semi"), descriptions
        )
        lines = run.append(
            INVOICE_LINES, build_invoice_lines(new_invoices, batches)
        ).written.rows()
        run.append(LINES_WITHOUT_BATCH, lines.filter(F.isnull("batch")))

    run.together(lambda: run.append(INVOICES, new_invoices), write_lines)
    if mail_to:
        payload = F.struct(
            F.lit(mail_to).alias("to"), "invoice_number", "customer_name", "total"
        )
        run.append(
            NOTIFICATION_OUTBOX,
            build_outbox_rows(
                run, new_invoices, "POST", "invoice", payload, cause=["invoice_number"]
            ),
        )


def invoice_last_month(
    run: Run,
    landing: Landing,
    run_date: date,
    emails: Collection[str] = (),
    mail_to: str | None = None,
) -> None:
    """Invoice the completed orders that the requested accounts placed in the month before `run_date`.

    If `emails` is empty, use the accounts requested by staff. Emails with no matching account are written to
    `unknown_invoice_accounts`.
    """
    _issue_invoices(
        run, landing, _build_monthly_drafts(run, landing, run_date, emails), mail_to
    )


def invoice_orders(
    run: Run,
    landing: Landing,
    order_ids: Collection[int] = (),
    mail_to: str | None = None,
) -> None:
    """Invoice the requested orders, regardless of status.

    If `order_ids` is empty, use the orders requested by staff. Ids with no matching order are written to
    `unknown_invoice_orders`.
    """
    _issue_invoices(
        run, landing, _build_drafts_for_orders(run, landing, order_ids), mail_to
    )


def invoice_all_due(
    run: Run,
    landing: Landing,
    run_date: date,
    emails: Collection[str] = (),
    order_ids: Collection[int] = (),
    mail_to: str | None = None,
) -> None:
    """Issue the monthly invoices and those for requested orders in one run, deduplicated by order.

    An invoice's `origin` is 'monthly', 'listed' or 'both'. Lines with no matching production batch are also
    written to `invoice_lines_without_batch`.
    """
    monthly_drafts, order_drafts = run.together(
        lambda: _build_monthly_drafts(run, landing, run_date, emails),
        lambda: _build_drafts_for_orders(run, landing, order_ids),
    )
    is_duplicate = F.count("*").over(Window.partitionBy("invoice_number")) > 1
    drafts = monthly_drafts.unionByName(
        order_drafts, allowMissingColumns=True
    ).withColumn("twice", is_duplicate)
    deduplicated = drafts.filter(~F.col("twice") | (F.col("origin") == "monthly"))
    _issue_invoices(
        run,
        landing,
        deduplicated.withColumn(
            "origin", F.when(F.col("twice"), "both").otherwise(F.col("origin"))
        ),
        mail_to,
    )
