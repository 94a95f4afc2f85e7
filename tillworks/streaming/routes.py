"""The shop's eight webhook routes and the streaming job that processes them."""

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillworks.plans.crm import products, subscriptions
from tillworks.plans.deliveries.actions import EARLY_PAYMENT_METHODS
from tillworks.sinks.warehouse import Warehouse
from tillworks.sources.landing import Landing
from tillworks.streaming import crm_handlers, shop_handlers
from tillworks.streaming.router import Route, start_processor

ROUTES = (
    Route(
        products.FIELDS_ROUTE,
        (crm_handlers.count_products, crm_handlers.note_last_order),
        needs_contact=True,
    ),
    Route(products.TAGS_ROUTE, (crm_handlers.tag_products,), needs_contact=True),
    Route(
        subscriptions.INCREASE_ROUTE,
        (crm_handlers.count_subscriptions,),
        acts_on={"status": subscriptions.RUNNING_STATUSES},
        needs_contact=True,
    ),
    Route(
        subscriptions.DECREASE_ROUTE,
        (crm_handlers.count_subscriptions,),
        acts_on={"status": subscriptions.ENDED_STATUSES},
        needs_contact=True,
    ),
    Route(
        "add_abo_tag",
        (crm_handlers.tag_subscribers,),
        acts_on={"status": subscriptions.TAGGED_STATUSES},
        needs_contact=True,
    ),
    Route(
        "move_next_payment_date",
        (shop_handlers.shift_payments,),
        acts_on={"payment_method_title": EARLY_PAYMENT_METHODS},
        email=None,
    ),
    Route("add_new_customers_to_facebook_audience", (shop_handlers.extend_audience,)),
    Route("add_product", (shop_handlers.order_gifts,), email="contact.email"),
)


def process_deliveries(
    warehouse: Warehouse,
    landing: Landing,
    deliveries: DataFrame,
    verify: Collection[str] = (),
    secret: str | None = None,
    environment: str = "development",
    every: str | None = None,
) -> StreamingQuery:
    """Process all eight routes in one stream. Signatures are checked only on the routes named in `verify`."""
    if unknown := set(verify) - {route.name for route in ROUTES}:
        raise ValueError(f"Cannot verify unknown routes: {', '.join(sorted(unknown))}")
    if verify and not secret:
        raise ValueError("Checking signatures needs a secret")
    routes = [
        replace(route, secret=secret) if route.name in verify else route
        for route in ROUTES
    ]
    return start_processor(warehouse, landing, deliveries, routes, environment, every)
