"""The event processor: decodes a stream of webhook deliveries once and dispatches them to each route's handlers."""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillworks.functions.nulls import fill_null
from tillworks.functions.signatures import check_signature
from tillworks.functions.text import non_blank, translate
from tillworks.operators.concurrency import compute_once
from tillworks.operators.projection import create_empty_df
from tillworks.operators.staging import stage, stage_and_measure
from tillworks.plans.catalog.labels import build_product_labels
from tillworks.plans.crm.contacts import billing_email, match_contacts
from tillworks.plans.crm.snapshot import read_current_contacts
from tillworks.plans.deliveries import audit
from tillworks.sinks.run import Run
from tillworks.sinks.tables import Table, partition_by_id_range
from tillworks.sinks.warehouse import Warehouse
from tillworks.sources.landing import Landing
from tillworks.sources.payloads import with_payload
from tillworks.streaming.batches import deduplicate_batch, start_stream

WEBHOOK_LOG = Table(
    "webhook_log",
    f"""delivery_id bigint, route string, received_at timestamp_ntz, {audit.SUBJECT_SCHEMA}, {audit.ATTEMPT_METRICS_SCHEMA},
    outcome string, handler_result string, status string, contact_id bigint, environment string""",
    key=("delivery_id",),
    partition_by=partition_by_id_range("delivery_id"),
)
DEAD_LETTERS = Table(
    "dead_letters",
    """delivery_id bigint, route string, received_at timestamp_ntz, fault string, content_type string,
    query_string string, body string""",
)

# Maps a handler result, or the outcome if there is no result, to a log status. Unlisted values are errors.
STATUS_BY_RESULT = {
    "created": "success",
    "moved": "success",
    "done": "success",
    "no_products": "warning",
    "no_action": "info",
}


@dataclass(frozen=True)
class HandlerBatch:
    """The subset of a micro-batch passed to one handler."""

    deliveries: DataFrame
    """Deduplicated deliveries on the handler's routes, with `payload`, `outcome` and `contact_id`. Excludes dead letters."""
    contacts: DataFrame
    """The CRM contacts referenced by the micro-batch, if any route needs contacts."""
    labels: Callable[[], tuple[DataFrame, int]]
    """Returns all product labels and their size in bytes. Computed lazily, at most once per micro-batch."""
    landing: Landing

    @property
    def dispatched(self) -> DataFrame:
        """The deliveries that meet all conditions of their route."""
        return self.deliveries.filter(F.col("outcome") == "dispatched")


type Handler = Callable[[Run, HandlerBatch], DataFrame | None]
"""Processes a batch and writes its output. It is not called when its routes had no deliveries.

It may return a DataFrame of `delivery_id` and result for the log. Omitted deliveries default to 'done'.
"""


@dataclass(frozen=True)
class Route:
    """A webhook endpoint and the conditions its deliveries must meet to be 'dispatched'."""

    name: str
    handlers: tuple[Handler, ...] = ()
    acts_on: Mapping[str, Sequence[str]] = field(default_factory=dict)
    """Payload fields and the values that they must have; otherwise the outcome is 'no_action'."""
    email: str | None = "billing.email"
    """The payload field that must not be blank; otherwise the outcome is 'no_email'."""
    needs_contact: bool = False
    """Whether the billing email must match a CRM contact; without a match the outcome is 'no_contact'."""
    secret: str | None = field(default=None, repr=False)
    """The signing secret, if signatures are verified. Deliveries with an invalid signature are dead-lettered."""

    def outcome(self) -> Column:
        skip_reasons = [
            F.when(
                ~fill_null(F.col(f"payload.{field_name}").isin(*values), False),
                "no_action",
            )
            for field_name, values in self.acts_on.items()
        ]
        if self.email:
            skip_reasons.append(
                F.when(non_blank(f"payload.{self.email}").isNull(), "no_email")
            )
        if self.needs_contact:
            skip_reasons.append(F.when(F.isnull("contact_id"), "no_contact"))
        return F.coalesce(*skip_reasons, F.lit("dispatched"))


def matches_routes(*routes: Route) -> Column:
    """Return whether a delivery arrived on one of the given routes."""
    return F.col("route").isin([route.name for route in routes])


def decode(deliveries: DataFrame, routes: Sequence[Route]) -> DataFrame:
    """Add the parsed `payload` and the dead-letter reason, `fault`. Only dead letters keep their raw body."""

    def has_invalid_signature(route: Route) -> Column:
        signature_status = check_signature(
            deliveries.sparkSession, F.col("body"), F.col("signature"), route.secret
        )
        return matches_routes(route) & (signature_status != "valid")

    fault = F.coalesce(
        F.when(~matches_routes(*routes), "unknown_route"),
        *(
            F.when(has_invalid_signature(route), "bad_signature")
            for route in routes
            if route.secret
        ),
        F.when(F.isnull("payload"), "invalid_payload"),
    )
    decoded = with_payload(deliveries).select(
        "*", fault.alias("fault"), billing_email()
    )
    return decoded.withColumn("body", F.when(F.isnotnull("fault"), F.col("body"))).drop(
        "signature"
    )


def _resolve_contacts(
    decoded: DataFrame, contacts: DataFrame, routes: Sequence[Route]
) -> tuple[DataFrame, DataFrame]:
    if any(route.needs_contact for route in routes):
        return match_contacts(decoded, contacts)
    return decoded.withColumn("contact_id", F.lit(None).cast("bigint")), contacts.limit(
        0
    )


def classify_deliveries(deliveries: DataFrame, routes: Sequence[Route]) -> DataFrame:
    """Add each delivery's `outcome`. Keep `contact_id` only for dispatched deliveries whose route needs a contact."""
    outcome = F.coalesce(
        "fault", *(F.when(matches_routes(route), route.outcome()) for route in routes)
    )
    keep_contact_id = matches_routes(
        *(route for route in routes if route.needs_contact)
    ) & (F.col("outcome") == "dispatched")
    classified = deliveries.withColumn("outcome", outcome).drop("email")
    return classified.withColumn(
        "contact_id", F.when(keep_contact_id, F.col("contact_id"))
    )


def with_handler_results(
    classified: DataFrame, results: Sequence[DataFrame]
) -> DataFrame:
    """Add `status` and, for dispatched deliveries, `handler_result`, using the most severe result per delivery."""

    def to_status(result: Column | str) -> Column:
        return fill_null(translate(result, STATUS_BY_RESULT), "error")

    empty_results = create_empty_df(
        classified.sparkSession, StructType.fromDDL("delivery_id bigint, result string")
    )
    severity = F.struct(
        to_status("result") == "error", to_status("result") != "success", "result"
    )
    per_delivery = reduce(DataFrame.union, results, empty_results).groupBy(
        "delivery_id"
    )
    most_severe = per_delivery.agg(F.max_by("result", severity).alias("result"))
    result = F.when(F.col("outcome") == "dispatched", fill_null("result", "done"))
    columns = {
        "handler_result": result,
        "status": to_status(F.coalesce(result, "outcome")),
    }
    return (
        classified.join(most_severe, "delivery_id", "left")
        .withColumns(columns)
        .drop("result")
    )


def process_batch(
    run: Run,
    batch: DataFrame,
    landing: Landing,
    routes: Sequence[Route],
    environment: str,
) -> None:
    """Deduplicate the batch, run the handlers concurrently, write dead letters, and log every new delivery."""
    observation = Observation()
    valid_delivery_route = F.when(F.isnull("fault"), F.col("route"))
    decoded = decode(deduplicate_batch(run, batch, WEBHOOK_LOG), routes)
    decoded = stage(
        decoded.observe(
            observation, F.collect_set(valid_delivery_route).alias("routes")
        )
    )
    active_routes = [
        route for route in routes if route.name in observation.get["routes"]
    ]
    enriched, contacts = _resolve_contacts(
        decoded, read_current_contacts(run, landing), active_routes
    )
    labels = compute_once(lambda: stage_and_measure(build_product_labels(landing)))

    def run_handler(
        handler: Handler, handler_routes: Sequence[Route]
    ) -> DataFrame | None:
        deliveries = classify_deliveries(
            enriched.filter(matches_routes(*handler_routes) & F.isnull("fault")),
            handler_routes,
        )
        return handler(run, HandlerBatch(deliveries, contacts, labels, landing))

    def build_log_entries() -> DataFrame:
        classified = classify_deliveries(enriched, routes).select(
            "*", *audit.subject_columns()
        )
        return classified.drop("payload", "body").withColumn(
            "environment", F.lit(environment)
        )

    routes_by_handler = defaultdict(list)
    for route in active_routes:
        for handler in route.handlers:
            routes_by_handler[handler].append(route)
    write_dead_letters = partial(
        run.append, DEAD_LETTERS, decoded.filter(F.isnotnull("fault"))
    )
    *results, entries, _ = run.together(
        *(partial(run_handler, *pair) for pair in routes_by_handler.items()),
        build_log_entries,
        write_dead_letters,
    )
    run.append(
        WEBHOOK_LOG,
        with_handler_results(
            entries, [result for result in results if isinstance(result, DataFrame)]
        ),
    )


def start_processor(
    warehouse: Warehouse,
    landing: Landing,
    deliveries: DataFrame,
    routes: Sequence[Route],
    environment: str = "development",
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start the streaming query that processes deliveries.

    Contacts, customers and products are reloaded for every batch. Counters continue from the value the stream
    first read, so a newer contacts snapshot does not cause events to be double-counted.
    """
    envelope = (
        "delivery_id",
        "received_at",
        "route",
        "content_type",
        "signature",
        "query_string",
        "body",
    )
    write_batch = partial(
        process_batch, landing=landing, routes=routes, environment=environment
    )
    stream = deliveries.select(*envelope, *audit.attempt_metrics_columns())
    return start_stream(
        warehouse, "process_deliveries", stream, write_batch, trigger_interval
    )
