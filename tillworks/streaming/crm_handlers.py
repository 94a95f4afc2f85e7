"""Webhook handlers that keep CRM contacts up to date.

Each handler maintains a table with the first observed value of a contact's field and the changes from
deliveries since then, and enqueues the API calls that sync the CRM. Later contact snapshots may already
include those changes, so they are only used to determine where to send a call.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.lists import contains_value
from tillworks.functions.nulls import fill_null
from tillworks.functions.numbers import integer
from tillworks.operators import counters
from tillworks.operators.lookup import lookup
from tillworks.operators.ranking import first_per_key, newest_first
from tillworks.plans.crm import products, subscriptions
from tillworks.plans.crm.contacts import with_field_entry
from tillworks.plans.crm.snapshot import CRM_OUTBOX
from tillworks.sinks.outbox import build_outbox_rows
from tillworks.sinks.run import Run
from tillworks.sinks.tables import Table, partition_by_id_range, partition_by_month
from tillworks.streaming.router import HandlerBatch

_CONTACT_PARTITIONING = partition_by_id_range("contact_id")
_ENTRY_DDL = "method string, entry_id bigint"
_TAG_SCHEMA = "contact_id bigint, tag_id int, deliveries bigint, first_received_at timestamp_ntz, is_new boolean"

PRODUCT_FIELDS = Table(
    "crm_product_fields",
    f"contact_id bigint, field int, old_value bigint, added bigint, new_value bigint, {_ENTRY_DDL}, lines bigint",
    key=("contact_id", "field"),
    partition_by=_CONTACT_PARTITIONING,
)
LAST_ORDERED = Table(
    "crm_last_ordered",
    f"contact_id bigint, delivery_id bigint, received_at timestamp_ntz, last_ordered string, {_ENTRY_DDL}",
    key=("contact_id",),
    partition_by=_CONTACT_PARTITIONING,
)
PRODUCT_TAGS = Table(
    "crm_product_tags",
    _TAG_SCHEMA,
    key=("contact_id", "tag_id"),
    partition_by=_CONTACT_PARTITIONING,
)
SUBSCRIBER_TAGS = Table(
    "crm_subscriber_tags",
    _TAG_SCHEMA,
    key=("contact_id", "tag_id"),
    partition_by=_CONTACT_PARTITIONING,
)
COUNTER_STEPS = Table(
    "crm_counter_steps",
    "contact_id bigint, day date, received_at timestamp_ntz, delivery_id bigint, delta int",
    key=("contact_id", "delivery_id"),
    partition_by=partition_by_month("day"),
)
COUNTER_DAYS = Table(
    "crm_counter_days",
    "contact_id bigint, day date, steps bigint, net bigint, at_least bigint",
    key=("contact_id", "day"),
    partition_by=_CONTACT_PARTITIONING,
)
COUNTERS = Table(
    "crm_subscription_counters",
    f"contact_id bigint, start_value bigint, increases bigint, decreases bigint, final_value bigint, {_ENTRY_DDL}",
    key=("contact_id",),
    partition_by=_CONTACT_PARTITIONING,
)


def _get_ordered_lines(batch: HandlerBatch) -> DataFrame:
    return products.extract_order_lines(batch.dispatched, *batch.labels())


def _stored_or_new_value(name: str) -> Column:
    """Return an aggregate that takes the stored row's value, even if null, or the new row's if no row is stored."""
    return F.max_by(name, "is_stored").alias(name)


def _current_batch_values(*names: str) -> list[Column]:
    """Return aggregates that take each column's value from the new row."""
    return [F.min_by(name, "is_stored").alias(name) for name in names]


def _enqueue_field_values(
    run: Run,
    updates: DataFrame,
    field: Column | int,
    value_column: str,
    cause: list[str],
) -> None:
    entry = F.struct(
        F.col("contact_id").alias("contact"),
        F.lit(field).alias("field"),
        F.col(value_column).cast("string").alias("value"),
    )
    payload = F.struct(entry.alias("fieldValue"), F.lit(False).alias("useDefaults"))
    resource = F.concat_ws("/", F.lit("fieldValues"), F.col("entry_id").cast("string"))
    method = F.when(F.isnull("entry_id"), "POST").otherwise("PUT")
    run.append(
        CRM_OUTBOX, build_outbox_rows(run, updates, method, resource, payload, cause)
    )


def filter_changed_fields(totals: DataFrame) -> DataFrame:
    """Return the `PRODUCT_FIELDS` rows that differ from the original CRM values. New fields are included, even at 0."""
    return totals.filter(F.isnull("old_value") | (F.col("added") != 0))


def count_products(run: Run, batch: HandlerBatch, use_pack_size: bool = False) -> None:
    """Add the ordered units to each contact's counters, and enqueue updates for the counters that changed."""

    def with_new_value(totals: DataFrame) -> DataFrame:
        return totals.withColumn(
            "new_value", fill_null("old_value", 0) + F.col("added")
        )

    def merge_totals(partial_totals: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("added", "lines"))
        per_field = partial_totals.groupBy(*PRODUCT_FIELDS.key)
        return with_new_value(
            per_field.agg(
                _stored_or_new_value("old_value"),
                *_current_batch_values("method", "entry_id"),
                *sums,
            )
        )

    increments = products.compute_field_increments(
        _get_ordered_lines(batch), use_pack_size
    )
    with_entries = with_field_entry(increments, batch.contacts, F.col("field"))
    old_value = F.when(F.col("entry").isNotNull(), fill_null(integer("entry.value"), 0))
    before, after = run.accumulate(
        PRODUCT_FIELDS,
        with_new_value(with_entries.withColumn("old_value", old_value)),
        merge_totals,
    )

    previously_queued = before.selectExpr(*PRODUCT_FIELDS.key, "new_value AS queued")
    totals = after.join(previously_queued, list(PRODUCT_FIELDS.key), "left")
    changed = totals.filter(
        ~F.col("new_value").eqNullSafe(F.coalesce("queued", "old_value"))
    )
    _enqueue_field_values(run, changed, F.col("field"), "new_value", cause=["lines"])


def note_last_order(run: Run, batch: HandlerBatch) -> DataFrame:
    """Record the product families in each contact's latest order, ignoring older deliveries that arrive late."""

    def get_latest_orders(orders: DataFrame) -> DataFrame:
        return first_per_key(
            orders, LAST_ORDERED.key, newest_first("received_at", "delivery_id")
        )

    orders = products.summarize_ordered_families(_get_ordered_lines(batch))
    with_entries = with_field_entry(
        get_latest_orders(orders), batch.contacts, products.LAST_ORDERED_FIELD
    )
    _, after = run.accumulate(LAST_ORDERED, with_entries, get_latest_orders)
    batch_updates = after.join(batch.deliveries, "delivery_id", "left_semi")
    _enqueue_field_values(
        run,
        batch_updates,
        products.LAST_ORDERED_FIELD,
        "last_ordered",
        cause=["delivery_id"],
    )
    return batch.dispatched.join(orders, "delivery_id", "left_anti").select(
        "delivery_id", F.lit("no_products")
    )


def _assign_tags(run: Run, batch: HandlerBatch, table: Table, tags: DataFrame) -> None:
    """Count deliveries per contact and tag, and enqueue a tag on first assignment unless the contact already has it."""

    def aggregate_tags(partial_counts: DataFrame, *extra_aggs: Column) -> DataFrame:
        first_received_at = F.min("first_received_at").alias("first_received_at")
        return partial_counts.groupBy(*table.key).agg(
            F.sum("deliveries").alias("deliveries"), first_received_at, *extra_aggs
        )

    def merge_counts(partial_counts: DataFrame) -> DataFrame:
        return aggregate_tags(partial_counts, _stored_or_new_value("is_new"))

    tag_counts = aggregate_tags(
        tags.selectExpr(
            *table.key, "1 AS deliveries", "received_at AS first_received_at"
        )
    )
    with_existing_tags = tag_counts.join(batch.contacts, "contact_id")
    flagged = with_existing_tags.withColumn(
        "is_new", ~contains_value("tag_ids", F.col("tag_id"))
    )
    before, after = run.accumulate(table, flagged, merge_counts)
    inserted = after.join(before, list(table.key), "left_anti")
    payload = F.struct(
        F.struct(
            F.col("contact_id").alias("contact"), F.col("tag_id").alias("tag")
        ).alias("contactTag")
    )
    run.append(
        CRM_OUTBOX,
        build_outbox_rows(
            run, inserted.filter("is_new"), "POST", "contactTags", payload, table.key
        ),
    )


def tag_products(run: Run, batch: HandlerBatch) -> None:
    """Tag contacts by the combination of categories in each of their orders. Tags are never removed."""
    _assign_tags(
        run,
        batch,
        PRODUCT_TAGS,
        products.derive_category_tags(_get_ordered_lines(batch)),
    )


def tag_subscribers(run: Run, batch: HandlerBatch) -> None:
    """Assign the subscriber tag to contacts whose subscription became active. Cancelling does not remove it."""
    tags = batch.dispatched.withColumn("tag_id", F.lit(subscriptions.SUBSCRIBER_TAG))
    _assign_tags(run, batch, SUBSCRIBER_TAGS, tags)


def count_subscriptions(run: Run, batch: HandlerBatch) -> None:
    """Maintain each contact's active subscription count as if all events had arrived in order.

    The count is clamped at zero, so a late event can change the effect of later ones. All steps are therefore
    stored, with a summary per contact and day. A batch recomputes only the affected days, then combines the
    daily summaries of the affected contacts in order.
    """
    steps = subscriptions.with_delta(batch.dispatched).withColumn(
        "day", F.to_date("received_at")
    )
    has_history = run.has_rows(COUNTER_STEPS)
    steps = run.append(COUNTER_STEPS, steps).written.rows()
    if has_history:
        affected_days = steps.select(*COUNTER_DAYS.key).distinct()
        steps = lookup(
            run.read_near(COUNTER_STEPS, affected_days),
            affected_days,
            COUNTER_DAYS.key,
            "delivery_id",
            how="inner",
        )
    daily_summaries = counters.summarise_steps(
        steps, COUNTER_DAYS.key, subscriptions.EVENT_ORDER, "delta"
    )
    affected_contacts = run.amend(COUNTER_DAYS, daily_summaries).select("contact_id")

    contact_summaries = counters.combine_segments(
        run.read_matching(COUNTER_DAYS, affected_contacts), COUNTERS.key, "day"
    )
    stored_start_values = run.read_near(COUNTERS, affected_contacts).selectExpr(
        "contact_id", "start_value AS first_met"
    )
    start_value = F.coalesce("first_met", subscriptions.counter_value(F.col("entry")))
    with_entries = with_field_entry(
        contact_summaries.join(stored_start_values, "contact_id", "left"),
        batch.contacts,
        subscriptions.COUNTER_FIELD,
    )
    counter_columns = {
        "start_value": start_value,
        "increases": F.expr("(steps + net) DIV 2"),
        "decreases": F.expr("(steps - net) DIV 2"),
        "final_value": counters.apply_segment(start_value),
    }
    updated = run.amend(COUNTERS, with_entries.withColumns(counter_columns))
    _enqueue_field_values(
        run,
        updated,
        subscriptions.COUNTER_FIELD,
        "final_value",
        cause=["increases", "decreases"],
    )
