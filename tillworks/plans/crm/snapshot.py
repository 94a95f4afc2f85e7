"""The outbox of CRM API calls, and the contact snapshot built by applying them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.lists import first_where
from tillworks.functions.nulls import empty_if_null
from tillworks.operators.ranking import first_per_key
from tillworks.plans.crm.contacts import field_entry
from tillworks.sinks.outbox import outbox_table
from tillworks.sinks.run import Run
from tillworks.sinks.tables import Change, Table, partition_by_id_range
from tillworks.sources.landing import Landing
from tillworks.sources.schemas import TABLE_SCHEMAS

CRM_OUTBOX = outbox_table("crm")
CONTACTS = Table(
    "crm_contacts",
    TABLE_SCHEMAS["crm_contacts"],
    key=("contact_id",),
    partition_by=partition_by_id_range("contact_id"),
)

_CALL_BODY_SCHEMA = "fieldValue struct<contact bigint, field int, value string>, contactTag struct<contact bigint, tag int>"


def get_latest_calls(outbox: DataFrame) -> DataFrame:
    """Return the latest `CRM_OUTBOX` call per contact and `field` or `tag_id`, which supersedes earlier calls."""
    parsed_calls = outbox.withColumn(
        "body", F.from_json("payload", _CALL_BODY_SCHEMA)
    ).select(
        F.coalesce("body.fieldValue.contact", "body.contactTag.contact").alias(
            "contact_id"
        ),
        "body.fieldValue.field",
        F.col("body.contactTag.tag").alias("tag_id"),
        "method",
        "resource",
        "body.fieldValue.value",
        "sequence",
    )
    return first_per_key(
        parsed_calls, ["contact_id", "field", "tag_id"], [F.desc("sequence")]
    ).drop("sequence")


def apply_calls(contacts: DataFrame, calls: DataFrame) -> DataFrame:
    """Apply the output of `get_latest_calls` to the contacts.

    Fields and tags are deduplicated and sorted in ascending order. New field entries have a null id.
    """

    def merge_entry(field_id: Column) -> Column:
        existing = field_entry(field_id)
        update = first_where("set_fields", lambda call: call["field"] == field_id)
        value = F.coalesce(update["value"], existing["value"])
        return F.struct(
            existing["id"].alias("id"), field_id.alias("field"), value.alias("value")
        )

    def sorted_union(left: str, right: str) -> Column:
        return F.sort_array(
            F.array_compact(F.array_union(empty_if_null(left), empty_if_null(right)))
        )

    contact_updates = calls.groupBy("contact_id").agg(
        F.collect_list(F.struct("field", "value")).alias("set_fields"),
        F.collect_list("tag_id").alias("added_tags"),
    )
    return contacts.join(contact_updates, "contact_id", "left").select(
        "contact_id",
        "email",
        F.transform(
            sorted_union("field_values.field", "set_fields.field"), merge_entry
        ).alias("field_values"),
        sorted_union("tag_ids", "added_tags").alias("tag_ids"),
    )


def refresh_contacts(run: Run, landing: Landing) -> Change:
    """Rebuild the snapshot read by the event processor, applying all queued calls to the landed contacts."""
    return run.replace(
        CONTACTS,
        apply_calls(
            landing.read("crm_contacts"), get_latest_calls(run.read(CRM_OUTBOX))
        ),
    )


def read_current_contacts(run: Run, landing: Landing) -> DataFrame:
    """Read the warehouse's contact snapshot, falling back to the landed contacts if it has no rows."""
    return (
        run.read(CONTACTS) if run.has_rows(CONTACTS) else landing.read("crm_contacts")
    )
