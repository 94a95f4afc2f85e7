"""Match CRM contacts by e-mail address and read their field values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.lists import first_where
from tillworks.functions.text import email_key
from tillworks.operators.lookup import lookup
from tillworks.operators.ranking import first_per_key
from tillworks.operators.staging import stage_and_measure


def _key_by_email(contacts: DataFrame) -> DataFrame:
    return contacts.withColumn("email", email_key("email")).filter(
        F.col("email").isNotNull()
    )


def _deduplicate_by_email(keyed_contacts: DataFrame) -> DataFrame:
    return first_per_key(keyed_contacts, ["email"], ["contact_id"])


def get_contacts_by_email(contacts: DataFrame) -> DataFrame:
    """Deduplicate contacts by normalised `email`, keeping the lowest contact id."""
    return _deduplicate_by_email(_key_by_email(contacts))


def billing_email() -> Column:
    """Return the payload's normalised billing e-mail address, the join key between deliveries and contacts."""
    return email_key("payload.billing.email").alias("email")


def match_contacts(
    deliveries: DataFrame, contacts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the deliveries with `contact_id` joined on `email` (null if unmatched), and the matched contacts.

    Contacts are scanned once and, for a small batch, not shuffled. The deliveries should already be staged.
    """
    emails = deliveries.select("email").dropna().distinct()
    candidates = lookup(
        _key_by_email(contacts), emails, ["email"], spread_by="contact_id", how="inner"
    )
    matched_contacts, size_bytes = stage_and_measure(_deduplicate_by_email(candidates))
    contact_ids = matched_contacts.select("email", "contact_id")
    return (
        lookup(
            deliveries,
            contact_ids,
            ["email"],
            spread_by="delivery_id",
            at_most_bytes=size_bytes,
        ),
        matched_contacts,
    )


def field_entry(field_id: Column | int) -> Column:
    """Return a contact's first entry for a field, including its `id` and `value`, or null if there is none."""
    return first_where("field_values", lambda entry: entry["field"] == field_id)


def with_field_entry(
    df: DataFrame, contacts: DataFrame, field_id: Column | int
) -> DataFrame:
    """Add the contact's `entry` for a field and the HTTP `method` to upsert it. Expects few rows per contact.

    An existing entry is updated with a PUT to its `entry_id`; otherwise the `method` is POST.
    """
    joined = df.join(contacts.select("contact_id", "field_values"), "contact_id")
    method = F.when(F.isnull("entry"), "POST").otherwise("PUT")
    return joined.withColumn("entry", field_entry(field_id)).select(
        *df.columns,
        "entry",
        F.col("entry.id").alias("entry_id"),
        method.alias("method")
    )
