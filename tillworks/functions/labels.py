"""Dutch display labels shown to staff for status codes and billing periods."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.functions import ColumnOrName
from tillworks.functions.nulls import fill_null
from tillworks.functions.text import translate

# Each screen has its own labels for subscription and order statuses.
SUBSCRIPTION_DASHBOARD_LABELS = {
    "active": "Actief",
    "on-hold": "On-hold",
    "cancelled": "Geannuleerd",
    "pending": "In afwachting",
    "pending-cancel": "Annulering in behandeling",
    "expired": "Verlopen",
    "trash": "Verwijderd",
}
SUBSCRIPTION_CARD_LABELS = {
    "active": "Actief",
    "on-hold": "Gepauzeerd",
    "cancelled": "Geannuleerd",
    "pending": "In afwachting",
    "expired": "Verlopen",
}
SUBSCRIPTION_LIST_LABELS = {
    "active": "Actief",
    "on-hold": "On-hold",
    "cancelled": "Geannuleerd",
    "pending": "In afwachting",
}
SUBSCRIPTION_SERVING_LABELS = {
    "active": "Actief",
    "on-hold": "In afwachting",
    "pending": "In afwachting van betaling",
    "cancelled": "Geannuleerd",
    "expired": "Verlopen",
    "pending-cancel": "Wordt geannuleerd",
    "paused": "Gepauzeerd",
}
ORDER_LIST_LABELS = {
    "completed": "Voltooid",
    "processing": "In behandeling",
    "on-hold": "On-hold",
    "pending": "In afwachting",
    "cancelled": "Geannuleerd",
    "failed": "Mislukt",
    "refunded": "Terugbetaald",
}
ORDER_SERVING_LABELS = {
    "completed": "Afgerond",
    "processing": "In behandeling",
    "on-hold": "In afwachting",
    "pending": "In afwachting van betaling",
    "cancelled": "Geannuleerd",
    "refunded": "Terugbetaald",
    "failed": "Mislukt",
    "trash": "Verwijderd",
}

# Suffix appended to the interval for each billing period.
PERIOD_SUFFIXES = {
    "day": " dagen",
    "week": " weken",
    "month": " maanden",
    "year": " jaar",
}


def status_label(status: ColumnOrName, labels: Mapping[str, str]) -> Column:
    """Return the display label for a status, falling back to the status code."""
    return F.coalesce(translate(status, labels), status)


def frequency_label(interval: Column, period: ColumnOrName) -> Column:
    """Format a subscription's renewal frequency, such as "4 weken". Null if the interval is null."""
    return F.concat(
        interval.cast("string"), fill_null(translate(period, PERIOD_SUFFIXES), "")
    )
