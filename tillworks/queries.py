"""Registry of built-in queries by name. Each takes a SparkSession and a landing path, and returns a DataFrame."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from tillworks.plans.analytics import queries as analytics
from tillworks.plans.catalog import queries as catalog
from tillworks.plans.crm import queries as crm
from tillworks.plans.deliveries import queries as deliveries
from tillworks.plans.invoicing import queries as invoicing
from tillworks.plans.monitoring import queries as monitoring
from tillworks.plans.relational import queries as relational
from tillworks.plans.service import queries as service
from tillworks.plans.wide import queries as wide
from tillworks.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (
        relational,
        wide,
        service,
        invoicing,
        catalog,
        crm,
        deliveries,
        monitoring,
        analytics,
        streaming,
    )
    for name, query in getmembers(module, isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
