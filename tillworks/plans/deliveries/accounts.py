"""A narrow index of shop customers by e-mail address, so that small lookups avoid a full scan of all fetches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.text import email_key
from tillworks.operators.lookup import lookup
from tillworks.operators.staging import stage_and_measure
from tillworks.sinks.run import Run
from tillworks.sinks.tables import Change, Table, partition_by_hash
from tillworks.sources.landing import Landing, current

ACCOUNTS = Table(
    "customer_accounts",
    "email string, id bigint, role string, fetch_id bigint, indexed_through bigint",
    key=("email", "id"),
    partition_by=partition_by_hash("email", 256),
)


def _select_account_columns(fetches: DataFrame) -> DataFrame:
    return fetches.select(email_key("email").alias("email"), "id", "role", "fetch_id")


def index_accounts(run: Run, landing: Landing) -> Change:
    """Rebuild the index read by the event processor from the current customers that have an e-mail address."""
    fetches = _select_account_columns(landing.since(None).read("customer_docs"))
    high_watermark = fetches.agg(F.max("fetch_id")).first()[0]
    accounts_with_email = current(fetches).filter(F.isnotnull("email"))
    return run.replace(
        ACCOUNTS,
        accounts_with_email.withColumn("indexed_through", F.lit(high_watermark)),
    )


def read_current_accounts(run: Run, landing: Landing, emails: DataFrame) -> DataFrame:
    """Return the `email`, `id` and `role` of current customers matching the normalised `emails`, and possibly others.

    If an index exists, this reads the matching partitions plus all fetches above its high watermark, so new
    customers and changed addresses are visible immediately. Late-arriving fetches below the watermark are not
    picked up until the next index rebuild.
    """
    if not run.has_rows(ACCOUNTS):
        return _select_account_columns(
            landing.current_for_addresses("customer_docs", "email", emails)
        )
    lookup_keys, size_bytes = stage_and_measure(
        emails.toDF("email").dropna().distinct()
    )
    indexed = lookup(
        run.read_near(ACCOUNTS, lookup_keys),
        lookup_keys,
        ["email"],
        "id",
        how="inner",
        at_most_bytes=size_bytes,
    )
    high_watermark = run.read(ACCOUNTS).first()["indexed_through"]
    new_fetches = _select_account_columns(
        landing.read("customer_docs").filter(F.col("fetch_id") > F.lit(high_watermark))
    )
    return current(indexed.select(new_fetches.columns).union(new_fetches))
