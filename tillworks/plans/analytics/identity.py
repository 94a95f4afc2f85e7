"""Identity resolution for email addresses, needed because some jobs key on customer id and others on email."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.text import email_key
from tillworks.operators.components import find_connected_components
from tillworks.operators.lookup import lookup
from tillworks.operators.staging import stage_and_measure


def extract_identity_pairs(
    orders_df: DataFrame, subscriptions_df: DataFrame, customers_df: DataFrame
) -> DataFrame:
    """Return the distinct (`email`, `customer_id`) pairs across all documents. Guests have a null id."""
    buyer_dfs = [
        df.select("billing.email", "customer_id")
        for df in (orders_df, subscriptions_df)
    ]
    combined_df = (
        customers_df.selectExpr("email", "id AS customer_id")
        .union(buyer_dfs[0])
        .union(buyer_dfs[1])
    )
    customer_id = F.when(F.col("customer_id") > 0, F.col("customer_id"))
    pairs_df = combined_df.select(
        email_key("email").alias("email"), customer_id.alias("customer_id")
    )
    return pairs_df.filter(F.col("email").isNotNull()).distinct()


def cluster_emails(pairs_df: DataFrame) -> DataFrame:
    """Cluster emails linked by shared customer ids, returning each with its cluster's minimum email and size."""
    pairs_df, size_bytes = stage_and_measure(pairs_df)
    registered_df = pairs_df.filter(F.col("customer_id").isNotNull())
    # Link each email to its account's minimum email (the anchor) to get one edge per email rather than per pair.
    anchors_df = registered_df.groupBy("customer_id").agg(
        F.min("email").alias("anchor")
    )
    edges_df = lookup(
        registered_df,
        anchors_df,
        ["customer_id"],
        spread_by="email",
        at_most_bytes=size_bytes,
    )
    components_df = find_connected_components(edges_df, "email", "anchor")

    # Count each account only at its anchor email, so it contributes once to its cluster.
    account_counts_df = pairs_df.selectExpr("email", "0 AS accounts").union(
        anchors_df.selectExpr("anchor", "1")
    )
    emails_df = account_counts_df.groupBy("email").agg(
        F.sum("accounts").alias("accounts")
    )
    clustered_df = emails_df.join(
        components_df, F.col("email") == F.col("node"), "left"
    )
    members_df, size_bytes = stage_and_measure(
        clustered_df.select(
            "email", F.coalesce("root", "email").alias("cluster_email"), "accounts"
        )
    )
    cluster_sizes_df = members_df.groupBy("cluster_email").agg(
        F.count("*").alias("cluster_emails"),
        F.sum("accounts").alias("cluster_customer_ids"),
    )
    enriched_df = lookup(
        members_df,
        cluster_sizes_df,
        ["cluster_email"],
        spread_by="email",
        at_most_bytes=size_bytes,
    )
    return enriched_df.select(
        "email", "cluster_email", "cluster_emails", "cluster_customer_ids"
    )
