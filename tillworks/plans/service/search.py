"""Batch processing of staff searches. Terms are matched literally and case-insensitively."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.numbers import parse_amount_or_zero
from tillworks.functions.text import email_key, non_blank, words
from tillworks.operators.containment import join_on_substring
from tillworks.operators.lookup import lookup
from tillworks.operators.ranking import newest_first, top_n_per_key
from tillworks.operators.staging import stage, stage_and_measure
from tillworks.plans.service.screens import order_summary_columns

MAX_RESULTS = 50
MAX_SUGGESTIONS = 10
MIN_TERM_LENGTH = 2

_SEARCH_COLUMNS = ("billing_email", "billing_first_name", "billing_last_name")


def _get_trimmed_searches(requests: DataFrame, *kinds: str) -> DataFrame:
    """Return the distinct non-blank searches, with the trimmed, lowercased term as `needle`."""
    searches = (
        requests.filter(F.col("kind").isin(*kinds)).select("kind", "term").distinct()
    )
    return searches.withColumn("needle", F.lower(non_blank("term"))).filter(
        F.col("needle").isNotNull()
    )


def _get_typeahead_terms(requests: DataFrame, kind: str) -> DataFrame:
    """Return the distinct typeahead terms that meet the minimum length, without trimming them."""
    typeahead_requests = requests.filter(
        (F.col("kind") == kind) & (F.length("term") >= MIN_TERM_LENGTH)
    )
    return (
        typeahead_requests.select("term")
        .distinct()
        .withColumn("needle", F.lower("term"))
    )


def _lowercase_contains(column: str, substring: Column | str = "needle") -> Column:
    return F.contains(F.lower(column), substring)


def _build_search_text(*columns: str) -> Column:
    return F.lower(F.concat_ws(" ", *columns)).alias("haystack")


def with_billing_columns(documents: DataFrame) -> DataFrame:
    """Add the searchable billing fields as top-level columns, named as in the serving tables."""
    return documents.withColumns(
        {name: F.col(name.replace("_", ".", 1)) for name in _SEARCH_COLUMNS}
    )


def find_matching_subscriptions(
    subscriptions: DataFrame, requests: DataFrame
) -> DataFrame:
    """Join each subscription to the `kind` and `term` of every email substring or name search that it matches.

    A multi-word term also matches if the first name contains its first word and the last name contains the rest.
    """
    tokens = words("needle")
    searches = _get_trimmed_searches(
        requests, "subscription_email", "subscription_name"
    ).withColumns(
        {
            "first_word": F.get(tokens, 0),
            "other_words": F.array_join(F.slice(tokens, 2, F.size(tokens)), " "),
        }
    )
    matches_full_name = _lowercase_contains(
        "billing_first_name", "first_word"
    ) & _lowercase_contains("billing_last_name", "other_words")
    is_match = F.when(
        F.col("kind") == "subscription_email", _lowercase_contains("billing_email")
    ).otherwise(
        _lowercase_contains("billing_first_name")
        | _lowercase_contains("billing_last_name")
        | matches_full_name
    )
    searchable = subscriptions.select("*", _build_search_text(*_SEARCH_COLUMNS))
    matches = join_on_substring(
        searchable, "haystack", searches, "first_word", spread_by="id"
    ).filter(is_match)
    return matches.select("kind", "term", *subscriptions.columns)


def search_subscriptions(subscriptions: DataFrame, requests: DataFrame) -> DataFrame:
    """Return all matching subscriptions for each search, with the lowest customer id among that search's matches."""
    matches = find_matching_subscriptions(with_billing_columns(subscriptions), requests)
    output_columns = ("kind", "term", "subscription_id", "status", "billing_email")
    matches, size_bytes = stage_and_measure(
        matches.withColumnRenamed("id", "subscription_id").select(
            *output_columns, "customer_id"
        )
    )
    min_customer_ids = matches.groupBy("kind", "term").agg(
        F.min("customer_id").alias("first_customer_id")
    )
    return lookup(
        matches.select(*output_columns),
        min_customer_ids,
        ["kind", "term"],
        "subscription_id",
        at_most_bytes=size_bytes,
    )


def find_latest_matching_orders(
    orders: DataFrame, requests: DataFrame, limit: int = MAX_RESULTS
) -> DataFrame:
    """Return the latest orders for each search, matching on the full email address or a customer name substring.

    `orders` must have `order_id`, `date_created` and the billing columns. It is scanned twice, so materialize it first.
    """
    searches, size_bytes = stage_and_measure(
        _get_trimmed_searches(requests, "order_email", "order_name")
    )
    search_keys = searches.select("kind", "needle").distinct()
    is_email = F.col("kind") == "order_email"

    keyed_by_email = orders.withColumn("needle", email_key("billing_email"))
    email_matches = lookup(
        keyed_by_email,
        search_keys.filter(is_email),
        ["needle"],
        "order_id",
        "inner",
        at_most_bytes=size_bytes,
    )
    searchable = orders.select(
        "*", _build_search_text("billing_first_name", "billing_last_name")
    )
    name_matches = join_on_substring(
        searchable, "haystack", search_keys.filter(~is_email), "needle", "order_id"
    ).drop("haystack")

    matches = email_matches.unionByName(name_matches)
    latest_matches = top_n_per_key(
        matches,
        ["kind", "needle"],
        newest_first("date_created", "order_id"),
        limit,
        "result_rank",
    )
    return searches.join(latest_matches, ["kind", "needle"]).select(
        "kind", "term", "result_rank", *orders.columns
    )


def search_orders(
    orders: DataFrame, requests: DataFrame, limit: int = MAX_RESULTS
) -> DataFrame:
    """Return the latest matching orders for each search. Orders are staged once for both email and name searches."""
    summaries = stage(
        with_billing_columns(orders).select(*order_summary_columns(), *_SEARCH_COLUMNS)
    )
    return find_latest_matching_orders(summaries, requests, limit).drop(
        *_SEARCH_COLUMNS
    )


def search_products(
    products: DataFrame, requests: DataFrame, limit: int = MAX_RESULTS
) -> DataFrame:
    """For each term, return up to `limit` products whose name or SKU contains it, ranked by name."""
    searchable = products.select(
        F.col("id").alias("product_id"),
        "name",
        "sku",
        parse_amount_or_zero("price").alias("price"),
        _build_search_text("name", "sku"),
    )
    terms = _get_typeahead_terms(requests, "product_search")
    candidates = join_on_substring(
        searchable, "haystack", terms, "needle", spread_by="product_id"
    )
    matches = candidates.filter(
        _lowercase_contains("name") | _lowercase_contains("sku")
    )
    ranked = top_n_per_key(
        matches,
        ["term"],
        [F.asc_nulls_last("name"), "product_id"],
        limit,
        "result_rank",
    )
    return ranked.select("term", "result_rank", "product_id", "name", "sku", "price")


def suggest_emails(
    subscriptions: DataFrame, requests: DataFrame, limit: int = MAX_SUGGESTIONS
) -> DataFrame:
    """For each prefix, return the first `limit` matching subscriber emails, without normalizing them."""
    emails = subscriptions.select(
        "id", "billing.email", _build_search_text("billing.email")
    )
    terms = _get_typeahead_terms(requests, "email_prefix")
    candidates = join_on_substring(emails, "haystack", terms, "needle", spread_by="id")
    matches = (
        candidates.filter(F.startswith("haystack", "needle"))
        .select("term", "email")
        .distinct()
    )
    return top_n_per_key(matches, ["term"], ["email"], limit, "result_rank").select(
        "term", "result_rank", "email"
    )
