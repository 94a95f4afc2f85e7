"""Report on delivery handling: signature verification, retry outcomes, handler logs and latency."""

from datetime import datetime
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.nulls import non_empty, null_if_zero, empty_if_null
from tillworks.functions.numbers import sum_integers
from tillworks.functions.signatures import check_signature
from tillworks.functions.text import translate, trim
from tillworks.functions.times import DATE_PATTERN, HH_MM_SS_PATTERN, trunc_to_week
from tillworks.operators.projection import explode_lines
from tillworks.operators.staging import stage
from tillworks.sinks.run import Run
from tillworks.sinks.tables import Change, Table, partition_by_id_range
from tillworks.sources.landing import Landing
from tillworks.sources.payloads import has_payload

MAX_RETRIES = 5
INITIAL_BACKOFF_SECONDS = 5
MAX_BACKOFF_SECONDS = 300

# The outcome of each non-retryable error, and the HTTP status of each terminal outcome.
NON_RETRYABLE_ERRORS = {"ValueError": "invalid", "PermissionError": "unauthorized"}
HTTP_STATUSES = {"success": 200, "invalid": 400, "unauthorized": 401, "gave_up": 503}

_LOG_LINE_PATTERN = rf"(?s)\A({DATE_PATTERN} {HH_MM_SS_PATTERN}) - ([A-Z]+) - (.*)"
_OUTCOME_SCHEMA = "delivery_id bigint, outcome string, http_status int, retries int, elapsed_ms bigint, backoff_seconds bigint"

OUTCOME_TABLES = {
    Table("delivery_successes", _OUTCOME_SCHEMA): ["success"],
    Table("delivery_retries", _OUTCOME_SCHEMA): ["pending"],
    Table("delivery_failures", _OUTCOME_SCHEMA): ["invalid", "unauthorized", "gave_up"],
}
HANDLER_LOG = Table(
    "handler_log",
    """delivery_id bigint, line_no int, run_id bigint, logged_at timestamp_ntz, level string, message string,
    duration string""",
    key=("delivery_id", "line_no"),
    partition_by=partition_by_id_range("delivery_id"),
)


def verify_signatures(deliveries: DataFrame, secret: str) -> DataFrame:
    """Verify each delivery's signature against its raw body."""
    verdict = check_signature(
        deliveries.sparkSession, F.col("body"), F.col("signature"), secret
    )
    return deliveries.select(
        "delivery_id", "route", verdict.alias("verdict")
    ).distinct()


def _terminal_outcome(error: Column) -> Column:
    """Return an attempt's terminal outcome, or null if its error is retryable."""
    return F.when(error.isNull(), "success").otherwise(
        translate(error, NON_RETRYABLE_ERRORS)
    )


def compute_retry_outcomes(
    deliveries: DataFrame, max_retries: int = MAX_RETRIES
) -> DataFrame:
    """Compute each delivery's outcome, total attempt time and total exponential backoff."""
    attempt_errors = F.slice(
        empty_if_null(F.when(F.col("has_payload"), F.col("attempts.error_type"))),
        1,
        max_retries + 1,
    )
    attempt_outcomes = F.transform(attempt_errors, _terminal_outcome)
    attempt_count = F.coalesce(
        null_if_zero(F.array_position(F.transform("endings", F.isnotnull), True)),
        F.size("endings"),
    )
    with_attempts = (
        deliveries.withColumn("has_payload", has_payload())
        .withColumn("endings", attempt_outcomes)
        .withColumn("used", attempt_count.cast("int"))
    )

    outcome = F.coalesce(
        F.when(~F.col("has_payload"), "invalid"),
        F.get("endings", F.col("used") - 1),
        F.when(F.col("used") > max_retries, "gave_up").otherwise("pending"),
    )
    retries = F.greatest(F.col("used") - 1, F.lit(0))
    backoff_delays = (
        min(INITIAL_BACKOFF_SECONDS * 2**retry, MAX_BACKOFF_SECONDS)
        for retry in range(max_retries)
    )
    return with_attempts.select(
        "delivery_id",
        outcome.alias("outcome"),
        translate(outcome, HTTP_STATUSES).alias("http_status"),
        retries.alias("retries"),
        sum_integers(F.slice("attempts.elapsed_ms", 1, F.col("used"))).alias(
            "elapsed_ms"
        ),
        F.lit(list(accumulate(backoff_delays, initial=0)))[retries]
        .cast("bigint")
        .alias("backoff_seconds"),
    ).distinct()


def parse_handler_logs(deliveries: DataFrame) -> DataFrame:
    """Parse start, end and error log lines. End lines include the total duration of all attempts as H:MM:SS."""
    seconds = F.col("seconds")
    runs = deliveries.filter(F.col("run_id").isNotNull())
    with_duration = runs.withColumn(
        "seconds", (sum_integers("attempts.elapsed_ms") / 1000).cast("bigint")
    )
    parsed = explode_lines(with_duration, "log_lines").withColumns(
        {
            "logged_at": non_empty(
                F.regexp_extract("line", _LOG_LINE_PATTERN, 1)
            ).try_cast("timestamp_ntz"),
            "level": F.regexp_extract("line", _LOG_LINE_PATTERN, 2),
            "message": trim(F.regexp_extract("line", _LOG_LINE_PATTERN, 3)),
        }
    )
    is_start, is_end = (
        F.col("message").contains(marker)
        for marker in ("Script started", "Script ended")
    )
    filtered = parsed.filter(
        F.col("logged_at").isNotNull()
        & (F.col("level").isin("ERROR", "CRITICAL") | is_start | is_end)
    )
    duration = F.format_string(
        "%d:%02d:%02d",
        F.expr("seconds DIV 3600"),
        F.expr("seconds DIV 60 % 60"),
        seconds % 60,
    )
    return (
        filtered.withColumn("duration", F.when(is_end, duration))
        .select(HANDLER_LOG.schema.names)
        .distinct()
    )


def estimate_latency_percentiles(deliveries: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 attempt latency per route and week using fixed-size sketches."""
    latencies = deliveries.select(
        "delivery_id",
        "route",
        trunc_to_week("received_at").alias("week_start"),
        "attempts.elapsed_ms",
    )
    attempts = (
        latencies.distinct()
        .withColumn("elapsed_ms", F.explode("elapsed_ms"))
        .filter(F.col("elapsed_ms").isNotNull())
    )
    percentiles = (50, 95, 99)
    estimates = F.percentile_approx(
        "elapsed_ms", [percentile / 100 for percentile in percentiles]
    )
    return attempts.groupBy("route", "week_start").agg(
        F.count("*").alias("attempts"),
        F.max("elapsed_ms").alias("max_ms"),
        *(
            estimates[index].alias(f"p{percentile}_ms")
            for index, percentile in enumerate(percentiles)
        ),
    )


def sort_outcomes(run: Run, landing: Landing, max_retries: int = MAX_RETRIES) -> None:
    """Rebuild the outcome tables for successes, pending retries and permanent failures."""
    outcomes = stage(
        compute_retry_outcomes(landing.read("webhook_deliveries"), max_retries)
    )
    outcomes_by_table = {
        table: outcomes.filter(F.col("outcome").isin(values))
        for table, values in OUTCOME_TABLES.items()
    }
    run.together(
        *(partial(run.replace, table, df) for table, df in outcomes_by_table.items())
    )


def log_handler_runs(
    run: Run, landing: Landing, since: datetime | None = None
) -> Change:
    """Append the log rows that are not already in `HANDLER_LOG`."""
    return run.append_new(
        HANDLER_LOG, parse_handler_logs(landing.events("webhook_deliveries", since))
    )
