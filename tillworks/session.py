"""Default Spark session settings for these jobs. They do not affect results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

RUN_SETTINGS = {
    # The JVM does not JIT-compile methods above this size, which cleaning 30 columns in one stage exceeds.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}
"""Settings that can be changed at runtime on an existing session."""

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Capturing the Python call site of every column triples the time it takes to build a wide projection.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One job generates more classes than the default cache holds, so each micro-batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    **RUN_SETTINGS,
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, it is taken from spark-submit."""
    builder = SparkSession.builder.appName("tillworks").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def run_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any `RUN_SETTINGS` that are not already set on the session."""
    unset_keys = [key for key in RUN_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, RUN_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
