"""Tests for running jobs in an externally configured SparkSession."""

import pytest

from tillworks.session import RUN_SETTINGS
from tillworks.sinks.warehouse import Warehouse

HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"


@pytest.mark.parametrize("chosen", [None, "12345"])
def test_run_applies_defaults_only_to_unset_keys_and_restores_session_config(
    spark, tmp_path, chosen
):
    external_session = spark.newSession()
    external_session.conf.unset(HUGE_METHOD_LIMIT_KEY)
    if chosen:
        external_session.conf.set(HUGE_METHOD_LIMIT_KEY, chosen)

    with Warehouse(external_session, str(tmp_path)).run("look_at_settings"):
        assert external_session.conf.get(HUGE_METHOD_LIMIT_KEY) == (
            chosen or RUN_SETTINGS[HUGE_METHOD_LIMIT_KEY]
        )
    assert external_session.conf.get(HUGE_METHOD_LIMIT_KEY, None) == chosen
