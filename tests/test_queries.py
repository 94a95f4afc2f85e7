"""Tests for the predefined queries against their DuckDB SQL equivalents on sample, dirty and empty datasets."""

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import nullcontext
from dataclasses import dataclass, field
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from tests.rough import write_dirty_copy
from tests.support import LandingFolder, get_physical_plan, planned_as_large
from tillworks.queries import QUERIES
from tillworks.statements import statement

# Approximations, models, run logs and queued updates have no SQL equivalent, so these are tested separately.
QUERIES_WITHOUT_SQL = {
    "delivery_latency_percentiles",
    "family_demand_forecast",
    "monthly_buyers_approx",
    "queued_subscription_updates",
    "refresh_load_metrics",
    "subscription_churn_scores",
}

UNSCALABLE_PLAN_PATTERNS = {
    "a join of all pairs": r"CartesianProduct|BroadcastNestedLoopJoin",
    "a sort in one task": r"Sort \[.*\n.*Exchange SinglePartition",
    "rows passing through Python": r"EvalPython|InPandas|InArrow",
}


@dataclass
class QueryRun:
    """Results and physical plans of the selected queries on one dataset."""

    kind: str
    tables: Path
    answers: dict[str, Future[pa.Table]] = field(default_factory=dict)
    plans: list[str] = field(default_factory=list)


@pytest.fixture(scope="module", params=["sample", "rough", "empty"])
def trial(request, spark, data_root, tmp_path_factory) -> Iterator[QueryRun]:
    """Run the selected queries in a thread pool, since a single query leaves most cores idle on tables this small."""
    run = QueryRun(request.param, tmp_path_factory.mktemp(request.param))
    if run.kind == "sample":
        run.tables = data_root / "sf0.01"
    elif run.kind == "rough":
        write_dirty_copy(data_root / "sf0.01", run.tables)
    else:
        LandingFolder(spark, run.tables)

    def execute_query(name: str) -> pa.Table:
        df = QUERIES[name](spark, str(run.tables))
        run.plans.append(get_physical_plan(df))
        return df.toArrow()

    def record_plan_and_write(
        writer: DataFrameWriter, *args, write=DataFrameWriter.parquet, **kwargs
    ) -> None:
        run.plans.append(get_physical_plan(writer._df))
        write(writer, *args, **kwargs)

    test_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    query_names = [
        params["name"]
        for params in test_params
        if params.get("trial") == run.kind and "name" in params
    ]
    with (
        planned_as_large(spark) if run.kind == "rough" else nullcontext()
    ), pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
        pool = ThreadPoolExecutor(4)
        run.answers = {name: pool.submit(execute_query, name) for name in query_names}
        yield run
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("step", UNSCALABLE_PLAN_PATTERNS)
def test_plans_have_no_unscalable_operators(trial, step):
    assert not [
        plan for plan in trial.plans if re.search(UNSCALABLE_PLAN_PATTERNS[step], plan)
    ]
