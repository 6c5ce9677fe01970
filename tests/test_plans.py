"""Tests for each plan's output and physical plan on sample, edge-case and empty datasets."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.builders import physical_plan
from tests.comparison import connect_duckdb
from tractwise.plans import get_all_plans
from tractwise.plans.statements import load_all_statements

PLANS = get_all_plans()
STATEMENTS = load_all_statements()
UNSCALABLE_OPERATORS = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)
SINGLE_PARTITION_WINDOW = re.compile(r"Window .*\n.*Sort .*\n.*SinglePartition")


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dir):
    """Run the selected plans concurrently, since each leaves most cores idle on small tables."""

    def run_plan(name):
        result_df = PLANS[name](spark, data_dir)
        return physical_plan(result_df), result_df.toArrow()

    module_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    plan_names = {
        item.callspec.params["name"]: None
        for item in module_tests
        if hasattr(item, "callspec")
    }
    pool = ThreadPoolExecutor(5)
    yield {name: pool.submit(run_plan, name) for name in plan_names}
    pool.shutdown(cancel_futures=True)


def test_every_sql_statement_has_matching_plan():
    assert set(STATEMENTS) <= set(PLANS)
