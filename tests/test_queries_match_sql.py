"""Check each query that has reference SQL against that SQL on sample, edge-case and empty tables."""

from __future__ import annotations

import sys
from concurrent.futures import ThreadPoolExecutor

import pytest

from liftworks.queries import all_queries
from tests.compare import assert_matches_sql, get_executed_plan, stored_plans

QUERIES = all_queries()
SQL_BY_QUERY = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None))
}
UNSCALABLE_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "ArrowEvalPython",
)


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Return futures and query plans for the selected comparisons, run concurrently since each uses only one core."""

    def compare(name):
        result = QUERIES[name](spark, data_dir)
        plans.append(get_executed_plan(result))
        assert_matches_sql(result, SQL_BY_QUERY[name], data_dir)

    test_params = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    selected_queries = dict.fromkeys(
        params["name"] for params in test_params if "name" in params
    )
    with stored_plans() as plans, ThreadPoolExecutor(6) as pool:
        futures = {name: pool.submit(compare, name) for name in selected_queries}
    return futures, plans


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_query_matches_reference_sql(name, comparisons):
    futures, _ = comparisons
    futures[name].result()


def test_intermediate_and_final_plans_have_no_unscalable_nodes(comparisons):
    _, plans = comparisons
    assert not [
        plan for plan in plans if any(node in plan for node in UNSCALABLE_NODES)
    ]
