"""Compare each query with its reference SQL on sample data, odd data, edge-case data with low limits, and empty tables."""

from functools import partial
from pathlib import Path

import pytest

from tests.support import to_multiset, run_sql, running_ahead
from threadkin.queries.catalog import build_catalog

QUERIES = build_catalog()
SESSION_FIXTURE_BY_DATASET = {
    "sample_dir": "spark",
    "awkward_dir": "strained",
    "odd_dir": "spark",
    "empty_dir": "spark",
}
CASES = [
    (name, dataset)
    for dataset in SESSION_FIXTURE_BY_DATASET
    for name, query in QUERIES.items()
    if query.sql or dataset == "empty_dir"
]
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module")
def results(request, written_plans):
    """Yield a result lookup for the selected cases, then check that no write plan uses an unscalable operator."""
    get_fixture = request.getfixturevalue
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [(params["name"], params["data"]) for params in selected_params]
    query_runners = {
        (name, dataset): partial(
            QUERIES[name].run,
            get_fixture(SESSION_FIXTURE_BY_DATASET[dataset]),
            get_fixture(dataset),
        )
        for name, dataset in cases
    }
    with written_plans() as plans, running_ahead(query_runners) as get_result:
        yield get_result
    assert not [
        plan
        for plan in plans
        if any(operator in plan for operator in UNSCALABLE_OPERATORS)
    ]


@pytest.mark.parametrize("name, data", CASES)
def test_query_matches_reference_sql(request, results, name, data):
    if not Path(request.getfixturevalue(data)).is_dir() and data == "odd_dir":
        pytest.skip("TEST_DATA_DIR has no folder of odd tables")
    result_df, rows = results((name, data))

    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    if QUERIES[name].sql is None:
        assert rows == []
        return
    expected_columns, expected_rows = run_sql(
        request.getfixturevalue(data), QUERIES[name].sql
    )
    assert result_df.columns == expected_columns
    assert to_multiset(rows) == to_multiset(expected_rows)
    assert rows or data == "empty_dir"
