"""Tests that every query with a SQL definition matches it on the sample and edge-case datasets."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from staylake.queries import (
    audits,
    cleaning,
    maps,
    markets,
    models,
    search,
    tables,
)
from staylake.queries.definitions import list_relations, build_relation_sql
from tests.compare import assert_same_rows

QUERIES = {
    name: query
    for module in (
        tables,
        cleaning,
        audits,
        search,
        maps,
        markets,
        models,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if name in list_relations()
}
SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.fixture(scope="module")
def plans_on_the_way(stored_plans):
    with stored_plans() as plans:
        yield plans


@pytest.fixture(scope="module")
def running(spark, data_dir, plans_on_the_way, request):
    """Run the selected queries concurrently against one warehouse, as an application might."""

    def run(name):
        result_df = QUERIES[name](spark, data_dir)
        return result_df, result_df.toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    ]
    query_names = dict.fromkeys(
        case["query_name"] for case in cases if "query_name" in case
    )
    with ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(run, name) for name in query_names}


@pytest.mark.parametrize("query_name", QUERIES)
def test_query_matches_sql_definition(
    running, expected, plans_on_the_way, query_name, capsys
):
    result_df, actual_rows = running[query_name].result()
    expected_rows = expected.relation(query_name)

    assert expected_rows.num_rows > 0
    assert_same_rows(actual_rows, expected_rows)
    result_df.explain()
    plans = [capsys.readouterr().out, *plans_on_the_way]
    assert not [
        plan for plan in plans if any(operator in plan for operator in SLOW_OPERATORS)
    ]


def test_sql_definition_depends_only_on_raw_tables(expected):
    name = "neighbourhood_profile"
    assert_same_rows(expected.query(build_relation_sql(name)), expected.relation(name))
