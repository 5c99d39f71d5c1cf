"""Test that each query with reference SQL matches DuckDB and avoids cross joins and row-at-a-time Python UDFs."""

import re

import pytest

from marque.queries import (
    features,
    folds,
    inspection,
    intake,
    labels,
    runs,
    serving,
    validation,
)
from tests.support import assert_same_rows, get_physical_plan, run_sql

QUERIES = [
    pytest.param(
        getattr(module, name.removesuffix("_SQL").lower()),
        sql,
        id=name.removesuffix("_SQL").lower(),
    )
    for module in (
        intake,
        inspection,
        validation,
        labels,
        features,
        folds,
        runs,
        serving,
    )
    for name, sql in vars(module).items()
    if name.endswith("_SQL")
]


def check(spark, folder, query, sql):
    columns, expected = run_sql(folder, sql)
    result = query(spark, folder)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result)
    )
    assert result.columns == columns
    assert_same_rows(result, expected)
    return expected


@pytest.mark.parametrize("tables", ["sf0.01", "awkward", "empty"])
@pytest.mark.parametrize(("query", "sql"), QUERIES)
def test_query_matches_sql(spark, folders, tables, query, sql):
    expected = check(spark, folders[tables], query, sql)
    assert expected or tables == "empty"


@pytest.mark.parametrize(("query", "sql"), QUERIES)
def test_query_matches_sql_with_large_scale_plans(
    spark, folders, large_scale_plans, query, sql
):
    check(spark, folders["awkward"], query, sql)
