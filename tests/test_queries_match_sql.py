"""Check that each query with reference SQL returns the same columns and rows as that SQL."""

from __future__ import annotations

import inspect
from concurrent.futures import Future, ThreadPoolExecutor
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from adtally.queries.catalog import all_queries
from tests.comparison import assert_matches_sql

QUERIES = all_queries()
STATEMENTS = {
    attr_name.removesuffix("_SQL").lower(): sql
    for query in QUERIES.values()
    for attr_name, sql in vars(inspect.getmodule(query)).items()
    if attr_name.endswith("_SQL")
}
SLOW_OPERATORS = ("CartesianProduct", "NestedLoopJoin", "EvalPython")


def assert_no_slow_operators(rows: DataFrame) -> None:
    plan = rows._jdf.queryExecution().sparkPlan().toString()
    assert not [operator for operator in SLOW_OPERATORS if operator in plan]


def compare(spark, name: str, data_dir: str) -> None:
    result = QUERIES[name](spark, data_dir)
    assert_matches_sql(result, STATEMENTS[name], data_dir)
    assert_no_slow_operators(result)


@pytest.fixture(scope="module")
def outcomes(request, spark, small_dir, odd_dir) -> dict[tuple[str, str], Future]:
    """Run the selected comparisons concurrently, since a single one leaves most cores idle.

    Most work happens during table or checkpoint writes, so the plan of each write is checked too.
    """
    data_dirs = {"small": small_dir, "odd": odd_dir}
    write_parquet = DataFrameWriter.parquet

    def check_plan_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        assert_no_slow_operators(writer._df)
        write_parquet(writer, *args, **kwargs)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with patch.object(
        DataFrameWriter, "parquet", check_plan_and_write
    ), ThreadPoolExecutor(6) as pool:
        return {
            (case["name"], case["tables"]): pool.submit(
                compare, spark, case["name"], data_dirs[case["tables"]]
            )
            for case in selected_cases
        }


@pytest.mark.parametrize("tables", ["small", "odd"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(outcomes, name, tables):
    outcomes[name, tables].result()
