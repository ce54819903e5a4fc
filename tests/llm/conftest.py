"""Shared fixtures for the corpus tests."""

from __future__ import annotations

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame, DataFrameWriter


@pytest.fixture
def plans_behind(monkeypatch) -> Callable[[DataFrame], str]:
    """Provide a function returning the physical plans of a DataFrame and of all Parquet writes so far in the test."""
    write_plans = []
    write_parquet = DataFrameWriter.parquet

    def record_plan_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        write_plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        write_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return lambda df: "\n".join(
        [*write_plans, df._jdf.queryExecution().executedPlan().toString()]
    )
