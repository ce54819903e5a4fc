"""Combine the results of multiple queries into a single DataFrame."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_query_results(
    results: Mapping[tuple[str, object], DataFrame], *columns: str
) -> DataFrame:
    """Union query results, labeling each row with its ``question`` and ``argument``. Missing columns are null."""
    labeled_dfs = [
        df.withColumns({"question": lit(query_name), "argument": lit(str(argument))})
        for (query_name, argument), df in results.items()
    ]
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labeled_dfs
    )
    return combined_df.selectExpr("question", "argument", *columns)
