"""Discovery of the built-in queries by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from adtally import queries


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Collect this package's public ``(spark, data_dir) -> DataFrame`` functions, keyed by name."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            signature = inspect.signature(function)
            has_query_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
            if (
                has_query_params
                and signature.return_annotation == "DataFrame"
                and not name.startswith("_")
            ):
                queries_by_name[name] = function
    return queries_by_name
