"""Discovery of built-in queries: functions that take a folder of input tables and return a DataFrame."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from smeltery import plans, streaming

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_SIGNATURE = {"spark": "SparkSession", "data_dir": "str", "return": "DataFrame"}


def discover_queries() -> dict[str, Query]:
    """Return all queries by name. Queries are discovered by signature, so new ones need no registration."""
    modules = [
        import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__annotations__ == _QUERY_SIGNATURE
    }


def get_docstring_summary(function: Callable) -> str:
    """Return the first line of a function's docstring, without inline code markup."""
    return inspect.getdoc(function).splitlines()[0].replace("``", "")
