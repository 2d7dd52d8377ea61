"""Registry of built-in queries and jobs. Each takes a SparkSession and a data directory and returns a DataFrame."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

_PACKAGES = ("reports", "jobs", "analysis", "streaming", "models")
_queries: dict[str, Query] = {}


def query(function: Query) -> Query:
    """Register a function as a query, exposing it as a CLI subcommand with its options and docstring."""
    _queries[function.__name__] = function
    return function


def all_queries() -> dict[str, Query]:
    """Import the query modules and return all registered queries by name, in alphabetical order."""
    for name in _PACKAGES:
        package = importlib.import_module(f"querytoll.{name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_queries.items()))
