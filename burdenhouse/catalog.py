"""Registry of named queries, used by the CLI and other callers that run queries by name."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

_QUERY_REGISTRY: dict[str, Query] = {}


def query(function: Query) -> Query:
    """Register a query under its function name. It must accept a session and a data directory."""
    _QUERY_REGISTRY[function.__name__] = function
    return function


def get_all_queries() -> dict[str, Query]:
    for package_name in ("burdenhouse.plans", "burdenhouse.streaming"):
        package = importlib.import_module(package_name)
        for module in pkgutil.walk_packages(package.__path__, f"{package_name}."):
            importlib.import_module(module.name)
    return dict(sorted(_QUERY_REGISTRY.items()))
