"""Discover named queries: functions that take ``(spark, data_dir)`` and return a DataFrame."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from spanbook import jobs, models, plans, streaming


def discover_queries(*packages: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the named queries in ``packages`` (default: the whole library), sorted by name."""
    queries = {}
    for package in packages or (jobs, models, plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            members = inspect.getmembers(
                importlib.import_module(module.name), _is_query
            )
            queries.update(
                {name: func for name, func in members if func.__module__ == module.name}
            )
    return dict(sorted(queries.items()))


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member):
        return False
    signature = inspect.signature(member)
    has_query_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return has_query_params and signature.return_annotation is DataFrame
