"""Registry of named queries: functions that take a session and a folder and return a DataFrame."""

import inspect
from collections.abc import Callable
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from bankmart.analytics import queries as analytics
from bankmart.models import queries as models
from bankmart.plans import queries as plans
from bankmart.quality import queries as quality
from bankmart.reports import queries as reports
from bankmart.risk import queries as risk
from bankmart.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in a module, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }


def get_query_options(query: Query) -> dict[str, Any]:
    """Return a query's optional parameters, such as its as-of date, with their defaults."""
    parameters = inspect.signature(query).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.default is not param.empty
    }


def get_named_queries() -> dict[str, Query]:
    """Return all queries available from the CLI, keyed by name."""
    modules = (reports, quality, analytics, risk, plans, streaming, models)
    return {
        name: query
        for module in modules
        for name, query in get_module_queries(module).items()
    }
