"""Registry of the named queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from threadtrace.queries import (
    deliveries,
    evidence,
    people,
    records,
    reports,
    review,
    statistics,
    steps,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    deliveries,
    records,
    reports,
    evidence,
    people,
    review,
    statistics,
    streams,
    steps,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and inspect.getmodule(function) is module
    and name[0] != "_"
}
