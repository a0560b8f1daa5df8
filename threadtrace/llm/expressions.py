"""Column expression helpers for the operators that use only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    The optimizer may otherwise inline a column into a lambda and recompute it for every element.
    """
    return F.transform(F.array(value), func)[0]


def total(values: Column) -> Column:
    """Return the sum of an array as a double."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def concat_distinct(values: Column) -> Column:
    """Cast an array's values to strings, then deduplicate, sort and join them with commas."""
    return F.array_join(
        F.sort_array(F.array_distinct(values.cast("array<string>"))), ","
    )
