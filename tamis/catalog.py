"""Registry of named queries. A query is a public function in a ``queries`` module that takes a table directory."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tamis.plans.classes import queries as classes
from tamis.plans.exports import queries as exports
from tamis.plans.products import queries as products
from tamis.plans.races import queries as races
from tamis.plans.vehicles import queries as vehicles
from tamis.plans.workbooks import queries as workbooks
from tamis.streaming import queries as streaming


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries keyed by name, in module order."""
    return {
        name: function
        for module in (
            workbooks,
            classes,
            products,
            exports,
            vehicles,
            races,
            streaming,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
