"""Lookup of the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.plans import (
    alert_jobs,
    alerts,
    cluster,
    fleet,
    learning,
    messages,
    sensors,
    stats_jobs,
    stats_tables,
    words,
)

_QUERY_MODULES = (
    stats_jobs,
    stats_tables,
    alert_jobs,
    alerts,
    messages,
    sensors,
    fleet,
    learning,
    cluster,
    words,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the query functions whose signatures start with ``(spark, folder)``, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }
