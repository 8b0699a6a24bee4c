"""Helpers that prevent the optimizer from evaluating expensive expressions repeatedly per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, struct, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it repeatedly."""
    return transform(array(value), body)[0]


def evaluate_once(*columns: str) -> Column:
    """Select ``columns`` through a generator to block predicate pushdown.

    Downstream filters then read the computed values. With a plain projection, a filter would be
    pushed down with a copy of the column expressions, evaluating them again.
    """
    return inline(array(struct(*columns)))
