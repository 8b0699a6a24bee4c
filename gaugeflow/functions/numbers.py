"""Checks and conversions for doubles, which may be null, NaN or infinite."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, when

_DECIMAL_PATTERN = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


def is_finite(value: Column | str) -> Column:
    """Check whether ``value`` is finite. NaN is excluded because Spark orders it above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def parse_decimal(text: Column) -> Column:
    """Parse a strictly numeric string as a double, else null. A plain cast would accept ``1d``."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def floor_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division of non-negative values."""
    return call_function("div", dividend, lit(divisor))
