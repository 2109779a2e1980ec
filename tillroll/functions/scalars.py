"""Column expressions on scalar values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import call_function, greatest, lit, nullif, when

# The days that count as the shopping weekend.
WEEKEND_DAYS = ("Friday", "Saturday", "Sunday")

# The quantity that marks a line item as a return. Other negative quantities are corrections.
RETURN_QUANTITY = -1


def weekend_flag(weekday: Column, weekend_days: Sequence[str] = WEEKEND_DAYS) -> Column:
    """Return 1 if the day name exactly matches one of ``weekend_days``, and 0 otherwise (including for null)."""
    return when(weekday.isin(*weekend_days), 1).otherwise(0)


def is_return(scan_count: Column) -> Column:
    """Return whether the quantity marks a returned item."""
    return scan_count == RETURN_QUANTITY


def recode(value: Column, replacements: Mapping[Any, Any]) -> Column:
    """Map ``value`` through ``replacements``, leaving unmapped values unchanged."""
    recoded = value
    for old, new in replacements.items():
        recoded = when(value == old, new).otherwise(recoded)
    return recoded


def clamp_to_int(value: Column, min_value: int) -> Column:
    """Clamp ``value`` to at least ``min_value`` and truncate it to an integer."""
    return greatest(value, lit(min_value)).cast("int")


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the integer quotient, exact even beyond double precision, or null if the divisor is zero."""
    return call_function("div", dividend, nullif(divisor, lit(0)))
