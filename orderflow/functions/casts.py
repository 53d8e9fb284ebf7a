"""Tolerant casts: a bad value becomes null instead of failing the job.

Spark 4 runs with ANSI mode, where a plain cast throws on bad input. These helpers gate
each value with a strict pattern and then use ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event-time text accepted as an instant: date, 'T' or a space, time, an optional
# fraction of 1 to 6 digits and an optional 'Z' or +HH:mm / -HH:mm offset.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"
_HAS_ZONE = r"(Z|[+-]\d{2}:\d{2})$"

# Numeric text: optional sign, digits with an optional fraction, optional exponent.
NUMERIC_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def parse_event_time(text: Column) -> Column:
    """Timestamp from ISO-like text; text without an offset is read as UTC.

    Impossible dates (February 30) and every other shape give null. The result does not
    depend on the session time zone.
    """
    zoned = F.when(text.rlike(_HAS_ZONE), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(EVENT_TIME_PATTERN), zoned.try_cast("timestamp"))


def to_int_toward_zero(text: Column) -> Column:
    """Int from numeric text, truncated toward zero; null when not numeric or out of range."""
    exact = text.try_cast("decimal(38,18)")
    return F.when(text.rlike(NUMERIC_PATTERN), exact.try_cast("int"))


def to_double(text: Column) -> Column:
    """Double from numeric text; null otherwise."""
    return F.when(text.rlike(NUMERIC_PATTERN), text.try_cast("double"))


def money_decimal(amount: Column, scale: int = 10) -> Column:
    """A double money value as an exact decimal with ``scale`` fractional digits."""
    return amount.try_cast(f"decimal(38,{scale})")


def money_sum(amount: Column, scale: int = 10) -> Column:
    """Sum of a double money column that does not depend on partitioning.

    Values are added as decimals (``scale`` fractional digits) and the total is returned
    as a double, so the result is the same whatever order Spark adds partial sums in.
    Nulls are skipped; a group of only nulls sums to null.
    """
    return F.try_sum(money_decimal(amount, scale)).cast("double")
