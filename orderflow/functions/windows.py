"""Epoch-aligned tumbling time buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tumbling_window(ts: Column | str, size: str = "5 minutes") -> Column:
    """Struct ``(start, end)`` of the epoch-aligned window ``[start, end)`` holding ``ts``."""
    return F.window(ts, size)


def flatten_window(window: Column | str = "window") -> list[Column]:
    """The window struct as two plain timestamp columns, ready for storage."""
    w = F.col(window) if isinstance(window, str) else window
    return [w["start"].alias("window_start"), w["end"].alias("window_end")]


def truncate_to_millis(ts: Column) -> Column:
    """Timestamp cut to whole milliseconds, the resolution of streaming watermarks."""
    return F.date_trunc("millisecond", ts)
