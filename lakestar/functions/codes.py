"""Numeric and text code conversions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_int_code(value: Column | str) -> Column:
    """Double code -> 32-bit integer, truncated toward zero.

    ``try_cast`` keeps the job alive under ANSI mode: NaN, infinity and values
    outside the 32-bit range become null instead of failing the task.
    """
    c = F.col(value) if isinstance(value, str) else value
    return c.try_cast("int")


def to_text_code(value: Column | str) -> Column:
    """Carry a code as text exactly as stored (no trimming or case change)."""
    c = F.col(value) if isinstance(value, str) else value
    return c.cast("string")
