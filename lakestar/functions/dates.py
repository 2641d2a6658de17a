"""Date decoding for the arrivals extract."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakestar.functions.codes import to_int_code

# Day zero of the day counts used by the source system.
SAS_EPOCH = dt.date(1960, 1, 1)


def sas_to_date(days: Column | str) -> Column:
    """Day count since 1960-01-01 -> date.

    The count is truncated toward zero first (20545.9 -> 2016-04-01,
    -1.5 -> 1959-12-31); null, NaN, infinite or out-of-range counts give null.
    """
    return F.date_add(F.lit(SAS_EPOCH), to_int_code(days))


def compact_to_date(text: Column | str) -> Column:
    """``yyyyMMdd`` text -> date, null unless exactly eight digits forming a real date."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(r"^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd"))
