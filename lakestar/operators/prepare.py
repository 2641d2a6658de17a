"""Fill missing arrivals values and decode them into typed columns."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lakestar.functions import compact_to_date, sas_to_date, to_int_code, to_text_code
from lakestar.spec import (
    MISSING_AGE,
    MISSING_BIRTH_YEAR,
    MISSING_DEPARTURE_DAYS,
    MISSING_FILE_DATE,
    MISSING_MODE,
    MISSING_TEXT,
)

# Numeric code -> integer star column, truncated toward zero.
INT_CONVERSIONS = (
    ("i94bir", "age"),
    ("biryear", "year_of_birth"),
    ("i94cit", "city_code"),
    ("i94res", "country_code"),
    ("i94mon", "month"),
    ("cicid", "id"),
    ("i94visa", "visa"),
    ("i94yr", "year_of_data"),
    ("i94mode", "mode_code"),
)
DATE_CONVERSIONS = (("arrdate", "arr_date"), ("depdate", "dep_date"))
TEXT_CONVERSIONS = (("i94port", "port_code"), ("i94addr", "state_code"))
FILE_DATE_CONVERSION = ("dtadfile", "date_added_to_file")

# The twelve numeric or date conversions whose failures check_types counts.
TYPED_CONVERSIONS = DATE_CONVERSIONS + INT_CONVERSIONS + (FILE_DATE_CONVERSION,)


def fill_values(text_fill: str = MISSING_TEXT) -> dict[str, object]:
    """Sentinel per column for fill_nulls."""
    return {
        "depdate": MISSING_DEPARTURE_DAYS,
        "i94bir": MISSING_AGE,
        "biryear": MISSING_BIRTH_YEAR,
        "i94mode": MISSING_MODE,
        "dtadfile": MISSING_FILE_DATE,
        "i94addr": text_fill,
        "occup": text_fill,
        "gender": text_fill,
    }


def fill_nulls(arrivals: DataFrame, text_fill: str = MISSING_TEXT) -> DataFrame:
    """Replace null (and NaN) in eight columns with fixed sentinels.

    One ``fillna`` keeps this a single projection; it is idempotent, and blank
    or junk values that are present are left alone.
    """
    return arrivals.fillna(fill_values(text_fill))


def derive_columns(filled: DataFrame) -> DataFrame:
    """Append the fourteen typed star columns, keeping the raw ones.

    A value that cannot convert becomes null; the row always stays.
    """
    new = {}
    for src, dst in DATE_CONVERSIONS:
        new[dst] = sas_to_date(src)
    for src, dst in INT_CONVERSIONS:
        new[dst] = to_int_code(src)
    new[FILE_DATE_CONVERSION[1]] = compact_to_date(FILE_DATE_CONVERSION[0])
    for src, dst in TEXT_CONVERSIONS:
        new[dst] = to_text_code(src)
    return filled.withColumns(new)


def typed_arrivals(arrivals: DataFrame, text_fill: str = MISSING_TEXT) -> DataFrame:
    """fill_nulls then derive_columns."""
    return derive_columns(fill_nulls(arrivals, text_fill))
