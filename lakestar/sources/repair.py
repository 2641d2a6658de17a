"""Repair hand-made lookup files, given as numbered text lines, into typed lists.

Rules shared by all four lookups:

* line 1 is a header and is skipped;
* after leading white space, the key is the leading run of ASCII letters,
  digits and dots; any run of commas, white space, apostrophes and equals
  signs after it is skipped (this absorbs ``code' = 'name`` leftovers and
  lines with no comma after the code);
* fields are stripped of white space and apostrophes at both ends, double
  quotes and inner text are kept, and an empty field is null;
* a line with no key, or for countries, visas and modes a key that is not a
  32-bit integer, is rejected and listed by :func:`rejected_lines`.

Everything runs as column expressions over the lines, so a lookup of any
size is repaired in parallel.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestar.functions.text import strip_field

# (?s): a line may hold other line separators, such as U+2028 or a carriage return.
_LINE = r"(?s)^\s*([A-Za-z0-9.]+)[,\s'=]*(.*)$"
_DIGITS = r"^[0-9]+$"


def _split_key(lines: DataFrame) -> DataFrame:
    """Data lines with their key (empty when none) and remainder."""
    return (
        lines.where(F.col("line_no") > 1)
        .select(
            "line_no",
            "line",
            F.regexp_extract("line", _LINE, 1).alias("_key"),
            F.regexp_extract("line", _LINE, 2).alias("_rest"),
        )
    )


def _int_key() -> Column:
    return F.when(F.col("_key").rlike(_DIGITS), F.col("_key").try_cast("int"))


def _text_key_ok() -> Column:
    return F.col("_key") != ""


def _int_key_ok() -> Column:
    return _int_key().isNotNull()


def repair_port_lines(lines: DataFrame) -> DataFrame:
    """line_no, port_code (text), port_name, state_code.

    The remainder is split at its last comma: the last piece is the state
    (which may hold a country or a note) and everything before it the name.
    Without a comma the remainder is the name and the state is null.
    """
    rest = F.col("_rest")
    has_comma = rest.contains(",")
    name = F.when(has_comma, F.regexp_extract(rest, r"(?s)^(.*),([^,]*)$", 1)).otherwise(rest)
    state = F.when(has_comma, F.regexp_extract(rest, r"(?s)^(.*),([^,]*)$", 2))
    return (
        _split_key(lines)
        .where(_text_key_ok())
        .select(
            "line_no",
            F.col("_key").alias("port_code"),
            strip_field(name).alias("port_name"),
            strip_field(state).alias("state_code"),
        )
    )


def repair_country_lines(lines: DataFrame) -> DataFrame:
    """line_no, country_code int, country (the whole remainder, commas included)."""
    return (
        _split_key(lines)
        .where(_int_key_ok())
        .select("line_no", _int_key().alias("country_code"), strip_field("_rest").alias("country"))
    )


def repair_mode_lines(lines: DataFrame) -> DataFrame:
    """line_no, mode_code int, mode_name."""
    return (
        _split_key(lines)
        .where(_int_key_ok())
        .select("line_no", _int_key().alias("mode_code"), strip_field("_rest").alias("mode_name"))
    )


def repair_visa_lines(lines: DataFrame) -> DataFrame:
    """line_no, visa_code int, visatype, category, description.

    The remainder splits at commas into at most three pieces; the third keeps
    any further commas.  Absent pieces are null.
    """
    parts = F.split(F.col("_rest"), ",", 3)
    return (
        _split_key(lines)
        .where(_int_key_ok())
        .select(
            "line_no",
            _int_key().alias("visa_code"),
            strip_field(F.try_element_at(parts, F.lit(1))).alias("visatype"),
            strip_field(F.try_element_at(parts, F.lit(2))).alias("category"),
            strip_field(F.try_element_at(parts, F.lit(3))).alias("description"),
        )
    )


def rejected_lines(
    ports: DataFrame | None = None,
    countries: DataFrame | None = None,
    visas: DataFrame | None = None,
    modes: DataFrame | None = None,
) -> DataFrame:
    """source, line_no, line for every data line the repair rules cannot use."""
    parts = []
    for source, lines, accepted in (
        ("ports", ports, _text_key_ok()),
        ("countries", countries, _int_key_ok()),
        ("visas", visas, _int_key_ok()),
        ("modes", modes, _int_key_ok()),
    ):
        if lines is None:
            continue
        parts.append(
            _split_key(lines)
            .where(~accepted)
            .select(F.lit(source).alias("source"), "line_no", "line")
        )
    return reduce(DataFrame.unionByName, parts)
