"""Text helpers used by lookup repair and width checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space (tabs included) and apostrophes trimmed from both ends of a field.
_FIELD_EDGES = r"^[\s']+|[\s']+\z"


def strip_field(value: Column | str) -> Column:
    """Strip white space and apostrophes at both ends; an empty result is null."""
    c = F.col(value) if isinstance(value, str) else value
    return F.nullif(F.regexp_replace(c, _FIELD_EDGES, ""), F.lit(""))


def char_length(value: Column | str) -> Column:
    """Length in Unicode characters, white space included."""
    c = F.col(value) if isinstance(value, str) else value
    return F.char_length(c)


def is_missing(value: Column | str, is_double: bool) -> Column:
    """Null, or NaN for a double column."""
    c = F.col(value) if isinstance(value, str) else value
    return (c.isNull() | F.isnan(c)) if is_double else c.isNull()
