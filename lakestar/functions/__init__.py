"""Column expressions shared by all jobs; every one compiles to built-in
Spark expressions, so they stay inside whole-stage code generation."""

from lakestar.functions.codes import to_int_code, to_text_code
from lakestar.functions.dates import SAS_EPOCH, compact_to_date, sas_to_date
from lakestar.functions.text import char_length, is_missing, strip_field

__all__ = [
    "SAS_EPOCH",
    "char_length",
    "compact_to_date",
    "is_missing",
    "sas_to_date",
    "strip_field",
    "to_int_code",
    "to_text_code",
]
