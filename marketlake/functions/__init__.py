"""Column expressions shared by the operators; all are Spark built-ins."""

from marketlake.functions.columns import (
    clean_double,
    nan_to_null,
    parse_date_text,
    percent_text,
    round_to_long,
    strictly_greater,
)
from marketlake.functions.names import normalize_name, normalize_names

__all__ = [
    "clean_double",
    "nan_to_null",
    "normalize_name",
    "normalize_names",
    "parse_date_text",
    "percent_text",
    "round_to_long",
    "strictly_greater",
]
