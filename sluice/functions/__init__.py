"""Column expressions shared by the operators."""

from sluice.functions.numbers import is_strict_integer, strict_int, strict_long
from sluice.functions.readings import (
    READING_REASONS,
    parse_reading,
    reading_json,
    reading_record_text,
)

__all__ = [
    "READING_REASONS",
    "is_strict_integer",
    "parse_reading",
    "reading_json",
    "reading_record_text",
    "strict_int",
    "strict_long",
]
