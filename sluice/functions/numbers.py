"""Strict integer parsing.

Text is an integer only if it is an optional ``+`` or ``-`` followed by ASCII
digits, with nothing around it, and the value fits the target type.  This is
stricter than Spark's cast, which trims whitespace, and than ``from_csv``.
Leading zeros and ``-0`` are accepted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluice.functions.util import as_col

# Optional sign then ASCII digits, anchored at the very start and end of the
# text (\z, unlike $, does not match before a trailing line break).
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def is_strict_integer(text: Column | str) -> Column:
    """Whether the text has integer shape (range not checked)."""
    return as_col(text).rlike(INTEGER_PATTERN)


def _strict(text: Column | str, type_name: str) -> Column:
    c = as_col(text)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast(type_name))


def strict_int(text: Column | str) -> Column:
    """The text as a 32-bit integer, or null when it is not one."""
    return _strict(text, "int")


def strict_long(text: Column | str) -> Column:
    """The text as a 64-bit integer, or null when it is not one."""
    return _strict(text, "bigint")
