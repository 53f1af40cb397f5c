"""Merging inputs: union of same-typed inputs and two-sided maps of different types."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame


def union_all(*inputs: DataFrame) -> DataFrame:
    """Merge any number of inputs with the same columns, keeping duplicates.

    Columns are matched by name.  Inputs must be all tables or all streams.
    No order between or within inputs is promised.
    """
    if not inputs:
        raise ValueError("union_all needs at least one input")
    return reduce(lambda a, b: a.unionByName(b), inputs)


def connect_map(left: DataFrame, left_fn: Callable[[DataFrame], Column],
                right: DataFrame, right_fn: Callable[[DataFrame], Column],
                name: str = "value") -> DataFrame:
    """Merge two inputs of different types into one column, each side with its own function.

    Rows are not matched across sides -- this is not a join -- so nothing is
    shuffled: the result is the two projections side by side.
    """
    return left.select(left_fn(left).alias(name)).unionByName(
        right.select(right_fn(right).alias(name)))
