"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row however often `func` references it.

    Spark does not eliminate common subexpressions across CASE branches or lambda calls.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def uniform(*columns: Column) -> Column:
    """Hash `columns` to a pseudorandom number in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Integer division that stays exact beyond 2^53, rounding towards zero."""
    return F.call_function("div", dividend.cast("long"), F.lit(divisor).cast("long"))
