"""Shared helpers for building column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    explode,
    lit,
    pmod,
    transform,
)

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def or_empty(text: ColumnOrName) -> Column:
    """Coalesce null to ``''``, the value used to count hidden contributors and missing titles."""
    return coalesce(text, lit(""))


def null_to_zero(col: ColumnOrName) -> Column:
    """Coalesce null to 0."""
    return coalesce(col, lit(0))


def floor_div(dividend: ColumnOrName, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity, without converting to floating point."""
    dividend = as_column(dividend)
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def bind(col: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(col)``, evaluating ``col`` once no matter how often ``func`` references it.

    Spark does not eliminate common subexpressions inside the lambda of a higher-order function.
    """
    return transform(array(col), lambda x: func(x))[0]


def evaluate_once(col: Column) -> Column:
    """Wrap ``col`` in a generator so downstream filters reuse its value instead of recomputing it.

    Spark inlines a plain projection into every filter that references it, but cannot push a
    predicate below the generator that produces the filtered value.
    """
    return explode(array(col))
