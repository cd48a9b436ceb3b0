"""Small helpers for combining and counting conditions."""

import functools
import operator
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat_ws,
    lit,
    nullif,
    when,
)

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with three-valued OR, returning false if there are none."""
    return functools.reduce(operator.or_, list(conditions) or [lit(False)])


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with three-valued AND, returning true if there are none."""
    return functools.reduce(operator.and_, list(conditions) or [lit(True)])


def default_if_null(value: ColumnOrName, default: object) -> Column:
    """Replace nulls in ``value`` with the literal ``default``."""
    return coalesce(value, lit(default))


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Return the integer quotient, truncated toward zero."""
    return call_function("div", column(dividend), lit(divisor))


def total(value: ColumnOrName) -> Column:
    """Sum ``value``, returning 0 instead of null for empty or all-null input."""
    return default_if_null(F.sum(value), 0)


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions in input order, or null if none."""
    names = concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
    return nullif(names, lit(""))
