"""Helpers for combining boolean conditions. As in SQL, a null condition is not satisfied."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import isnotnull, lit, when


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def present(*columns: str) -> Column:
    """Return true where all columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return all_of(isnotnull(column) for column in columns)


def fails(condition: Column) -> Column:
    """Return true where the condition is false or null."""
    return ~condition.eqNullSafe(True)


def first_match(
    cases: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Build a CASE WHEN expression that returns the label of the first true condition, or ``default``."""
    case_expr = None
    for condition, label in cases:
        case_expr = (
            when(condition, label)
            if case_expr is None
            else case_expr.when(condition, label)
        )
    return lit(default) if case_expr is None else case_expr.otherwise(default)
