"""Deterministic aggregates that do not depend on row order or partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def min_non_null(value: Column | str) -> Column:
    """Pick one non-null value per group, using the minimum so that reruns are deterministic."""
    return F.min(value)


def sorted_set(value: Column | str) -> Column:
    """Collect distinct non-null values in ascending order. Intended for low-cardinality columns like team or vendor."""
    return sort_array(collect_set(value))


def sorted_set_or_null(value: Column | str) -> Column:
    """Like ``sorted_set``, but return null instead of an empty array."""
    values = sorted_set(value)
    return when(size(values) > 0, values)


def sorted_records(*fields: Column | str) -> Column:
    """Collect one struct per row, sorted by the fields with nulls first. Extracted field arrays stay aligned."""
    return sort_array(collect_list(struct(*fields)))


def first_by(value: Column | str, order_by: Column | str) -> Column:
    """Return the value from the first row by ``order_by``. Nulls sort first, and ties go to the smallest value."""
    return F.min(
        struct(_to_column(order_by).alias("order"), _to_column(value).alias("value"))
    )["value"]


def last_by(value: Column | str, order_by: Column | str) -> Column:
    """Return the value from the last row by ``order_by``, even if null. Ties go to the largest value."""
    return F.max(
        struct(_to_column(order_by).alias("order"), _to_column(value).alias("value"))
    )["value"]


def latest_non_null(value: Column | str, timestamp: Column | str) -> Column:
    """Return the latest non-null value by ``timestamp``. Ties go to the largest value."""
    value = _to_column(value)
    timestamped_value = struct(
        _to_column(timestamp).alias("time"), value.alias("value")
    )
    return F.max(when(value.isNotNull(), timestamped_value))["value"]


def weighted_count(weight: Column | str) -> Column:
    """Sum the weights, treating a null weight as 1."""
    return F.sum(coalesce(weight, lit(1.0)))


def weighted_mean(value: Column, weight: str) -> Column:
    """Return the weighted mean of a numeric column, or the weighted proportion of a boolean column."""
    return try_divide(F.sum(value.cast("double") * col(weight)), F.sum(weight))


def zero_if_null(value: Column | str) -> Column:
    return coalesce(value, lit(0))
