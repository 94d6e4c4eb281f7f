"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. This module uses a
histogram to find the buckets that contain the target ranks, and sorts only those buckets.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, struct, when

from contactloom.functions.conditions import any_of


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value_column: str,
    quantiles: Mapping[str, float],
    range_width: float,
    **totals: Column,
) -> DataFrame:
    """Return one row per group, with each named quantile linearly interpolated between its two nearest values.

    Nulls are ignored, and ``values`` is the non-null count. ``totals`` are counts or sums over all
    rows. A group's distinct values within each bucket of width ``range_width`` are sorted in one task.
    """
    bucket = struct(
        struct(*keys).alias("key"),
        floor(col(value_column) / range_width).alias("number"),
    )
    bucketed = rows.withColumn("range", bucket)
    histogram = bucketed.groupBy("range").agg(
        count(value_column).alias("size"),
        *(total.alias(name) for name, total in totals.items()),
    )
    group_window = Window.partitionBy("range.key")
    cumulative_histogram = histogram.withColumns(
        {
            "start": F.sum("size").over(group_window.orderBy("range.number"))
            - col("size"),
            "values": F.sum("size").over(group_window),
            **{name: F.sum(name).over(group_window) for name in totals},
        }
    )

    def contains_rank(rank: Column) -> Column:
        return (col("start") <= rank) & (rank < col("start") + col("size"))

    ranks = {
        name: (col("values") - 1) * probability
        for name, probability in quantiles.items()
    }
    has_target_rank = any_of(
        contains_rank(round_fn(rank))
        for rank in ranks.values()
        for round_fn in (floor, ceil)
    )
    target_buckets = cumulative_histogram.filter(
        has_target_rank | (col("values") == 0)
    ).drop("size")

    value_counts = (
        bucketed.groupBy("range", value_column)
        .agg(count(value_column).alias("size"))
        .join(target_buckets, "range")
    )
    offset_in_bucket = F.sum("size").over(
        Window.partitionBy("range").orderBy(value_column)
    ) - col("size")
    ranked = value_counts.withColumn("start", col("start") + offset_in_bucket)

    def interpolate(rank: Column) -> Column:
        lower, upper = (
            F.max(when(contains_rank(round_fn(rank)), col(value_column)))
            for round_fn in (floor, ceil)
        )
        return lower + (upper.cast("double") - lower) * (rank - floor(rank))

    return ranked.groupBy(
        *(col("range.key")[key].alias(key) for key in keys), "values"
    ).agg(
        *(interpolate(rank).alias(name) for name, rank in ranks.items()),
        *(F.max(name).alias(name) for name in totals),
    )
