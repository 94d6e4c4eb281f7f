"""Skew-safe ordered operations that avoid sorting all rows of a key in one task.

A window partitioned by key puts all of a key's rows into a single task. These helpers split the sort order
into *buckets* (a day, a range of ids), process the buckets in parallel, and pass only one summary
row per bucket through the per-key window. Bucket values must be non-decreasing in the sort order.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    expr,
    floor,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    make_dt_interval,
    monotonically_increasing_id,
    percentile_approx,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from contactloom.functions.times import time_bucket
from contactloom.plans.staging import reliable_checkpoint
from contactloom.session import shuffle_partitions

ROWS_PER_STRETCH = 100_000
# Spark numbers output files with five digits, so more files would not sort by name.
MAX_SORTED_PARTITIONS = 100_000
# monotonically_increasing_id() stores the row offset in this many low bits and the partition id above them.
POSITION_BITS = 33

_AGGREGATES = {"min": F.min, "max": F.max, "sum": F.sum}
_MERGES = {
    "min": least,
    "max": greatest,
    "sum": lambda left, right: coalesce(left + right, left, right),
}


@dataclass(frozen=True)
class Running:
    """A running ``min``, ``max`` or ``sum`` over a key's preceding rows, or its following rows if ``later`` is set."""

    function: str
    value: Column
    later: bool = False

    def aggregate(self, value: Column) -> Column:
        return _AGGREGATES[self.function](value)

    def merge(self, left: Column, right: Column) -> Column:
        """Merge two partial aggregates, either of which may be null."""
        return _MERGES[self.function](left, right)

    def along(
        self, keys: Sequence[str], order_by: Sequence[str], value: Column | None = None
    ) -> Column:
        """Build a plain window expression over ``value``, which defaults to ``self.value``."""
        direction = desc if self.later else asc
        window = (
            Window.partitionBy(*keys)
            .orderBy(*map(direction, order_by))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return self.aggregate(self.value if value is None else value).over(window)


def range_stats(column: str) -> Column:
    """Aggregate the inputs to ``equal_width_buckets``: quartiles, which are robust to outliers, and the row count."""
    quartiles = percentile_approx(column, [0.25, 0.75], 100)
    return struct(
        quartiles[0].alias("lower"),
        quartiles[1].alias("upper"),
        count(column).alias("rows"),
    )


def equal_width_buckets(
    column: str, lower: int | None, upper: int | None, rows: int
) -> Column | None:
    """Bucket an id column into equal-width ranges sized for one task each. Return None if all rows fit in one task."""
    if rows <= ROWS_PER_STRETCH:
        return None
    ids_per_row = (upper - lower) / (rows / 2)
    return floor(col(column) / max(ids_per_row * ROWS_PER_STRETCH, 1.0))


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    bucket: Column | None,
    **aggregates: Running,
) -> DataFrame:
    """Add running aggregates that exclude the current row and are null if no other row contributes.

    ``bucket`` may be None only if the rows are known to fit in one task.
    """
    if bucket is None:
        return rows.withColumns(
            {name: agg.along(keys, order_by) for name, agg in aggregates.items()}
        )

    bucketed = rows.withColumn(
        "cut", struct(struct(*keys).alias("key"), bucket.alias("stretch"))
    )
    within_bucket = bucketed.withColumns(
        {name: agg.along(["cut"], order_by) for name, agg in aggregates.items()}
    )

    bucket_totals = [
        agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()
    ]
    running_totals = [
        agg.along(["cut.key"], ["cut.stretch"], col(name)).alias(name)
        for name, agg in aggregates.items()
    ]
    across_buckets = (
        bucketed.groupBy("cut")
        .agg(*bucket_totals)
        .select("cut", struct(*running_totals).alias("outside"))
    )

    merged = {
        name: agg.merge(col(name), col("outside")[name])
        for name, agg in aggregates.items()
    }
    return (
        within_bucket.join(across_buckets, "cut")
        .withColumns(merged)
        .drop("cut", "outside")
    )


def with_next_row(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], bucket: Column
) -> DataFrame:
    """Return each row's key and ``order_by`` columns, plus a ``next`` struct of the next row's ``order_by`` values.

    ``lead`` runs within each bucket. Only a bucket's last row needs the next bucket, and that row is
    built from the bucket summaries, which avoids a join.
    """
    bucketed = rows.select(
        *keys, bucket.alias("stretch"), struct(*order_by).alias("row")
    ).repartition(*keys, "stretch")
    bucket_window = Window.partitionBy(*keys, "stretch").orderBy("row")
    non_last_rows = bucketed.select(
        *keys, "row", lead("row").over(bucket_window).alias("next")
    ).dropna(subset="next")

    bounds = bucketed.groupBy(*keys, "stretch").agg(
        F.min("row").alias("first"), F.max("row").alias("row")
    )
    key_window = Window.partitionBy(*keys).orderBy("stretch")
    last_rows = bounds.select(
        *keys, "row", lead("first").over(key_window).alias("next")
    )
    return non_last_rows.unionByName(last_rows).select(*keys, "row.*", "next")


def session_slots(
    events: DataFrame,
    key: str,
    time_column: str,
    gap_hours: int,
    exact_gap_joins: bool,
    **measures: Column,
) -> DataFrame:
    """Sessionize events, returning one row per key and time ``slot`` with its ``session_no``.

    A slot is as long as the session gap, so its events always share a session. They are pre-aggregated to
    ``first_start``, ``last_start`` and the given measures, so even a hot key sends at most one row
    per time slot through the gap detection window.
    """
    slots = events.groupBy(
        key, time_bucket(col(time_column), gap_hours).alias("slot")
    ).agg(
        F.min(time_column).alias("first_start"),
        F.max(time_column).alias("last_start"),
        *(measure.alias(name) for name, measure in measures.items()),
    )
    key_window = Window.partitionBy(key).orderBy("slot")
    session_expiry = lag("last_start").over(key_window) + make_dt_interval(
        hours=lit(gap_hours)
    )
    is_same_session = (
        col("first_start") <= session_expiry
        if exact_gap_joins
        else col("first_start") < session_expiry
    )
    flagged = slots.withColumn("session_no", when(is_same_session, 0).otherwise(1))
    return flagged.withColumn("session_no", F.sum("session_no").over(key_window))


def number_rows(rows: DataFrame, order_by: Sequence[str], name: str) -> DataFrame:
    """Sort the rows and add consecutive row numbers, starting at 1, as the first column.

    Rows are range-partitioned and sorted, and each partition's numbering continues from the previous
    one. Ties are broken by input partition id, which spreads equal rows and is stable across task
    retries. Only one count per partition is collected to the driver.
    """
    num_partitions = min(shuffle_partitions(rows.sparkSession), MAX_SORTED_PARTITIONS)
    sorted_rows = reliable_checkpoint(
        rows.withColumn(name, spark_partition_id())
        .repartitionByRange(num_partitions, *order_by, name)
        .sortWithinPartitions(*order_by)
        .withColumn(name, monotonically_increasing_id())
    )
    partition_id = shiftright(name, POSITION_BITS).cast("int")
    row_counts = dict(sorted_rows.groupBy(partition_id).count().collect())
    starts = accumulate(
        (row_counts.get(index, 0) for index in range(num_partitions)), initial=1
    )
    first_number = get(
        expr(f"array({', '.join(f'{start}L' for start in starts)})"), partition_id
    )
    row_offset = col(name).bitwiseAND((1 << POSITION_BITS) - 1)
    return sorted_rows.select((first_number + row_offset).alias(name), *rows.columns)
