"""Date and wall-clock timestamp expressions, all independent of the session time zone."""

from collections.abc import Iterable
from datetime import MAXYEAR, date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    expr,
    floor,
    lit,
    to_date,
    trunc,
)

from contactloom.functions.conditions import any_of

SECONDS_PER_HOUR = 3600
UNDATED = "undated"


def in_window(timestamp: Column, start: date, end: date | None) -> Column:
    """Match timestamps in ``[start, end)``, with no upper bound if ``end`` is None."""
    on_or_after_start = timestamp >= lit(start)
    return (
        on_or_after_start if end is None else on_or_after_start & (timestamp < lit(end))
    )


def in_years(timestamp: Column, years: Iterable[int]) -> Column:
    """Match timestamps in the given calendar years. Unlike ``year()``, range filters support predicate pushdown."""
    return any_of(
        in_window(timestamp, date(year, 1, 1), date(year + 1, 1, 1)) for year in years
    )


def in_month(timestamp: Column, year: int, month: int) -> Column:
    end_year = year + month // 12
    return in_window(
        timestamp,
        date(year, month, 1),
        date(end_year, month % 12 + 1, 1) if end_year <= MAXYEAR else None,
    )


def month_start(timestamp: Column | str) -> Column:
    return trunc(to_date(timestamp), "month")


def month_name(timestamp: Column | str) -> Column:
    """Return the first day of the month as a string, or ``undated`` for a null timestamp."""
    return coalesce(month_start(timestamp).cast("string"), lit(UNDATED))


def in_named_months(timestamp: Column, month_names: Iterable[str]) -> Column:
    """Match timestamps with one of the given ``month_name`` values, using range filters for predicate pushdown."""
    start_dates = (
        None if name == UNDATED else date.fromisoformat(name) for name in month_names
    )
    return any_of(
        in_month(timestamp, start.year, start.month) if start else timestamp.isNull()
        for start in start_dates
    )


def month_number(day: Column | str) -> Column:
    """Return a month index counted from year 0, for computing differences in calendar months."""
    return F.year(day) * 12 + F.month(day)


def clock_seconds(timestamp: Column) -> Column:
    """Return whole seconds since 0001-01-01 00:00:00. This epoch ensures fractional seconds always round down."""
    return (timestamp - expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")).cast("bigint")


def seconds_between(start: Column, end: Column) -> Column:
    """Count the second boundaries crossed: 0.9 s to 11.1 s gives 11, although only 10.2 s elapse."""
    return clock_seconds(end) - clock_seconds(start)


def hours_between(start: Column, end: Column) -> Column:
    """Return the exact difference between two wall-clock timestamps, in fractional hours."""
    return (end - start).cast("decimal(18,6)").cast("double") / SECONDS_PER_HOUR


def time_bucket(timestamp: Column, hours: int) -> Column:
    """Return the index of the fixed-width bucket of ``hours`` hours that contains the timestamp."""
    return floor(clock_seconds(timestamp) / (hours * SECONDS_PER_HOUR))


def build_date_spine(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Build a date spine with one ``day`` row per date in ``[start, end)``."""
    day_offsets = spark.range(0, max((end - start).days, 0), numPartitions=1)
    return day_offsets.select(date_add(lit(start), col("id").cast("int")).alias("day"))
