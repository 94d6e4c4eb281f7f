"""Completeness and consistency checks for the source feeds."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    datediff,
    explode,
    inline,
    lag,
    lit,
    size,
    struct,
    to_date,
    when,
)

from contactloom.functions.aggregates import sorted_set
from contactloom.functions.conditions import present
from contactloom.functions.times import build_date_spine, in_window, month_start
from contactloom.operators.bots import TOPIC_COLUMN
from contactloom.operators.tables import profile_columns
from contactloom.plans.joins import union_by_name
from contactloom.sources.schemas import FEED_TIMES
from contactloom.sources.tables import Sources, Tables

BASELINE_WEEKS = 4
# The columns for which the builds report one value per conversation.
SINGLE_VALUE_COLUMNS = {
    "segments": ("conversation_date", "message_type"),
    "bot_sessions": ("market_code", "channel_type", TOPIC_COLUMN),
}


def profile_tables(sources: Sources, table_names: Sequence[str]) -> DataFrame:
    """Profile the columns of the given tables, using the schemas found at read time."""
    return union_by_name(
        *(
            profile_columns(sources.scan(name)).select(
                lit(name).alias("table_name"), "*"
            )
            for name in table_names
        )
    )


def compute_daily_completeness(tables: Tables, start: date, end: date) -> DataFrame:
    """Compare each feed's daily row count with its mean for the same weekday over the previous four weeks."""
    lookback_start = start - timedelta(weeks=BASELINE_WEEKS)
    feed_rows = [
        tables[name]
        .filter(in_window(col(time_column), lookback_start, end))
        .select(
            lit(name).alias("source_table"),
            to_date(time_column).alias("day"),
            lit(True).alias("arrived"),
        )
        for name, time_column in FEED_TIMES.items()
    ]
    date_spine = build_date_spine(feed_rows[0].sparkSession, lookback_start, end)
    feed_dates = date_spine.withColumn("source_table", explode(lit(list(FEED_TIMES))))
    daily_counts = (
        union_by_name(*feed_rows, feed_dates)
        .groupBy("source_table", "day")
        .agg(count("arrived").alias("row_count"))
    )

    row_count = col("row_count")
    feed_window = Window.partitionBy("source_table").orderBy("day")
    baseline = (
        sum(
            lag(row_count, 7 * weeks).over(feed_window)
            for weeks in range(1, BASELINE_WEEKS + 1)
        )
        / BASELINE_WEEKS
    )
    status = (
        when(row_count == 0, "missing")
        .when(row_count < col("usual_rows") / 2, "low")
        .otherwise("ok")
    )
    return (
        daily_counts.withColumn("usual_rows", baseline)
        .withColumn("status", status)
        .filter(col("day") >= lit(start))
    )


def compute_analysis_coverage(
    segments: DataFrame, post_call: DataFrame, late_after_days: int = 7
) -> DataFrame:
    """Compute the monthly share of agent conversations with post-call categories and the load lag in days."""
    valid_segments = segments.filter(present("conversation_id", "conversation_date"))
    calls = valid_segments.groupBy("conversation_id").agg(
        F.min("conversation_date").alias("called")
    )
    first_loads = post_call.groupBy("conversation_id").agg(
        to_date(F.min("load_datetime")).alias("loaded")
    )
    lag_days = datediff("loaded", "called")
    return (
        calls.join(first_loads, "conversation_id", "left")
        .groupBy(month_start("called").alias("month_start"))
        .agg(
            count("*").alias("conversations"),
            count(lag_days).alias("analysed"),
            (count(lag_days) / count("*")).alias("coverage"),
            avg(lag_days).alias("mean_lag_days"),
            F.max(lag_days).alias("max_lag_days"),
            count_if(lag_days > late_after_days).alias("late"),
        )
    )


def find_conflicting_values(tables: Tables) -> DataFrame:
    """Find conversations with multiple distinct values (``candidates``) in a column reported as a single value."""

    def collect_candidates(table_name: str, columns: Sequence[str]) -> DataFrame:
        candidate_structs = [
            struct(
                lit(column).alias("column_name"),
                sorted_set(column).cast("array<string>").alias("candidates"),
            )
            for column in columns
        ]
        grouped = (
            tables[table_name]
            .filter(present("conversation_id"))
            .groupBy("conversation_id")
        )
        conversations = grouped.agg(
            array(*candidate_structs).alias("offers"), count("*").alias("row_count")
        )
        source = lit(table_name).alias("source_table")
        return conversations.select(
            "conversation_id", source, inline("offers"), "row_count"
        )

    candidates = union_by_name(
        *(
            collect_candidates(name, columns)
            for name, columns in SINGLE_VALUE_COLUMNS.items()
        )
    )
    return candidates.filter(size("candidates") > 1)
