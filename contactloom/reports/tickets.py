"""Support ticket reports: resolution times, backlog, reassignments and frequent tag sets."""

import math
from datetime import date

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    lower,
    size,
    sort_array,
    split,
    struct,
    to_date,
    when,
)

from contactloom.functions.aggregates import zero_if_null
from contactloom.functions.conditions import present
from contactloom.functions.times import build_date_spine, hours_between, month_start
from contactloom.plans.joins import broadcast_if_small
from contactloom.plans.ordering import with_next_row
from contactloom.plans.quantiles import exact_quantiles
from contactloom.plans.staging import stage, stage_and_count


def resolution_times(claims: DataFrame) -> DataFrame:
    """Compute exact resolution-time percentiles and the share solved within 48 hours, per team and month."""
    created_at = col("created_dt")
    solved_at = col("solved_dt")
    records = claims.filter(present("created_dt")).distinct()
    durations = records.withColumns(
        {
            "month_start": month_start(created_at),
            "hours": when(
                solved_at >= created_at, hours_between(created_at, solved_at)
            ),
        }
    )
    group_keys = ["agent_group_name", "month_start"]
    stats = exact_quantiles(
        durations,
        group_keys,
        "hours",
        {"median_hours": 0.5, "p90_hours": 0.9},
        range_width=1 / 60,
        records=count("*"),
        on_time=count_if(col("hours") <= 48),
    )
    share = (col("on_time") / col("records")).alias("within_48h_share")
    return stats.select(
        *group_keys,
        "records",
        col("values").alias("solved"),
        "median_hours",
        "p90_hours",
        share
    )


def daily_backlog(
    claims: DataFrame, start: date, end: date, aged_after_days: int = 7
) -> DataFrame:
    """Count open, aged and new tickets at the end of each day in ``[start, end)``.

    Avoids exploding tickets into one row per day. Each record emits a +1 delta when it opens and a -1
    delta when it closes, excluding days already covered by the ticket's earlier records. A cumulative
    sum over the date spine gives the counts.
    """
    start_date, end_date = lit(start), lit(end)
    intervals = (
        claims.filter(present("ticket_id") & (col("created_dt") < end_date))
        .groupBy("ticket_id", to_date("created_dt").alias("opened"))
        .agg(F.max(least(to_date("solved_dt"), end_date)).alias("closed"))
    )
    prior_window = (
        Window.partitionBy("ticket_id")
        .orderBy("opened")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    intervals = intervals.withColumn("covered", F.max("closed").over(prior_window))

    def build_event(day: Column, counter: str, delta: int, condition: Column) -> Column:
        day = when(condition, day)
        return struct(
            day.alias("day"), lit(counter).alias("counter"), lit(delta).alias("change")
        )

    events = [build_event(col("opened"), "new", 1, isnull("covered"))]
    for counter, offset_days in (("open", 0), ("aged", aged_after_days + 1)):
        from_date = greatest(date_add("opened", offset_days), "covered", start_date)
        is_open = from_date < col("closed")
        events += [
            build_event(from_date, counter, 1, is_open),
            build_event(col("closed"), counter, -1, is_open),
        ]
    deltas = (
        intervals.select(inline(array(*events)))
        .groupBy("day")
        .pivot("counter", ["open", "aged", "new"])
        .sum()
    )

    daily_deltas = build_date_spine(claims.sparkSession, start, end).join(
        deltas, "day", "left"
    )
    cumulative_window = Window.orderBy("day")
    return daily_deltas.select(
        "day",
        F.sum(zero_if_null("open")).over(cumulative_window).alias("open_tickets"),
        F.sum(zero_if_null("aged")).over(cumulative_window).alias("aged_tickets"),
        zero_if_null("new").alias("new_tickets"),
    )


def team_reassignments(claims: DataFrame) -> DataFrame:
    """Return the reassignment count and mean hours before reassignment for each source and target team."""
    columns = ["ticket_id", "created_dt", "agent_group_name"]
    history = claims.filter(present(*columns)).select(columns).distinct()
    transitions = with_next_row(
        history,
        ["ticket_id"],
        ["created_dt", "agent_group_name"],
        to_date("created_dt"),
    )
    source_team = col("agent_group_name")
    target_team = col("next.agent_group_name")
    return (
        transitions.filter(source_team != target_team)
        .groupBy(source_team.alias("from_group"), target_team.alias("to_group"))
        .agg(
            count("*").alias("moves"),
            count_distinct("ticket_id").alias("tickets"),
            avg(hours_between(col("created_dt"), col("next.created_dt"))).alias(
                "mean_hours"
            ),
        )
    )


def frequent_tag_sets(claims: DataFrame, support_denominator: int = 200) -> DataFrame:
    """Find sets of two or more tags with a minimum support of ``1 / support_denominator`` and at least two tickets.

    An infrequent tag cannot be in a frequent itemset, so such tags are dropped before collecting each ticket's
    basket. This bounds the basket size, and FP-growth then finds the itemsets without enumerating subsets.
    """
    records = claims.filter(present("ticket_id"))
    ticket_count = records.select("ticket_id").distinct().count()
    min_count = max(2, math.ceil(ticket_count / support_denominator))

    tags = records.select(
        "ticket_id", explode(split(lower("tag_list"), " ")).alias("tag")
    )
    tag_counts = tags.filter(col("tag") != "").groupBy("tag").count()
    frequent_tags = broadcast_if_small(
        stage(tag_counts.filter(col("count") >= min_count), "common-tags")
    )
    baskets = (
        tags.join(frequent_tags, "tag", "left_semi")
        .groupBy("ticket_id")
        .agg(collect_set("tag").alias("items"))
    )
    baskets, basket_count = stage_and_count(
        baskets.filter(size("items") > 1).select("items"), "tag-baskets"
    )

    # Subtract 0.5 so that floating-point rounding cannot shift the count threshold.
    min_support = min(1.0, (min_count - 0.5) / max(basket_count, 1))
    itemsets = (
        FPGrowth(itemsCol="items", minSupport=min_support).fit(baskets).freqItemsets
    )
    return itemsets.filter((size("items") > 1) & (col("freq") >= min_count)).select(
        array_join(sort_array("items"), " ").alias("tag_set"),
        size("items").alias("set_size"),
        col("freq").alias("tickets"),
        (col("freq") / ticket_count).alias("support"),
    )
