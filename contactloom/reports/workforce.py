"""Workforce reports for agents, teams and outsourcing vendors."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    get,
    grouping_id,
    lag,
    least,
    lit,
    rank,
    row_number,
    struct,
    when,
    xxhash64,
)

from contactloom.functions.conditions import present
from contactloom.functions.times import month_number, month_start
from contactloom.operators.legs import select_timed_legs
from contactloom.plans.joins import join_null_safe
from contactloom.plans.quantiles import exact_quantiles

ORGANISATION = ("gerencia", "subgerente", "jefatura")


def handle_time_by_organisation(enriched_legs: DataFrame) -> DataFrame:
    """Roll up handle time by team (``depth`` 3), deputy manager (2), management unit (1) and overall (0)."""

    def roll_up(id_col: str, count_alias: str, *sum_cols: str) -> DataFrame:
        # Pre-aggregate legs by team and ID, so that each ID has at most one row per team.
        grouped = enriched_legs.groupBy(*ORGANISATION, id_col)
        id_totals = grouped.agg(
            count("*").alias("legs"), F.sum("aht").alias("total_aht")
        )
        # Within each unit, count an ID only in its first team. These counts are additive, so the rollup expands
        # one row per team, whereas a distinct count would track every ID once per level.
        window = Window.partitionBy(id_col).orderBy(*ORGANISATION)
        units = [
            struct(lit(depth), *ORGANISATION[:depth])
            for depth in range(len(ORGANISATION) + 1)
        ]
        first_flags = {
            f"first_{depth}": ~unit.eqNullSafe(lag(unit).over(window))
            for depth, unit in enumerate(units)
        }
        counts = [
            count(when(col(flag), col(id_col))).alias(flag) for flag in first_flags
        ]
        totals = [F.sum(column).alias(column) for column in sum_cols]
        team_totals = (
            id_totals.withColumns(first_flags)
            .groupBy(*ORGANISATION)
            .agg(*counts, *totals)
        )
        depth = len(ORGANISATION) - bit_count(grouping_id())
        distinct_count = get(array(*map(F.sum, first_flags)), depth)
        return team_totals.rollup(*ORGANISATION).agg(
            depth.alias("depth"), distinct_count.alias(count_alias), *totals
        )

    agent_rollup = roll_up("bp_executive_num", "agents", "legs", "total_aht")
    joined = join_null_safe(
        agent_rollup,
        roll_up("conversation_id", "conversations"),
        ["depth", *ORGANISATION],
    )
    mean_aht = (col("total_aht") / col("legs")).alias("mean_aht")
    return joined.select(
        "depth", *ORGANISATION, "legs", "conversations", "agents", "total_aht", mean_aht
    )


def monthly_vendor_scores(segments: DataFrame) -> DataFrame:
    """Return each vendor's monthly volume, headcount, handle time, hold rate and prior-month mean handle time."""
    group_keys = ["factory_name", "month_start"]
    valid_segments = segments.filter(present("conversation_date", "talk_time_second"))
    valid_segments = valid_segments.withColumn(
        "month_start", month_start("conversation_date")
    )
    # Duplicate rows do not affect distinct counts, so these two skip deduplication.
    distinct_counts = valid_segments.groupBy(group_keys).agg(
        count_distinct("conversation_id").alias("conversations"),
        count_distinct("agent_bp_number").alias("agents"),
    )
    handle_stats = exact_quantiles(
        select_timed_legs(valid_segments),
        group_keys,
        "handle",
        {"median_handle": 0.5},
        range_width=60,
        seconds=F.sum("handle"),
        held=count_if(col("held_time_second") > 0),
    )
    mean_handle = col("seconds") / col("values")
    prior_month_window = (
        Window.partitionBy("factory_name")
        .orderBy(month_number("month_start"))
        .rangeBetween(-1, -1)
    )
    return join_null_safe(handle_stats, distinct_counts, group_keys).select(
        *group_keys,
        col("values").alias("legs"),
        "conversations",
        "agents",
        mean_handle.alias("mean_handle"),
        "median_handle",
        (col("held") / col("values")).alias("held_share"),
        F.max(mean_handle).over(prior_month_window).alias("previous_mean_handle"),
    )


def top_agents(segments: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each queue's ``top_n`` agents by total handle time, including ties, with the queue's mean handle time.

    Filtering only on rank lets Spark apply the per-queue limit before the shuffle.
    """
    legs = select_timed_legs(segments, "queue_name", "agent_bp_number")
    agents = legs.groupBy("queue_name", "agent_bp_number").agg(
        count("*").alias("legs"), F.sum("handle").alias("handle_seconds")
    )
    rank_window = Window.partitionBy("queue_name").orderBy(desc("handle_seconds"))
    top_ranked = agents.withColumn("agent_rank", rank().over(rank_window)).filter(
        col("agent_rank") <= top_n
    )
    queue_means = agents.groupBy("queue_name").agg(
        (F.sum("handle_seconds") / F.sum("legs")).alias("queue_mean_handle")
    )
    return top_ranked.join(queue_means, "queue_name").select(
        "queue_name",
        "agent_bp_number",
        "agent_rank",
        "legs",
        "handle_seconds",
        (col("handle_seconds") / col("legs")).alias("mean_handle"),
        "queue_mean_handle",
    )


def retention_by_cohort(segments: DataFrame) -> DataFrame:
    """Compute monthly agent retention, with cohorts defined by vendor and first active month."""
    activity = segments.filter(
        present("agent_bp_number", "factory_name", "conversation_date")
    )
    agent_months = activity.select(
        "factory_name",
        "agent_bp_number",
        month_start("conversation_date").alias("month"),
    )
    agent_window = Window.partitionBy("factory_name", "agent_bp_number")
    with_cohort = agent_months.distinct().withColumn(
        "cohort_month", F.min("month").over(agent_window)
    )
    months_since = (month_number("month") - month_number("cohort_month")).alias(
        "months_since"
    )
    cohorts = with_cohort.groupBy("factory_name", "cohort_month", months_since).agg(
        count("*").alias("active_agents")
    )
    # Every agent is active in the cohort's first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_agents").over(
        Window.partitionBy("factory_name", "cohort_month")
    )
    return cohorts.withColumns(
        {"cohort_agents": cohort_size, "retention": col("active_agents") / cohort_size}
    )


def sample_for_review(
    segments: DataFrame, per_stratum: int = 20, seed: int = 42
) -> DataFrame:
    """Draw a uniform sample of conversations, stratified by vendor and month. ``factor`` is the sampling weight.

    Conversations are ordered by a seeded hash, so the sample is reproducible regardless of row order or duplicates.
    """
    keys = ["factory_name", "month_start"]
    valid_segments = segments.filter(
        present("conversation_id", "factory_name", "conversation_date")
    )
    month = month_start("conversation_date").alias("month_start")
    candidates = valid_segments.select(
        "factory_name", month, "conversation_id"
    ).distinct()
    hash_window = Window.partitionBy(keys).orderBy(
        xxhash64(lit(seed), *keys, "conversation_id"), "conversation_id"
    )
    sample = candidates.withColumn("draw_no", row_number().over(hash_window)).filter(
        col("draw_no") <= per_stratum
    )
    strata = candidates.groupBy(keys).agg(count("*").alias("population"))
    weight = col("population") / least("population", lit(per_stratum))
    return sample.join(strata, keys).select(
        *keys, "draw_no", "conversation_id", "population", weight.alias("factor")
    )
