"""Contact reason reports: category breakdowns, top reasons and handle time per reason."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    grouping_id,
    row_number,
    trunc,
    when,
)

from contactloom.functions.conditions import present
from contactloom.operators.post_call import CATEGORIES
from contactloom.rules import CASES


def reason_tree(post_call: DataFrame) -> DataFrame:
    """Return the conversation count and share of parent for each node of the three-level category tree."""
    nodes = (
        post_call.filter(present("conversation_id"))
        .rollup(*CATEGORIES)
        .agg(
            (len(CATEGORIES) - bit_count(grouping_id())).alias("depth"),
            count_distinct("conversation_id").alias("conversations"),
        )
    )
    # Explode each node into two window partitions: one with its children, and one with its parent and siblings.
    parent_depth = col("family")
    exploded = nodes.withColumn(
        "family", explode(array(col("depth"), col("depth") - 1))
    )
    parent_path = [
        when(parent_depth > level, col(name)) for level, name in enumerate(CATEGORIES)
    ]
    parent_count = F.max("conversations").over(
        Window.partitionBy(parent_depth, *parent_path)
    )
    children = exploded.withColumn(
        "parent_share", col("conversations") / parent_count
    ).filter((parent_depth < col("depth")) & (col("depth") > 0))
    return children.select("depth", *CATEGORIES, "conversations", "parent_share")


def top_reasons(interactions: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` reasons per quarter and market. For calls, prefer the post-call category to the bot's."""
    reason = when(col("channel_type") == CASES, col("cat_bot")).otherwise(
        coalesce("cat_pca", "cat_bot")
    )
    reason_counts = (
        interactions.select(
            trunc("call_date", "quarter").alias("quarter_start"),
            "mercado",
            reason.alias("reason"),
        )
        .filter(present("reason"))
        .groupBy("quarter_start", "mercado", "reason")
        .agg(count("*").alias("interactions"))
    )
    market_window = Window.partitionBy("quarter_start", "mercado")
    ranked = reason_counts.select(
        "quarter_start",
        "mercado",
        row_number()
        .over(market_window.orderBy(desc("interactions"), "reason"))
        .alias("reason_rank"),
        "reason",
        "interactions",
        (col("interactions") / F.sum("interactions").over(market_window)).alias(
            "share"
        ),
    )
    return ranked.filter(col("reason_rank") <= top_n)


def cost_by_reason(enriched_legs: DataFrame, analyses: DataFrame) -> DataFrame:
    """Sum handle time per reason, splitting an agent's time in a conversation evenly across their reasons.

    Joins the flat rows on conversation and agent to avoid building a nested rollup.
    """
    join_keys = ["conversation_id", "agent_id"]
    handle_times = (
        enriched_legs.withColumn("agent_id", col("bp_executive_num").cast("string"))
        .groupBy(join_keys)
        .agg(F.sum("aht").alias("seconds"))
    )
    reasons = analyses.select(
        *join_keys, "first_category", "second_category"
    ).distinct()
    joined = reasons.withColumn(
        "reasons", count("*").over(Window.partitionBy(join_keys))
    ).join(handle_times, join_keys)
    return joined.groupBy("first_category", "second_category").agg(
        count("*").alias("handlings"),
        count_distinct("agent_id").alias("agents"),
        F.sum(col("seconds") / col("reasons")).alias("handle_seconds"),
    )
