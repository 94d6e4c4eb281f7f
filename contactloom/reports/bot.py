"""Reports on virtual assistant containment rates and escalation outcomes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, upper, when

from contactloom.functions.aggregates import first_by, last_by, zero_if_null
from contactloom.functions.conditions import present
from contactloom.functions.times import month_start
from contactloom.operators.bots import (
    START_TIME_COLUMN,
    TOPIC_COLUMN,
    is_contained,
    is_escalated,
    is_inbound,
    is_served,
)
from contactloom.reports.queues import select_routed_legs


def containment_rates(bot_sessions: DataFrame, segments: DataFrame) -> DataFrame:
    """Compute gross and net session containment rates per month, market and channel.

    The net rate does not count a session as contained if its conversation still reached an agent.
    """
    keys = ["month_start", "market_code", "channel_type"]
    sessions = bot_sessions.filter(
        is_inbound() & is_served() & present(START_TIME_COLUMN)
    ).distinct()
    # Only contained sessions need a conversation id for the join; the rest aggregate to one row per group.
    per_conversation = (
        sessions.withColumn("month_start", month_start(START_TIME_COLUMN))
        .groupBy(
            *keys, when(is_contained(), col("conversation_id")).alias("conversation_id")
        )
        .agg(count("*").alias("sessions"), count_if(is_contained()).alias("contained"))
    )
    answered = (
        segments.select("conversation_id").distinct().withColumn("answered", lit(True))
    )
    totals = (
        per_conversation.join(answered, "conversation_id", "left")
        .groupBy(keys)
        .agg(
            F.sum("sessions").alias("sessions"),
            F.sum("contained").alias("contained"),
            F.sum(when(col("answered"), col("contained")).otherwise(0)).alias(
                "reached_agent"
            ),
        )
    )
    return totals.selectExpr(
        "*",
        "contained / sessions AS containment_rate",
        "(contained - reached_agent) / sessions AS net_containment_rate",
    )


def escalation_routes(bot_sessions: DataFrame, segments: DataFrame) -> DataFrame:
    """Aggregate escalated conversations and their handle time by last intent and main queue.

    Conversations that no agent answered are counted under a null queue.
    """
    escalated = bot_sessions.filter(is_escalated() & present("conversation_id"))
    last_intents = escalated.groupBy("conversation_id").agg(
        last_by("intent_type", START_TIME_COLUMN).alias("intent_type")
    )
    grouped_legs = select_routed_legs(segments).groupBy("conversation_id")
    handled = grouped_legs.agg(
        first_by("queue_name", -col("handle")).alias("main_queue"),
        F.sum("handle").alias("seconds"),
    )
    routes = (
        last_intents.join(handled, "conversation_id", "left")
        .groupBy("intent_type", "main_queue")
        .agg(
            count("*").alias("conversations"),
            zero_if_null(F.sum("seconds")).alias("handle_seconds"),
        )
    )
    intent_total = F.sum("conversations").over(Window.partitionBy("intent_type"))
    return routes.withColumn("share", col("conversations") / intent_total)


def topic_confusion_matrix(bot_sessions: DataFrame, post_call: DataFrame) -> DataFrame:
    """Build a confusion matrix of the bot's topic against the topic from post-call analysis."""

    def select_topics(rows: DataFrame, column: str, alias: str) -> DataFrame:
        valid_rows = rows.filter(present("conversation_id", column))
        return valid_rows.select(
            "conversation_id", upper(column).alias(alias)
        ).distinct()

    pair_counts = (
        select_topics(bot_sessions, TOPIC_COLUMN, "bot_category")
        .join(
            select_topics(post_call, "first_category", "agent_category"),
            "conversation_id",
        )
        .groupBy("bot_category", "agent_category")
        .agg(count("*").alias("conversations"))
    )
    topic_total = F.sum("conversations").over(Window.partitionBy("bot_category"))
    topics_match = col("bot_category") == col("agent_category")
    return pair_counts.withColumns(
        {"share": col("conversations") / topic_total, "agrees": topics_match}
    )
