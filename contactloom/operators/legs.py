"""Agent legs: which ones count, what the queue dictionary says of them, and their conversations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, struct, upper

from contactloom.functions.aggregates import (
    first_by,
    zero_if_null,
    min_non_null,
    sorted_records,
    sorted_set,
    sorted_set_or_null,
)
from contactloom.functions.conditions import all_of, present
from contactloom.functions.text import strip
from contactloom.functions.times import in_window
from contactloom.plans.joins import broadcast_if_small
from contactloom.rules import INBOUND, Rules

QUEUE_ATTRIBUTES = (
    "canal_de_atencion",
    "departamento_sag",
    "division",
    "fabrica_dic",
    "id_cola",
    "cola_con_demanda",
    "jefatura",
    "subgerente",
    "gerencia",
    "script",
    "id_script",
)
LOOKUP_FIELDS = ("skill_name", "bp_executive_num", "aht", *QUEUE_ATTRIBUTES)


def handle_time() -> Column:
    """Return a leg's talk plus hold time in seconds, treating nulls as zero."""
    return zero_if_null("talk_time_second") + zero_if_null("held_time_second")


def select_timed_legs(segments: DataFrame, *required: str) -> DataFrame:
    """Deduplicate the legs that have a talk time and the required columns, and add their ``handle`` time."""
    return (
        segments.filter(present("talk_time_second", *required))
        .distinct()
        .withColumn("handle", handle_time())
    )


def leg_filters(rules: Rules) -> dict[str, Column]:
    """Return the predicates that a leg must satisfy to be reported, keyed by drop reason."""
    return {
        "out_of_window": in_window(
            col("conversation_date"), rules.window_start, rules.run_date
        ),
        "other_vendor": col("factory_name").isin(*rules.vendors),
        "not_inbound": col("originating_direction_type") == INBOUND,
        "no_talk_time": col("talk_time_second").isNotNull(),
        "no_queue": col("queue_name").isNotNull(),
        "cargo": ~upper("queue_name").contains(rules.excluded_queue_word),
    }


def reported_columns() -> dict[str, Column]:
    """Return a leg's output columns by name. Together they form its deduplication key."""
    return {
        "conversation_id": col("conversation_id"),
        "call_date": col("conversation_date"),
        "skill_name": col("queue_name"),
        "factory_name": col("factory_name"),
        "aht": handle_time(),
        "message_type": col("message_type"),
        "bp_executive_num": col("agent_bp_number"),
    }


def select_legs(
    segments: DataFrame, rules: Rules, by_conversation: bool = False
) -> DataFrame:
    """Select the reporting vendors' distinct inbound legs within the window, excluding cargo queues.

    With ``by_conversation``, a single shuffle both deduplicates the legs and partitions them by conversation.
    """
    eligible = segments.filter(all_of(leg_filters(rules).values()))
    projected = eligible.select(
        *(expr.alias(name) for name, expr in reported_columns().items())
    )
    return (
        projected.repartition("conversation_id") if by_conversation else projected
    ).distinct()


def build_queue_lookup(skills: DataFrame) -> DataFrame:
    """Build a lookup of distinct queue attributes, keyed by the trimmed ``queue`` name."""
    renamed = skills.withColumnRenamed("fabrica", "fabrica_dic")
    return renamed.select(
        strip("nombre_de_cola").alias("queue"), *QUEUE_ATTRIBUTES
    ).distinct()


def enrich_legs(legs: DataFrame, skills: DataFrame) -> DataFrame:
    """Left join the queue attributes onto the legs. A queue with multiple lookup rows fans out its legs.

    Both sides are already distinct, so the joined rows need no further deduplication.
    """
    queue_lookup = broadcast_if_small(build_queue_lookup(skills))
    return legs.join(queue_lookup, strip("skill_name") == col("queue"), "left").drop(
        "queue"
    )


def roll_up_conversations(
    enriched_legs: DataFrame, each_leg_apart: bool = False
) -> DataFrame:
    """Aggregate to one row per conversation, or per leg if ``each_leg_apart``.

    Legs are collected into parallel arrays, sorted by handle time descending. ``main_skill`` and
    ``skill_count`` give the first element and the size of those arrays but are computed independently.
    A query that reads no array therefore skips collecting them, and keeps constant state per conversation.
    """
    longest_first = (-col("aht")).alias("rank")
    lookup = struct(*LOOKUP_FIELDS).alias("lookup")
    leg_keys = [struct(*reported_columns()).alias("leg")] if each_leg_apart else []
    conversations = enriched_legs.groupBy("conversation_id", *leg_keys).agg(
        min_non_null("call_date").alias("call_date"),
        min_non_null("message_type").alias("message_type"),
        first_by("skill_name", longest_first).alias("main_skill"),
        count("*").alias("skill_count"),
        sorted_set_or_null("bp_executive_num").alias("bp_executive_num"),
        sorted_records(longest_first, "skill_name", "factory_name", lookup).alias(
            "legs"
        ),
    )
    arrays = {
        "skill_name": col("legs.skill_name"),
        "factory_name": col("legs.factory_name"),
        "aht_by_skill": col("legs.lookup.aht"),
        "skill_lookup": col("legs.lookup"),
    }
    return conversations.withColumns(arrays).drop("legs", "leg")


def roll_up_conversation_sets(legs: DataFrame, bot_sessions: DataFrame) -> DataFrame:
    """Collect the distinct queues, vendors and agents per conversation, day, channel and bot session market.

    Legs are aggregated and markets deduplicated before the join, to avoid fan-out between legs and bot rows.
    """
    sets = legs.groupBy("conversation_id", "call_date", "message_type").agg(
        sorted_set("skill_name").alias("skill_name"),
        sorted_set("factory_name").alias("factory_name"),
        sorted_set_or_null("bp_executive_num").alias("bp_executive_num"),
    )
    markets = bot_sessions.select("conversation_id", "market_code").distinct()
    return sets.join(markets, "conversation_id", "left").select(
        "conversation_id",
        "call_date",
        "skill_name",
        "factory_name",
        "market_code",
        "message_type",
        "bp_executive_num",
    )
