"""Pipeline stages exposed as named queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from contactloom.operators import bots, legs, post_call, queues, tables, tickets
from contactloom.operators.interactions import (
    CONTACT_COLUMNS,
    LEG_ARRAYS,
    TABLE_COLUMNS,
    InteractionPlan,
    Variant,
    split_skill_lookup,
)
from contactloom.rules import CLOSING_RULES, Rules
from contactloom.sources.tables import Sources

_ROLLUP_COLUMNS = (
    "conversation_id",
    "call_date",
    "message_type",
    "market_code",
    *LEG_ARRAYS,
    "bp_executive_num",
)


def eligible_segments(
    spark: SparkSession, data_dir: str, rules: Rules = CLOSING_RULES
) -> DataFrame:
    """Return the distinct inbound agent legs eligible for reporting, with their handle time."""
    return legs.select_legs(Sources(spark, data_dir)["segments"], rules)


def enriched_segments(
    spark: SparkSession, data_dir: str, rules: Rules = CLOSING_RULES
) -> DataFrame:
    """The reported legs with the area, queue and team that the queue dictionary gives them."""
    sources = Sources(spark, data_dir)
    return legs.enrich_legs(
        legs.select_legs(sources["segments"], rules), sources["skills"]
    )


def conversation_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's market from its bot sessions, with the bot row count."""
    return bots.market_per_conversation(Sources(spark, data_dir)["bot_sessions"])


def conversation_rollup(
    spark: SparkSession, data_dir: str, rules: Rules = CLOSING_RULES
) -> DataFrame:
    """Return one nested row per agent conversation, longest leg first."""
    conversations = InteractionPlan(
        Sources(spark, data_dir), rules, Variant.V1
    ).conversations()
    return split_skill_lookup(conversations.select(*_ROLLUP_COLUMNS))


def conversation_rollup_v2(
    spark: SparkSession, data_dir: str, rules: Rules = CLOSING_RULES
) -> DataFrame:
    """Return the v2 agent conversations, which list each leg once per day of bot activity."""
    conversations = InteractionPlan(
        Sources(spark, data_dir), rules, Variant.V2
    ).conversations()
    return split_skill_lookup(conversations.select(*_ROLLUP_COLUMNS))


def conversation_sets(
    spark: SparkSession, data_dir: str, rules: Rules = CLOSING_RULES
) -> DataFrame:
    """Return the distinct queues, vendors and agents per conversation, day, market and channel."""
    sources = Sources(spark, data_dir)
    return legs.roll_up_conversation_sets(
        legs.select_legs(sources["segments"], rules), sources["bot_sessions"]
    )


def contained_bot_sessions(
    spark: SparkSession, data_dir: str, rules: Rules = CLOSING_RULES
) -> DataFrame:
    """Return the inbound voice and messaging sessions that the bot completed without a queue transfer."""
    return bots.select_contained_sessions(
        Sources(spark, data_dir)["bot_sessions"], rules
    )


def daily_bot_sessions(
    spark: SparkSession, data_dir: str, rules: Rules = CLOSING_RULES
) -> DataFrame:
    """Aggregate inbound bot sessions to one row per conversation and day."""
    return bots.roll_up_daily_sessions(Sources(spark, data_dir)["bot_sessions"], rules)


def human_bot_contacts_v1(
    spark: SparkSession, data_dir: str, rules: Rules = CLOSING_RULES
) -> DataFrame:
    """Return agent conversations joined with contained voice sessions, plus the messaging sessions."""
    contacts = InteractionPlan(Sources(spark, data_dir), rules, Variant.V1).contacts()
    return split_skill_lookup(contacts.select(*CONTACT_COLUMNS))


def human_bot_contacts_v2(
    spark: SparkSession, data_dir: str, rules: Rules = CLOSING_RULES
) -> DataFrame:
    """Return agent conversations joined with the contained daily bot sessions from all channels."""
    contacts = InteractionPlan(Sources(spark, data_dir), rules, Variant.V2).contacts()
    return split_skill_lookup(contacts.select(*CONTACT_COLUMNS))


def eligible_claims(
    spark: SparkSession, data_dir: str, rules: Rules = CLOSING_RULES
) -> DataFrame:
    """Return the ticket records that are valid customer cases."""
    return tickets.select_claims(Sources(spark, data_dir)["claims"], rules)


def ticket_rollup(
    spark: SparkSession, data_dir: str, rules: Rules = CLOSING_RULES
) -> DataFrame:
    """Return one interaction per ticket, with its teams, vendors and latest non-null categories."""
    return InteractionPlan(Sources(spark, data_dir), rules).tickets()


def post_call_rows(
    spark: SparkSession, data_dir: str, rules: Rules = CLOSING_RULES
) -> DataFrame:
    """Return the post-call categories loaded in the reporting window."""
    return post_call.select_analyses(Sources(spark, data_dir)["post_call"], rules).drop(
        "agent_id"
    )


def post_call_rollup(
    spark: SparkSession, data_dir: str, rules: Rules = CLOSING_RULES
) -> DataFrame:
    """Return each conversation's post-call categories by agent, with the first agent's as top-level columns."""
    return InteractionPlan(Sources(spark, data_dir), rules).analyses()


def unified_interactions(
    spark: SparkSession, data_dir: str, rules: Rules = CLOSING_RULES
) -> DataFrame:
    """Return contacts and tickets before the country lookup backfills market codes or duplicates rows."""
    columns = [name for name in TABLE_COLUMNS[Variant.V1] if name != "mercado"]
    return split_skill_lookup(
        InteractionPlan(Sources(spark, data_dir), rules).unified().select(columns)
    )


def classify_queues(
    spark: SparkSession, data_dir: str, rules: Rules = CLOSING_RULES
) -> DataFrame:
    """Return each inbound queue's leg count, with the vendor and language inferred from its name."""
    return queues.label_queues(Sources(spark, data_dir)["segments"], rules)


def queue_zones(
    spark: SparkSession, data_dir: str, rules: Rules = CLOSING_RULES
) -> DataFrame:
    """Return the zone of each queue that meets the minimum leg count, busiest first."""
    return queues.assign_zones(classify_queues(spark, data_dir, rules), rules)


def sample_table(
    spark: SparkSession, data_dir: str, table: str = "bot_sessions"
) -> DataFrame:
    """Return up to 1,000 rows of a table, with all columns."""
    return tables.take_sample(Sources(spark, data_dir).scan(table))
