"""Virtual assistant session transformations. A session is *contained* if the bot served it without escalating to a queue."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, to_date, when

from contactloom.functions.aggregates import min_non_null
from contactloom.functions.times import in_window
from contactloom.rules import (
    ANONYMOUS_CUSTOMER,
    INBOUND,
    MESSAGE,
    MESSAGING_BOT,
    VOICE,
    Rules,
)

START_TIME_COLUMN = "conversation_start_datetime"
TOPIC_COLUMN = "category_voicebot_typification"
DAILY_ATTRIBUTES = (
    "market_code",
    "channel_type",
    "is_voicebot",
    "is_has_queue",
    "intent_type",
    TOPIC_COLUMN,
    "voicebot_category_process",
)


def is_inbound() -> Column:
    return col("originating_direction_type") == INBOUND


def is_served() -> Column:
    return col("is_voicebot") == 1


def is_contained() -> Column:
    return is_served() & (col("is_has_queue") == 0)


def is_escalated() -> Column:
    return col("is_has_queue") == 1


def has_known_customer() -> Column:
    return col("customer_id") != ANONYMOUS_CUSTOMER


def _reported_channel() -> Column:
    channel = col("channel_type")
    return (
        when(channel == MESSAGE, MESSAGING_BOT).otherwise(channel).alias("channel_type")
    )


def _select_inbound_in_window(bot_sessions: DataFrame, rules: Rules) -> DataFrame:
    in_scope = is_inbound() & in_window(
        col(START_TIME_COLUMN), rules.window_start, rules.run_date
    )
    return bot_sessions.filter(in_scope).withColumn(
        "call_date", to_date(START_TIME_COLUMN)
    )


def market_per_conversation(sessions: DataFrame) -> DataFrame:
    """Return the bot-reported market and the session row count (``bot_rows``) for each conversation."""
    sessions_with_id = sessions.filter(col("conversation_id").isNotNull())
    return sessions_with_id.groupBy("conversation_id").agg(
        min_non_null("market_code").alias("market_code"), count("*").alias("bot_rows")
    )


def select_contained_sessions(bot_sessions: DataFrame, rules: Rules) -> DataFrame:
    """Select contained inbound voice and messaging sessions in the window, evaluating each row independently."""
    in_scope = is_contained() & col("channel_type").isin(VOICE, MESSAGE)
    contained = _select_inbound_in_window(bot_sessions, rules).filter(in_scope)
    return contained.select(
        "conversation_id",
        "entity_id",
        "customer_id",
        "call_date",
        "market_code",
        _reported_channel(),
        "intent_type",
        col(TOPIC_COLUMN).alias("cat_bot"),
        "voicebot_category_process",
    )


def roll_up_daily_sessions(bot_sessions: DataFrame, rules: Rules) -> DataFrame:
    """Aggregate inbound sessions in the window to one row per conversation and day."""
    grouped = _select_inbound_in_window(bot_sessions, rules).groupBy(
        "conversation_id", "call_date"
    )
    return grouped.agg(*(min_non_null(name).alias(name) for name in DAILY_ATTRIBUTES))


def select_contained_daily_sessions(daily_sessions: DataFrame) -> DataFrame:
    """Select contained sessions from the daily rollup, across all channels."""
    return daily_sessions.filter(is_contained()).select(
        "conversation_id",
        "call_date",
        "market_code",
        _reported_channel(),
        col(TOPIC_COLUMN).alias("cat_bot"),
    )
