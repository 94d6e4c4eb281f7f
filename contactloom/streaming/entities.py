"""Maintain the current state of each ticket and conversation using order-independent aggregations."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, to_date

from contactloom.functions.aggregates import last_by, latest_non_null, sorted_set
from contactloom.functions.conditions import first_match, present
from contactloom.operators.bots import START_TIME_COLUMN, is_contained, is_inbound
from contactloom.rules import BOTH, HUMAN, NOT_HUMAN
from contactloom.sources.stored import Store
from contactloom.streaming.runtime import Arrivals, StreamJob, upsert_job


def ticket_state(arrivals: Arrivals, store: Store) -> StreamJob:
    """Maintain one row per ticket with its first and last record times, teams, latest labels and open status."""
    records = arrivals["claims"].filter(present("ticket_id", "created_dt"))
    tickets = records.groupBy("ticket_id").agg(
        F.min("created_dt").alias("first_created"),
        F.max("created_dt").alias("last_created"),
        sorted_set("agent_group_name").alias("teams"),
        latest_non_null("claim_ai_typification", "created_dt").alias("typification"),
        latest_non_null("claim_ai_subtypification", "created_dt").alias(
            "subtypification"
        ),
        last_by(isnull("solved_dt"), "created_dt").alias("is_open"),
    )
    return upsert_job(tickets, store, "ticket_state", ["ticket_id"], large_state=True)


def contact_status(arrivals: Arrivals, store: Store) -> StreamJob:
    """Label each conversation as handled by an agent, the bot or both, updating as either stream reports it.

    The streams are unioned and aggregated rather than joined, so the state is three values per conversation.
    """
    in_scope = present("conversation_id") & is_inbound()
    legs = arrivals["segments"].filter(in_scope & present("talk_time_second"))
    sessions = arrivals["bot_sessions"].filter(in_scope & is_contained())
    events = legs.selectExpr(
        "conversation_id", "conversation_date AS day", "true AS by_agent"
    ).union(sessions.select("conversation_id", to_date(START_TIME_COLUMN), lit(False)))
    agent_rows = count_if("by_agent")
    bot_rows = count_if(~col("by_agent"))
    statuses = events.groupBy("conversation_id").agg(
        first_match([(bot_rows == 0, HUMAN), (agent_rows == 0, NOT_HUMAN)], BOTH).alias(
            "is_human"
        ),
        agent_rows.alias("agent_rows"),
        bot_rows.alias("bot_rows"),
        F.min("day").alias("first_date"),
    )
    return upsert_job(
        statuses, store, "contact_status", ["conversation_id"], large_state=True
    )
