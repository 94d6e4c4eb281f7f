"""Streaming aggregates by time period. State is one row per period and channel, regardless of input volume."""

from pyspark.sql.functions import count, count_if, window

from contactloom.functions.conditions import present
from contactloom.operators.bots import (
    START_TIME_COLUMN,
    is_contained,
    is_inbound,
    is_served,
)
from contactloom.reports.volume import volume_by
from contactloom.sources.stored import Store
from contactloom.streaming.runtime import Arrivals, StreamJob, upsert_job


def daily_channel_volume(arrivals: Arrivals, store: Store) -> StreamJob:
    """Aggregate contacts and weighted volume per day and channel. Late rows update the totals for their call date."""
    keys = ["call_date", "canal"]
    totals = volume_by(arrivals["volume_facts"].filter(present("call_date")), *keys)
    return upsert_job(totals, store, "channel_volume", keys, large_state=False)


def sliding_containment(arrivals: Arrivals, store: Store) -> StreamJob:
    """Compute the bot's containment rate per channel over 24-hour windows that slide every six hours."""
    sessions = arrivals["bot_sessions"].filter(
        is_inbound() & is_served() & present(START_TIME_COLUMN)
    )
    window_counts = sessions.groupBy(
        window(START_TIME_COLUMN, "24 hours", "6 hours"), "channel_type"
    ).agg(count("*").alias("sessions"), count_if(is_contained()).alias("contained"))
    rates = window_counts.selectExpr(
        "window.start AS window_start",
        "channel_type",
        "sessions",
        "contained",
        "contained / sessions AS containment_rate",
    )
    return upsert_job(
        rates,
        store,
        "bot_containment",
        ["window_start", "channel_type"],
        large_state=False,
    )
