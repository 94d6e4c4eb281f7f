"""Streaming jobs as named queries. Each processes the available files in a data directory and returns its output.

When rerun with the same store, a job processes only the files added since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from contactloom.sources.stored import Store
from contactloom.streaming import bursts, entities, feedback, intake, totals
from contactloom.streaming.runtime import Arrivals


def stream_channel_volume(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Return the weighted daily volume per channel, updated incrementally."""
    return totals.daily_channel_volume(
        Arrivals(spark, data_dir), store or Store.scratch(spark)
    ).catch_up()


def stream_bot_containment(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Return the bot's containment rate per channel over sliding 24-hour windows."""
    return totals.sliding_containment(
        Arrivals(spark, data_dir), store or Store.scratch(spark)
    ).catch_up()


def stream_segment_intake(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Return valid, deduplicated agent legs with their handle time and divisions."""
    return intake.segment_intake(
        Arrivals(spark, data_dir), store or Store.scratch(spark)
    ).catch_up()


def stream_ticket_state(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Return the current state of each ticket. Records may arrive out of order."""
    return entities.ticket_state(
        Arrivals(spark, data_dir), store or Store.scratch(spark)
    ).catch_up()


def stream_contact_status(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Return whether an agent, the bot or both have handled each conversation so far."""
    return entities.contact_status(
        Arrivals(spark, data_dir), store or Store.scratch(spark)
    ).catch_up()


def stream_bot_post_call_match(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Return escalated bot sessions joined to the post-call categories that followed within three days."""
    return feedback.escalation_feedback(
        Arrivals(spark, data_dir), store or Store.scratch(spark)
    ).catch_up()


def stream_repeat_callers(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Return the bursts in which a customer started three or more conversations."""
    return bursts.repeat_callers(
        Arrivals(spark, data_dir), store or Store.scratch(spark)
    ).catch_up()
