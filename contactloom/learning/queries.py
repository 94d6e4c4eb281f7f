"""Named queries that run the models on a data directory. Rows on or after the cutoff are held out and scored."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from contactloom.learning import (
    clusters,
    escalation,
    forecast,
    handle_time,
    market,
    themes,
    typification,
)
from contactloom.sources.stored import Store
from contactloom.sources.tables import Sources

TRAINING_CUTOFF = date(2025, 9, 1)
FORECAST_START = date(2026, 2, 1)


def learn_ticket_typification(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    store: Store | None = None,
) -> DataFrame:
    """Predict each new ticket's topic from its subject, with the topic's probability."""
    claims = Sources(spark, data_dir)["claims"]
    return typification.train_topic_model(
        claims, cutoff, store or Store.scratch(spark)
    ).predictions


def learn_missing_market(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    store: Store | None = None,
) -> DataFrame:
    """Predict whether each recent conversation is Brazilian from its queues and vendors."""
    sources = Sources(spark, data_dir)
    store = store or Store.scratch(spark)
    return market.train_market_model(
        sources["segments"], sources["bot_sessions"], cutoff, store
    ).predictions


def learn_bot_escalation(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    store: Store | None = None,
) -> DataFrame:
    """Predict the probability that each recent bot session is escalated to a queue."""
    sessions = Sources(spark, data_dir)["bot_sessions"]
    return escalation.train_escalation_model(
        sessions, cutoff, store or Store.scratch(spark)
    ).predictions


def learn_handle_time(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    store: Store | None = None,
) -> DataFrame:
    """Predict handle time for each recent combination of queue, vendor and channel."""
    segments = Sources(spark, data_dir)["segments"]
    return handle_time.train_handle_time_model(
        segments, cutoff, store or Store.scratch(spark)
    ).predictions


def forecast_channel_volume(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START
) -> DataFrame:
    """Return forecast and actual daily volume per channel over a four-week horizon."""
    return forecast.forecast_volume(Sources(spark, data_dir)["volume_facts"], start)


def cluster_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster agents into four working styles by handling speed and hold usage."""
    return clusters.cluster_working_styles(Sources(spark, data_dir)["segments"])


def discover_ticket_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recurring themes in ticket subjects and flag those not covered by an existing typification."""
    return themes.cluster_subject_themes(Sources(spark, data_dir)["claims"])
