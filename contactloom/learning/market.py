"""Predict whether a conversation is Brazilian from its queues and vendors, without the manual lookup table."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, concat, concat_ws, count, lit, when

from contactloom.functions.aggregates import sorted_set
from contactloom.functions.conditions import present
from contactloom.functions.text import words
from contactloom.learning.models import (
    TrainingResult,
    StoredModel,
    positive_class_probability,
)
from contactloom.plans.staging import stage, stage_and_measure
from contactloom.rules import BRAZIL, OTHER_MARKETS
from contactloom.sources.stored import Store

MODEL_NAME = "missing_market"


def build_conversation_features(segments: DataFrame) -> DataFrame:
    """Return ``first_day`` and the distinct ``vendors`` and ``queues`` for each conversation with a date."""
    conversations = segments.filter(present("conversation_id")).groupBy(
        "conversation_id"
    )
    features = conversations.agg(
        F.min("conversation_date").alias("first_day"),
        sorted_set("factory_name").alias("vendors"),
        sorted_set("queue_name").alias("queues"),
    )
    return features.filter(present("first_day"))


def _feature_terms() -> Column:
    """Combine vendors with queue name tokens, which generalise to new or misspelt queues."""
    return concat("vendors", words(concat_ws(" ", "queues")))


def predict_markets(model: PipelineModel, conversations: DataFrame) -> DataFrame:
    """Add ``br_probability`` and ``predicted_market`` to the output of ``build_conversation_features``."""
    probability = positive_class_probability()
    return model.transform(conversations.withColumn("terms", _feature_terms())).select(
        *conversations.columns,
        probability.alias("br_probability"),
        when(probability >= 0.5, BRAZIL)
        .otherwise(OTHER_MARKETS)
        .alias("predicted_market"),
    )


def train_market_model(
    segments: DataFrame, bot_sessions: DataFrame, cutoff: date, store: Store
) -> TrainingResult:
    """Train on conversations before ``cutoff`` labelled by a bot session, and score all later conversations."""
    is_brazilian = bool_or(col("market_code") == BRAZIL)
    grouped_sessions = bot_sessions.filter(col("market_code") != "").groupBy(
        "conversation_id"
    )
    markets = grouped_sessions.agg(
        when(is_brazilian, BRAZIL).otherwise(OTHER_MARKETS).alias("known_market")
    )
    known_market = col("known_market")
    is_holdout = col("first_day") >= lit(cutoff)
    features = build_conversation_features(segments).join(
        markets, "conversation_id", "left"
    )
    conversations = stage(
        features.filter(is_holdout | known_market.isNotNull()),
        "described-conversations",
    )

    stored_model = StoredModel(store, MODEL_NAME)
    train_df = conversations.filter(~is_holdout).select(
        "vendors", "queues", (known_market == BRAZIL).alias("label")
    )
    model = stored_model.train_yes_or_no(train_df, _feature_terms())

    predictions, metrics = stage_and_measure(
        predict_markets(model, conversations.filter(is_holdout)).drop(
            "first_day", "vendors", "queues"
        ),
        "market-scores",
        held_out_rows=count(known_market),
        accuracy=avg((known_market == col("predicted_market")).cast("int")),
    )
    return TrainingResult(predictions, stored_model.publish(metrics))
