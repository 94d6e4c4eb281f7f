"""Predict the probability that a bot session escalates to a queue, using features known at session start."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count_if, hour, lit, weekday, when

from contactloom.learning.models import (
    TrainingResult,
    StoredModel,
    positive_class_probability,
    term,
)
from contactloom.operators.bots import START_TIME_COLUMN
from contactloom.plans.staging import stage_and_measure
from contactloom.sources.stored import Store

MODEL_NAME = "bot_escalation"
INPUT_COLUMNS = ("intent_type", "channel_type", "market_code")


def _start_time_features() -> dict[str, Column]:
    return {"hour": hour(START_TIME_COLUMN), "weekday": weekday(START_TIME_COLUMN)}


def _feature_terms() -> Column:
    return array(*map(term, (*INPUT_COLUMNS, *_start_time_features())))


def predict_escalation(model: PipelineModel, sessions_df: DataFrame) -> DataFrame:
    """Add each session's ``escalation_probability``."""
    scored_df = model.transform(
        sessions_df.withColumns(_start_time_features()).withColumn(
            "terms", _feature_terms()
        )
    )
    return scored_df.select(
        *sessions_df.columns,
        positive_class_probability().alias("escalation_probability")
    )


def train_escalation_model(
    bot_sessions_df: DataFrame, cutoff: date, store: Store
) -> TrainingResult:
    """Train on deduplicated sessions before ``cutoff`` and score those on or after it."""
    sessions_df = bot_sessions_df.distinct()
    label = col("is_has_queue")
    is_holdout = col(START_TIME_COLUMN) >= lit(cutoff)
    is_labelled = label.isin(0, 1)
    train_df = sessions_df.filter(~is_holdout & is_labelled).withColumns(
        _start_time_features()
    )
    stored_model = StoredModel(store, MODEL_NAME)
    model = stored_model.train_yes_or_no(
        train_df.select(*INPUT_COLUMNS, *_start_time_features(), label.alias("label")),
        _feature_terms(),
    )

    holdout_df = sessions_df.filter(is_holdout).select(
        "conversation_id", START_TIME_COLUMN, *INPUT_COLUMNS, label
    )
    predictions_df, metrics = stage_and_measure(
        predict_escalation(model, holdout_df),
        "escalation-scores",
        held_out_rows=count_if(is_labelled),
        escalated_share=avg(when(is_labelled, label)),
        mean_probability=avg(when(is_labelled, col("escalation_probability"))),
    )
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="escalation_probability", labelCol="is_has_queue"
    )
    roc_auc = (
        evaluator.evaluate(predictions_df.filter(is_labelled))
        if metrics["held_out_rows"]
        else None
    )
    return TrainingResult(
        predictions_df, stored_model.publish({**metrics, "area_under_roc": roc_auc})
    )
