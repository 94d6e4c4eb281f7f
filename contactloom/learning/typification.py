"""Predict a ticket's topic from its subject line to fill in missing labels.

The model is naive Bayes, stored as a sparse table with one row per observed (term, topic) pair. It
supports any number of topics, and each subject is scored only against topics that co-occur with its terms.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    desc,
    exp,
    explode,
    greatest,
    least,
    lit,
    log1p,
    size,
    sort_array,
    sqrt,
    when,
)

from contactloom.functions.aggregates import last_by, weighted_mean
from contactloom.functions.conditions import present
from contactloom.functions.text import words
from contactloom.learning.models import DECIMALS, TrainingResult, StoredModel
from contactloom.plans.joins import broadcast_if_small, salted_join, union_by_name
from contactloom.plans.staging import stage, stage_and_measure
from contactloom.sources.stored import Store

MODEL = "ticket_typification"
# Pseudo-count for smoothing each term's topic distribution, allocated according to the topic priors.
PRIOR_RECORDS = 5.0
# Added to every subject, so the prediction falls back to the most frequent topic when all terms are unseen.
BIAS_TERM = ""


def _feature_terms() -> Column:
    return sort_array(array_distinct(words("subject_desc"))).alias("terms")


def predict_topics(model: DataFrame, df: DataFrame) -> DataFrame:
    """Add the ``predicted`` topic of each ``subject_desc``, and its probability as ``confidence``.

    Terms in a subject are correlated, so their total evidence is divided by the square root of the term count.
    """
    subjects = df.select("*", _feature_terms())
    exploded = (
        subjects.select("terms")
        .distinct()
        .withColumn("term", explode(array_append("terms", BIAS_TERM)))
    )
    candidates = exploded.join(broadcast_if_small(model), "term").groupBy(
        "terms", "topic", "prior"
    )
    evidence = F.sum("evidence") / sqrt(greatest(size("terms"), lit(1)))
    # Cap the exponent to avoid overflow on extremely long subjects.
    scores = candidates.agg(
        (col("prior") * exp(least(F.round(evidence, 9), lit(600.0)))).alias("odds")
    )
    # Topics that co-occur with none of the terms contribute only their prior to the denominator.
    confidence = F.max("odds") / (F.sum("odds") + 1 - F.sum("prior"))
    predictions = scores.groupBy("terms").agg(
        last_by("topic", "odds").alias("predicted"),
        F.round(confidence, DECIMALS).alias("confidence"),
    )
    predictions = broadcast_if_small(stage(predictions, "subject-topics"))
    return subjects.join(predictions, "terms").select(
        *df.columns, "predicted", "confidence"
    )


def _count_records(claims: DataFrame, cutoff: date) -> DataFrame:
    """Count records per ticket, subject and ``topic``. ``is_new`` flags tickets opened on or after ``cutoff``."""
    valid_df = claims.filter(present("ticket_id", "created_dt"))
    splits = valid_df.groupBy("ticket_id").agg(
        (F.min("created_dt") >= lit(cutoff)).alias("is_new")
    )
    topic = col("claim_ai_typification").alias("topic")
    return (
        salted_join(valid_df, splits, "ticket_id", "inner")
        .groupBy("ticket_id", "subject_desc", topic, "is_new")
        .count()
    )


def _compute_term_weights(train_df: DataFrame, num_examples: int) -> DataFrame:
    """Compute the topic ``prior`` and log-scale ``evidence`` for each ``term`` and ``topic`` pair."""
    subject_counts = train_df.groupBy("subject_desc", "topic").agg(
        F.sum("count").alias("count")
    )
    priors = stage(
        train_df.groupBy("topic").agg((F.sum("count") / num_examples).alias("prior")),
        "topic-priors",
    )
    terms = subject_counts.select(_feature_terms(), "topic", "count").withColumn(
        "term", explode("terms")
    )
    pairs = (
        terms.groupBy("term", "topic")
        .agg(F.sum("count").alias("count"))
        .join(broadcast_if_small(priors), "topic")
    )
    evidence = log1p(col("count") / (PRIOR_RECORDS * col("prior"))).alias("evidence")
    top_topic = priors.orderBy(desc("prior"), "topic").limit(1)
    fallback = top_topic.withColumns({"term": lit(BIAS_TERM), "evidence": lit(0.0)})
    return union_by_name(pairs.select("term", "topic", "prior", evidence), fallback)


def _evaluate_model(model: DataFrame, holdout_df: DataFrame) -> dict[str, float | None]:
    baseline_topic = model.filter(col("term") == BIAS_TERM).select("topic")
    predictions = predict_topics(model, holdout_df).withColumn(
        "commonest", baseline_topic.scalar()
    )
    metrics_df = predictions.agg(
        F.sum("count").alias("held_out_rows"),
        weighted_mean(col("topic") == col("predicted"), "count").alias("accuracy"),
        weighted_mean(col("topic") == col("commonest"), "count").alias(
            "commonest_topic_accuracy"
        ),
    )
    return metrics_df.first().asDict()


def train_topic_model(claims: DataFrame, cutoff: date, store: Store) -> TrainingResult:
    """Train on tickets opened before ``cutoff`` and predict a topic for each subject in the holdout set.

    The data is split by ticket, so no record of a holdout ticket leaks into training.
    """
    is_holdout = col("is_new")
    is_train = ~is_holdout & present("topic")
    num_examples = F.sum(when(is_train, col("count")))
    records, stats = stage_and_measure(
        _count_records(claims, cutoff), "subjects", examples=num_examples
    )
    subjects = records.filter(is_holdout).select("ticket_id", "subject_desc").distinct()
    if not stats["examples"]:
        return TrainingResult(
            subjects.selectExpr(
                "*", "string(NULL) AS predicted", "double(NULL) AS confidence"
            ),
            {},
        )

    stored_model = StoredModel(store, MODEL)
    model = stored_model.save_weights(
        _compute_term_weights(records.filter(is_train), stats["examples"])
    )
    metrics = _evaluate_model(model, records.filter(is_holdout & present("topic")))
    return TrainingResult(
        predict_topics(model, subjects), stored_model.publish(metrics)
    )
