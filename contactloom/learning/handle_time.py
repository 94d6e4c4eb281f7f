"""Predict handle time by queue, vendor and channel, as a fair target for staffing and reviews."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    expm1,
    greatest,
    lit,
    log1p,
    percentile_approx,
    when,
)

from contactloom.functions.text import words
from contactloom.learning.models import (
    EXAMPLE_SCHEMA,
    TrainingResult,
    StoredModel,
    term,
)
from contactloom.operators.legs import select_timed_legs
from contactloom.plans.joins import broadcast_if_small, join_null_safe
from contactloom.plans.staging import stage, stage_and_measure
from contactloom.sources.literals import create_literal_df
from contactloom.sources.stored import Store

MODEL_NAME = "handle_time"
INPUT_COLUMNS = ["queue_name", "factory_name", "message_type"]


def _feature_terms() -> Column:
    return concat(
        array(term("factory_name"), term("message_type")), words("queue_name")
    )


def predict_handle_time(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``expected_seconds``, predicted from each row's queue, vendor and channel."""
    seconds = F.round(greatest(expm1("prediction"), lit(0.0)), 2)
    return model.transform(df.withColumn("terms", _feature_terms())).select(
        *df.columns, seconds.alias("expected_seconds")
    )


def train_handle_time_model(
    segments: DataFrame, cutoff: date, store: Store
) -> TrainingResult:
    """Train on legs before ``cutoff`` and score each distinct input combination in the holdout set.

    The regression uses log-transformed handle time, so effects are multiplicative and predictions are
    robust to outliers such as legs left open for days. Negative times are clamped to zero.
    """
    is_holdout = (col("conversation_date") >= lit(cutoff)).alias("is_later")
    legs, train_stats = stage_and_measure(
        select_timed_legs(segments, "conversation_date").select(
            *INPUT_COLUMNS, "handle", is_holdout
        ),
        "leg-times",
        median=percentile_approx(when(~col("is_later"), col("handle")), 0.5),
    )
    label = avg(log1p(greatest("handle", lit(0)))).alias("label")
    train_groups = legs.filter(~col("is_later")).groupBy(INPUT_COLUMNS)
    examples = train_groups.agg(
        _feature_terms().alias("terms"), label, count("*").alias("weight")
    )
    # A dummy example with near-zero weight lets the model fit even when the training set is empty.
    dummy_df = create_literal_df(
        segments.sparkSession,
        [{"terms": [], "label": 0.0, "weight": 1e-6}],
        EXAMPLE_SCHEMA,
    )
    stored_model = StoredModel(store, MODEL_NAME)
    regression = LinearRegression(
        weightCol="weight", regParam=1e-3, standardization=False, maxIter=30, tol=1e-5
    )
    model = stored_model.train(
        examples.drop(*INPUT_COLUMNS).union(dummy_df), regression
    )

    holdout_df = legs.filter("is_later")
    combinations = holdout_df.groupBy(INPUT_COLUMNS).agg(count("*").alias("legs"))
    predictions = stage(predict_handle_time(model, combinations), "expected-times")
    metrics_df = join_null_safe(
        holdout_df, broadcast_if_small(predictions), INPUT_COLUMNS
    ).agg(
        count("*").alias("held_out_rows"),
        avg(F.abs(col("handle") - col("expected_seconds"))).alias(
            "mean_absolute_error"
        ),
        avg(F.abs(col("handle") - lit(train_stats["median"]))).alias(
            "median_guess_error"
        ),
    )
    return TrainingResult(
        predictions, stored_model.publish(metrics_df.first().asDict())
    )
