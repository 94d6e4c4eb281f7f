"""Queue reports: transfers, volume spikes and handle times."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    percentile_approx,
    struct,
    try_divide,
    unix_date,
)

from contactloom.functions.aggregates import zero_if_null
from contactloom.functions.conditions import present
from contactloom.operators.legs import handle_time, select_timed_legs
from contactloom.plans.graphs import page_rank

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def select_routed_legs(segments: DataFrame) -> DataFrame:
    """Select the timed legs that have both a conversation id and a queue."""
    return select_timed_legs(segments, "conversation_id", "queue_name")


def transfer_pairs(segments: DataFrame) -> DataFrame:
    """Aggregate conversations by main queue (the queue of the longest leg) and each other queue visited.

    Each visit is paired only with its conversation's main queue. A main queue's pair with itself counts
    all of its conversations and is the denominator of ``share``.
    """
    grouped_legs = select_routed_legs(segments).groupBy("conversation_id", "queue_name")
    visits = grouped_legs.agg(
        F.sum("handle").alias("seconds"), F.max("handle").alias("longest")
    )
    main_visit = F.min(struct(-col("longest"), "queue_name")).over(
        Window.partitionBy("conversation_id")
    )
    pairs = (
        visits.withColumn("main_queue", main_visit["queue_name"])
        .groupBy("main_queue", col("queue_name").alias("other_queue"))
        .agg(count("*").alias("conversations"), F.sum("seconds").alias("other_seconds"))
    )
    share = col("conversations") / F.max("conversations").over(
        Window.partitionBy("main_queue")
    )
    return pairs.withColumn("share", share).filter(
        col("main_queue") != col("other_queue")
    )


def rank_by_transfers(pairs: DataFrame) -> DataFrame:
    """Compute each queue's PageRank over edges from ``other_queue`` to ``main_queue``, weighted by conversations."""
    edges = pairs.selectExpr(
        "other_queue AS source", "main_queue AS target", "conversations AS weight"
    )
    return page_rank(edges).withColumnRenamed("node", "queue_name")


def volume_spikes(
    segments: DataFrame,
    lookback_days: int = 28,
    factor: int = 4,
    min_conversations: int = 3,
) -> DataFrame:
    """Find the days when a queue's volume exceeded ``factor`` times its mean over the previous ``lookback_days``."""
    valid_segments = segments.filter(
        present("queue_name", "conversation_date", "conversation_id")
    )
    daily_volume = valid_segments.groupBy("queue_name", "conversation_date").agg(
        count_distinct("conversation_id").alias("conversations")
    )
    trailing_window = (
        Window.partitionBy("queue_name")
        .orderBy(unix_date("conversation_date"))
        .rangeBetween(-lookback_days, -1)
    )
    daily_count = col("conversations")
    trailing_total = col("earlier")
    return (
        daily_volume.withColumn(
            "earlier", zero_if_null(F.sum(daily_count).over(trailing_window))
        )
        .filter(
            (daily_count >= min_conversations)
            & (daily_count * lookback_days > trailing_total * factor)
        )
        .withColumns(
            {
                "usual_conversations": trailing_total / lookback_days,
                "ratio": try_divide(daily_count, trailing_total / lookback_days),
            }
        )
        .drop("earlier")
    )


def estimate_handle_time_quantiles(segments: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 handle times per queue using mergeable fixed-size sketches."""
    timed_legs = segments.filter(present("talk_time_second")).withColumn(
        "handle", handle_time()
    )
    estimates = percentile_approx("handle", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return timed_legs.groupBy("queue_name").agg(
        count("*").alias("legs"),
        *(
            estimates[index].alias(name)
            for index, name in enumerate(("p50", "p90", "p99"))
        ),
        F.max("handle").alias("max_handle"),
    )
