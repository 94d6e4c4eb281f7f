"""The hand-kept queue dictionary and country lookup, checked against real traffic."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    isnull,
    rank,
    struct,
    upper,
    when,
)

from contactloom.functions.conditions import first_match, present
from contactloom.functions.text import strip
from contactloom.plans.similarity import edit_distance_join
from contactloom.plans.staging import stage


def audit_dictionary(
    segments: DataFrame, skills: DataFrame, queue_country: DataFrame
) -> DataFrame:
    """Classify each queue in the traffic or the dictionary as missing, conflicting, unused or ok."""
    queues_with_country = (
        queue_country.filter(present("country")).select("sagg").distinct()
    )
    raw_queue_counts = (
        segments.filter(present("queue_name"))
        .groupBy("queue_name")
        .agg(count("*").alias("legs"))
    )
    traffic = (
        raw_queue_counts.join(
            queues_with_country, col("queue_name") == col("sagg"), "left"
        )
        .groupBy(strip("queue_name").alias("queue"))
        .agg(
            F.sum("legs").alias("legs"),
            F.sum(when(isnull("sagg"), col("legs"))).alias("legs_without_country"),
        )
    )
    attributes = struct(*(name for name in skills.columns if name != "nombre_de_cola"))
    dictionary_counts = (
        skills.filter(present("nombre_de_cola"))
        .groupBy(strip("nombre_de_cola").alias("queue"))
        .agg(
            count("*").alias("dictionary_rows"),
            count_distinct(attributes).alias("variants"),
        )
    )
    status_rules = [
        (col("dictionary_rows") == 0, "missing"),
        (col("variants") > 1, "conflicting"),
        (col("legs") == 0, "unused"),
    ]
    status = first_match(status_rules, "ok").alias("status")
    queues = traffic.join(dictionary_counts, "queue", "full").fillna(0)
    return queues.select(
        "queue", "legs", "dictionary_rows", "variants", "legs_without_country", status
    )


def find_nearest_dictionary_names(
    segments: DataFrame, skills: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return all closest dictionary names within ``max_distance`` edits of each unmatched queue, ignoring case."""
    # Stage the aggregate so Spark cannot push the name predicates down and evaluate them on every leg.
    raw_queue_counts = stage(
        segments.groupBy("queue_name").agg(count("*").alias("legs")), "queue-spellings"
    )
    queues = raw_queue_counts.groupBy(strip("queue_name").alias("queue")).agg(
        F.sum("legs").alias("legs")
    )
    dictionary_names = (
        skills.select(strip("nombre_de_cola").alias("suggestion"))
        .filter(col("suggestion") != "")
        .distinct()
    )
    unmatched = queues.filter(col("queue") != "").join(
        dictionary_names, col("queue") == col("suggestion"), "left_anti"
    )

    fuzzy_matches = edit_distance_join(
        unmatched, upper("queue"), dictionary_names, upper("suggestion"), max_distance
    )
    # Each queue's fallback row has a null distance and ranks last, so it is kept only when there is no match.
    distance_window = Window.partitionBy("queue").orderBy(asc_nulls_last("distance"))
    ranked = fuzzy_matches.unionByName(unmatched, allowMissingColumns=True).withColumn(
        "rank", rank().over(distance_window)
    )
    return ranked.filter(col("rank") == 1).select(
        "queue", "suggestion", "distance", "legs"
    )
