"""Infer a queue's vendor, language and zone from its name."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, when

from contactloom.functions.conditions import any_of
from contactloom.functions.text import label_by_pattern
from contactloom.functions.times import in_window
from contactloom.rules import (
    BRAZIL,
    INBOUND,
    OTHER_MARKETS,
    PORTUGUESE,
    UNCLASSIFIED,
    Rules,
)


def label_queues(segments: DataFrame, rules: Rules) -> DataFrame:
    """Count inbound legs (``n``) per queue and recorded vendor, inferring ``fabrica`` and ``idioma`` from the name."""
    name = col("queue_name")
    queue_rules = rules.queues
    is_ignored = name.isin(*queue_rules.ignored_names) | any_of(
        name.like(p) for p in queue_rules.ignored_patterns
    )
    legs = segments.filter(
        in_window(col("conversation_date"), rules.window_start, None)
        & (col("originating_direction_type") == INBOUND)
        & ~is_ignored
    )
    leg_counts = legs.groupBy("queue_name", "factory_name").agg(count("*").alias("n"))
    return leg_counts.select(
        "queue_name",
        label_by_pattern(name, queue_rules.vendors, UNCLASSIFIED).alias("fabrica"),
        "factory_name",
        label_by_pattern(name, queue_rules.languages, UNCLASSIFIED).alias("idioma"),
        "n",
    )


def assign_zones(labelled_queues: DataFrame, rules: Rules) -> DataFrame:
    """Return the queues that meet the minimum leg count, busiest first, with ``zona`` derived from their language."""
    zone = when(col("idioma") == PORTUGUESE, BRAZIL).otherwise(OTHER_MARKETS)
    active_queues = labelled_queues.filter(col("n") >= rules.queues.min_legs_for_zone)
    return active_queues.withColumn("zona", zone).orderBy(
        desc("n"), "queue_name", "factory_name"
    )
