"""Select and aggregate the post-call categories assigned by speech analytics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, struct

from contactloom.functions.aggregates import sorted_records
from contactloom.functions.text import piece
from contactloom.functions.times import in_window
from contactloom.rules import Rules

CATEGORIES = ("first_category", "second_category", "third_category")


def select_analyses(post_call: DataFrame, rules: Rules) -> DataFrame:
    """Select rows loaded in the window, parsing ``agent_id`` from the second ``_``-delimited part of their id."""
    loaded = post_call.filter(
        in_window(col("load_datetime"), rules.window_start, rules.run_date)
    )
    return loaded.select(
        "conversation_id",
        piece("conversation_id_original", "_", 1).alias("agent_id"),
        *CATEGORIES
    )


def roll_up_analyses(analyses: DataFrame) -> DataFrame:
    """Aggregate to one row per conversation, with its analyses sorted by agent and the first one flattened.

    Agent ids are strings, so "10" sorts before "9". The first analysis is a separate aggregate, so a
    query that does not read ``all_agents`` skips collecting the array.
    """
    conversations = analyses.groupBy("conversation_id").agg(
        sorted_records("agent_id", *CATEGORIES).alias("all_agents"),
        F.count("*").alias("entry_count"),
        F.min(struct("agent_id", *CATEGORIES)).alias("first"),
    )
    flattened = conversations.select(
        "conversation_id", "all_agents", "entry_count", "first.*"
    )
    return flattened.withColumnRenamed("agent_id", "first_agent_id")


def roll_up_per_analysis(analyses: DataFrame) -> DataFrame:
    """Convert each analysis to its own row in the rollup schema, without aggregating."""
    agents = array(struct("agent_id", *CATEGORIES)).alias("all_agents")
    count = expr("1L AS entry_count")
    return analyses.select(
        "conversation_id",
        agents,
        count,
        col("agent_id").alias("first_agent_id"),
        *CATEGORIES
    )
