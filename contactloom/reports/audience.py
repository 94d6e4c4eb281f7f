"""Approximate bot audience metrics, computed from fixed-size sketches built per partition."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
)

from contactloom.functions.conditions import present
from contactloom.functions.times import month_start
from contactloom.operators.bots import START_TIME_COLUMN, has_known_customer
from contactloom.plans.ordering import number_rows
from contactloom.plans.staging import stage

# Log2 of the sketch sizes. Both give a standard error of about 0.6%.
HLL_LOG_SIZE = 15
THETA_LOG_SIZE = 15


def _customer_hash() -> Column:
    """Hash the customer id, because sketches ignore empty strings."""
    return xxhash64("customer_id")


def customer_sketches(bot_sessions: DataFrame) -> DataFrame:
    """Compute the session count and a HyperLogLog ``sketch`` of customers per month and market."""
    valid_sessions = bot_sessions.filter(
        has_known_customer() & present(START_TIME_COLUMN)
    )
    return valid_sessions.groupBy(
        month_start(START_TIME_COLUMN).alias("month_start"), "market_code"
    ).agg(
        count("*").alias("sessions"),
        hll_sketch_agg(_customer_hash(), HLL_LOG_SIZE).alias("sketch"),
    )


def estimate_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per month and market from the sketches, with subtotals and a grand total.

    ``totalled`` is the grouping id: 2 if months are rolled up, plus 1 if markets are rolled up.
    """
    return sketches.cube("month_start", "market_code").agg(
        grouping_id().cast("int").alias("totalled"),
        F.sum("sessions").alias("sessions"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("customers"),
    )


def find_frequent_callers(bot_sessions: DataFrame, one_in_n: int = 1000) -> DataFrame:
    """Find phone lines and accounts with more than ``1 / one_in_n`` of sessions, without shuffling by caller.

    The sketch never undercounts, and overcounts by less than a fifth of the threshold.
    """
    top_k = call_function(
        "approx_top_k", col("entity_id"), lit(2 * one_in_n), lit(20 * one_in_n)
    )
    summary = bot_sessions.filter(present("entity_id")).agg(
        top_k.alias("commonest"), count("*").alias("total_sessions")
    )
    callers = summary.select(
        inline("commonest").alias("entity_id", "sessions"), "total_sessions"
    )
    return callers.filter(col("sessions") * one_in_n > col("total_sessions"))


def estimate_intent_overlap(bot_sessions: DataFrame) -> DataFrame:
    """For each pair of intents, estimate how many customers raised either and how many raised both.

    Sessions are aggregated to one Theta sketch per intent, so only the sketches are self-joined.
    """
    valid_sessions = bot_sessions.filter(has_known_customer() & present("intent_type"))
    sketches = valid_sessions.groupBy("intent_type").agg(
        theta_sketch_agg(_customer_hash(), THETA_LOG_SIZE).alias("sketch")
    )
    numbered = number_rows(
        stage(sketches, "intent-sketches"), ["intent_type"], "number"
    )
    right_sketches = numbered.filter(col("number") > 1).selectExpr(
        "explode(sequence(1, number - 1)) AS number",
        "intent_type AS intent_b",
        "sketch AS other",
    )
    union_size = theta_sketch_estimate(theta_union("sketch", "other", THETA_LOG_SIZE))
    intersection_size = theta_sketch_estimate(theta_intersection("sketch", "other"))
    return numbered.join(right_sketches, "number").select(
        col("intent_type").alias("intent_a"),
        "intent_b",
        union_size.alias("either_customers"),
        least(intersection_size, union_size).alias("both_customers"),
    )
