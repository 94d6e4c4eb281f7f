"""Audits of the interaction table. They read its flat helper columns to avoid building its array columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    isnull,
    lit,
    when,
)

from contactloom.functions.aggregates import zero_if_null
from contactloom.functions.conditions import any_of, first_match, present
from contactloom.functions.times import month_start
from contactloom.operators.interactions import Variant, assign_market
from contactloom.plans.joins import broadcast_if_small
from contactloom.rules import BOTH, HUMAN, NOT_HUMAN


def compare_versions(v1_rows: DataFrame, v2_rows: DataFrame) -> DataFrame:
    """Return conversations whose row counts, handling labels or listed leg counts differ between the two builds."""
    columns = ("conversation_id", "is_human", "skill_count")
    versioned_rows = v1_rows.select(
        *columns, lit(Variant.V1.value).alias("version")
    ).union(v2_rows.select(*columns, lit(Variant.V2.value)))

    def build_metrics(version: str) -> dict[str, Column]:
        matches_version = col("version") == version
        observed_labels = [
            when(bool_or(matches_version & (col("is_human") == label)), label)
            for label in (BOTH, HUMAN, NOT_HUMAN)
        ]
        return {
            "rows": count_if(matches_version),
            "labels": concat_ws(",", *observed_labels),
            "skills": zero_if_null(
                F.max(when(matches_version, col("skill_count")))
            ).cast("bigint"),
        }

    metrics_by_version = {
        version.value: build_metrics(version.value) for version in Variant
    }
    metric_names = ("rows", "labels", "skills")
    comparison = versioned_rows.groupBy("conversation_id").agg(
        *(
            metrics[name].alias(f"{version}_{name}")
            for name in metric_names
            for version, metrics in metrics_by_version.items()
        )
    )
    return comparison.filter(
        any_of(col(f"v1_{name}") != col(f"v2_{name}") for name in metric_names)
    )


def find_duplicate_ids(unified: DataFrame, queue_country: DataFrame) -> DataFrame:
    """Find duplicate IDs in the interaction table, with row counts from each branch and from lookup join fan-out."""
    lookup_fanout = broadcast_if_small(
        queue_country.groupBy("sagg").agg((count("*") - 1).alias("extra"))
    )
    is_ticket = col("is_ticket")
    extra_rows = F.sum(zero_if_null("extra"))
    id_counts = (
        unified.join(lookup_fanout, col("main_skill") == col("sagg"), "left")
        .groupBy("conversation_id")
        .agg(
            (count("*") + extra_rows).alias("total_rows"),
            count_if(~is_ticket & present("main_skill")).alias("agent_rows"),
            count_if(~is_ticket & isnull("main_skill")).alias("bot_only_rows"),
            count_if(is_ticket).alias("ticket_rows"),
            extra_rows.alias("country_extra_rows"),
        )
    )
    return id_counts.filter(col("total_rows") > 1)


def summarise_market_origins(unified: DataFrame, queue_country: DataFrame) -> DataFrame:
    """Count interactions by month, market and source of the market assignment, including the default fallback."""
    origin_rules = [
        (col("is_ticket"), "ticket_language"),
        (col("market_code") == "", "empty_code"),
        (present("market_code"), "bot_session"),
        (present("country"), "queue_country"),
    ]
    month = month_start("call_date").alias("month_start")
    origin = first_match(origin_rules, "default").alias("origin")
    with_market = assign_market(unified, queue_country)
    return with_market.groupBy(month, "mercado", origin).agg(
        count("*").alias("interactions")
    )
