"""Audit the rows excluded by the reporting rules, using the same filters as the build."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, row_number, struct

from contactloom.functions.conditions import all_of, fails, first_match, present
from contactloom.functions.times import month_start
from contactloom.operators.legs import handle_time, leg_filters, reported_columns
from contactloom.operators.tickets import claim_filters
from contactloom.plans.copies import expand_copies
from contactloom.plans.joins import union_by_name
from contactloom.plans.staging import stage
from contactloom.rules import Rules

KEPT = "kept"
REPEAT = "repeat"


def get_quarantined_legs(segments: DataFrame, rules: Rules) -> DataFrame:
    """Return the excluded raw legs, with ``outcome`` set to the first failed filter or "repeat" for duplicates.

    Deduplication keeps one row per reported leg. Exact duplicates are aggregated first, so the window
    only ranks rows that split the same handle time differently between talk and hold.
    """
    filters = leg_filters(rules)
    exclusion_reason = first_match(
        (fails(condition), reason) for reason, condition in filters.items()
    )
    rejected = segments.withColumn("outcome", exclusion_reason).filter(
        present("outcome")
    )

    valid_counts = (
        segments.filter(all_of(filters.values())).groupBy(segments.columns).count()
    )
    dedup_window = Window.partitionBy(*reported_columns().values()).orderBy(
        "talk_time_second", "held_time_second"
    )
    duplicate_counts = valid_counts.withColumn(
        "count", col("count") - (row_number().over(dedup_window) == 1).cast("int")
    )
    duplicates = expand_copies(
        stage(duplicate_counts.filter(col("count") > 0), "repeated-legs"), "count"
    )
    return rejected.unionByName(duplicates.withColumn("outcome", lit(REPEAT)))


def build_leg_funnel(segments: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Aggregate raw leg counts and handle time by month and outcome. Legs not in quarantine count as kept."""

    def to_signed_rows(legs: DataFrame, outcome: Column, sign: int) -> DataFrame:
        month = month_start("conversation_date").alias("month_start")
        return legs.select(
            month,
            outcome.alias("outcome"),
            lit(sign).alias("sign"),
            handle_time().alias("seconds"),
        )

    kept_outcome = lit(KEPT)
    signed_rows = union_by_name(
        to_signed_rows(segments, kept_outcome, 1),
        to_signed_rows(quarantine, kept_outcome, -1),
        to_signed_rows(quarantine, col("outcome"), 1),
    )
    totals = signed_rows.groupBy("month_start", "outcome").agg(
        F.sum("sign").alias("row_count"),
        F.sum(col("sign") * col("seconds")).alias("handle_seconds"),
    )
    return totals.filter(col("row_count") > 0)


def build_claim_funnel(claims: DataFrame, rules: Rules) -> DataFrame:
    """Count the rows that fail each ticket filter: in total, on a null, as their first failure and as their only one."""
    filters = claim_filters(rules)
    filter_results = claims.select(
        *(
            fails(claim_filter.passes).alias(f"failed_{index}")
            for index, claim_filter in enumerate(filters)
        ),
        *(
            present(*claim_filter.columns).alias(f"filled_{index}")
            for index, claim_filter in enumerate(filters)
        ),
    )
    pass_conditions = [~col(f"failed_{index}") for index in range(len(filters))]
    steps = [
        struct(
            lit(index + 1).alias("test_no"),
            count_if(~passes).alias("failed_rows"),
            count_if(~passes & ~col(f"filled_{index}")).alias("failed_on_null"),
            count_if(~passes & all_of(pass_conditions[:index])).alias("failed_first"),
            count_if(
                ~passes & all_of(pass_conditions[:index] + pass_conditions[index + 1 :])
            ).alias("failed_only"),
            count_if(all_of(pass_conditions[: index + 1])).alias("rows_left"),
        )
        for index, passes in enumerate(pass_conditions)
    ]
    return filter_results.agg(array(*steps).alias("steps")).select(inline("steps"))
