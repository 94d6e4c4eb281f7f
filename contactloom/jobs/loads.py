"""Sync stored tables with their feeds by merging loads and reconciling monthly partitions."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, isnull, struct, when

from contactloom.functions.aggregates import zero_if_null
from contactloom.functions.conditions import first_match, present
from contactloom.functions.times import in_named_months, month_name, month_start
from contactloom.operators.post_call import CATEGORIES
from contactloom.plans.joins import join_null_safe, union_by_name
from contactloom.plans.staging import stage, stage_and_measure
from contactloom.sources.stored import Store, StoredTable

log = logging.getLogger(__name__)

ANALYSIS_KEY = "conversation_id_original"


def current_categories_table(store: Store) -> StoredTable:
    """Return the table of the latest analysis and ``first_loaded`` time for each agent's part of a conversation."""
    return store.tables["post_call_current"]


def merge_post_call_load(df: DataFrame, load_id: str, store: Store) -> None:
    """Upsert a load into the current categories table and quarantine its invalid rows under ``load_id``.

    The merge uses only max and min aggregates, so it is idempotent and independent of load order.
    """
    required_columns = (ANALYSIS_KEY, "load_datetime")
    reason = first_match(
        (isnull(column), f"missing_{column}") for column in required_columns
    )
    store.rejected["post_call"].replace_parts(
        df.filter(~present(*required_columns)).withColumn("reason", reason),
        part=load_id,
    )

    table = current_categories_table(store)
    latest_df = _get_latest_analyses(
        df.filter(present(*required_columns)).withColumn(
            "first_loaded", col("load_datetime")
        )
    )
    if table.exists():
        latest_df = stage(latest_df, "post-call-load")
        latest_df = _get_latest_analyses(
            table.read()
            .join(latest_df, ANALYSIS_KEY, "left_semi")
            .unionByName(latest_df)
        )
    table.upsert(latest_df, [ANALYSIS_KEY])


def _get_latest_analyses(analyses_df: DataFrame) -> DataFrame:
    latest_record = F.max(struct("load_datetime", *CATEGORIES, "conversation_id"))
    return analyses_df.groupBy(ANALYSIS_KEY).agg(
        *(
            latest_record[name].alias(name)
            for name in ("conversation_id", *CATEGORIES, "load_datetime")
        ),
        F.min("first_loaded").alias("first_loaded"),
    )


def copy_by_month(source_df: DataFrame, target: StoredTable, time_column: str) -> None:
    """Write a full copy partitioned by month, so each month can be overwritten independently."""
    target.publish(target.draft_by_month(source_df, time_column))


def repair_copy(
    source_df: DataFrame, target: StoredTable, time_column: str
) -> DataFrame:
    """Reload months whose row counts differ from the source, and return a reconciliation report for all months.

    Files in other partitions are neither rewritten nor moved. A missing target is loaded in full.
    """
    target.create(source_df.schema, months_of=time_column)
    if target.version().months_of != time_column:
        raise ValueError(f"{target.path} is not stored by the months of {time_column}.")

    def count_by_month(df: DataFrame, count_column: str) -> DataFrame:
        return df.groupBy(month_start(time_column).alias("month_start")).agg(
            count("*").alias(count_column)
        )

    count_columns = ("source_rows", "copy_rows_before")
    comparison_df = (
        union_by_name(*map(count_by_month, (source_df, target.read()), count_columns))
        .groupBy("month_start")
        .agg(*(zero_if_null(F.sum(name)).alias(name) for name in count_columns))
        .withColumn("reloaded", col("source_rows") != col("copy_rows_before"))
    )
    stale_months_expr = collect_set(when(col("reloaded"), month_name("month_start")))
    comparison_df, metrics = stage_and_measure(
        comparison_df, "copy-months", stale=stale_months_expr
    )
    if stale_months := sorted(metrics["stale"]):
        log.info("Reloading %s of %s", ", ".join(stale_months), target.path)
        target.replace_parts(
            source_df.filter(in_named_months(col(time_column), stale_months)),
            month_name(time_column),
            stale_months,
        )

    counts_after_df = count_by_month(target.read(), "copy_rows_after")
    return join_null_safe(
        comparison_df, counts_after_df, ["month_start"], "left"
    ).fillna(0, "copy_rows_after")
