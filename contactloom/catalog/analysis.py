"""Schema drift, usage and lineage of remote tables, derived from the catalogs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count_if,
    explode,
    get,
    isnull,
    lit,
    posexplode,
    size,
    struct,
    upper,
    when,
)

from contactloom.functions.conditions import first_match, present
from contactloom.functions.table_ids import joined_table_id, mentioned_tables
from contactloom.plans.graphs import shortest_hops
from contactloom.plans.joins import union_by_name
from contactloom.plans.ordering import (
    Running,
    equal_width_buckets,
    range_stats,
    with_running_aggregates,
)


def detect_schema_drift(table_metadata: DataFrame) -> DataFrame:
    """Return the columns added, removed or retyped between consecutive registrations of each remote table.

    Each registration is compared at most twice: as the new schema against the previous registration,
    and as the old schema against the next one.
    """
    entry_id = col("id")
    with_schema = table_metadata.filter(size("schema_json") > 0)
    [id_stats] = table_metadata.agg(range_stats("id")).first()
    with_adjacent_ids = with_running_aggregates(
        with_schema.select(
            "id", joined_table_id().alias("full_remote_id"), "schema_json"
        ),
        ["full_remote_id"],
        ["id"],
        equal_width_buckets("id", *id_stats),
        before=Running("max", entry_id),
        after=Running("min", entry_id, later=True),
    )
    schema_versions = with_adjacent_ids.selectExpr(
        "full_remote_id",
        "schema_json",
        "stack(2, before, id, true, id, after, false) AS (previous_id, id, is_new)",
    )
    paired_versions = schema_versions.filter(present("previous_id", "id"))
    columns = paired_versions.select(
        "*", posexplode("schema_json").alias("position", "column")
    )

    def get_first_definition(condition: Column) -> Column:
        return F.min(
            when(condition, struct("position", upper("column.type").alias("type")))
        )

    group_keys = ["full_remote_id", "previous_id", "id"]
    comparison = (
        columns.filter(present("column.name"))
        .groupBy(*group_keys, col("column.name").alias("column_name"))
        .agg(
            get_first_definition(~col("is_new")).alias("old"),
            get_first_definition(col("is_new")).alias("new"),
        )
    )
    old_type = col("old.type")
    new_type = col("new.type")
    drift = first_match(
        [
            (isnull("old"), "added"),
            (isnull("new"), "removed"),
            (~old_type.eqNullSafe(new_type), "retyped"),
        ]
    )
    with_drift = comparison.select(
        *group_keys,
        "column_name",
        drift.alias("drift"),
        old_type.alias("old_type"),
        new_type.alias("new_type")
    )
    return with_drift.filter(present("drift"))


def summarise_table_usage(
    saved_queries: DataFrame, table_metadata: DataFrame
) -> DataFrame:
    """Count each remote table's registrations and the saved queries that reference it."""
    references = saved_queries.select(
        explode(array_distinct(mentioned_tables("sql_query"))).alias("full_remote_id"),
        lit(True).alias("is_query"),
        coalesce("updated_at", "created_at").alias("changed_at"),
    )
    registrations = table_metadata.select(
        joined_table_id().alias("full_remote_id"), lit(False).alias("is_query")
    )
    usage = (
        union_by_name(references, registrations)
        .groupBy("full_remote_id")
        .agg(
            count_if(~col("is_query")).alias("registrations"),
            count_if("is_query").alias("queries"),
            F.max("changed_at").alias("last_query_change"),
        )
    )
    status_rules = [
        (col("registrations") == 0, "unregistered"),
        (col("queries") == 0, "unused"),
    ]
    return usage.withColumn("status", first_match(status_rules, "used"))


def lineage(saved_queries: DataFrame) -> DataFrame:
    """Return direct and transitive table dependencies. The first table in a CREATE statement is its target."""
    create_queries = saved_queries.filter(col("sql_query").rlike(r"(?i)\A\s*+CREATE"))
    references = create_queries.select(mentioned_tables("sql_query").alias("tables"))
    edges = references.select(
        explode("tables").alias("source"), get("tables", 0).alias("target")
    )
    return shortest_hops(edges).toDF("upstream_table", "downstream_table", "hops")
