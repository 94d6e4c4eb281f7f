"""Batch jobs exposed as named queries over a data directory. They write to a scratch store by default."""

from collections.abc import Mapping, Sequence
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, lower, min_by, regexp_extract

from contactloom.catalog.browse import RESULT_PREFIX
from contactloom.catalog.changes import QUERIES
from contactloom.catalog.stored import StoredCatalog
from contactloom.functions.text import json_text
from contactloom.jobs import build, exports, results
from contactloom.jobs.script import run_script
from contactloom.jobs.views import SqlTables
from contactloom.operators.interactions import INPUTS, Variant, split_skill_lookup
from contactloom.plans.joins import union_by_name
from contactloom.rules import CLOSING_RULES, Rules
from contactloom.sources.literals import create_literal_df
from contactloom.sources.stored import Store
from contactloom.sources.tables import Sources

DAILY_QUEUE_LOAD_SQL = """
    SELECT conversation_date, queue_name, count(*) AS legs, sum(talk_time_second) AS talk_seconds
    FROM segments
    GROUP BY conversation_date, queue_name
    ORDER BY conversation_date, queue_name
"""

# The declared warehouse schema of the segments (call legs) table.
SEGMENTS_DECLARED_TYPES = {
    "conversation_id": "STRING",
    "conversation_date": "DateTime",
    "queue_name": "string",
    "talk_time_second": "float64",
    "held_time_second": "INT64",
    "agent_bp_number": "NUMERIC",
}

# Many ticket ids cannot be cast to the type declared here.
CLAIMS_DECLARED_TYPES = {"ticket_id": "INT64", "created_dt": "date"}

QUERIED_FEEDS = ("segments", "bot_sessions", "claims", "volume_facts")
SAVED_RUN_SCHEMA = "name string, result_table string, total_records bigint, preview string, row_no int, record string, error string"


def interactions_v1(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = CLOSING_RULES,
    store: Store | None = None,
) -> DataFrame:
    """Rebuild and store the default interaction table of calls, bot sessions and tickets."""
    table = build.rebuild(
        Sources(spark, data_dir).open(*INPUTS),
        store or Store.scratch(spark),
        rules,
        Variant.V1,
    )
    return split_skill_lookup(table.read())


def interactions_v2(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = CLOSING_RULES,
    store: Store | None = None,
) -> DataFrame:
    """Rebuild and store the revised interaction table, which reconciles bot sessions per day."""
    table = build.rebuild(
        Sources(spark, data_dir).open(*INPUTS),
        store or Store.scratch(spark),
        rules,
        Variant.V2,
    )
    return split_skill_lookup(table.read())


def run_sql_script(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Run the bundled script that builds, rewrites and updates the queue markets table."""
    script = (
        resources.files(__package__) / "scripts" / "assign_queue_markets.sql"
    ).read_text(encoding="utf-8")
    return run_script(
        SqlTables(Sources(spark, data_dir), store or Store.scratch(spark)), script
    )


def execute_and_preview(
    spark: SparkSession,
    data_dir: str,
    sql: str = DAILY_QUEUE_LOAD_SQL,
    target: str = "query_result_1",
    store: Store | None = None,
) -> DataFrame:
    """Store a query's full result and return its first and last 50 rows with the total row count."""
    result = results.store_query(
        SqlTables(Sources(spark, data_dir), store or Store.scratch(spark)), sql, target
    )
    return result.preview().select("preview", "row_no", "record.*", "total_records")


def run_saved_query(
    spark: SparkSession,
    data_dir: str,
    query_names: Sequence[str] | None = None,
    store: Store | None = None,
) -> DataFrame:
    """Run saved queries by name, store their results, and return a row count and JSON preview for each.

    Defaults to the oldest saved SELECT for each contact feed. A failed or empty query is reported
    as a single row without a preview and does not stop the others. If all queries fail, the first
    error is raised.
    """
    sources = Sources(spark, data_dir)
    tables = SqlTables(sources, store or Store.scratch(spark))
    saved_queries_df = StoredCatalog(
        tables.store, QUERIES, sources["saved_queries"]
    ).entries()
    errors = []

    def run_and_report(name: str) -> DataFrame:
        try:
            result = results.store_saved_query(tables, saved_queries_df, name)
        except results.QueryError as error:
            errors.append(error)
            return create_literal_df(spark, [{"error": str(error)}], SAVED_RUN_SCHEMA)
        if not result.total_records:
            return create_literal_df(spark, [{"total_records": 0}], SAVED_RUN_SCHEMA)
        return result.preview().withColumn("record", json_text("record"))

    report_dfs = [
        run_and_report(name).withColumns(
            {"name": lit(name), "result_table": lit(RESULT_PREFIX + name)}
        )
        for name in (
            _find_oldest_select_per_feed(saved_queries_df)
            if query_names is None
            else query_names
        )
    ]
    if errors and len(errors) == len(report_dfs):
        raise errors[0]
    return union_by_name(create_literal_df(spark, [], SAVED_RUN_SCHEMA), *report_dfs)


def _find_oldest_select_per_feed(queries_df: DataFrame) -> list[str]:
    feed = lower(
        regexp_extract(
            "sql_query", r"(?is)\A\s*SELECT\b[^`]*?\bFROM\s+(\w++)[^`]*\z", 1
        )
    )
    oldest_df = (
        queries_df.filter(feed.isin(*QUERIED_FEEDS))
        .groupBy(feed)
        .agg(min_by("name", "id").alias("name"))
    )
    return sorted(row["name"] for row in oldest_df.collect())


def typed_table_copy(
    spark: SparkSession,
    data_dir: str,
    table: str = "segments",
    declared: Mapping[str, str] = SEGMENTS_DECLARED_TYPES,
    store: Store | None = None,
) -> DataFrame:
    """Export a table, casting its columns to the storage types of its declared warehouse schema."""
    target = (store or Store.scratch(spark)).tables[f"{table}_flat"]
    exports.export_flat(Sources(spark, data_dir).scan(table), target, declared)
    return target.read()


def safe_cast_copy(
    spark: SparkSession,
    data_dir: str,
    table: str = "claims",
    declared: Mapping[str, str] = CLAIMS_DECLARED_TYPES,
    store: Store | None = None,
) -> DataFrame:
    """Export a table with safe casts: values that fail to cast become null and are recorded alongside their row."""
    target = (store or Store.scratch(spark)).tables[f"{table}_flat"]
    exports.export_with_safe_casts(
        Sources(spark, data_dir).scan(table), target, declared
    )
    return target.read()


def export_nested_as_text(
    spark: SparkSession,
    data_dir: str,
    table: str = "table_metadata",
    store: Store | None = None,
) -> DataFrame:
    """Export a table with its arrays and structs serialised as JSON."""
    return typed_table_copy(spark, data_dir, table, declared={}, store=store)


def sorted_contact_trail(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Export all rows of the four contact feeds in conversation order, for tracing interactions to their sources."""
    target = (store or Store.scratch(spark)).tables["contact_trail"]
    exports.export_contact_trail(Sources(spark, data_dir), target)
    return target.read()
