"""Run ad-hoc and saved queries, store their full results, and preview the first and last rows."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract, struct

from contactloom.catalog.browse import RESULT_PREFIX
from contactloom.jobs.views import SqlTables
from contactloom.operators.tables import (
    head_and_tail,
    to_storage_types,
    with_distinct_names,
)
from contactloom.sources.stored import StoredTable


class QueryError(Exception):
    """Raised when a query cannot be run. Any existing result with the same name is left unchanged."""


@dataclass(frozen=True)
class StoredResult:
    table: StoredTable
    total_records: int

    def preview(self) -> DataFrame:
        """Return the first and last rows in query order, each as a ``record`` struct with its ``row_no``.

        The order is recovered from the part file numbers and the row index within each file.
        """
        file_name = col("_metadata.file_name")
        indexed_df = self.table.read().select(
            regexp_extract(file_name, r"^part-(\d+)", 1).cast("int").alias("task_no"),
            regexp_extract(file_name, r"[-.]c(\d+)\.", 1).cast("int").alias("file_no"),
            col("_metadata.row_index"),
            struct("*").alias("record"),
        )
        preview_df = head_and_tail(indexed_df, ["task_no", "file_no", "row_index"])
        total = lit(self.total_records).cast("bigint")
        return preview_df.select(
            "preview", "row_no", "record", total.alias("total_records")
        )


def run_read_only_query(
    spark: SparkSession, sql: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Run a single query, binding ``parameters`` to its ``:name`` markers. SQL commands are rejected."""
    sql_args = dict(parameters or {})
    # Spark executes commands eagerly, so validate first with DESCRIBE QUERY, which only accepts queries.
    spark.sql(f"DESCRIBE QUERY {sql}", sql_args)
    return spark.sql(sql, sql_args)


def run_query(
    tables: SqlTables, sql: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Call ``run_read_only_query`` with the referenced tables registered as temporary views."""
    with tables.visible_to(sql):
        return run_read_only_query(tables.spark, sql, parameters)


def store_rows(df: DataFrame, table: StoredTable) -> StoredResult:
    """Overwrite a result table, serialising nested values as JSON and numbering duplicate column names."""
    table.replace(to_storage_types(with_distinct_names(df)))
    return StoredResult(table, table.row_count())


def store_query(tables: SqlTables, sql: str, target: str) -> StoredResult:
    """Overwrite the result table ``target`` with a query's full result. The query may read from ``target``."""
    table = tables.store.results[target]
    try:
        return store_rows(run_query(tables, sql), table)
    except Exception as error:
        raise QueryError(f"The query for '{target}' failed: {error}") from error


def store_saved_query(
    tables: SqlTables, saved_queries_df: DataFrame, name: str
) -> StoredResult:
    """Look up a saved query by exact name, run it, and write its result to ``result_NAME``."""
    saved_query = (
        saved_queries_df.filter(col("name") == name).select("sql_query").first()
    )
    if saved_query is None:
        raise QueryError(f"No query is saved under the name '{name}'.")
    return store_query(tables, saved_query.sql_query, RESULT_PREFIX + name)
