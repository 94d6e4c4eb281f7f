"""Listings, searches and text views of the table and saved query catalogs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    explode,
    format_string,
    get,
    lit,
    posexplode,
    when,
)

from contactloom.functions.conditions import present
from contactloom.functions.table_ids import joined_table_id
from contactloom.functions.text import abbreviate, format_tags, json_text
from contactloom.functions.types import storage_type
from contactloom.plans.joins import salted_join
from contactloom.plans.ordering import number_rows

RESULT_PREFIX = "result_"
SHORT_DESCRIPTION_LENGTH = 50
PROMPT_HEADING = "Tabla: `%s` (Referencia corta: %s)\nDescripción: %s"
PROMPT_SCHEMA = "Esquema: %s"


def _count_tags(entries: DataFrame) -> DataFrame:
    tags = entries.select(explode(array_distinct("tags")).alias("tag")).filter(
        present("tag")
    )
    return tags.groupBy("tag").agg(count("*").alias("entries"))


def _has_any_tag(tags: Sequence[str]) -> Column:
    return (
        arrays_overlap("tags", lit(list(tags))).eqNullSafe(True) if tags else lit(True)
    )


def _listing_columns() -> list[Column]:
    short_description = abbreviate("description", SHORT_DESCRIPTION_LENGTH)
    return [
        short_description.alias("short_description"),
        format_tags("tags").alias("tags_text"),
    ]


def prompt_heading() -> Column:
    """Format a registered table's names and description as a prompt heading for a SQL generation assistant."""
    return format_string(
        PROMPT_HEADING,
        joined_table_id(),
        "short_name",
        coalesce("description", lit("None")),
    )


def list_distinct_tags(entries: DataFrame) -> DataFrame:
    """Return each distinct tag with its sort position (``tag_no``) and entry count (``entries``)."""
    return number_rows(_count_tags(entries), ["tag"], "tag_no").select(
        "tag", "tag_no", "entries"
    )


def build_overview(
    entries: DataFrame,
    name_column: str,
    selected_tags: Sequence[str],
    *extra_columns: Column
) -> DataFrame:
    """Return each entry's display columns, a ``selected`` flag and the number of entries sharing its first tag."""
    with_first_tag = entries.withColumn("tag", get(array_compact("tags"), 0))
    return salted_join(with_first_tag, _count_tags(entries), "tag", "left").select(
        "id",
        col(name_column).alias("name"),
        *_listing_columns(),
        _has_any_tag(selected_tags).alias("selected"),
        col("entries").alias("first_tag_entries"),
        *extra_columns,
    )


def search_by_tags(
    entries: DataFrame, selections: Sequence[Sequence[str]]
) -> DataFrame:
    """Return the entries matching any tag in each selection, using a single scan.

    The ``selection`` column holds the 1-based selection index. An empty selection matches every entry.
    """
    matches = [
        when(_has_any_tag(tags), index)
        for index, tags in enumerate(selections, start=1)
    ]
    return entries.select(explode(array(*matches)).alias("selection"), "*").filter(
        present("selection")
    )


def build_query_listing(saved_queries: DataFrame) -> DataFrame:
    """Return the display columns and result table name for each saved query."""
    result_table = concat(lit(RESULT_PREFIX), "name").alias("result_table")
    return saved_queries.select("id", "name", *_listing_columns(), result_table)


def build_column_dictionary(table_metadata: DataFrame) -> DataFrame:
    """Return one row per remote column, with its storage type in a flattened copy of the table."""
    columns = table_metadata.select(
        "id", "short_name", posexplode("schema_json").alias("position", "column")
    )
    return columns.select(
        "id",
        "short_name",
        (col("position") + 1).alias("column_no"),
        col("column.name").alias("column_name"),
        col("column.type").alias("source_type"),
        col("column.mode").alias("mode"),
        storage_type(col("column.type"), col("column.mode")).alias("storage_type"),
    )


def build_prompt_blocks(table_metadata: DataFrame) -> DataFrame:
    """Format each table's heading and schema as prompt context for a SQL generation assistant."""
    return table_metadata.select(
        "id",
        prompt_heading().alias("heading"),
        format_string(
            PROMPT_SCHEMA, coalesce(json_text("schema_json"), lit("null"))
        ).alias("schema_line"),
    )
