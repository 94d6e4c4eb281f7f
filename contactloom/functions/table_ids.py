"""Expressions for fully qualified remote warehouse table names: ``project.dataset.table``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    concat_ws,
    get,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
)

ID_PARTS = ("project_id", "dataset_id", "table_id")

TABLE_REFERENCE_PATTERN = r"`([A-Za-z0-9_-]++\.[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++)`"


def _pieces(full_id: Column | str) -> Column:
    return split(replace(full_id, lit("`")), r"\.")


def is_table_id(full_id: Column | str) -> Column:
    """Return true if the id has exactly three non-empty parts, ignoring backticks. Null returns false."""
    parts = _pieces(full_id)
    return coalesce(
        (size(parts) == len(ID_PARTS)) & ~array_contains(parts, ""), lit(False)
    )


def split_table_id(full_id: Column | str) -> dict[str, Column]:
    """Split a table id into its three parts, keyed by column name, with backticks removed."""
    parts = _pieces(full_id)
    return {name: get(parts, index) for index, name in enumerate(ID_PARTS)}


def joined_table_id() -> Column:
    """Build the fully qualified name of a catalog entry's remote table, with backticks removed."""
    return replace(concat_ws(".", *ID_PARTS), lit("`"))


def mentioned_tables(sql: Column | str) -> Column:
    """Extract all backtick-quoted, fully qualified table names from SQL, in order of appearance."""
    return regexp_extract_all(sql, lit(TABLE_REFERENCE_PATTERN), 1)
