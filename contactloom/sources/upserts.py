"""Merge-on-read upserts, stored alongside the base table.

Changed keys are scattered across all of a table's files, so copy-on-write would rewrite nearly the
whole table. With merge-on-read, an upsert writes only its own rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from contactloom.plans.joins import join_null_safe, union_by_name, anti_join

SEQUENCE_COLUMN = "upsert_sequence"
TOMBSTONE_COLUMN = "upsert_retired"


def upsert_schema(schema: StructType) -> StructType:
    return (
        StructType([*schema])
        .add(TOMBSTONE_COLUMN, "boolean")
        .add(SEQUENCE_COLUMN, "integer")
    )


def build_upsert_rows(
    updates: DataFrame, keys: Sequence[str], deletes: DataFrame | None, sequence: int
) -> DataFrame:
    """Build the rows to write for one upsert: the updates, plus a tombstone for each key in ``deletes``."""
    tombstones = (
        []
        if deletes is None
        else [deletes.select(*keys, lit(True).alias(TOMBSTONE_COLUMN))]
    )
    return union_by_name(
        updates.withColumn(TOMBSTONE_COLUMN, lit(False)), *tombstones
    ).withColumn(SEQUENCE_COLUMN, lit(sequence))


def get_latest_upserts(upserts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows and tombstones from the latest upsert for each key, including null keys."""
    max_sequences = upserts.groupBy(*keys).agg(
        F.max(SEQUENCE_COLUMN).alias(SEQUENCE_COLUMN)
    )
    return join_null_safe(upserts, max_sequences, [*keys, SEQUENCE_COLUMN], "left_semi")


def apply_upserts(
    base: DataFrame, upserts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge ``upserts`` into ``base``. The latest upsert for a key replaces or deletes that key's rows."""
    updates = (
        get_latest_upserts(upserts, keys)
        .filter(~col(TOMBSTONE_COLUMN))
        .drop(TOMBSTONE_COLUMN, SEQUENCE_COLUMN)
    )
    return anti_join(base, upserts.select(*keys)).unionByName(updates)
