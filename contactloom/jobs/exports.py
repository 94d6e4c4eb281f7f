"""Table exports for downstream tools."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, lit, to_date

from contactloom.operators.bots import TOPIC_COLUMN
from contactloom.operators.tables import FAILED_VALUES, to_storage_types
from contactloom.plans.joins import union_by_name
from contactloom.plans.ordering import number_rows
from contactloom.sources.schemas import FEED_IDS, FEED_TIMES
from contactloom.sources.stored import StoredTable
from contactloom.sources.tables import Tables

log = logging.getLogger(__name__)

# Maps the contact trail's queue and category columns to their source columns in each feed.
TRAIL_COLUMNS = {
    "segments": {"skill_name": "queue_name"},
    "bot_sessions": {"category": TOPIC_COLUMN},
    "post_call": {"category": "first_category"},
    "claims": {"skill_name": "agent_group_name", "category": "claim_ai_typification"},
}


def export_flat(
    df: DataFrame, target: StoredTable, declared: Mapping[str, str] | None = None
) -> int:
    """Overwrite ``target`` with a flat copy of ``df`` cast to the declared types, and return the row count."""
    target.replace(to_storage_types(df, declared))
    row_count = target.row_count()
    log.info("Stored %d rows in %s", row_count, target.path)
    return row_count


def export_with_safe_casts(
    df: DataFrame, target: StoredTable, declared: Mapping[str, str]
) -> tuple[int, dict[str, int]]:
    """Export like ``export_flat``, writing null for failed casts. Also return the failure count per column."""
    target.replace(to_storage_types(df, declared, lenient=True))
    failure_rows = (
        target.read()
        .select(inline(FAILED_VALUES))
        .groupBy("column_name")
        .count()
        .collect()
    )
    row_count = target.row_count()
    failure_counts = dict.fromkeys(declared, 0) | dict(failure_rows)
    log.info(
        "Stored %d rows in %s; values that did not fit: %s",
        row_count,
        target.path,
        failure_counts,
    )
    return row_count, failure_counts


def contact_trail(tables: Tables) -> DataFrame:
    """Union the four contact feeds into a common schema, sorted and numbered in conversation order."""
    trail_df = union_by_name(
        *(
            tables[feed].select(
                col(FEED_IDS[feed]).alias("conversation_id"),
                to_date(FEED_TIMES[feed]).alias("event_date"),
                lit(feed).alias("source_table"),
                *(
                    col(source_column).alias(name)
                    for name, source_column in column_map.items()
                ),
            )
            for feed, column_map in TRAIL_COLUMNS.items()
        )
    )
    return number_rows(trail_df, trail_df.columns, "row_no")


def export_contact_trail(tables: Tables, target: StoredTable) -> str:
    """Write the contact trail and return its directory, where file name order matches ``row_no`` order."""
    target.replace(contact_trail(tables))
    return target.folders()[0]
