"""Validate catalog insert, update and delete requests, and merge the accepted ones.

A *decision* is a request with a rejection ``reason``, which is null if the request is accepted.
Duplicate deliveries of a request produce a single decision.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, max_by, struct, when

from contactloom.functions.conditions import fails, first_match, present
from contactloom.functions.table_ids import is_table_id, split_table_id
from contactloom.functions.text import is_null_or_empty, parse_tags
from contactloom.plans.joins import hot_keys, salted_join
from contactloom.plans.staging import stage

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"


@dataclass(frozen=True)
class CatalogKind:
    """Configuration specific to the table catalog or the saved query catalog."""

    table: str
    name_column: str
    # Expressions that extract and validate a request's insert-only columns.
    payload: Callable[[], dict[str, Column]]
    payload_is_valid: Callable[[], Column]
    payload_fault: str


TABLES = CatalogKind(
    table="table_metadata",
    name_column="short_name",
    payload=lambda: {
        **split_table_id("full_table_id"),
        "schema_json": col("schema_json"),
    },
    payload_is_valid=lambda: is_table_id("full_table_id"),
    payload_fault="malformed_table_id",
)
QUERIES = CatalogKind(
    table="saved_queries",
    name_column="name",
    payload=lambda: {"sql_query": col("sql_query")},
    payload_is_valid=lambda: ~is_null_or_empty("sql_query"),
    payload_fault="missing_sql",
)


def is_change_kind(*kinds: str) -> Column:
    return col("change_kind").isin(*kinds)


def validation_error(kind: CatalogKind) -> Column:
    """Return the error code for a malformed request, independent of catalog state, or null if it is well formed."""
    return first_match(
        [
            (isnull("entry_id"), "missing_id"),
            (~is_change_kind(INSERT, UPDATE, DELETE), "unknown_kind"),
            (is_change_kind(INSERT) & ~kind.payload_is_valid(), kind.payload_fault),
            (
                is_change_kind(INSERT, UPDATE) & is_null_or_empty(kind.name_column),
                "missing_name",
            ),
        ]
    )


def conflict_error(id_exists: Column, name_is_taken: Column) -> Column:
    """Return the error code if a well-formed request conflicts with the catalog state, otherwise null."""
    return first_match(
        [
            (is_change_kind(INSERT) & id_exists, "id_taken"),
            (is_change_kind(UPDATE, DELETE) & ~id_exists, "unknown_id"),
            (is_change_kind(INSERT, UPDATE) & name_is_taken, "name_taken"),
        ]
    )


def decide_as_batch(
    entries: DataFrame, requests: DataFrame, kind: CatalogKind
) -> DataFrame:
    """Accept or reject each request in a batch, validating against the catalog state before the batch.

    Only the latest request per entry is considered. If several claim the same name, the earliest valid one is accepted.
    """
    change_id = col("change_id")
    request_struct = struct(
        change_id,
        "change_kind",
        col(kind.name_column).alias("name"),
        validation_error(kind).alias("fault"),
    )
    latest_requests = (
        requests.groupBy("entry_id")
        .agg(F.max(request_struct).alias("request"))
        .select("entry_id", "request.*")
    )
    validated = stage(
        _validate_against_catalog(entries, latest_requests, kind), "checked-requests"
    )

    earliest_by_name = validated.groupBy("claimed_name").agg(
        F.min(change_id).alias("winner")
    )
    latest_results = salted_join(
        validated, earliest_by_name, "claimed_name", "left"
    ).withColumn("is_latest", lit(True))
    rejection_rules = [
        (isnull("entry_id"), "missing_id"),
        (isnull("is_latest"), "superseded"),
        (change_id > col("winner"), "name_taken"),
    ]
    request_results = requests.dropDuplicates(["change_id"]).join(
        latest_results, "change_id", "left"
    )
    return request_results.select(
        *requests.columns, first_match(rejection_rules, col("fault")).alias("reason")
    )


def _validate_against_catalog(
    entries: DataFrame, latest_requests: DataFrame, kind: CatalogKind
) -> DataFrame:
    """Validate requests against stored entries, returning each one's error (``fault``) or, if valid, its ``claimed_name``."""
    entry_id = col("entry_id")
    name_owners = entries.groupBy(col(kind.name_column).alias("name")).agg(
        F.min("id").alias("first_owner"), F.max("id").alias("last_owner")
    )
    with_existing_id = latest_requests.join(
        entries.select("id"), entry_id == col("id"), "left"
    )
    name_is_taken = (col("first_owner") != entry_id) | (col("last_owner") != entry_id)
    error = coalesce("fault", conflict_error(present("id"), name_is_taken))
    claimed_name = when(error.isNull() & ~is_change_kind(DELETE), col("name"))
    with_name_owners = salted_join(
        with_existing_id, name_owners, "name", "left", hot_keys(latest_requests, "name")
    )
    return with_name_owners.select(
        "change_id", error.alias("fault"), claimed_name.alias("claimed_name")
    )


def merge_accepted(
    entries: DataFrame, decisions: DataFrame, kind: CatalogKind
) -> DataFrame:
    """Return the catalog with the accepted requests merged in ``change_id`` order.

    An entry's latest request determines whether it is deleted and sets its editable columns. Its latest
    insert, if any, sets the insert-only columns and resets any other stored columns to null.
    """
    editable_columns = {
        kind.name_column: col(kind.name_column),
        "description": col("description"),
        "tags": parse_tags("tags_text"),
        "updated_at": when(is_change_kind(UPDATE), col("requested_at")),
    }
    insert_only_columns = {**kind.payload(), "created_at": col("requested_at")}

    def get_latest_values(columns: dict[str, Column], condition: Column) -> Column:
        record = struct(*(value.alias(name) for name, value in columns.items()))
        return max_by(record, when(condition, col("change_id")))

    net_changes = (
        decisions.filter(isnull("reason"))
        .groupBy(col("entry_id").alias("id"))
        .agg(
            max_by(is_change_kind(DELETE), "change_id").alias("deleted"),
            get_latest_values(editable_columns, is_change_kind(INSERT, UPDATE)).alias(
                "edit"
            ),
            get_latest_values(insert_only_columns, is_change_kind(INSERT)).alias(
                "origin"
            ),
        )
    )

    def merge_column(name: str) -> Column:
        source = "edit" if name in editable_columns else "origin"
        value = (
            col(f"{source}.{name}")
            if name in editable_columns or name in insert_only_columns
            else lit(None)
        )
        return when(present(source), value).otherwise(col(name))

    active_entries = entries.join(net_changes, "id", "full").filter(
        fails(col("deleted"))
    )
    return active_entries.select(
        *(
            name if name == "id" else merge_column(name).alias(name)
            for name in entries.columns
        )
    )
