"""Full rebuilds and incremental refreshes of the interaction table. Both produce the same rows."""

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

from contactloom.functions.aggregates import sorted_set
from contactloom.functions.conditions import first_match
from contactloom.functions.times import month_name, month_start
from contactloom.jobs.ledger import LOOKUP_KEYS, ChecksumLedger
from contactloom.operators.interactions import ID, INPUTS, Variant, build_interactions
from contactloom.plans.joins import semi_join
from contactloom.plans.staging import stage, stage_and_count
from contactloom.rules import Rules
from contactloom.sources.schemas import FEED_IDS
from contactloom.sources.stored import Store, StoredTable
from contactloom.sources.tables import Tables

log = logging.getLogger(__name__)

LOOKUPS = tuple(LOOKUP_KEYS)
PARTITION_DATE_COLUMN = "call_date"


def interaction_table(store: Store, variant: Variant = Variant.V1) -> StoredTable:
    """Return the interaction table, which is partitioned by month of ``call_date``."""
    return store.tables[f"interactions_{variant}"]


def restatements_table(store: Store, variant: Variant = Variant.V1) -> StoredTable:
    """Return the table of ``restate`` change logs, keyed by the table version corrected (``restated_version``)."""
    return store.tables[f"interactions_{variant}_restatements"]


def rebuild(
    tables: Tables, store: Store, rules: Rules, variant: Variant = Variant.V1
) -> StoredTable:
    """Overwrite the variant's table with the full history and record checksums of its source rows."""
    # Open the sources before starting the worker thread so the ledger and the build read the same files.
    tables = {name: tables[name] for name in INPUTS}
    target = interaction_table(store, variant)
    ledger = _open_ledger(tables, store, rules, variant)
    with ThreadPoolExecutor(1) as pool:
        ledger_future = pool.submit(
            inheritable_thread_target(store.spark)(ledger.record_all)
        )
        draft = target.draft_by_month(
            build_interactions(tables, rules, variant),
            PARTITION_DATE_COLUMN,
            rebalance=False,
        )
    target.publish(
        draft, {"rules": _rules_signature(rules), "ledger": ledger_future.result()}
    )
    return target


def refresh(
    tables: Tables, store: Store, rules: Rules, variant: Variant = Variant.V1
) -> StoredTable:
    """Incrementally apply new, late-arriving, updated and deleted source rows, as well as lookup changes.

    An id's interactions depend only on its own source rows and the lookup entries for their queues,
    so only the affected ids are rebuilt and upserted. Falls back to a full rebuild if the table is
    missing or was built with different rules.
    """
    target = interaction_table(store, variant)
    if target.version().notes.get("rules") != _rules_signature(rules):
        log.info("Building all of %s", target.path)
        return rebuild(tables, store, rules, variant)
    _merge_changes(tables, store, rules, variant)
    return target


def restate(
    tables: Tables, store: Store, rules: Rules, variant: Variant = Variant.V1
) -> DataFrame:
    """Refresh the table and return a log of the changed ids and their affected reporting months.

    The change log is written before the table is updated, so an interrupted run cannot lose it.
    """
    target = interaction_table(store, variant)
    restatements = restatements_table(store, variant)
    version = target.version()
    if version.notes.get("rules") != _rules_signature(rules):
        raise ValueError(
            f"{target.path} holds no build under these rules, so there is nothing to restate."
        )

    def write_change_log(before: DataFrame, after: DataFrame) -> None:
        changes_df = find_changed_ids(before, after).withColumn(
            "restated_version", lit(version.number)
        )
        restatements.replace_parts(changes_df, part=str(version.number))

    if not _merge_changes(tables, store, rules, variant, write_change_log):
        empty_df = target.read_parts([])
        write_change_log(empty_df, empty_df)
    return restatements.read_parts([str(version.number)]).drop("restated_version")


def find_changed_ids(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the ids whose rows differ in value or duplicate count, with their row counts and ``months``."""
    combined_df = before.withColumn("is_after", lit(False)).unionByName(
        after.withColumn("is_after", lit(True))
    )
    count_exprs = (
        count_if(~col("is_after")).alias("old"),
        count_if("is_after").alias("new"),
    )
    row_counts_df = combined_df.groupBy(before.columns).agg(*count_exprs)
    id_summary_df = row_counts_df.groupBy(ID).agg(
        first_match(
            [(F.sum("old") == 0, "added"), (F.sum("new") == 0, "removed")], "changed"
        ).alias("change_kind"),
        F.sum("old").alias("rows_before"),
        F.sum("new").alias("rows_after"),
        sorted_set(month_start(PARTITION_DATE_COLUMN)).alias("months"),
        expr("bool_or(old != new) AS differs"),
    )
    return id_summary_df.filter("differs").drop("differs")


def _merge_changes(
    tables: Tables,
    store: Store,
    rules: Rules,
    variant: Variant,
    pre_upsert_hook: Callable[[DataFrame, DataFrame], None] | None = None,
) -> bool:
    """Upsert the affected ids, if any. ``pre_upsert_hook`` receives their existing and rebuilt rows."""
    target = interaction_table(store, variant)
    ledger = _open_ledger(tables, store, rules, variant)
    changes = ledger.differences()
    if changes is None:
        return False
    deltas_df, affected_ids_df = changes
    affected_ids_df, affected_count = stage_and_count(affected_ids_df, "touched-ids")
    log.info("Rebuilding %d ids of %s", affected_count, target.path)

    existing_df = semi_join(target.read(), affected_ids_df)
    rebuilt_df = build_interactions(
        _filter_feeds_by_ids(tables, affected_ids_df), rules, variant
    )
    if pre_upsert_hook:
        rebuilt_df = stage(rebuilt_df, "rebuilt-rows")
        pre_upsert_hook(existing_df, rebuilt_df)
    [months] = existing_df.agg(sorted_set(month_name(PARTITION_DATE_COLUMN))).first()
    target.upsert(
        rebuilt_df,
        [ID],
        retire=affected_ids_df,
        notes={"ledger": ledger.record(deltas_df)},
        months=months,
    )
    return True


def _filter_feeds_by_ids(tables: Tables, ids: DataFrame) -> Tables:
    """Return the feeds filtered to the given ids, along with the unfiltered lookup tables."""
    feeds = {
        feed: semi_join(tables[feed], ids.toDF(id_column))
        for feed, id_column in FEED_IDS.items()
    }
    return feeds | {name: tables[name] for name in LOOKUPS}


def _open_ledger(
    tables: Tables, store: Store, rules: Rules, variant: Variant
) -> ChecksumLedger:
    parts = interaction_table(store, variant).version().notes.get("ledger", [])
    return ChecksumLedger(
        store.progress[f"interactions_{variant}"], parts, tables, rules
    )


def _rules_signature(rules: Rules) -> str:
    """Return a signature of the rules that ignores the run date, which the ledger tracks."""
    return repr(replace(rules, run_date=date.min))
