"""Ingest agent legs: validate, deduplicate and enrich them with their queue's divisions.

Duplicates can arrive arbitrarily late, so streaming deduplication would keep a second copy of every leg
in state, and shuffle all duplicates of a leg to one task. Instead, the target table serves as the state.
Duplicates share the same date, so a batch is compared only against stored legs from the dates it contains.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, isnull

from contactloom.functions.aggregates import sorted_set
from contactloom.functions.conditions import first_match, present
from contactloom.functions.text import strip
from contactloom.operators.legs import handle_time, build_queue_lookup
from contactloom.plans.joins import broadcast_if_small, join_null_safe
from contactloom.sources.stored import Store, StoredTable
from contactloom.streaming.runtime import (
    Arrivals,
    StreamJob,
    append_once,
    foreach_batch_job,
    months_of,
    stream_table,
)

NAME = "segment_intake"


def _leg_rejection_reason() -> Column:
    """Return the first validation rule a leg fails, or null if it is valid."""
    required = ("conversation_id", "conversation_date", "talk_time_second")
    null_checks = [(isnull(name), f"missing_{name}") for name in required]
    negative_checks = [
        (col(name) < 0, f"negative_{name}")
        for name in ("talk_time_second", "held_time_second")
    ]
    return first_match(null_checks + negative_checks)


def _with_divisions(legs: DataFrame, skills: DataFrame) -> DataFrame:
    divisions = (
        build_queue_lookup(skills)
        .groupBy("queue")
        .agg(sorted_set("division").alias("divisions"))
    )
    joined = legs.join(
        broadcast_if_small(divisions), strip("queue_name") == col("queue"), "left"
    )
    divisions_or_empty = coalesce("divisions", array())
    return joined.select(
        *legs.columns, handle_time().alias("aht"), divisions_or_empty.alias("divisions")
    )


@dataclass(frozen=True)
class _LegIngestor:
    """Ingests batches of legs. ``legs`` is partitioned by month, so a batch scans only the relevant partitions."""

    legs: StoredTable
    quarantine: StoredTable
    skills: DataFrame

    def add(self, batch: DataFrame, batch_metadata: dict) -> None:
        validated = batch.withColumn("reason", _leg_rejection_reason())
        append_once(
            self.quarantine, validated.filter(present("reason")), batch_metadata
        )

        valid_legs = validated.filter(isnull("reason")).drop("reason")
        [days] = valid_legs.agg(sorted_set("conversation_date")).first()
        if days:
            self.legs.append(
                _with_divisions(self._not_yet_stored(valid_legs, days), self.skills),
                batch_metadata,
            )

    def _not_yet_stored(self, valid_legs: DataFrame, days: list[date]) -> DataFrame:
        if not self.legs.version().parts:
            return valid_legs.distinct()
        same_month_legs = self.legs.read_months(months_of(days))
        same_day_legs = same_month_legs.filter(
            col("conversation_date").isin(days)
        ).select(valid_legs.columns)
        conversation_ids = broadcast_if_small(
            valid_legs.select("conversation_id").distinct()
        )
        candidates = same_day_legs.join(
            conversation_ids, "conversation_id", "left_semi"
        )
        return join_null_safe(
            valid_legs.distinct(), candidates, valid_legs.columns, "left_anti"
        )


def segment_intake(arrivals: Arrivals, store: Store) -> StreamJob:
    """Append each valid leg once, with its handle time and divisions, and quarantine the invalid ones."""
    segments = arrivals["segments"]
    ingestor = _LegIngestor(
        stream_table(store, NAME), store.rejected[NAME], arrivals.static("skills")
    )
    ingestor.legs.create(
        _with_divisions(segments, ingestor.skills).schema, months_of="conversation_date"
    )
    return foreach_batch_job(segments, ingestor.legs, ingestor.add, ingestor.legs.read)
