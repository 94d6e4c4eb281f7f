"""Match escalated bot sessions to their post-call categories, as feedback for the bot's owners.

Either side can arrive arbitrarily late, so a stream-stream join would keep both streams in state
indefinitely and could not split a hot key. Instead, both sides are stored in a table partitioned by month.
Each batch is joined against the relevant date range in a batch join, where AQE splits skewed partitions.
"""

import math
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    lit,
    make_dt_interval,
    to_date,
)

from contactloom.functions.conditions import present
from contactloom.functions.times import time_bucket
from contactloom.operators.bots import START_TIME_COLUMN, is_escalated
from contactloom.plans.joins import union_by_name
from contactloom.plans.staging import stage_and_measure
from contactloom.sources.stored import Store, StoredTable
from contactloom.streaming import runtime
from contactloom.streaming.runtime import LAST_BATCH_KEY, Arrivals, StreamJob

NAME = "escalation_feedback"
REPORTED_COLUMNS = ("conversation_id_original", "first_category", "second_category")


def interval_join(
    sessions: DataFrame, analyses: DataFrame, within_hours: int
) -> DataFrame:
    """Join session events in ``sessions`` to analysis events in ``analyses`` up to ``within_hours`` later.

    The join key is the conversation ID plus a time bucket as wide as the maximum delay. Each session is
    replicated to its own bucket and the next, so rows far apart in time are never compared.
    """
    slot = time_bucket(col("time"), within_hours)
    join_keys = ["conversation_id", "slot"]
    candidate_slots = explode(array(slot, slot + 1))
    left = sessions.filter("is_session").withColumns(
        {START_TIME_COLUMN: col("time"), "slot": candidate_slots}
    )
    right = analyses.filter("NOT is_session").withColumns(
        {"load_datetime": col("time"), "slot": slot}
    )
    joined = left.select(*join_keys, START_TIME_COLUMN, "intent_type").join(
        right.select(*join_keys, "load_datetime", *REPORTED_COLUMNS), join_keys
    )
    window_end = col(START_TIME_COLUMN) + make_dt_interval(hours=lit(within_hours))
    return joined.filter(
        col("load_datetime").between(col(START_TIME_COLUMN), window_end)
    ).drop("slot")


@dataclass(frozen=True)
class _IntervalJoiner:
    """Incremental interval join. ``events`` stores both streams, tagged by batch ID; ``pairs`` stores the matches."""

    events: StoredTable
    pairs: StoredTable
    within_hours: int

    def add(self, batch: DataFrame, batch_metadata: dict) -> None:
        with_batch_id = batch.withColumn(
            "batch", lit(batch_metadata[LAST_BATCH_KEY]).cast("bigint")
        )
        new_events, metrics = stage_and_measure(
            with_batch_id, "arrived-events", days=collect_set(to_date("time"))
        )
        self.events.create(new_events.schema, months_of="time")

        window_days = math.ceil(self.within_hours / 24)
        ordinals = {
            day.toordinal() + offset
            for day in metrics["days"]
            for offset in range(-window_days, window_days + 1)
        }
        days = [
            date.fromordinal(ordinal)
            for ordinal in sorted(ordinals)
            if 1 <= ordinal <= date.max.toordinal()
        ]
        prior_events = self.events.read_months(runtime.months_of(days)).filter(
            col("batch") < batch_metadata[LAST_BATCH_KEY]
        )
        if days:
            prior_events = prior_events.filter(
                to_date("time").between(days[0], days[-1])
            )
        new_pairs = union_by_name(
            interval_join(
                new_events, new_events.unionByName(prior_events), self.within_hours
            ),
            interval_join(prior_events, new_events, self.within_hours),
        )
        runtime.append_once(self.events, new_events, batch_metadata)
        self.pairs.append(new_pairs, batch_metadata)


def escalation_feedback(
    arrivals: Arrivals, store: Store, within_hours: int = 72
) -> StreamJob:
    """Append each escalated session paired with every analysis of its conversation up to ``within_hours`` later."""
    sessions = arrivals["bot_sessions"].filter(
        is_escalated() & present("conversation_id", START_TIME_COLUMN)
    )
    analyses = arrivals["post_call"].filter(present("conversation_id", "load_datetime"))
    events = union_by_name(
        sessions.selectExpr(
            "conversation_id",
            f"{START_TIME_COLUMN} AS time",
            "true AS is_session",
            "intent_type",
        ),
        analyses.selectExpr(
            "conversation_id",
            "load_datetime AS time",
            "false AS is_session",
            *REPORTED_COLUMNS,
        ),
    )
    pairs = runtime.stream_table(store, NAME)
    pairs.create(interval_join(events, events, within_hours).schema)
    joiner = _IntervalJoiner(
        runtime.stream_table(store, f"{NAME}_events"), pairs, within_hours
    )
    return runtime.foreach_batch_job(events, pairs, joiner.add, pairs.read)
