"""Alert on customers who start several conversations in one burst.

A late row can merge two bursts, however old they are. Spark's session windows support that only by
rewriting the full result in every batch, and would collect a hot customer's conversations in one state
row. This job keeps its state in two tables instead, and recomputes only the bursts a batch can affect.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit

from contactloom.functions.conditions import present
from contactloom.functions.times import time_bucket
from contactloom.operators.bots import START_TIME_COLUMN, has_known_customer
from contactloom.plans.ordering import session_slots
from contactloom.plans.staging import stage, stage_and_measure
from contactloom.sources.stored import Store, StoredTable
from contactloom.streaming.runtime import (
    Arrivals,
    StreamJob,
    append_once,
    foreach_batch_job,
    stream_table,
)

NAME = "repeat_callers"
BURST_KEY = ("customer_id", "first_start")


def find_bursts(starts: DataFrame, gap_hours: int) -> DataFrame:
    """Sessionize each customer's starts into bursts with gaps under ``gap_hours``, counting distinct conversations."""
    slots = session_slots(
        starts, "customer_id", "start", gap_hours, exact_gap_joins=False
    )
    sessionized = starts.join(
        slots.select("customer_id", "slot", "session_no"), ["customer_id", "slot"]
    )
    bursts = sessionized.groupBy("customer_id", "session_no").agg(
        F.min("start").alias("first_start"),
        F.max("start").alias("last_start"),
        count_distinct("conversation_id").alias("conversations"),
        F.min("slot").alias("first_slot"),
        F.max("slot").alias("last_slot"),
    )
    return bursts.drop("session_no")


@dataclass(frozen=True)
class _BurstTracker:
    """Incrementally maintains the state tables of conversation starts and their bursts.

    Both store integer time buckets (slots), so a batch can use Parquet statistics to skip files
    older than its lookback.
    """

    starts: StoredTable
    bursts: StoredTable
    gap_hours: int

    def add(self, batch: DataFrame, batch_metadata: dict) -> None:
        new_starts = stage(batch.distinct(), "arrived-starts")
        append_once(self.starts, new_starts, batch_metadata)
        if not self.bursts.version().parts:
            self.bursts.upsert(
                find_bursts(new_starts, self.gap_hours), BURST_KEY, notes=batch_metadata
            )
            return

        # A new start can extend a burst that ended in the previous slot, but not one that ended earlier.
        burst_cutoffs = new_starts.select(
            "customer_id", (col("slot") - 1).alias("since")
        )
        affected_bursts = _filter_from_slot(
            self.bursts.read(), "last_slot", burst_cutoffs
        )
        history_cutoffs = new_starts.selectExpr("customer_id", "slot AS since").union(
            affected_bursts.select("customer_id", "first_slot")
        )
        history = _filter_from_slot(self.starts.read(), "slot", history_cutoffs)
        self.bursts.upsert(
            find_bursts(history, self.gap_hours),
            BURST_KEY,
            retire=affected_bursts,
            notes=batch_metadata,
        )


def _filter_from_slot(df: DataFrame, slot_column: str, cutoffs: DataFrame) -> DataFrame:
    """For each customer in ``cutoffs``, return the rows at or after that customer's earliest ``since`` slot."""
    min_cutoffs = cutoffs.groupBy("customer_id").agg(F.min("since").alias("since"))
    min_cutoffs, metrics = stage_and_measure(
        min_cutoffs, "burst-reach", since=F.min("since")
    )
    pruned = df.filter(col(slot_column) >= lit(metrics["since"]))
    return (
        pruned.join(min_cutoffs, "customer_id")
        .filter(col(slot_column) >= col("since"))
        .drop("since")
    )


def repeat_callers(
    arrivals: Arrivals, store: Store, gap_hours: int = 6, min_conversations: int = 3
) -> StreamJob:
    """Alert on bursts with at least ``min_conversations``. An alert is replaced when its burst grows or merges."""
    sessions = arrivals["bot_sessions"].filter(
        has_known_customer() & present("conversation_id", START_TIME_COLUMN)
    )
    start = col(START_TIME_COLUMN)
    slot = time_bucket(start, gap_hours)
    starts = sessions.select(
        "customer_id", "conversation_id", start.alias("start"), slot.alias("slot")
    )

    bursts = stream_table(store, NAME)
    bursts.create(find_bursts(starts, gap_hours).schema)
    tracker = _BurstTracker(stream_table(store, f"{NAME}_starts"), bursts, gap_hours)

    def read_alerts() -> DataFrame:
        return (
            bursts.read()
            .filter(col("conversations") >= min_conversations)
            .drop("first_slot", "last_slot")
        )

    return foreach_batch_job(starts, bursts, tracker.add, read_alerts)
