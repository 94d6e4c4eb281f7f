"""Validate catalog requests in parallel, with the same result as processing them sequentially.

Whether a request is accepted depends on earlier requests for the same entry and, through name uniqueness,
on requests for other entries. Each dependency can be computed with running aggregates given the other:

* Given the name conflicts, a scan partitioned by entry determines when the entry exists,
  which requests are accepted, and how long each accepted name is held.
* Given those ownership intervals, a scan partitioned by name determines the name conflicts.

The scans alternate, starting with no conflicts, until they reach a fixed point. Each iteration corrects
at least the earliest wrong decision, so the result matches sequential processing exactly.
The iteration count depends on the longest chain of cascading rejections, not on the number of requests,
and only entries that share a name with another entry are iterated. If they do not converge within a few
iterations, they are split into connected components by shared name, and each component exits the loop
once it converges. Both scans are bucketed by ``change_id`` to spread a skewed entry or name across tasks.
"""

from collections.abc import Iterator
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from contactloom.catalog.changes import (
    DELETE,
    INSERT,
    UPDATE,
    CatalogKind,
    validation_error,
    is_change_kind,
    conflict_error,
)
from contactloom.functions.aggregates import zero_if_null
from contactloom.plans.graphs import connected_components
from contactloom.plans.joins import broadcast_if_small, salted_join, union_by_name
from contactloom.plans.ordering import (
    Running,
    equal_width_buckets,
    range_stats,
    with_running_aggregates,
)
from contactloom.plans.staging import stage, stage_and_measure

MAX_CHANGE_ID = 2**63 - 1
# Computing connected components costs about this many iterations, so defer it until that many have run.
PASSES_BEFORE_GROUPING = 4
_REQUEST_COLUMNS = ("change_id", "change_kind", "entry_id", "name")


def decide_in_order(
    entries: DataFrame, requests: DataFrame, kind: CatalogKind
) -> DataFrame:
    """Accept or reject each request against the state left by all accepted requests with a lower ``change_id``."""
    timeline, metrics = stage_and_measure(
        _build_timeline(entries, requests, kind), "replay", ids=range_stats("change_id")
    )
    bucket = equal_width_buckets("change_id", *metrics["ids"])
    uncontested = _evaluate_requests(timeline.filter(isnull("has_rival")), bucket)
    errors = union_by_name(
        uncontested, *_resolve_name_conflicts(timeline.filter("has_rival"), bucket)
    ).select("change_id", "fault")
    decisions = requests.dropDuplicates(["change_id"]).join(errors, "change_id", "left")
    return decisions.select(
        *requests.columns, coalesce(validation_error(kind), "fault").alias("reason")
    )


def _resolve_name_conflicts(
    contested: DataFrame, bucket: Column | None
) -> Iterator[DataFrame]:
    """Iterate to a fixed point, yielding requests as their conflict groups converge."""
    groups = None
    for iteration in count(1):
        recomputed = _recompute_name_conflicts(
            _evaluate_requests(contested, bucket), bucket
        )
        contested, metrics = stage_and_measure(
            recomputed, "replay", revised=count_if("revised")
        )
        if not metrics["revised"]:
            yield contested
            return
        if iteration == PASSES_BEFORE_GROUPING:
            groups = stage(_find_conflict_groups(contested), "rival-groups")
        if groups is not None:
            changed_groups = groups.join(
                contested.filter("revised").select("entry_id").distinct(), "entry_id"
            ).select("group")
            unconverged = stage(
                groups.join(changed_groups.distinct(), "group", "left_semi"),
                "unsettled-entries",
            )
            yield contested.join(
                broadcast_if_small(unconverged), "entry_id", "left_anti"
            )
            contested = contested.join(
                broadcast_if_small(unconverged), "entry_id", "left_semi"
            )
            groups = unconverged


def _find_conflict_groups(timeline: DataFrame) -> DataFrame:
    """Assign each ``entry_id`` a ``group``. Entries in different groups never hold or request the same name."""
    name_claims = timeline.filter(~is_change_kind(DELETE))
    edges = name_claims.selectExpr(
        "concat('entry ', entry_id) AS source", "concat('name ', name) AS target"
    )
    entry_nodes = connected_components(edges).filter(col("node").startswith("entry "))
    return entry_nodes.selectExpr(
        "try_cast(split_part(node, ' ', 2) AS bigint) AS entry_id", "component AS group"
    )


def _build_timeline(
    entries: DataFrame, requests: DataFrame, kind: CatalogKind
) -> DataFrame:
    """Return the valid requests, with ``has_rival`` set for entries that share a current or requested name.

    Existing entries are included as inserts with a null ``change_id``, so they sort before every request.
    """
    name = col(kind.name_column).alias("name")
    valid_requests = requests.filter(validation_error(kind).isNull()).select(
        "change_id", "change_kind", "entry_id", name
    )
    existing = entries.select(
        lit(INSERT).alias("change_kind"), col("id").alias("entry_id"), name
    )

    name_claims = union_by_name(
        valid_requests.filter(~is_change_kind(DELETE)), existing
    )
    names = name_claims.groupBy("name").agg(
        (F.min("entry_id") != F.max("entry_id")).alias("has_rival")
    )
    contested = salted_join(
        name_claims, names.filter("has_rival"), "name", "inner"
    ).select("entry_id", "has_rival")
    timeline = union_by_name(valid_requests.distinct(), existing).withColumn(
        "name_taken", lit(False)
    )
    return salted_join(timeline, contested.distinct(), "entry_id", "left")


def _evaluate_requests(timeline: DataFrame, bucket: Column | None) -> DataFrame:
    """Add each request's ``fault`` and, if it acquires a name, the ``change_id`` that releases it (``held_until``)."""
    name_taken = col("name_taken")
    # Accepted or not, a delete leaves the entry absent and an insert with an available name leaves it present.
    sets_presence = is_change_kind(DELETE) | (is_change_kind(INSERT) & ~name_taken)
    # While the entry exists, these requests are always accepted and release its previous name.
    releases_name = is_change_kind(DELETE) | (is_change_kind(UPDATE) & ~name_taken)
    with_state = with_running_aggregates(
        timeline.select(*_REQUEST_COLUMNS, name_taken),
        ["entry_id"],
        ["change_id"],
        bucket,
        presence=Running(
            "max",
            when(
                sets_presence,
                struct("change_id", is_change_kind(INSERT).alias("present")),
            ),
        ),
        freed_at=Running("min", when(releases_name, col("change_id")), later=True),
    )
    error = conflict_error(col("presence.present").eqNullSafe(True), name_taken)
    held_until = when(
        error.isNull() & ~is_change_kind(DELETE),
        coalesce("freed_at", lit(MAX_CHANGE_ID)),
    )
    return with_state.select(
        *_REQUEST_COLUMNS,
        name_taken,
        error.alias("fault"),
        held_until.alias("held_until")
    )


def _recompute_name_conflicts(timeline: DataFrame, bucket: Column | None) -> DataFrame:
    """Recompute ``name_taken`` from the ownership intervals, and set ``revised`` where it changed."""
    held_until = col("held_until")
    is_release = col("is_release")
    release_flags = when(held_until < MAX_CHANGE_ID, lit([False, True])).otherwise(
        lit([False])
    )
    events = timeline.withColumn("is_release", explode(release_flags))
    events = events.withColumn(
        "change_id", when(is_release, held_until).otherwise(col("change_id"))
    )
    with_holders = with_running_aggregates(
        events,
        ["name"],
        ["change_id", "is_release"],
        bucket,
        holders=Running("sum", when(is_release, -1).when(held_until.isNotNull(), 1)),
        longest_holder=Running(
            "max", when(held_until.isNotNull(), struct(held_until, "entry_id"))
        ),
    )
    other_holders = zero_if_null("holders") - col("longest_holder.entry_id").eqNullSafe(
        col("entry_id")
    ).cast("int")
    is_taken = isnotnull("change_id") & ~is_change_kind(DELETE) & (other_holders > 0)
    is_revised = is_taken != col("name_taken")
    return with_holders.filter(~is_release).select(
        *_REQUEST_COLUMNS,
        "fault",
        is_taken.alias("name_taken"),
        is_revised.alias("revised")
    )
