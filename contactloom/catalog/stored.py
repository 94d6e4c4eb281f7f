"""Persisted catalogs and the jobs that update them.

A table's sample is looked up through its catalog entry, so renaming the entry atomically renames the
sample. Orphaned samples are dropped after the catalog is published.
"""

import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    current_timestamp,
    lit,
    lower,
    struct,
)

from contactloom.catalog.changes import TABLES, CatalogKind, merge_accepted
from contactloom.catalog.describe import suggest_descriptions
from contactloom.functions.conditions import present
from contactloom.functions.table_ids import ID_PARTS, joined_table_id
from contactloom.functions.types import warehouse_fields
from contactloom.operators.tables import take_sample, to_storage_types
from contactloom.plans.joins import union_by_name
from contactloom.plans.staging import stage_and_measure
from contactloom.sources.literals import create_literal_df
from contactloom.sources.schemas import REMOTE_COLUMNS, SCHEMAS, schema_ddl
from contactloom.sources.stored import Store, StoredTable

SAMPLE = "sample_table"
SOURCE = "source_table"
REGISTRATION_SCHEMA = (
    "request_no int, short_name string, project_id string, dataset_id string, table_id string, "
    f"schema_json {REMOTE_COLUMNS}, status string, rows_ingested bigint"
)

DecisionFn = Callable[[DataFrame, DataFrame, CatalogKind], DataFrame]


class StoredCatalog:
    """A catalog persisted in a store. Falls back to the ``initial`` entries until the first write.

    Every processed request is recorded in a *journal*. The current *era* covers the requests since the
    last manual change, and the *origin* is a snapshot of the entries at the start of that era.
    """

    def __init__(self, store: Store, kind: CatalogKind, initial: DataFrame) -> None:
        self.store = store
        self.kind = kind
        self.initial = initial
        self.table = store.catalog[kind.table]
        self.rejected = store.rejected[f"{kind.table}_changes"]
        self._journal = store.progress[f"{kind.table}_journal"]
        self._origin = store.progress[f"{kind.table}_origin"]

    def entries(self) -> DataFrame:
        return self._rows().select(*SCHEMAS[self.kind.table])

    def apply(self, requests: DataFrame, decision_fn: DecisionFn) -> None:
        """Validate unprocessed requests, store the rejected ones, and merge the accepted ones.

        If a request arrives out of ``change_id`` order, the current era is replayed with it included.
        The catalog is published last and references its journal, so a failed run is safe to retry:
        the next run rewrites anything written before that point.
        """
        metadata = self.table.version().notes
        era = metadata.get("era", 0)
        last_change_id = metadata.get("last_in_era")
        if "journal" in metadata:
            processed = self._journal.read_parts([metadata["journal"]])
        else:
            processed = requests.limit(0).selectExpr(
                "*", "string(NULL) AS reason", "0 AS era"
            )
        pending = requests.join(processed, "change_id", "left_anti")
        pending, metrics = stage_and_measure(
            pending, "pending-requests", first=F.min("change_id")
        )
        if metrics["first"] is None and "journal" in metadata:
            return

        entries = self._rows()
        in_current_era = col("era") == era
        if last_change_id is None:
            self._origin.replace(entries)
        elif metrics["first"] < last_change_id:
            pending = pending.unionByName(
                processed.filter(in_current_era).select(pending.columns)
            )
            entries = self._origin.read()
            processed = processed.filter(~in_current_era)
        decisions = decision_fn(entries, pending, self.kind)
        decisions, metrics = stage_and_measure(
            decisions, "decisions", last=F.max("change_id")
        )

        journal = processed.unionByName(decisions.withColumn("era", lit(era)))
        part_id = uuid.uuid4().hex
        self._journal.replace_parts(
            journal,
            part_id,
            stale=set(self._journal.version().parts) - {metadata.get("journal")},
        )
        self.rejected.replace(journal.filter(present("reason")).drop("era"))
        merged = merge_accepted(entries, decisions, self.kind)
        self.table.replace(
            merged,
            notes={"era": era, "last_in_era": metrics["last"], "journal": part_id},
        )

    def _rows(self) -> DataFrame:
        return self.table.read() if self.table.exists() else self.initial

    def _change_by_hand(
        self, updates: DataFrame, retire: DataFrame | None = None
    ) -> None:
        """Upsert entries directly, bypassing the journal. Starts a new era so a replay cannot undo the change."""
        if not self.table.exists():
            self.table.replace(self.initial)
        era = self.table.version().notes.get("era", 0)
        self.table.upsert(
            updates, ["id"], retire, notes={"era": era + 1, "last_in_era": None}
        )


@dataclass(frozen=True)
class Registration:
    """A request to register the DataFrame ``rows`` under a remote name of the form ``project.dataset.table``.

    A ``description`` is generated if omitted. In SQL, the remote name resolves to the input table ``source``.
    """

    rows: DataFrame
    full_table_id: str
    short_name: str
    description: str | None = None
    tags: Sequence[str] = ()
    source: str | None = None

    def id_parts(self) -> list[str]:
        return self.full_table_id.replace("`", "").split(".")

    def outline(self) -> dict:
        """Return the entry's short name, table id parts and ``schema_json``."""
        columns = list(map(Row.asDict, warehouse_fields(self.rows.schema)))
        return {
            "short_name": self.short_name,
            **dict(zip(ID_PARTS, self.id_parts())),
            "schema_json": columns,
        }

    def suggested_description(self) -> str:
        """Generate a Spanish description from the names and schema only, without persisting anything."""
        entry = create_literal_df(
            self.rows.sparkSession,
            [{"id": 0, **self.outline()}],
            schema_ddl(TABLES.table),
        )
        return suggest_descriptions(entry).first()["suggested_description"]


class TableCatalog(StoredCatalog):
    """The catalog of remote tables. Stores a sample of each table registered through it."""

    def __init__(self, store: Store, initial: DataFrame | None = None) -> None:
        empty_df = create_literal_df(
            store.spark,
            [],
            f"{schema_ddl(TABLES.table)}, {SAMPLE} string, {SOURCE} string",
        )
        super().__init__(
            store,
            TABLES,
            empty_df if initial is None else union_by_name(initial, empty_df),
        )

    def sample(self, short_name: str) -> DataFrame:
        sample_table = self.samples([short_name]).get(short_name)
        if sample_table is None:
            raise LookupError(f"No sample is stored under the name '{short_name}'.")
        return sample_table.read()

    def samples(self, names: Iterable[str]) -> dict[str, StoredTable]:
        """Look up stored samples by case-insensitive short name, and return them keyed by exact short name."""
        predicate = present(SAMPLE) & lower("short_name").isin(
            [name.lower() for name in names]
        )
        matches = self._rows().filter(predicate).select("short_name", SAMPLE).collect()
        tables = {
            short_name: self.store.samples[sample]
            for short_name, sample in sorted(matches)
        }
        return {
            short_name: table for short_name, table in tables.items() if table.exists()
        }

    def source_names(self, remote_names: Iterable[str]) -> dict[str, str]:
        """Map each registered remote name to its input table.

        Uses the latest registration with an explicit source, falling back to the name's ``table_id``.
        """
        remote_name = joined_table_id().alias("remote")
        preferred = F.max(
            struct(
                present(SOURCE).alias("named"),
                "id",
                coalesce(SOURCE, "table_id").alias("source"),
            )
        )
        return dict(
            self._rows()
            .filter(remote_name.isin(list(remote_names)))
            .groupBy(remote_name)
            .agg(preferred["source"])
            .collect()
        )

    def apply(self, requests: DataFrame, decision_fn: DecisionFn) -> None:
        super().apply(requests, decision_fn)
        self.drop_unnamed_samples()

    def register(self, requests: Sequence[Registration]) -> DataFrame:
        """Process registrations in order, and return each one's schema, ``status`` and ``rows_ingested``."""
        results = [
            {"request_no": request_no, **self._register(request)}
            for request_no, request in enumerate(requests, 1)
        ]
        return create_literal_df(self.store.spark, results, REGISTRATION_SCHEMA)

    def edit(
        self,
        name: str,
        short_name: str | None = None,
        description: str | None = None,
        tags: Sequence[str] | None = None,
    ) -> None:
        """Update the given fields of the entry ``name``, preserving its id and sample."""
        entry = self._entry(name)
        if short_name not in (None, name) and not (
            short_name and self._rows().filter(_has_short_name(short_name)).isEmpty()
        ):
            raise ValueError(f"The short name '{short_name}' is empty or taken.")
        new_values = {
            "short_name": short_name,
            "description": description,
            "tags": None if tags is None else list(tags),
        }
        types = SCHEMAS[TABLES.table]
        changes = {
            column: lit(value).cast(types[column])
            for column, value in new_values.items()
            if value is not None
        }
        self._change_by_hand(
            entry.withColumns({**changes, "updated_at": current_timestamp()})
        )

    def delete(self, name: str) -> None:
        """Delete the entry ``name`` and its sample. The underlying table is not affected."""
        entry = self._entry(name)
        self._change_by_hand(entry.limit(0), retire=entry)
        self.drop_unnamed_samples()

    def drop_unnamed_samples(self) -> None:
        """Unpublish orphaned samples that no entry references, including any left by an interrupted run."""
        if names := self.store.samples.names():
            stored_samples = create_literal_df(
                self.store.spark, [{SAMPLE: name} for name in names], f"{SAMPLE} string"
            )
            for (name,) in stored_samples.join(
                self._rows().filter(present(SAMPLE)), SAMPLE, "left_anti"
            ).collect():
                if self.store.samples[name].exists():
                    self.store.samples[name].drop()

    def _entry(self, name: str) -> DataFrame:
        entry = self._rows().filter(_has_short_name(name))
        if entry.isEmpty():
            raise LookupError(f"No table is registered under the name '{name}'.")
        return entry

    def _register(self, request: Registration) -> dict:
        entry = request.outline()
        parts = request.id_parts()
        entries = self._rows()
        name_conflicts, max_id = entries.agg(
            count_if(_has_short_name(request.short_name)), F.max("id")
        ).first()
        if (
            name_conflicts
            or not request.short_name
            or len(parts) != len(ID_PARTS)
            or not all(parts)
        ):
            return {**entry, "status": "rejected", "rows_ingested": 0}

        # The id suffix avoids a directory collision with a renamed entry that previously had this name.
        new_id = (max_id or 0) + 1
        sample_name = f"{request.short_name}-{new_id}"
        sample = self.store.samples[sample_name]
        declared_types = {
            column["name"]: column["type"] for column in entry["schema_json"]
        }
        sample.replace(to_storage_types(take_sample(request.rows), declared_types))

        details = {
            "id": new_id,
            "description": (
                request.suggested_description()
                if request.description is None
                else request.description
            ),
            "tags": list(request.tags),
            SAMPLE: sample_name,
            SOURCE: request.source,
        }
        new_entry = create_literal_df(
            self.store.spark, [entry | details], entries.schema
        )
        self._change_by_hand(new_entry.withColumn("created_at", current_timestamp()))
        return {**entry, "status": "success", "rows_ingested": sample.row_count()}


def _has_short_name(short_name: str) -> Column:
    return col("short_name") == short_name
