"""Test the catalog jobs against Python reference implementations that apply one request at a time."""

import random
from datetime import UTC, datetime

import pytest

from contactloom.catalog import queries, replay
from contactloom.catalog.changes import decide_as_batch
from contactloom.catalog.stored import Registration, TableCatalog
from contactloom.jobs.results import QueryError, store_query
from contactloom.jobs.views import SqlTables
from contactloom.plans import ordering
from contactloom.registry import expected_sql
from contactloom.sources.stored import StoredTable
from contactloom.sources.tables import Sources
from tests.support import assert_matches_sql, assert_same_rows, source_rows, values


def handle(entries: dict, request: dict, name_col: str) -> dict | None:
    """Apply one change request and return the updated entries, or None if it is rejected."""
    id = request["entry_id"]
    kind = request["change_kind"]
    if (
        id is None
        or kind not in ("insert", "update", "delete")
        or (id in entries) == (kind == "insert")
    ):
        return None
    other_entries = {key: entry for key, entry in entries.items() if key != id}
    if kind == "delete":
        return other_entries
    if not request[name_col] or any(
        entry[name_col] == request[name_col] for entry in other_entries.values()
    ):
        return None

    tags = [
        tag for tag in map(str.strip, (request["tags_text"] or "").split(",")) if tag
    ]
    fields = {
        "id": id,
        name_col: request[name_col],
        "description": request["description"],
        "tags": tags,
    }
    if kind == "update":
        return other_entries | {
            id: entries[id] | fields | {"updated_at": request["requested_at"]}
        }
    if name_col == "name":
        is_valid = bool(request["sql_query"])
        payload = {"sql_query": request["sql_query"]}
    else:
        parts = (request["full_table_id"] or "").replace("`", "").split(".")
        is_valid = len(parts) == 3 and all(parts)
        payload = dict(
            zip(("project_id", "dataset_id", "table_id"), parts),
            schema_json=request["schema_json"],
        )
    timestamps = {"created_at": request["requested_at"], "updated_at": None}
    return other_entries | {id: fields | payload | timestamps} if is_valid else None


def load(data_dir: str, table: str, changes_table: str) -> tuple[dict, list[dict]]:
    requests = {
        request["change_id"]: request
        for request in source_rows(data_dir, changes_table)
    }
    return {entry["id"]: entry for entry in source_rows(data_dir, table)}, [
        requests[id] for id in sorted(requests)
    ]


def check_replay(spark, data_dir, store):
    (entries, requests), rejected_ids = (
        load(data_dir, "saved_queries", "query_changes"),
        [],
    )
    for request in requests:
        updated_entries = handle(entries, request, "name")
        if updated_entries is None:
            rejected_ids.append(request["change_id"])
        else:
            entries = updated_entries
    assert_same_rows(
        queries.replay_query_changes(spark, data_dir, store), list(entries.values())
    )
    assert (
        values(store.rejected["saved_queries_changes"].read(), "change_id")
        == rejected_ids
    )


def check_batch(spark, data_dir, store):
    initial_entries, requests = load(data_dir, "table_metadata", "table_changes")
    latest_requests = {request["entry_id"]: request for request in requests}
    entries = dict(initial_entries)
    reserved_names = set()
    rejected_ids = []
    for request in requests:
        id = request["entry_id"]
        is_upsert = request["change_kind"] != "delete"
        updated_entries = (
            handle(initial_entries, request, "short_name")
            if latest_requests[id] is request
            else None
        )
        if updated_entries is None or (
            is_upsert and request["short_name"] in reserved_names
        ):
            rejected_ids.append(request["change_id"])
        elif is_upsert:
            entries[id] = updated_entries[id]
            reserved_names.add(request["short_name"])
        else:
            del entries[id]
    assert_same_rows(
        queries.apply_table_changes(spark, data_dir, store), list(entries.values())
    )
    assert (
        values(store.rejected["table_metadata_changes"].read(), "change_id")
        == rejected_ids
    )


def make_conflicting_requests(
    seed: int, name_col: str, ids: int
) -> tuple[list[dict], list[dict]]:
    """Generate entries, two sharing a name, and random requests that conflict on a small set of ids and names."""
    rng = random.Random(seed)
    entries = [
        {"id": id, name_col: f"n{min(id, 4)}", "tags": ["old"]} for id in range(6)
    ]
    requests = [
        {
            "change_id": change_id,
            "change_kind": rng.choice(
                ["insert", "insert", "update", "update", "delete", "DELETE"]
            ),
            "entry_id": rng.choice([None, 0, 0, *range(ids)]),
            name_col: rng.choice([None, "", *(f"n{number}" for number in range(12))]),
            "tags_text": rng.choice([None, " a,,b "]),
            "requested_at": datetime(2026, 2, rng.randint(1, 28), tzinfo=UTC),
        }
        for change_id in rng.sample(range(-50, 500), 80)
    ]
    return entries, requests + requests[:10]


@pytest.mark.parametrize("tables", ["small_dir", "messy_dir"])
@pytest.mark.parametrize("check", [check_replay, check_batch])
def test_catalog_changes_match_reference(spark, request, store, tables, check):
    check(spark, request.getfixturevalue(tables), store)


@pytest.mark.parametrize("seed, rows_per_stretch", [(0, 1000), (1, 1000), (2, 7)])
def test_replay_handles_conflicting_ids_and_names(
    spark, make_dir, store, monkeypatch, seed, rows_per_stretch
):
    monkeypatch.setattr(ordering, "ROWS_PER_STRETCH", rows_per_stretch)
    entries, requests = make_conflicting_requests(seed, "name", ids=10)
    check_replay(spark, make_dir(saved_queries=entries, query_changes=requests), store)


@pytest.mark.parametrize("first_name", ["free", "n5"])
def test_replay_handles_chain_of_dependent_renames(spark, make_dir, store, first_name):
    entries = [{"id": id, "name": f"n{id}"} for id in range(6)]
    new_names = [first_name, "n0", "n1", "n2", "n3"]
    requests = [
        {
            "change_id": id,
            "change_kind": "update",
            "entry_id": id,
            "name": new_names[id],
        }
        for id in range(5)
    ]
    check_replay(spark, make_dir(saved_queries=entries, query_changes=requests), store)


@pytest.mark.parametrize("seed", range(2))
def test_batch_handles_conflicting_ids_and_names(spark, make_dir, store, seed):
    entries, requests = make_conflicting_requests(seed, "short_name", ids=50)
    check_batch(spark, make_dir(table_metadata=entries, table_changes=requests), store)


@pytest.mark.parametrize(
    "check, table, changes, name",
    [
        (check_replay, "saved_queries", "query_changes", "name"),
        (check_batch, "table_metadata", "table_changes", "short_name"),
    ],
)
def test_rerun_with_late_request_matches_full_run(
    spark, make_dir, store, check, table, changes, name
):
    first, late = (
        {"change_id": id, "change_kind": "insert", "entry_id": id, name: "wanted"}
        for id in (5, 3)
    )
    for requests in ([first], [first, late]):
        check(spark, make_dir(**{table: [{}], changes: requests}), store)
    assert values(store.catalog[table].read(), "id") == [1, 3]


def test_replay_prunes_resolved_requests_from_later_iterations(
    spark, make_dir, store, monkeypatch
):
    def stage_and_measure_spy(df, label, **metric_exprs):
        staged_df, metrics = stage_and_measure(df, label, **metric_exprs)
        row_counts.append(staged_df.count())
        return staged_df, metrics

    row_counts = []
    stage_and_measure = replay.stage_and_measure
    monkeypatch.setattr(replay, "stage_and_measure", stage_and_measure_spy)
    monkeypatch.setattr(replay, "PASSES_BEFORE_GROUPING", 2)
    renames = {
        0: "n5",
        1: "n0",
        2: "n1",
        3: "n2",
        **{id: f"n{id + 1}" for id in range(10, 50, 2)},
    }
    requests = [
        {"change_id": id, "change_kind": "update", "entry_id": id, "name": name}
        for id, name in renames.items()
    ]
    entries = [{"id": id, "name": f"n{id}"} for id in range(50)]
    check_replay(spark, make_dir(saved_queries=entries, query_changes=requests), store)
    assert row_counts[1:4] == [69, 69, 9]


def test_registered_table_is_listed_and_queryable_until_deleted(spark, make_dir, store):
    data_dir = make_dir(table_metadata=[{}], claims=[{}] * 1200)
    sources = Sources(spark, data_dir)

    def count_rows(table_name: str) -> int:
        return store_query(
            SqlTables(sources, store), f"SELECT * FROM `{table_name}`", "result"
        ).total_records

    catalog = TableCatalog(store, sources["table_metadata"])
    catalog.register(
        [
            Registration(
                sources["claims"],
                "p-1.7x.casos",
                "casos del año",
                tags=["new"],
                source="claims",
            )
        ]
    )
    assert values(
        queries.find_tables_by_tags(spark, data_dir, [["new"]], store), "id"
    ) == [2]
    [heading] = values(
        queries.catalog_prompt_context(spark, data_dir, store).filter("id = 2"),
        "heading",
    )
    assert "Descripción: Tabla «casos del año»" in heading
    assert (count_rows("casos del año"), count_rows("p-1.7x.casos")) == (1000, 1200)
    with pytest.raises(
        QueryError, match="is registered, but its source 't' is missing"
    ):
        count_rows("p.d.t")

    with pytest.raises(ValueError, match="taken"):
        catalog.edit("casos del año", short_name="one")
    catalog.edit("casos del año", short_name="final", tags=[])
    assert values(catalog.entries(), "id", "short_name", "tags") == [
        (1, "one", None),
        (2, "final", []),
    ]
    assert count_rows("final") == 1000

    catalog.delete("final")
    for removed_name in ("casos del año", "final", "p-1.7x.casos"):
        with pytest.raises(QueryError, match="TABLE_OR_VIEW_NOT_FOUND"):
            count_rows(removed_name)
    [sample] = (store.samples[name] for name in store.samples.names())
    assert not sample.exists() and sample.superseded_folders()


def test_browse_returns_current_catalog_state(spark, make_dir, store):
    data_dir = make_dir(
        table_metadata=[
            {"tags": ["voz"]},
            {"id": 2, "short_name": "two", "tags": [None, "bot"]},
        ],
        table_changes=[
            {"change_id": 1, "change_kind": "delete", "entry_id": 1},
            {
                "change_id": 2,
                "change_kind": "insert",
                "entry_id": 3,
                "short_name": "new",
                "tags_text": "bot,voz",
            },
        ],
        saved_queries=[{}],
        query_changes=[
            {
                "change_id": 1,
                "change_kind": "update",
                "entry_id": 1,
                "name": "edited",
                "description": "d",
            }
        ],
    )
    heading = "Tabla: `p.d.t` (Referencia corta: {})\nDescripción: None"
    result_df = queries.browse_changed_catalogs(spark, data_dir, store=store)
    assert values(result_df.drop("short_description", "tags_text")) == [
        ("saved_queries", 1, "edited", False, None, None),
        ("table_metadata", 2, "two", False, 2, heading.format("two")),
        ("table_metadata", 3, "new", True, 2, heading.format("new")),
    ]
    assert values(
        queries.list_saved_queries(spark, data_dir, store), "name", "short_description"
    ) == [("edited", "d")]


def test_batch_can_be_rerun_after_interruption_or_success(
    spark, tiny_dir, store, monkeypatch
):
    def raise_interrupted(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "replace", raise_interrupted)
        queries.apply_table_changes(spark, tiny_dir, store)
    check_batch(spark, tiny_dir, store)
    check_batch(spark, tiny_dir, store)


def test_samples_stay_in_sync_with_catalog_entries(spark, tiny_dir, make_dir, store):
    sources = Sources(spark, tiny_dir)
    changes = [
        {
            "change_id": 1,
            "change_kind": "update",
            "entry_id": 2,
            "short_name": "renamed",
        },
        {"change_id": 2, "change_kind": "delete", "entry_id": 3},
    ]
    catalog_sources = Sources(
        spark, make_dir(table_metadata=[{}], table_changes=changes)
    )
    catalog = TableCatalog(store, catalog_sources["table_metadata"])
    requests = [
        ("bot_sessions", "`p.d.bots`", "bots"),
        ("claims", "p.d.claims", "bots"),
        ("claims", "p.d.claims", "one"),
        ("claims", "p.claims", "claims"),
        ("saved_queries", "p.d.saved", "saved"),
    ]
    outcomes_df = catalog.register(
        [Registration(sources[table], remote, name) for table, remote, name in requests]
    )
    assert values(outcomes_df, "request_no", "status", "rows_ingested") == [
        (1, "success", 1000),
        *((request_no, "rejected", 0) for request_no in (2, 3, 4)),
        (5, "success", 60),
    ]
    entries = values(catalog.entries(), "id", "short_name", "table_id")
    assert entries == [(1, "one", "t"), (2, "bots", "bots"), (3, "saved", "saved")]
    assert catalog.sample("bots").columns == sources["bot_sessions"].columns
    assert {("tags", "string"), ("created_at", "timestamp_ntz")} <= set(
        catalog.sample("saved").dtypes
    )

    catalog.apply(catalog_sources["table_changes"], decide_as_batch)
    assert not store.samples["saved-3"].exists()
    for removed_name in ("bots", "saved"):
        with pytest.raises(LookupError):
            catalog.sample(removed_name)
    catalog.register([Registration(sources["claims"], "p.d.claims", "bots")])
    assert catalog.sample("renamed").columns == sources["bot_sessions"].columns
    assert catalog.sample("bots").columns == sources["claims"].columns


def columns(*pairs: tuple) -> list[dict]:
    return [
        {"name": name, "type": type_name, "mode": None} for name, type_name in pairs
    ]


def test_schema_drift_ignores_order_case_and_duplicates(spark, make_dir):
    old_schema = columns(
        ("same", "int64"),
        ("gone", None),
        ("retyped", None),
        ("same", "DATE"),
        (None, "DATE"),
    )
    new_schema = [
        None,
        *columns(("retyped", "date"), ("same", "INT64"), ("new", "bool")),
    ]
    entries = [
        {"id": 1, "schema_json": old_schema},
        {"id": 2, "schema_json": []},
        {"id": 3, "schema_json": new_schema, "table_id": "t`"},
    ]
    assert values(
        queries.catalog_schema_drift(spark, make_dir(table_metadata=entries))
    ) == [
        ("p.d.t", 1, 3, "gone", "removed", None, None),
        ("p.d.t", 1, 3, "new", "added", None, "BOOL"),
        ("p.d.t", 1, 3, "retyped", "retyped", None, "DATE"),
    ]


def test_schema_drift_is_unaffected_by_range_partitioning(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr(ordering, "ROWS_PER_STRETCH", 20)
    drift_df = queries.catalog_schema_drift(spark, small_dir)
    assert_matches_sql(drift_df, expected_sql()["catalog_schema_drift"], small_dir)


def test_generates_missing_descriptions(spark, make_dir):
    measure_columns = [(f"total_{n}_viajes", "FLOAT") for n in range(5)]
    schema = columns(("id_pagos", "INT64"), ("fecha_pagos", "date"), *measure_columns)
    entries = [
        {"id": 1, "short_name": "pagos_diario", "schema_json": [*schema, None]},
        {"id": 2, "short_name": "x", "description": " "},
        {"id": 3, "short_name": "described", "description": "Ya tiene."},
    ]
    descriptions_df = queries.describe_catalog_tables(
        spark, make_dir(table_metadata=entries)
    )
    assert values(descriptions_df, "suggested_description") == [
        "Tabla «pagos_diario» de p.d.t, con 8 columnas. Reúne datos de pagos y viajes. Se identifica por id_pagos. "
        "Se fecha con fecha_pagos. Mide total_0_viajes, total_1_viajes, total_2_viajes y 2 más.",
        "Tabla «x» de p.d.t, sin esquema.",
    ]
