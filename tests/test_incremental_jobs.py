import re
from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql.functions import xxhash64

from contactloom.audits.queries import segment_exclusion_funnel
from contactloom.jobs import build, loads
from contactloom.operators.bots import START_TIME_COLUMN
from contactloom.operators.interactions import Variant, build_interactions
from contactloom.plans import joins
from contactloom.rules import CLOSING_RULES
from contactloom.session import session_settings
from contactloom.sources import files
from contactloom.sources.schemas import FEED_TIMES
from contactloom.sources.stored import StoredTable
from contactloom.sources.tables import Sources
from tests.support import assert_same_rows, physical_plan, records, values


def stop_before_publishing(*_, **__):
    raise InterruptedError


@pytest.mark.parametrize("variant", list(Variant))
def test_refresh_with_late_rows_and_later_run_date_matches_rebuild(
    spark, messy_dir, store, variant
):
    sources = Sources(spark, messy_dir)
    initial_sources = {
        feed: sources[feed].filter(xxhash64("*") % 20 != 0) for feed in FEED_TIMES
    }
    initial_sources |= {name: sources[name] for name in build.LOOKUPS}
    build.refresh(
        initial_sources,
        store,
        replace(CLOSING_RULES, run_date=date(2026, 1, 15)),
        variant,
    )
    table = build.refresh(sources, store, CLOSING_RULES, variant)
    assert_same_rows(table.read(), build_interactions(sources, CLOSING_RULES, variant))

    merged_version = table.version()
    assert (
        build.refresh(sources, store, CLOSING_RULES, variant).version()
        == merged_version
    )


def test_refresh_writes_only_changed_ids_and_recovers_from_interruption(
    spark, make_dir, store, monkeypatch
):
    def refresh(**tables):
        return build.refresh(Sources(spark, make_dir(**tables)), store, CLOSING_RULES)

    legs = [{"conversation_id": "old", "conversation_date": date(2024, 5, 1)}, {}]
    table = refresh(segments=legs)
    old_version = table.version()

    legs.append({"conversation_date": date(2025, 2, 1)})
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "create_text", stop_before_publishing)
        refresh(segments=legs)
    assert table.version() == old_version

    new_version = refresh(segments=legs).version()
    assert new_version.parts == old_version.parts
    assert set(
        values(
            spark.read.parquet(f"{table.path}/{new_version.upserts[0]}"),
            "conversation_id",
        )
    ) == {"c1"}
    assert values(table.read(), "conversation_id", "call_date") == [
        ("c1", date(2025, 2, 1)),
        ("old", date(2024, 5, 1)),
    ]

    assert values(refresh(segments=legs, queue_country=[{}]).read(), "mercado") == [
        "CL",
        "CL",
    ]
    assert values(
        refresh(segments=legs[1:], queue_country=[{}]).read(), "conversation_id"
    ) == ["c1"]


def test_refresh_after_rebuild_upserts_only_changed_ids(spark, make_dir, store):
    inputs = {
        "segments": [{}, {"conversation_id": "neighbour", "queue_name": "Q2"}],
        "claims": [{"solved_dt": None}, {"ticket_id": "t2"}],
    }
    table = build.rebuild(Sources(spark, make_dir(**inputs)), store, CLOSING_RULES)
    initial_version = table.version()
    assert (
        build.refresh(
            Sources(spark, make_dir(**inputs)), store, CLOSING_RULES
        ).version()
        == initial_version
    )

    updated_segments = [*inputs["segments"], {"talk_time_second": 5}]
    corrected_claims = [{}, {"ticket_id": "t2"}]
    sources = Sources(
        spark, make_dir(segments=updated_segments, claims=corrected_claims)
    )
    [upsert_dir] = build.refresh(sources, store, CLOSING_RULES).version().upserts
    assert set(
        values(spark.read.parquet(f"{table.path}/{upsert_dir}"), "conversation_id")
    ) == {"c1", "t1"}
    assert_same_rows(table.read(), build_interactions(sources, CLOSING_RULES))


def test_refresh_filters_before_shuffle_when_ids_exceed_broadcast_threshold(
    spark, make_dir, store, monkeypatch
):
    def upsert_spy(table, df, *args, **kwargs):
        plans.append(physical_plan(df))
        original_upsert(table, df, *args, **kwargs)

    ids = [{"conversation_id": id} for id in ("c1", "untouched", None)]
    inputs = {"segments": ids, "bot_sessions": ids, "post_call": ids, "claims": [{}]}
    build.rebuild(Sources(spark, make_dir(**inputs)), store, CLOSING_RULES)
    late = {
        "segments": ids + [leg | {"talk_time_second": 5} for leg in ids[::2]],
        "claims": [{}, {"ticket_id": "t2"}],
    }
    sources = Sources(spark, make_dir(**inputs | late))
    plans = []
    original_upsert = StoredTable.upsert
    expected = records(build_interactions(sources, CLOSING_RULES))

    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(StoredTable, "upsert", upsert_spy)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        merged_df = build.refresh(sources, store, CLOSING_RULES).read()
        plans.append(physical_plan(merged_df))
        assert_same_rows(merged_df, expected)
    for plan, join_type in zip(plans, ("LeftSemi", "LeftAnti"), strict=True):
        nodes = re.findall(rf"{join_type}|BroadcastHashJoin|FileScan", plan)
        assert {
            child for parent, child in zip(nodes, nodes[1:]) if parent == join_type
        } == {"BroadcastHashJoin"}


def test_restatement_reports_changes_after_interruption(
    spark, make_dir, store, monkeypatch
):
    march, april = date(2025, 3, 1), date(2025, 4, 1)
    unchanged_leg = {"conversation_id": "same"}
    enriched_leg = {"conversation_id": "looked up", "queue_name": " Q2"}
    initial_dir = make_dir(
        segments=[{}, unchanged_leg, enriched_leg, {"conversation_id": None}]
    )
    legs = [{"conversation_date": april}, unchanged_leg, unchanged_leg, enriched_leg]
    updated_sources = Sources(
        spark, make_dir(segments=legs, claims=[{}], skills=[{"nombre_de_cola": "Q2 "}])
    )
    table = build.rebuild(Sources(spark, initial_dir), store, CLOSING_RULES)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "upsert", stop_before_publishing)
        build.restate(updated_sources, store, CLOSING_RULES)

    assert values(build.restate(updated_sources, store, CLOSING_RULES)) == [
        (None, "removed", 1, 0, [march]),
        ("c1", "changed", 1, 1, [march, april]),
        ("looked up", "changed", 1, 1, [march]),
        ("t1", "added", 0, 1, [march]),
    ]
    assert_same_rows(table.read(), build_interactions(updated_sources, CLOSING_RULES))
    assert values(table.read_months([str(march)]), "conversation_id") == [
        "looked up",
        "same",
        "t1",
    ]
    assert values(build.restate(updated_sources, store, CLOSING_RULES)) == []
    assert build.restatements_table(store).row_count() == 4


@pytest.mark.parametrize("order", [("a", "b"), ("b", "a", "a")])
def test_post_call_merge_is_order_independent(spark, make_dir, store, order):
    first_ts = datetime(2025, 1, 1)
    second_ts = datetime(2025, 2, 1)
    batches = {
        "a": [
            {"load_datetime": first_ts},
            {"conversation_id_original": None},
            {"conversation_id_original": "only"},
        ],
        "b": [
            {"load_datetime": second_ts, "first_category": None, "second_category": s}
            for s in ("x", "y", None)
        ],
    }
    for name in order:
        loads.merge_post_call_load(
            Sources(spark, make_dir(post_call=batches[name]))["post_call"], name, store
        )

    current_df = loads.current_categories_table(store).read()
    assert values(
        current_df,
        loads.ANALYSIS_KEY,
        "first_category",
        "second_category",
        "first_loaded",
    ) == [
        ("c1_7", None, "y", first_ts),
        ("only", "A", "B", datetime(2025, 3, 11, 3)),
    ]
    assert values(store.rejected["post_call"].read(), "reason") == [
        "missing_conversation_id_original"
    ]


def test_repair_reloads_only_mismatched_months(spark, make_dir, store):
    def make_sessions(*months):
        rows = [
            {START_TIME_COLUMN: month and datetime(2025, month, 5)} for month in months
        ]
        return Sources(spark, make_dir(bot_sessions=rows))["bot_sessions"]

    source_df = make_sessions(1, 2, 3, None, None)
    target_table = store.tables["copy"]
    loads.repair_copy(make_sessions(1, 2, 2, 4, None), target_table, START_TIME_COLUMN)
    january_partition = target_table.version().parts["2025-01-01"]

    assert values(loads.repair_copy(source_df, target_table, START_TIME_COLUMN)) == [
        (None, 2, 1, True, 2),
        (date(2025, 1, 1), 1, 1, False, 1),
        (date(2025, 2, 1), 1, 2, True, 1),
        (date(2025, 3, 1), 1, 0, True, 1),
        (date(2025, 4, 1), 0, 1, True, 0),
    ]
    assert_same_rows(target_table.read(), source_df)
    assert target_table.version().parts["2025-01-01"] == january_partition
    assert not any(
        values(
            loads.repair_copy(source_df, target_table, START_TIME_COLUMN), "reloaded"
        )
    )


def test_all_excluded_legs_are_quarantined(spark, make_dir, store):
    legs = [
        {},
        {},
        {},
        {"talk_time_second": 70, "held_time_second": -10},
        {"queue_name": None},
        {"queue_name": None},
    ]
    funnel_df = segment_exclusion_funnel(spark, make_dir(segments=legs), store=store)
    assert values(funnel_df, "outcome", "row_count") == [
        ("kept", 1),
        ("no_queue", 2),
        ("repeat", 3),
    ]
    quarantined_legs = records(store.rejected["segments"].read())
    actual = sorted(
        (leg["outcome"], leg["talk_time_second"]) for leg in quarantined_legs
    )
    assert actual == [("no_queue", 60)] * 2 + [("repeat", 60)] * 2 + [("repeat", 70)]
