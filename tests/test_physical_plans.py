"""Check the physical plan properties that jobs need to scale to very large tables."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from contactloom.functions.times import in_named_months
from contactloom.operators import interactions, queries
from contactloom.operators.interactions import (
    InteractionPlan,
    Variant,
    build_interactions,
    split_skill_lookup,
)
from contactloom.plans import joins
from contactloom.registry import expected_sql
from contactloom.reports import queries as reports
from contactloom.rules import CLOSING_RULES
from contactloom.session import session_settings
from contactloom.sources.tables import Sources
from tests.support import assert_matches_sql, assert_same_rows, final_plan, values


@pytest.fixture
def no_automatic_broadcasts(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def test_year_filter_is_pushed_down_and_columns_are_pruned(spark, tiny_dir):
    plan = final_plan(reports.channel_volume(spark, tiny_dir))
    assert (
        "GreaterThanOrEqual(call_date,2025-01-01), LessThan(call_date,2026-01-01)"
        in plan
    )
    plan = final_plan(queries.conversation_market(spark, tiny_dir))
    assert "ReadSchema: struct<conversation_id:string,market_code:string>" in plan


def test_leg_eligibility_filters_are_pushed_down(spark, tiny_dir):
    pushed_filters = final_plan(queries.eligible_segments(spark, tiny_dir)).split(
        "PushedFilters"
    )[1]
    for predicate in (
        "LessThan(conversation_date,2026-03-01)",
        "In(factory_name",
        "EqualTo(originating_direction_type",
    ):
        assert predicate in pushed_filters


@pytest.mark.parametrize("variant", list(Variant))
def test_build_broadcasts_both_lookups_without_post_join_shuffle(
    spark, tiny_dir, no_automatic_broadcasts, variant
):
    plan = final_plan(
        build_interactions(Sources(spark, tiny_dir), CLOSING_RULES, variant)
    )
    assert plan.count("BroadcastHashJoin") == 2
    nodes = re.findall(
        r"[+:]- (?:\*\(\d+\) )?(Exchange|ReusedExchange|\w+Join|FileScan) ", plan
    )
    assert not [
        child
        for parent, child in zip(nodes, nodes[1:])
        if parent == "Exchange" and child.endswith("Join")
    ]


@pytest.mark.parametrize("variant", list(Variant))
def test_flat_plan_avoids_collect_list(spark, tiny_dir, variant):
    df = InteractionPlan(
        Sources(spark, tiny_dir), CLOSING_RULES, variant, nested=False
    ).rows()
    assert "collect_list" not in final_plan(df)


def test_build_with_large_lookups_and_hot_keys_matches_reference_sql(
    spark, messy_dir, no_automatic_broadcasts, monkeypatch
):
    monkeypatch.setattr(joins, "estimated_bytes", lambda df: 10**15)
    monkeypatch.setattr(joins, "HOT_KEY_SAMPLE", 1.0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 2)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "100"}):
        interactions_df = build_interactions(Sources(spark, messy_dir), CLOSING_RULES)
    plan = final_plan(interactions_df)
    assert "Broadcast" not in plan and joins.SALT_COLUMN in plan
    assert_matches_sql(
        split_skill_lookup(interactions_df),
        expected_sql()["interactions_v1"],
        messy_dir,
    )


def test_messaging_only_hot_key_preserves_agent_row(spark, make_dir, monkeypatch):
    monkeypatch.setattr(joins, "SKEW_FREE_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEY_SAMPLE", 1.0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 2)
    chats = [{"channel_type": "message"}] * 5
    calls = [{"conversation_id": "c2"}] * 5
    data_dir = make_dir(
        segments=[{}, calls[0]], bot_sessions=[*chats, *calls, calls[0] | chats[0]]
    )
    counts_df = (
        build_interactions(Sources(spark, data_dir), CLOSING_RULES)
        .groupBy("conversation_id", "is_human")
        .count()
    )
    assert values(counts_df) == [
        ("c1", "HUMAN", 1),
        ("c1", "NOT_HUMAN", 5),
        ("c2", "BOTH", 5),
        ("c2", "NOT_HUMAN", 1),
    ]


def test_legs_are_shuffled_once_and_hot_keys_sampled_once(
    spark, tiny_dir, no_automatic_broadcasts, monkeypatch
):
    plan = final_plan(queries.conversation_rollup(spark, tiny_dir))
    assert len(re.findall(r"- Exchange ", plan)) == len(
        ["legs", "queue dictionary", "markets"]
    )

    sampled_keys = []
    for module in (joins, interactions):
        monkeypatch.setattr(
            module, "hot_keys", lambda df, key: sampled_keys.append(key) or []
        )
    build_interactions(Sources(spark, tiny_dir), CLOSING_RULES)
    assert len(sampled_keys) == 1


def test_org_rollup_does_not_expand_conversation_or_agent_ids(spark, messy_dir):
    report = reports.org_handle_time(spark, messy_dir)
    expand_nodes = re.findall(r"Expand .*", final_plan(report))
    assert expand_nodes and not re.search(
        "conversation_id|bp_executive_num", "".join(expand_nodes)
    )
    assert_matches_sql(report, expected_sql()["org_handle_time"], messy_dir)


def test_month_filter_is_pushed_down(spark, tiny_dir):
    facts = Sources(spark, tiny_dir)["volume_facts"]
    month_filter = in_named_months(facts.call_date, ["2025-12-01", "undated"])
    pushed_filters = final_plan(facts.filter(month_filter)).split("PushedFilters")[1]
    assert (
        "GreaterThanOrEqual(call_date,2025-12-01),LessThan(call_date,2026-01-01)),IsNull(call_date)"
        in pushed_filters
    )


def test_fan_out_join_distributes_hot_key_across_partitions(
    spark, no_automatic_broadcasts, monkeypatch
):
    monkeypatch.setattr(joins, "PAIRS_PER_TASK", 1000)
    left, right = (
        spark.range(110).selectExpr(f"id AS {alias}", "greatest(id, 99) AS via")
        for alias in "ab"
    )
    pairs = joins.fan_out_join(left, right, "via")
    assert_same_rows(pairs, left.join(right, "via"))
    assert max(values(pairs.groupBy(spark_partition_id()).count(), "count")) < 5000


def test_lookup_join_salts_hot_key_when_too_large_to_broadcast(
    spark, no_automatic_broadcasts, monkeypatch
):
    fact_df = spark.range(0, 3000, numPartitions=8).selectExpr(
        "id", "if(id % 2 = 0, 0, id) AS key"
    )
    lookup_df = spark.range(100).selectExpr("id AS key", "-id AS value")
    assert "BroadcastHashJoin" in final_plan(
        joins.lookup_join(fact_df, lookup_df, "key", "left")
    )

    for name, value in {
        "BROADCAST_BYTES": 0,
        "SKEW_FREE_BYTES": 0,
        "HOT_KEY_SAMPLE": 1.0,
        "HOT_KEY_ROWS": 2,
    }.items():
        monkeypatch.setattr(joins, name, value)
    joined_df = joins.lookup_join(fact_df, lookup_df, "key", "left")
    assert_same_rows(joined_df, fact_df.join(lookup_df, "key", "left"))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert (
            max(values(joined_df.groupBy(spark_partition_id()).count(), "count")) < 1500
        )


@pytest.mark.parametrize(
    "query", [reports.top_agents_per_queue, reports.quality_review_sample]
)
def test_top_n_per_group_applies_limit_before_shuffle(spark, tiny_dir, query):
    plan = final_plan(query(spark, tiny_dir))
    assert re.search(r"WindowGroupLimit .*Partial", plan)
    assert plan.count("FileScan") == 1
