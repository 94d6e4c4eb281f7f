"""Test the reporting rules on handwritten rows with explicit expected results."""

from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest

from contactloom.operators import queries
from contactloom.operators.interactions import (
    InteractionPlan,
    Variant,
    backfill_market,
    build_interactions,
    with_array_summaries,
)
from contactloom.reports.queries import channel_volume
from contactloom.rules import CLOSING_RULES
from contactloom.sources.tables import Sources
from tests.support import assert_same_rows, records, values

CREATED = datetime(2025, 3, 10, 9)
NEXT_DAY = datetime(2025, 3, 11, 9)


def test_reporting_window_includes_start_date_and_excludes_run_date(spark, make_dir):
    days = [
        date(2023, 12, 31),
        date(2024, 1, 1),
        date(2026, 2, 28),
        date(2026, 3, 1),
        None,
    ]
    data_dir = make_dir(segments=[{"conversation_date": day} for day in days])
    assert values(queries.eligible_segments(spark, data_dir), "call_date") == days[1:3]
    next_day_rules = replace(CLOSING_RULES, run_date=date(2026, 3, 2))
    assert (
        values(queries.eligible_segments(spark, data_dir, next_day_rules), "call_date")
        == days[1:4]
    )


def test_legs_with_same_handle_time_are_deduplicated(spark, make_dir):
    times = [(50, 10), (40, 20), (5, None), (None, 9)]
    legs = [
        {"talk_time_second": talk, "held_time_second": held} for talk, held in times
    ]
    legs += [{"queue_name": None}, {"queue_name": "q_Cargo"}, {"factory_name": "aec"}]
    assert values(queries.eligible_segments(spark, make_dir(segments=legs)), "aht") == [
        5,
        60,
    ]


def test_identical_lookup_rows_are_deduplicated_and_conflicting_rows_fan_out(
    spark, make_dir
):
    data_dir = make_dir(
        segments=[{"queue_name": name} for name in ("\tQ1 ", "q1", " ")],
        skills=[
            {},
            {"nombre_de_cola": "Q1\N{NO-BREAK SPACE}"},
            {"division": "South"},
            {"nombre_de_cola": ""},
        ],
    )
    enriched = values(
        queries.enriched_segments(spark, data_dir), "skill_name", "division"
    )
    assert enriched == [
        ("\tQ1 ", "North"),
        ("\tQ1 ", "South"),
        (" ", "North"),
        ("q1", None),
    ]


def test_rollup_arrays_are_aligned_and_sorted_by_handle_time_descending(
    spark, make_dir
):
    legs = [("B", 30, "AeC"), ("A", 30, "Konecta"), ("C", 90, "Almacontact")]
    rows = [
        {
            "queue_name": q,
            "talk_time_second": t,
            "factory_name": f,
            "agent_bp_number": None,
        }
        for q, t, f in legs
    ]
    [conversation] = records(
        queries.conversation_rollup(spark, make_dir(segments=rows))
    )
    assert (
        conversation["skill_name"]
        == [leg["skill_name"] for leg in conversation["skill_lookup"]]
        == ["C", "A", "B"]
    )
    assert conversation["factory_name"] == ["Almacontact", "Konecta", "AeC"]
    assert conversation["aht_by_skill"] == [90, 30, 30]
    assert conversation["bp_executive_num"] is None


def test_ticket_eligibility_rules(spark, make_dir):
    subsecond_row = {
        "created_dt": CREATED + timedelta(seconds=0.9),
        "solved_dt": CREATED + timedelta(seconds=11.1),
    }
    eligible = [
        {"solved_dt": CREATED + timedelta(seconds=11)},
        subsecond_row,
        {"tag_list": "MONOQUEBRADO"},
        {"agent_group_name": "HVC KON BR", "contact_form_name": "Special Services"},
        {"language_name": None},
    ]
    ineligible = [
        {"solved_dt": CREATED + timedelta(seconds=10.9)},
        {"tag_list": "x project\nchild"},
        {"tag_list": "multiquebrado"},
        {"agent_name": "system agent"},
        {"subject_desc": "re: test gope"},
        {"agent_group_name": "Suporte N2"},
        {"agent_group_name": "HVC KON BR"},
        {"contact_form_name": "Special Services"},
        *(
            {name: None}
            for name in (
                "solved_dt",
                "tag_list",
                "agent_name",
                "subject_desc",
                "contact_form_name",
            )
        ),
    ]
    claims = [row | {"ticket_id": "kept"} for row in eligible] + ineligible
    assert values(
        queries.eligible_claims(spark, make_dir(claims=claims)), "ticket_id"
    ) == ["kept"] * len(eligible)


def test_newer_null_does_not_overwrite_ticket_category(spark, make_dir):
    claims = [
        {"claim_ai_typification": "x", "factory_name": None},
        {"created_dt": NEXT_DAY, "language_name": "PT-BR"},
    ]
    ticket = values(
        queries.ticket_rollup(spark, make_dir(claims=claims)),
        "cat_bot",
        "market_code",
        "factory_name",
    )
    assert ticket == [("x", "BR", ["AeC", "NO_FACTORY"])]


def test_first_agent_has_lexicographically_smallest_id(spark, make_dir):
    id_pairs = [
        ("a", "a_9"),
        ("a", "a_10_r2"),
        ("b", "b_1"),
        ("b", "b"),
        ("c", "c_"),
        ("c", "c_1"),
    ]
    rows = [
        {
            "conversation_id": id,
            "conversation_id_original": raw_id,
            "first_category": raw_id,
        }
        for id, raw_id in id_pairs
    ]
    rollup = queries.post_call_rollup(spark, make_dir(post_call=rows))
    actual = values(rollup, "conversation_id", "first_agent_id", "first_category")
    assert actual == [("a", "10", "a_10_r2"), ("b", None, "b"), ("c", "", "c_")]


def test_vendor_language_and_zone_are_derived_from_queue_name(spark, make_dir):
    counts = {
        "KON_BR_X": 100,
        "KON-BR_ES": 101,
        "FS_CC_1": 99,
        "OTHER": 102,
        "MAIN_HELPCENTER": 1,
        "X_GSS": 200,
    }
    data_dir = make_dir(
        segments=[
            {"queue_name": name} for name, count in counts.items() for _ in range(count)
        ]
    )
    assert values(
        queries.classify_queues(spark, data_dir), "queue_name", "fabrica", "idioma"
    ) == [
        ("FS_CC_1", "FS_CC", "S/I"),
        ("KON-BR_ES", "KON_BR", "ES"),
        ("KON_BR_X", "KON_BR", "PT"),
        ("MAIN_HELPCENTER", "S/I", "PT"),
        ("OTHER", "S/I", "S/I"),
    ]
    zones = [
        (row.n, row.zona) for row in queries.queue_zones(spark, data_dir).collect()
    ]
    assert zones == [(102, "SSC"), (101, "SSC"), (100, "BR")]


def test_null_weight_defaults_to_one(spark, make_dir):
    data_dir = make_dir(
        volume_facts=[{"factor": factor} for factor in (None, 0.0, 2.5)]
    )
    assert values(channel_volume(spark, data_dir)) == [("Voz", 3, 3.5)]


@pytest.fixture(scope="module")
def both_versions(spark, make_dir):
    """Return a function that looks up a conversation's columns in v1 and v2. Each ID names its test scenario."""
    agent_handled_ids = [
        "two-days",
        "message-bot",
        "escalated",
        "empty-market",
        "no-bot",
    ]
    data_dir = make_dir(
        segments=[{"conversation_id": id} for id in [*agent_handled_ids, None]]
        + [
            {"conversation_id": id, "queue_name": queue}
            for id, queue in [("padded", " Q1"), ("listed-twice", "Q2")]
        ],
        bot_sessions=[
            {"conversation_id": "two-days", "is_has_queue": 1},
            {
                "conversation_id": "two-days",
                "is_has_queue": 1,
                "conversation_start_datetime": NEXT_DAY,
            },
            {"conversation_id": "repeated"},
            {"conversation_id": "repeated"},
            {"conversation_id": "message-bot", "channel_type": "message"},
            {"conversation_id": "web-bot", "channel_type": "web"},
            {"conversation_id": "escalated", "is_has_queue": 1, "market_code": "BR"},
            {"conversation_id": "empty-market", "market_code": ""},
            {"conversation_id": None},
        ],
        claims=[
            {"ticket_id": "analysed"},
            {"ticket_id": "future", "created_dt": datetime(2027, 1, 1)},
        ],
        post_call=[
            {"conversation_id": id}
            for id in ("analysed", "repeated", "message-bot", None)
        ],
        skills=[{}],
        queue_country=[
            {},
            {"sagg": "Q2", "country": "br"},
            {"sagg": "Q2", "country": None},
        ],
    )
    results = [
        records(build_interactions(Sources(spark, data_dir), CLOSING_RULES, variant))
        for variant in Variant
    ]

    def get_conversation_values(
        conversation_id: str | None, *columns: str
    ) -> list[list]:
        matches = (
            [row for row in rows if row["conversation_id"] == conversation_id]
            for rows in results
        )
        return [
            sorted((tuple(row[name] for name in columns) for row in rows), key=str)
            for rows in matches
        ]

    return get_conversation_values


def test_bot_sessions_on_two_days_duplicate_legs_in_v2(both_versions):
    assert both_versions("two-days", "skill_name") == [[(["Q1"],)], [(["Q1", "Q1"],)]]


def test_bot_sessions_are_deduplicated_in_v2(both_versions):
    assert both_versions("repeated", "cat_pca") == [[("A",), ("A",)], [("A",)]]


def test_messaging_bot_session_joins_agent_row_only_in_v2(both_versions):
    actual = both_versions("message-bot", "is_human", "channel_type", "cat_pca")
    assert actual == [
        [("HUMAN", "voice", "A"), ("NOT_HUMAN", "bot_wsp", "A")],
        [("BOTH", "voice", "A")],
    ]


def test_other_channels_and_future_tickets_appear_only_in_v2(both_versions):
    assert both_versions("web-bot", "channel_type") == [[], [("web",)]]
    assert both_versions("future", "channel_type") == [[], [("CASES",)]]


def test_tickets_get_post_call_categories_only_in_v2(both_versions):
    assert both_versions("analysed", "cat_pca", "second_category") == [
        [(None, None)],
        [("A", "B")],
    ]


def test_skill_lookup_ids_are_cast_to_strings_in_v2(both_versions):
    legs = [rows[0][0][0] for rows in both_versions("no-bot", "skill_lookup")]
    assert [
        (leg["bp_executive_num"], leg["id_cola"], type(leg["aht"]), len(leg))
        for leg in legs
    ] == [
        (7, 1, int, 14),
        ("7", "1", float, 14),
    ]


def test_empty_market_falls_back_to_queue_country_only_in_v2(both_versions):
    assert both_versions("empty-market", "mercado", "market_code") == [
        [("SSC", "")],
        [("CL", "")],
    ]


def test_escalated_session_sets_market_but_not_bot_category(both_versions):
    assert (
        both_versions("escalated", "is_human", "cat_bot", "mercado")
        == [[("HUMAN", None, "BR")]] * 2
    )


def test_country_lookup_requires_exact_match_and_can_fan_out(both_versions):
    assert both_versions("no-bot", "mercado", "market_code") == [[("CL", "CL")]] * 2
    assert both_versions("padded", "mercado", "market_code") == [[("SSC", "SSC")]] * 2
    assert both_versions("listed-twice", "mercado") == [[("BR",), ("SSC",)]] * 2


def test_null_join_keys_do_not_match(both_versions):
    assert both_versions(None, "is_human", "cat_pca") == [[("NOT_HUMAN", None)] * 2] * 2


@pytest.mark.parametrize("variant", list(Variant))
def test_interactions_are_independent_of_row_order_and_partitioning(
    spark, messy_dir, variant
):
    sources = Sources(spark, messy_dir)
    repartitioned = {name: sources[name].repartition(5) for name in sources.names()}
    expected = records(build_interactions(sources, CLOSING_RULES, variant))
    assert_same_rows(
        backfill_market(build_interactions(repartitioned, CLOSING_RULES, variant)),
        expected,
    )
    assert all(
        row["mercado"] is not None and row["market_code"] is not None
        for row in expected
    )


@pytest.mark.parametrize("variant", list(Variant))
def test_flat_plan_matches_nested_array_summaries(spark, messy_dir, variant):
    sources = Sources(spark, messy_dir)
    columns = ("conversation_id", "mercado", "main_skill", "skill_count", "entry_count")
    flat_df = InteractionPlan(sources, CLOSING_RULES, variant, nested=False).rows()
    nested_df = with_array_summaries(
        build_interactions(sources, CLOSING_RULES, variant)
    )
    assert values(flat_df, *columns) == values(nested_df, *columns)


@pytest.mark.parametrize("variant", list(Variant))
def test_legs_with_placeholder_ids_are_not_grouped_or_joined(spark, make_dir, variant):
    legs = [
        {"conversation_id": id, "queue_name": queue}
        for id in (None, "0", "c1")
        for queue in ("A", "B", "B")
    ]
    data_dir = make_dir(
        segments=legs,
        bot_sessions=[{"conversation_id": "0"}],
        post_call=[{"conversation_id": "0"}],
    )
    df = build_interactions(
        Sources(spark, data_dir),
        replace(CLOSING_RULES, placeholder_ids=(None, "0")),
        variant,
    )
    assert (
        df.dtypes
        == build_interactions(Sources(spark, data_dir), CLOSING_RULES, variant).dtypes
    )
    assert values(df, "conversation_id", "skill_name", "is_human", "all_agents") == [
        (None, ["A"], "HUMAN", None),
        (None, ["B"], "HUMAN", None),
        ("0", None, "NOT_HUMAN", None),
        ("0", ["A"], "HUMAN", None),
        ("0", ["B"], "HUMAN", None),
        ("c1", ["A", "B"], "HUMAN", None),
    ]


def test_rollups_preserve_rows_with_placeholder_ids(spark, make_dir):
    pairs = [(id, name) for id in (None, "0", "c1") for name in "AB"]
    data_dir = make_dir(
        segments=[{"conversation_id": id, "queue_name": name} for id, name in pairs],
        post_call=[
            {"conversation_id": id, "first_category": name} for id, name in pairs
        ],
    )
    rules = replace(CLOSING_RULES, placeholder_ids=(None, "0"))
    expected = [*((id, [name]) for id, name in pairs[:4]), ("c1", ["A", "B"])]
    for rollup in (queries.conversation_rollup, queries.conversation_rollup_v2):
        assert (
            values(rollup(spark, data_dir, rules), "conversation_id", "skill_name")
            == expected
        )
    analyses = queries.post_call_rollup(spark, data_dir, rules)
    assert values(analyses, "conversation_id", "all_agents.first_category") == expected
