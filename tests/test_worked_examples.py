"""Test reports and audits on small synthetic datasets against hand-calculated results."""

import math
from datetime import date, datetime, timedelta

import pytest

from contactloom.audits import queries as audits
from contactloom.catalog.queries import find_tables_for_request
from contactloom.operators.bots import START_TIME_COLUMN
from contactloom.reports import queries as reports
from contactloom.streaming.queries import stream_ticket_state
from tests.support import values

MARCH = date(2025, 3, 1)


def test_interaction_volume_cube(spark, make_dir):
    data_dir = make_dir(
        segments=[{}], bot_sessions=[{"channel_type": "message"}], post_call=[{}]
    )
    cube = reports.interaction_volume_cube(spark, data_dir)
    cells = [
        (None, None, 3, 2, 1, 2),
        (None, "HUMAN", 2, 1, 1, 1),
        (None, "NOT_HUMAN", 2, 1, 1, 1),
        ("bot_wsp", None, 1, 1, 1, 1),
        ("bot_wsp", "NOT_HUMAN", 0, 1, 1, 1),
        ("voice", None, 1, 1, 1, 1),
        ("voice", "HUMAN", 0, 1, 1, 1),
    ]
    all_markets = [
        (MARCH, None, channel, agent_type, grouping_id + 4, *counts)
        for channel, agent_type, grouping_id, *counts in cells
    ]
    assert values(cube) == all_markets + [(MARCH, "SSC", *cell) for cell in cells]


def test_org_handle_time(spark, make_dir):
    teams = [
        {"nombre_de_cola": q, "gerencia": "G", "subgerente": "S", "jefatura": q}
        for q in ("Q1", "Q2")
    ]
    legs = [
        {},
        {"queue_name": "Q2", "talk_time_second": 30},
        {"queue_name": "other", "conversation_id": None},
    ]
    assert values(
        reports.org_handle_time(spark, make_dir(segments=legs, skills=teams))
    ) == [
        (0, None, None, None, 3, 1, 1, 150, 50),
        (1, None, None, None, 1, 0, 1, 60, 60),
        (1, "G", None, None, 2, 1, 1, 90, 45),
        (2, None, None, None, 1, 0, 1, 60, 60),
        (2, "G", "S", None, 2, 1, 1, 90, 45),
        (3, None, None, None, 1, 0, 1, 60, 60),
        (3, "G", "S", "Q1", 1, 1, 1, 60, 60),
        (3, "G", "S", "Q2", 1, 1, 1, 30, 30),
    ]


def test_vendor_scorecard(spark, make_dir):
    april, june = date(2025, 4, 1), date(2025, 6, 1)
    legs = [
        {},
        {},
        {"held_time_second": 30, "agent_bp_number": 8},
        {"talk_time_second": None, "agent_bp_number": 9},
    ]
    legs += [{"conversation_date": april}, {"conversation_date": june}]
    assert values(reports.vendor_scorecard(spark, make_dir(segments=legs))) == [
        ("AeC", MARCH, 2, 1, 2, 75, 75, 0.5, None),
        ("AeC", april, 1, 1, 1, 60, 60, 0, 75),
        ("AeC", june, 1, 1, 1, 60, 60, 0, None),
    ]


def test_contact_reason_tree(spark, make_dir):
    analyses = [
        {},
        {},
        {"third_category": None},
        {"conversation_id": "c2", "second_category": ""},
    ]
    assert values(
        reports.contact_reason_tree(
            spark, make_dir(post_call=[*analyses, {"conversation_id": None}])
        )
    ) == [
        (1, "A", None, None, 2, 1),
        (2, "A", "", None, 1, 0.5),
        (2, "A", "B", None, 1, 0.5),
        (3, "A", "", "C", 1, 1),
        (3, "A", "B", None, 1, 1),
        (3, "A", "B", "C", 1, 1),
    ]


def test_handle_time_by_reason(spark, make_dir):
    legs = [
        {},
        {"talk_time_second": 40},
        {"agent_bp_number": 8},
        {"agent_bp_number": 9},
    ]
    analyses = [
        {},
        {},
        {"second_category": None},
        *({"conversation_id_original": id} for id in ("c1_8", "c1_09")),
    ]
    result = reports.handle_time_by_reason(
        spark, make_dir(segments=legs, post_call=analyses)
    )
    assert values(result) == [("A", None, 1, 1, 50), ("A", "B", 2, 2, 110)]


def test_bot_containment_rates(spark, make_dir):
    sessions = [
        {},
        {},
        {"conversation_id": None},
        {"is_has_queue": 1},
        {"is_has_queue": None},
        {"is_voicebot": 0},
    ]
    data_dir = make_dir(
        bot_sessions=sessions, segments=[{"originating_direction_type": "outbound"}]
    )
    assert values(reports.bot_containment_rates(spark, data_dir)) == [
        (MARCH, "CL", "voice", 4, 2, 1, 0.5, 0.25)
    ]


def test_bot_escalation_routes(spark, make_dir):
    sessions = [
        {"is_has_queue": 1},
        {
            "is_has_queue": 1,
            "intent_type": "earlier",
            START_TIME_COLUMN: datetime(2025, 1, 1),
        },
        {"intent_type": "contained", START_TIME_COLUMN: datetime(2025, 6, 1)},
        {"is_has_queue": 1, "conversation_id": "no legs"},
    ]
    legs = [
        *({"queue_name": queue} for queue in "BAA"),
        {"queue_name": None, "talk_time_second": 900},
    ]
    result = reports.bot_escalation_routes(
        spark, make_dir(bot_sessions=sessions, segments=legs)
    )
    assert values(result) == [("refund", None, 1, 0, 0.5), ("refund", "A", 1, 120, 0.5)]


def test_queue_volume_spikes(spark, make_dir):
    volumes = {
        MARCH: 28,
        MARCH + timedelta(28): 4,
        MARCH + timedelta(29): 3,
        MARCH + timedelta(90): 2,
    }
    legs = [
        {"conversation_date": day, "conversation_id": str(n)}
        for day, count in volumes.items()
        for n in range(count)
    ]
    assert values(reports.queue_volume_spikes(spark, make_dir(segments=legs * 2))) == [
        ("Q1", MARCH, 28, 0, None),
        ("Q1", MARCH + timedelta(29), 3, pytest.approx(1 / 7), pytest.approx(21)),
    ]


def test_frequent_ticket_tag_sets(spark, make_dir):
    ticket_tags = [
        ("1", "B a"),
        ("1", "c  a"),
        ("2", "a b"),
        ("3", "c b"),
        ("4", None),
        (None, "a c"),
    ]
    data_dir = make_dir(
        claims=[{"ticket_id": ticket, "tag_list": tags} for ticket, tags in ticket_tags]
    )
    assert values(reports.frequent_ticket_tag_sets(spark, data_dir)) == [
        ("a b", 2, 2, 0.5),
        ("b c", 2, 2, 0.5),
    ]


def test_claim_exclusion_funnel(spark, make_dir):
    claims = [
        {},
        {"tag_list": None},
        {"tag_list": "monoquebrado", "agent_name": "system agent"},
    ]
    claims += [{"created_dt": datetime(2023, 12, 31)}, {"solved_dt": None}]
    assert values(audits.claim_exclusion_funnel(spark, make_dir(claims=claims))) == [
        (1, 1, 0, 1, 1, 4),
        (2, 2, 1, 2, 1, 2),
        (3, 1, 0, 0, 0, 2),
        (4, 0, 0, 0, 0, 2),
        (5, 0, 0, 0, 0, 2),
        (6, 1, 1, 1, 1, 1),
        (7, 0, 0, 0, 0, 1),
    ]


def test_interaction_id_audit(spark, make_dir):
    data_dir = make_dir(
        segments=[{}, {"conversation_id": "alone", "queue_name": "Q2"}],
        bot_sessions=[{}, {}, {"channel_type": "message"}],
        claims=[{"ticket_id": "c1"}],
        queue_country=[{}, {}],
    )
    assert values(audits.interaction_id_audit(spark, data_dir)) == [
        ("c1", 6, 2, 1, 1, 2)
    ]


def test_market_origin_audit(spark, make_dir):
    data_dir = make_dir(
        segments=[
            {},
            {"conversation_id": "c2"},
            {"conversation_id": "c3", "queue_name": "unlisted"},
        ],
        bot_sessions=[
            {"market_code": "BR"},
            {"conversation_id": "c4", "market_code": ""},
        ],
        claims=[{"language_name": "PT-BR"}],
        queue_country=[{}],
    )
    assert values(audits.market_origin_audit(spark, data_dir)) == [
        (MARCH, "BR", "bot_session", 1),
        (MARCH, "BR", "ticket_language", 1),
        (MARCH, "CL", "queue_country", 1),
        (MARCH, "SSC", "default", 1),
        (MARCH, "SSC", "empty_code", 1),
    ]


def test_find_tables_for_request(spark, make_dir):
    names = ["casos voz", "llamadas voz", "ventas web"]
    data_dir = make_dir(
        table_metadata=[{"id": id, "short_name": name} for id, name in enumerate(names)]
    )
    # For average-length entries with a term frequency of 1, the score is the sum of the matched terms' IDFs.
    rare_idf = math.log(1 + 2.5 / 1.5)
    common_idf = math.log(1 + 1.5 / 2.5)
    actual = values(
        find_tables_for_request(spark, data_dir, "LLAMADAS de vóz"),
        "rank",
        "id",
        "score",
    )
    assert actual == [
        (1, 1, pytest.approx(rare_idf + common_idf)),
        (2, 0, pytest.approx(common_idf)),
    ]


def test_stream_ticket_state(spark, make_dir):
    first = datetime(2025, 3, 1)
    last = datetime(2025, 3, 2)
    claims = [
        {
            "created_dt": last,
            "claim_ai_typification": "B",
            "solved_dt": None,
            "agent_group_name": None,
        },
        {"created_dt": last, "claim_ai_typification": "C"},
        {
            "created_dt": first,
            "claim_ai_typification": "Z",
            "claim_ai_subtypification": "s",
            "agent_group_name": "A",
        },
        {"created_dt": None, "agent_group_name": "ignored"},
    ]
    result = stream_ticket_state(spark, make_dir(claims=claims))
    assert values(result) == [("t1", first, last, ["A", "Team"], "C", "s", True)]
