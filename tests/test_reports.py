"""Brute-force checks for reports with no SQL equivalent, and boundary cases for the other reports."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import combinations

import pytest

from contactloom.audits.queries import suggest_queue_matches
from contactloom.operators.bots import START_TIME_COLUMN
from contactloom.reports import audience, queries, workforce
from contactloom.sources.tables import Sources
from tests.support import edit_distance, records, source_rows, values

MORNING = datetime(2025, 3, 10, 9)


def identified_customer_sessions(data_dir: str) -> list[dict]:
    return [
        row
        for row in source_rows(data_dir, "bot_sessions")
        if row["customer_id"] not in (None, "ANONYMOUS")
    ]


def make_sessions(*offsets: timedelta) -> list[dict]:
    return [
        {"conversation_id": f"c{i}", START_TIME_COLUMN: MORNING + offset}
        for i, offset in enumerate(offsets)
    ]


@pytest.fixture(params=["small_dir", "messy_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_identity_groups(spark, data_dir):
    entities_by_customer = defaultdict(set)
    customers_by_entity = defaultdict(set)
    for row in identified_customer_sessions(data_dir):
        entities_by_customer[row["customer_id"]] |= {row["entity_id"]} - {None}
        customers_by_entity[row["entity_id"]].add(row["customer_id"])
    expected = {}
    for customer in sorted(entities_by_customer):
        if customer not in expected:
            members, entities = [customer], set()
            for member in members:
                members += {
                    neighbor
                    for entity in entities_by_customer[member] - entities
                    for neighbor in customers_by_entity[entity]
                } - set(members)
                entities |= entities_by_customer[member]
            expected |= {
                member: (member, customer, len(members), len(entities))
                for member in members
            }
    assert values(queries.customer_identity_groups(spark, data_dir)) == sorted(
        expected.values()
    )


def test_distinct_customer_estimates(spark, data_dir, store):
    customers = defaultdict(list)
    for row in identified_customer_sessions(data_dir):
        if row[START_TIME_COLUMN]:
            month = row[START_TIME_COLUMN].date().replace(day=1)
            market = row["market_code"]
            for group in [
                (month, market, 0),
                (month, None, 1),
                (None, market, 2),
                (None, None, 3),
            ]:
                customers[group].append(row["customer_id"])
    estimates = values(queries.approx_distinct_customers(spark, data_dir, store))
    assert Counter(row[:3] for row in estimates) == Counter(customers.keys())
    for *group, sessions, estimate in estimates:
        assert sessions == len(customers[tuple(group)])
        assert estimate == pytest.approx(
            len(set(customers[tuple(group)])), rel=0.05, abs=2
        )
    assert (
        values(
            audience.estimate_distinct_customers(
                store.tables["customer_sketches"].read()
            )
        )
        == estimates
    )


def test_intent_overlap_estimates(spark, data_dir):
    customers = defaultdict(set)
    for row in identified_customer_sessions(data_dir):
        customers[row["intent_type"]].add(row["customer_id"])
    estimates = values(queries.approx_intent_overlap(spark, data_dir))
    assert [row[:2] for row in estimates] == list(
        combinations(sorted(customers.keys() - {None}), 2)
    )
    for a, b, union_size, intersection_size in estimates:
        exact = len(customers[a] | customers[b]), len(customers[a] & customers[b])
        assert (union_size, intersection_size) == pytest.approx(
            exact, abs=max(2, 0.04 * exact[0])
        )


def test_saturated_sketches_stay_within_error_bounds(spark):
    sessions = spark.range(1_200_000, numPartitions=8).selectExpr(
        "string(id div 2) AS customer_id",
        "if(id % 2 = 0 AND id < 800000 OR id < 400000, 'a', 'b') AS intent_type",
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 999 = 1 THEN 'above' WHEN id % 2100 = 2 THEN 'below' "
        "ELSE string(id) END AS entity_id",
        f"TIMESTAMP_NTZ '2025-01-01' AS {START_TIME_COLUMN}",
        "'CL' AS market_code",
    )
    [(_, _, union_size, intersection_size)] = values(
        audience.estimate_intent_overlap(sessions)
    )
    assert (union_size, intersection_size) == pytest.approx(
        (600_000, 200_000), abs=24_000
    )
    distinct_counts = values(
        audience.estimate_distinct_customers(audience.customer_sketches(sessions)),
        "customers",
    )
    assert distinct_counts == pytest.approx([600_000] * 4, rel=0.05)
    callers = dict(
        values(audience.find_frequent_callers(sessions), "entity_id", "sessions")
    )
    assert callers == pytest.approx({"hot": 400_000, "above": 1202}, abs=600)


def test_frequent_callers(spark, data_dir):
    counts = Counter(
        row["entity_id"]
        for row in source_rows(data_dir, "bot_sessions")
        if row["entity_id"] is not None
    )
    total = counts.total()
    estimates = values(queries.approx_frequent_callers(spark, data_dir))
    assert {entity for entity, _, _ in estimates} >= {
        entity for entity, count in counts.items() if count > total / 1000
    }
    for entity, sessions, total_sessions in estimates:
        assert (
            counts[entity] >= total / 2000
            and abs(sessions - counts[entity]) <= total / 2000
            and total_sessions == total
        )


def test_handle_time_quantile_estimates(spark, data_dir):
    times_by_queue = defaultdict(list)
    for leg in source_rows(data_dir, "segments"):
        if leg["talk_time_second"] is not None:
            times_by_queue[leg["queue_name"]].append(
                leg["talk_time_second"] + (leg["held_time_second"] or 0)
            )
    estimates = records(queries.approx_handle_time_quantiles(spark, data_dir))
    assert len(estimates) == len(times_by_queue)
    for row in estimates:
        sorted_times = sorted(times_by_queue[row["queue_name"]])
        leg_count = row["legs"]
        assert (leg_count, row["max_handle"]) == (len(sorted_times), sorted_times[-1])
        for column, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            min_rank = math.floor(leg_count * (quantile - 0.005))
            max_rank = math.ceil(leg_count * (quantile + 0.005))
            assert row[column] in sorted_times[max(min_rank - 1, 0) : max_rank]


def test_review_sample_is_deterministic_and_weights_sum_to_population(spark, data_dir):
    strata = defaultdict(set)
    for leg in source_rows(data_dir, "segments"):
        if None not in (
            leg["conversation_id"],
            leg["factory_name"],
            leg["conversation_date"],
        ):
            strata[leg["factory_name"], leg["conversation_date"].replace(day=1)].add(
                leg["conversation_id"]
            )
    sample = values(queries.quality_review_sample(spark, data_dir))
    for stratum, members in strata.items():
        ranks, sampled_ids, populations, weights = zip(
            *(row[2:] for row in sample if row[:2] == stratum)
        )
        assert ranks == tuple(range(1, min(20, len(members)) + 1)) and len(
            members & set(sampled_ids)
        ) == len(ranks)
        assert set(populations) == {len(members)} and sum(weights) == pytest.approx(
            len(members)
        )
    assert (
        values(
            workforce.sample_for_review(
                Sources(spark, data_dir)["segments"].repartition(3)
            )
        )
        == sample
    )


def test_review_sample_is_not_biased_by_leg_count(spark, make_dir):
    ids = ["long"] * 9 + ["short"]
    legs = [
        {"factory_name": f"vendor {i}", "conversation_id": id}
        for i in range(400)
        for id in ids
    ]
    sample_df = workforce.sample_for_review(
        Sources(spark, make_dir(segments=legs))["segments"], per_stratum=1
    )
    assert values(sample_df, "conversation_id").count("long") == pytest.approx(
        200, abs=40
    )


def test_transfer_edges_point_to_queue_of_longest_leg(spark, make_dir):
    legs = [
        {"queue_name": "main", "talk_time_second": 90},
        {"queue_name": "a"},
        {"queue_name": "b"},
    ]
    ranked = values(queries.queue_transfer_rank(spark, make_dir(segments=legs)))
    source_rank = pytest.approx(1 / 4.7)
    target_rank = pytest.approx(2.7 / 4.7)
    assert ranked == [
        ("a", 0, 1, source_rank),
        ("b", 0, 1, source_rank),
        ("main", 2, 0, target_rank),
    ]


def test_queue_suggestions_include_all_ties_at_min_edit_distance(spark, make_dir):
    names = ["VENTAS", "ventas", "ventas ", "VENTA", "AÑOS", "ZZZZZZ", " ", None]
    known_names = ["VENTAS ", "VENTAS", "RENTA", "VENTANA", "ANOS", "", None]
    data_dir = make_dir(
        segments=[{"queue_name": n} for n in names],
        skills=[{"nombre_de_cola": n} for n in known_names],
    )
    assert values(suggest_queue_matches(spark, data_dir)) == [
        ("AÑOS", "ANOS", 1, 1),
        ("VENTA", "RENTA", 1, 1),
        ("VENTA", "VENTAS", 1, 1),
        ("ZZZZZZ", None, None, 1),
        ("ventas", "VENTAS", 0, 2),
    ]


def test_queue_suggestions_match_brute_force(spark, messy_dir):
    known_names = {
        (row["nombre_de_cola"] or "").strip()
        for row in source_rows(messy_dir, "skills")
    } - {""}
    leg_counts = Counter(
        (row["queue_name"] or "").strip() for row in source_rows(messy_dir, "segments")
    )
    expected = Counter()
    for queue in leg_counts.keys() - known_names - {""}:
        distances = {
            name: edit_distance(queue.upper(), name.upper()) for name in known_names
        }
        min_distance = min(distances.values())
        nearest = [
            (name, min_distance)
            for name, distance in distances.items()
            if distance == min_distance <= 2
        ]
        expected.update(
            (queue, name, distance, leg_counts[queue])
            for name, distance in nearest or [(None, None)]
        )
    assert (
        expected
        and Counter(values(suggest_queue_matches(spark, messy_dir))) == expected
    )


def test_gap_of_exactly_one_day_continues_episode(spark, make_dir):
    sessions = make_sessions(
        timedelta(0), timedelta(days=1), timedelta(days=2, microseconds=1)
    )
    episodes = queries.customer_episodes(spark, make_dir(bot_sessions=sessions))
    assert values(episodes, "episode_no", "contacts") == [(1, 2), (2, 1)]


def test_simultaneous_contacts_are_not_counted_as_repeats(spark, make_dir):
    sessions = make_sessions(
        timedelta(0),
        timedelta(0),
        timedelta(days=7),
        timedelta(days=14, microseconds=1),
    )
    rates = queries.repeat_contact_rates(spark, make_dir(bot_sessions=sessions))
    assert values(rates) == [(date(2025, 3, 1), False, 4, 2, 0.5, 168.0)]


def test_ticket_backlog_merges_overlapping_intervals_and_excludes_gaps(spark, make_dir):
    intervals = [(0, 2), (1, 3), (5, None), (6, 4)]
    claims = [
        {
            "created_dt": MORNING + timedelta(a),
            "solved_dt": b and MORNING + timedelta(b),
        }
        for a, b in intervals
    ]
    daily_rows = values(queries.ticket_daily_backlog(spark, make_dir(claims=claims)))
    backlog = [tuple(counts) for day, *counts in daily_rows if day >= MORNING.date()]
    assert backlog[:14] == [
        (1, 0, 1),
        (1, 0, 0),
        (1, 0, 0),
        (0, 0, 0),
        (0, 0, 0),
        *[(1, 0, 0)] * 8,
        (1, 1, 0),
    ]
