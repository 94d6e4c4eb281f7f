"""Compare the distributed algorithms with brute-force implementations on small random inputs with a hot key."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, count, expr, floor, spark_partition_id, when

from contactloom.plans import copies, graphs, joins
from contactloom.plans.ordering import (
    Running,
    equal_width_buckets,
    range_stats,
    number_rows,
    with_next_row,
    with_running_aggregates,
)
from contactloom.plans.quantiles import exact_quantiles
from contactloom.plans.similarity import edit_distance_join
from contactloom.session import session_settings
from tests.support import (
    assert_same_rows,
    edit_distance,
    make_dataframe,
    records,
    values,
)

FORCE_SHUFFLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def skewed_key(rng: random.Random) -> str | None:
    return rng.choice(
        ["hot", "hot", None, f"k{rng.randrange(30)}", f"k{rng.randrange(30)}"]
    )


def largest_partition_share(df) -> float:
    sizes = values(df.groupBy(spark_partition_id()).count(), "count")
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "full"])
@pytest.mark.parametrize("hot", [["hot", None], [None]])
def test_salted_join_matches_unsalted_join(spark, how, hot):
    rng = random.Random(0)
    fact_df = make_dataframe(
        spark, [(skewed_key(rng), n % 3) for n in range(300)], "key string, a int"
    ).repartition(3)
    lookup_df = make_dataframe(
        spark,
        [(key, 1) for key in ("hot", None, "k1", "k2", "absent")],
        "key string, b int",
    )
    with session_settings(spark, FORCE_SHUFFLE_SETTINGS):
        assert_same_rows(
            joins.salted_join(fact_df, lookup_df, "key", how, hot),
            fact_df.join(lookup_df, "key", how),
        )


@pytest.mark.parametrize("hot_key", [-1, None])
def test_salted_join_detects_hot_key_and_reduces_skew(spark, hot_key):
    ids = spark.range(900_000, numPartitions=8)
    fact_df = ids.select(when(ids.id % 3 > 0, ids.id).otherwise(hot_key).alias("id"))
    lookup_df = spark.range(-1, 1000)
    assert joins.hot_keys(fact_df, "id") == [hot_key]
    with session_settings(spark, FORCE_SHUFFLE_SETTINGS):
        assert largest_partition_share(fact_df.join(lookup_df, "id", "full")) > 0.33
        assert (
            largest_partition_share(joins.salted_join(fact_df, lookup_df, "id", "full"))
            < 0.25
        )


def test_broadcast_hint_is_applied_only_to_small_tables(spark):
    small_df = spark.range(10)
    large_df = spark.range(10**9)
    assert joins.broadcast_if_small(large_df) is large_df
    assert joins.broadcast_if_small(small_df) is not small_df


@pytest.fixture(scope="module")
def events() -> list[tuple]:
    rng = random.Random(1)
    times = rng.sample(range(-200, 200), 250)
    return [(skewed_key(rng), time, rng.choice([None, *range(9)])) for time in times]


@pytest.mark.parametrize("stretch_width", [None, 1, 17])
def test_running_aggregates_span_bucket_boundaries(spark, events, stretch_width):
    value = col("value")
    result = with_running_aggregates(
        make_dataframe(spark, events, "key string, time int, value int"),
        ["key"],
        ["time"],
        stretch_width and floor(col("time") / stretch_width),
        total=Running("sum", value),
        highest=Running("max", value),
        lowest_ahead=Running("min", value, later=True),
    )
    expected = []
    for key, time, row_value in events:
        non_null = [(t, v) for k, t, v in events if k == key and v is not None]
        before = [v for t, v in non_null if t < time]
        after = [v for t, v in non_null if t > time]
        aggregates = (
            sum(before) if before else None,
            max(before, default=None),
            min(after, default=None),
        )
        expected.append(dict(zip(result.columns, (key, time, row_value, *aggregates))))
    assert_same_rows(result, expected)


def test_buckets_are_sized_for_one_task_despite_outlier_id(spark):
    assert equal_width_buckets("id", 0, 10**9, rows=1000) is None
    ids = spark.range(0, 10**9, 1000)
    [stats] = ids.union(spark.range(10**18, 10**18 + 1)).agg(range_stats("id")).first()
    sizes = values(ids.groupBy(equal_width_buckets("id", *stats)).count(), "count")
    assert len(sizes) in (10, 11) and max(sizes) == pytest.approx(100_000, rel=0.05)


def test_with_next_row_finds_successor_across_buckets(spark, events):
    df = make_dataframe(spark, events, "key string, time int, value int")
    actual = values(
        with_next_row(df, ["key"], ["time"], floor(df.time / 17)),
        "time",
        expr("next.time AS next"),
    )
    later_times = {
        time: [t for k, t, _ in events if k == key and t > time]
        for key, time, _ in events
    }
    expected = [(time, min(times, default=None)) for time, times in later_times.items()]
    assert actual == sorted(expected)


def test_number_rows_follows_sort_order_and_distributes_duplicates(spark):
    df = spark.range(9000, numPartitions=5).selectExpr(
        "if(id % 2 = 0, 'copy', nullif(string(id), '1')) AS text"
    )
    numbered_df = number_rows(df, ["text"], "row_no")
    assert values(numbered_df) == list(enumerate(values(df), start=1))
    assert largest_partition_share(numbered_df) < 0.25


def test_expand_copies_distributes_large_counts_across_partitions(spark):
    counts = {
        "hot": 40 * copies.COPIES_PER_BLOCK + 3,
        "edge": copies.COPIES_PER_BLOCK,
        None: 2,
        "one": 1,
    }
    expanded_df = copies.expand_copies(
        make_dataframe(spark, list(counts.items()), "key string, n bigint"), "n"
    )
    assert dict(values(expanded_df.groupBy("key").count())) == counts
    assert largest_partition_share(expanded_df) < 0.3


@pytest.mark.parametrize("range_width", [0.1, 1000])
def test_quantiles_are_exact(spark, range_width):
    rng = random.Random(2)
    samples = [
        (skewed_key(rng), rng.choice([None, 0.0, 5.0, -1.0, rng.gauss(50, 80)]))
        for _ in range(2000)
    ]
    samples += [("empty", None), ("single", 3.0)]
    probabilities = {"low": 0.0, "median": 0.5, "p90": 0.9, "high": 1.0}
    df = make_dataframe(spark, samples, "key string, value double")
    result = exact_quantiles(
        df, ["key"], "value", probabilities, range_width, n=count("*")
    )

    expected = []
    for key, row_count in Counter(key for key, _ in samples).items():
        non_null = [value for k, value in samples if k == key and value is not None]
        quantiles = {
            name: float(np.quantile(non_null, p)) if non_null else None
            for name, p in probabilities.items()
        }
        expected.append(
            {"key": key, "values": len(non_null), **quantiles, "n": row_count}
        )
    assert_same_rows(result, expected)


@pytest.mark.parametrize("limit", [1, 2, 3])
def test_edit_distance_join_matches_brute_force(spark, limit):
    rng = random.Random(limit)
    left_strings, right_strings = (
        {"".join(rng.choices("aÑ🔥", k=rng.randrange(11))) for _ in range(300)}
        for _ in range(2)
    )
    left = make_dataframe(spark, list(zip(left_strings)), "a string")
    right = make_dataframe(spark, list(zip(right_strings)), "b string")
    distances = (
        (a, b, edit_distance(a, b)) for a in left_strings for b in right_strings
    )
    expected = sorted(pair for pair in distances if pair[2] <= limit)
    assert values(edit_distance_join(left, left.a, right, right.b, limit)) == expected


def shortest_path_lengths(edges: list[tuple]) -> dict[int, dict[int, int]]:
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
    distances = {}
    for start in list(adjacency):
        hops, frontier = {start: 0}, [start]
        for node in frontier:
            for target in adjacency[node] - hops.keys():
                hops[target] = hops[node] + 1
                frontier.append(target)
        distances[start] = hops
    return distances


@pytest.fixture(scope="module")
def links() -> list[tuple]:
    """Return an edge list with a long chain, a hub, a cycle, a self-loop, a duplicate edge and random edges."""
    rng = random.Random(3)
    random_edges = [
        (rng.randrange(400, 500), rng.randrange(400, 500)) for _ in range(90)
    ]
    hub_edges = [(200, spoke) for spoke in range(201, 300)]
    return (
        [(n, n + 1) for n in range(70)]
        + hub_edges
        + [(301, 302), (302, 303), (303, 301), (310, 310), (0, 1)]
        + random_edges
    )


def test_connected_components(spark, links):
    components = defaultdict(set)
    for node, component in values(
        graphs.connected_components(
            make_dataframe(spark, links, "source int, target int")
        )
    ):
        components[component].add(node)
    distances = shortest_path_lengths(
        links + [(target, source) for source, target in links]
    )
    assert set(map(frozenset, components.values())) == {
        frozenset(hops) for hops in distances.values() if len(hops) > 1
    }
    assert all(component in nodes for component, nodes in components.items())


def test_shortest_hops(spark, links):
    distances = shortest_path_lengths(links)
    expected = sorted(
        (source, target, n)
        for source, hops in distances.items()
        for target, n in hops.items()
        if n
    )
    assert (
        values(
            graphs.shortest_hops(make_dataframe(spark, links, "source int, target int"))
        )
        == expected
    )


def test_page_rank_matches_exact_solution(spark, links):
    weighted_edges = [(source, target, 1 + source % 4) for source, target in links]
    ranks = records(
        graphs.page_rank(
            make_dataframe(
                spark, weighted_edges, "source int, target int, weight bigint"
            )
        )
    )
    node_index = {row["node"]: index for index, row in enumerate(ranks)}
    num_nodes = len(ranks)

    weights = np.zeros((num_nodes, num_nodes))
    for source, target, weight in weighted_edges:
        weights[node_index[target], node_index[source]] += weight
    outflow = weights.sum(axis=0)
    transition_matrix = np.where(
        outflow > 0, weights / np.maximum(outflow, 1), 1 / num_nodes
    )
    expected = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition_matrix,
        np.full(num_nodes, 0.15 / num_nodes),
    )
    assert [row["score"] for row in ranks] == pytest.approx(expected, rel=1e-7)
    assert [(row["inflow"], row["outflow"]) for row in ranks] == list(
        zip(weights.sum(axis=1), outflow)
    )
