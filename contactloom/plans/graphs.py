"""Graph algorithms implemented as iterative joins. Each runs to convergence, staging its state on every pass."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when, xxhash64

from contactloom.functions.aggregates import first_by
from contactloom.plans.joins import fan_out_join, hot_keys, salted_join, union_by_name
from contactloom.plans.staging import stage, stage_and_count, stage_and_measure

RANK_STEPS_PER_PASS = 6


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of every ``node`` that has an edge to another node. Edges are undirected.

    Uses randomised contraction: on each pass, every node merges into the lowest-hashing node among itself and
    its neighbours. The graph shrinks by a constant fraction in expectation, so even a long chain takes a
    logarithmic number of passes (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    Each component is identified by one of its nodes.
    """
    edges, num_edges = stage_and_count(_symmetrize_edges(edges), "component-links")
    mappings = []
    while num_edges:
        mappings.append(
            stage(_min_hash_neighbours(edges, seed=len(mappings)), "component-merges")
        )
        edges, num_edges = stage_and_count(
            _contract_edges(edges, mappings[-1]), "component-links"
        )

    components = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        final_labels = components.selectExpr("node AS component", "component AS final")
        resolved = salted_join(mapping, final_labels, "component", "left")
        components = resolved.select(
            "node", coalesce("final", "component").alias("component")
        )
    return components


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    both_directions = expr(
        "stack(2, source, target, target, source) AS (source, target)"
    )
    return edges.filter("source != target").select(both_directions).distinct()


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(column: str) -> Column:
        return xxhash64(lit(seed), column)

    min_endpoint = when(
        hash_node("target") < hash_node("source"), col("target")
    ).otherwise(col("source"))
    candidates = edges.select(col("source").alias("node"), min_endpoint.alias("offer"))
    return candidates.groupBy("node").agg(
        first_by("offer", hash_node("offer")).alias("component")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    hot_nodes = hot_keys(edges, "source")
    relabelled = edges.filter("source < target")
    for endpoint in ("source", "target"):
        joined = salted_join(
            relabelled.withColumnRenamed(endpoint, "node"),
            mapping,
            "node",
            "inner",
            hot_nodes,
        )
        relabelled = joined.drop("node").withColumnRenamed("component", endpoint)
    return _symmetrize_edges(relabelled)


def shortest_hops(edges: DataFrame) -> DataFrame:
    """Return the shortest directed path length, in ``hops``, from each ``source`` to every other reachable ``target``.

    Uses path doubling: once all pairs within *k* hops are known, those exactly *k* apart are extended by every
    known pair, which finds all pairs within *2k*. The number of passes is therefore logarithmic in the depth.
    """
    direct_paths = (
        edges.filter("source != target").distinct().withColumn("hops", lit(1))
    )
    paths_by_pass = [stage(direct_paths, "hops")]
    for iteration in count():
        max_hops = 2**iteration
        known_paths = union_by_name(*paths_by_pass)
        frontier = (
            paths_by_pass[-1]
            .filter(col("hops") == max_hops)
            .selectExpr("source", "target AS via")
        )
        new_paths = (
            fan_out_join(
                frontier, known_paths.withColumnRenamed("source", "via"), "via"
            )
            .filter("source != target")
            .groupBy("source", "target")
            .agg((F.min("hops") + max_hops).alias("hops"))
            .join(known_paths, ["source", "target"], "left_anti")
        )
        new_paths, metrics = stage_and_measure(new_paths, "hops", longest=F.max("hops"))
        paths_by_pass.append(new_paths)
        if metrics["longest"] != 2 * max_hops:
            return union_by_name(*paths_by_pass)


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the weighted PageRank ``score``, ``inflow`` and ``outflow`` of every ``node``.

    Edges have a ``source``, a ``target`` and a positive ``weight``. A dangling node (no outgoing edges)
    distributes its score evenly across all nodes. That contribution and the teleport term are the same for every
    node, so each pass rescales the scores to make the two sum to 1, and its steps need no global aggregation.
    The loop ends when a step changes the scores, normalized to sum to 1, by less than ``tolerance`` in L1 norm.
    """
    edges = stage(edges, "rank-links")
    endpoints = union_by_name(
        edges.selectExpr("target AS node", "weight AS inflow", "0 AS outflow"),
        edges.selectExpr("source AS node", "0 AS inflow", "weight AS outflow"),
    )
    flows = endpoints.groupBy("node").agg(
        F.sum("inflow").alias("inflow"), F.sum("outflow").alias("outflow")
    )
    nodes, num_nodes = stage_and_count(flows, "rank-nodes")
    if not num_nodes:
        return nodes.withColumn("score", lit(0.0))

    outgoing = salted_join(
        edges.withColumnRenamed("source", "node"), nodes, "node", "inner"
    )
    # A zero-weight self-loop keeps each node in the result and carries its previous score.
    transitions = union_by_name(
        outgoing.select(
            "node", "target", (damping * col("weight") / col("outflow")).alias("share")
        ),
        nodes.selectExpr(
            "node", "node AS target", "0D AS share", "outflow > 0 AS passes_on"
        ),
    )
    transitions = stage(transitions, "rank-shares")

    scores = nodes.select("node", lit(1 / (1 - damping)).alias("score"))
    while True:
        for _ in range(RANK_STEPS_PER_PASS):
            scores = _rank_step(transitions, scores)
        scores, metrics = stage_and_measure(
            scores,
            "rank-scores",
            total=F.sum("score"),
            passed_on=expr("sum(if(passes_on, score, 0))"),
            moved=expr("sum(abs(score - last_score))"),
        )
        if metrics["moved"] < tolerance * metrics["total"]:
            return nodes.join(
                scores.select("node", (col("score") / metrics["total"]).alias("score")),
                "node",
            )
        base_score = (metrics["total"] - damping * metrics["passed_on"]) / num_nodes
        scores = scores.withColumn("score", col("score") / base_score)


def _rank_step(transitions: DataFrame, scores: DataFrame) -> DataFrame:
    contributions = transitions.join(scores.select("node", "score"), "node").groupBy(
        col("target").alias("node")
    )
    return contributions.agg(
        expr("1 + sum(share * score) AS score"),
        expr("max(score) FILTER (WHERE passes_on IS NOT NULL) AS last_score"),
        expr("max(passes_on) AS passes_on"),
    )
