"""Connected components of the duplicate graph, in as few iterations as its size allows.

In each iteration, every task computes the local components of a bounded partition of the edges, and each
node is merged into the lowest-hash node it is connected to in any partition. This contracts the graph at
least as much as ``plans.graphs.connected_components``, so the iteration count is logarithmic at worst.
The final iteration is the one in which the remaining edges fit in a single partition.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, min_by

from contactloom.llm.hashing import mix64
from contactloom.plans.joins import salted_join
from contactloom.plans.staging import stage, stage_and_count

LINKS_PER_TASK = 1_000_000
CANDIDATE_LABEL_SCHEMA = "node long, component long, rank long"


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of every ``node`` that has an edge to another node.

    Node IDs are longs, and each component is labelled with the ID of one of its nodes.
    """
    label_maps, num_partitions = [], 0
    while num_partitions != 1:
        canonical_edges = edges.selectExpr(
            "least(source, target) AS source", "greatest(source, target) AS target"
        )
        edges, num_edges = stage_and_count(
            canonical_edges.filter("source != target").distinct(), "component-links"
        )
        num_partitions = max(math.ceil(num_edges / LINKS_PER_TASK), 1)
        candidates = edges.repartition(num_partitions).mapInArrow(
            partial(_propose_component_labels, len(label_maps)), CANDIDATE_LABEL_SCHEMA
        )
        labels = candidates.groupBy("node").agg(
            min_by("component", "rank").alias("component")
        )
        label_maps.append(stage(labels, "component-merges"))
        for endpoint in ("source", "target") if num_partitions > 1 else ():
            labelled_edges = salted_join(
                edges.withColumnRenamed(endpoint, "node"),
                label_maps[-1],
                "node",
                "inner",
            )
            edges = labelled_edges.drop("node").withColumnRenamed("component", endpoint)

    components = label_maps.pop()
    for label_map in reversed(label_maps):
        resolved = salted_join(
            label_map, components.toDF("component", "final"), "component", "left"
        )
        components = stage(
            resolved.select("node", coalesce("final", "component").alias("component")),
            "components",
        )
    return components


def _propose_component_labels(
    seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    edges = np.hstack(
        [np.empty((2, 0), np.int64), *(np.array(batch.columns) for batch in batches)]
    )
    ranks, first_indices, indexed_edges = np.unique(
        mix64(mix64(edges.view(np.uint64)) + seed).view(np.int64),
        return_index=True,
        return_inverse=True,
    )
    nodes = edges.ravel()[first_indices]
    roots = _find_component_roots(len(ranks), indexed_edges)
    yield pa.record_batch(
        {"node": nodes, "component": nodes[roots], "rank": ranks[roots]}
    )


def _find_component_roots(size: int, edges: np.ndarray) -> np.ndarray:
    """Return each node's root using vectorised union-find.

    Attach each root to its lowest neighbouring root and compress paths until no edge connects two trees.
    """
    roots = np.arange(size)
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return roots
