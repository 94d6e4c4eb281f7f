"""Connect similar members within groups of any size, without materializing all pairs.

A task processes one bounded-size *block* at a time and returns its spanning forest. Most groups fit in one
block. An oversized group is hash-partitioned into blocks with a few *anchor* members replicated to each, which
connects a large cluster of near-duplicates in linear time. Members left outside the group's largest component
are *residual*. Each block of residual members is then paired with every other block, so no connection is missed.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_remove,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    min_by,
    octet_length,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from contactloom.plans.joins import lookup_join
from contactloom.plans.staging import stage, stage_and_count

BLOCK_ROWS = 128
BLOCK_BYTES = 4 * 1024 * 1024
ANCHORS = 4
OUTPUT_ROWS = 10_000
FOREST_SCHEMA = "group long, block long, node long, load double, root long"
FOREST_DTYPE = np.dtype(
    [("group", "i8"), ("block", "i8"), ("node", "i8"), ("load", "f8"), ("root", "i8")]
)

# Takes a block's payloads and returns a similarity predicate that compares one member with an array of others.
Comparer = Callable[[list[bytes]], Callable[[int, np.ndarray], np.ndarray]]


def build_spanning_edges(
    members_df: DataFrame, comparer: Comparer, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return (``source``, ``target``) edges with the same connected components as each group's similar pairs.

    ``members_df`` has long ``group`` and ``node`` columns, which form a unique key, and a binary ``payload``.
    """
    load = greatest(octet_length("payload") / BLOCK_BYTES, lit(1 / block_rows))
    members_df = stage(members_df.withColumn("load", load), "members")
    anchors = array(
        *(min_by("node", xxhash64(lit(seed), "node")) for seed in range(ANCHORS))
    )
    sizes_df = members_df.groupBy("group").agg(
        ceil(F.sum("load")).alias("blocks"), anchors.alias("anchors")
    )
    oversized_df, oversized_count = stage_and_count(
        sizes_df.filter("blocks > 1"), "crowds"
    )

    is_anchor = array_contains("anchors", col("node"))
    n_blocks = coalesce("blocks", lit(1))
    block_ids = when(is_anchor, sequence(lit(0), n_blocks - 1)).otherwise(
        array(_assign_block(n_blocks))
    )
    assigned_df = lookup_join(members_df, oversized_df, "group", "left").withColumns(
        {"block": explode(block_ids), "leads": is_anchor}
    )
    forests_df = _build_block_forests(assigned_df, comparer)
    if oversized_count:
        forests_df = stage(forests_df, "forests")
        # Anchors appear in every block, so use only the component from their hash-assigned block.
        components_df = lookup_join(forests_df, oversized_df, "group").filter(
            col("block") == _assign_block(n_blocks)
        )
        unresolved_df, unresolved_count = stage_and_count(
            _find_unresolved_groups(components_df), "unsettled-crowds"
        )
        if unresolved_count:
            labeled_df = lookup_join(
                components_df.select("group", "node", "root"), unresolved_df, "group"
            )
            forests_df = forests_df.unionByName(
                _build_block_forests(
                    _build_block_pairs(members_df.join(labeled_df, ["group", "node"])),
                    comparer,
                )
            )
    return forests_df.selectExpr("node AS source", "root AS target").filter(
        "source != target"
    )


def _assign_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("group", "node"), n_blocks)


def _find_unresolved_groups(components_df: DataFrame) -> DataFrame:
    """Return the oversized groups that still have multiple components.

    ``biggest`` is the largest component's root, ``firm`` its block count, and ``loose`` the residual block count.
    """
    largest = F.max(struct("load", "root"))
    loads_by_group = (
        components_df.groupBy("group", "root")
        .agg(F.sum("load").alias("load"))
        .groupBy("group")
    )
    return loads_by_group.agg(
        largest["root"].alias("biggest"),
        ceil(largest["load"]).alias("firm"),
        ceil(F.sum("load") - largest["load"]).alias("loose"),
    ).filter("loose > 0")


def _build_block_pairs(members_df: DataFrame) -> DataFrame:
    """Assign members to block pairs that include at least one residual block. Residual blocks are numbered first."""
    is_residual = col("root") != col("biggest")
    residual_blocks = col("loose")
    main_blocks = col("firm")
    block_id = when(is_residual, _assign_block(residual_blocks)).otherwise(
        residual_blocks + _assign_block(main_blocks)
    )
    other_ids = array_remove(
        sequence(
            lit(0),
            when(is_residual, residual_blocks + main_blocks).otherwise(residual_blocks)
            - 1,
        ),
        block_id,
    )
    pair_ids = transform(
        other_ids,
        lambda other_id: greatest(block_id, other_id) * residual_blocks
        + least(block_id, other_id),
    )
    return members_df.withColumns({"block": explode(pair_ids), "leads": ~is_residual})


def _build_block_forests(assigned_df: DataFrame, comparer: Comparer) -> DataFrame:
    """Find each member's component ``root`` within each ``block``, preferring members with ``leads`` set as roots."""
    blocks_df = assigned_df.repartition("group", "block").sortWithinPartitions(
        "group", "block", desc("leads"), "node"
    )
    return blocks_df.select(*FOREST_DTYPE.names[:-1], "payload").mapInArrow(
        partial(_connect_blocks, comparer), FOREST_SCHEMA
    )


def _connect_blocks(
    comparer: Comparer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_forest_rows() -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for _, block in groupby(rows, key=lambda row: row[:2]):
            groups, block_ids, nodes, loads, payloads = zip(*block)
            roots = (
                _find_component_roots(len(nodes), comparer(list(payloads)))
                if len(nodes) > 1
                else [0]
            )
            yield from zip(
                groups, block_ids, nodes, loads, (nodes[root] for root in roots)
            )

    forest_rows = iter_forest_rows()
    while len(chunk := np.fromiter(islice(forest_rows, OUTPUT_ROWS), FOREST_DTYPE)):
        yield pa.record_batch({name: chunk[name] for name in FOREST_DTYPE.names})


def _find_component_roots(
    n_nodes: int, is_similar: Callable[[int, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return the lowest index in each node's connected component. Nodes are only compared with unvisited nodes."""
    roots = np.arange(n_nodes)
    unvisited = np.arange(n_nodes)
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            is_neighbor = is_similar(frontier.pop(), unvisited)
            roots[unvisited[is_neighbor]] = root
            frontier += unvisited[is_neighbor].tolist()
            unvisited = unvisited[~is_neighbor]
    return roots
