"""Near-duplicate document detection with HyperMinHash LSH banding and exact verification.

1. Sketch every document in one scan. Documents with identical shingle sets collapse into one node.
2. Bucket nodes by band key. Similar sets share many bands, so each node can skip its few largest
   buckets, which are dominated by boilerplate.
3. Within buckets, connect nodes into candidate components using collision-corrected Jaccard estimates.
4. Within candidate components, verify edges on the full shingle sets. Only these texts are shuffled.

Steps 3 and 4 keep spanning forests instead of all pairs, and apply no size caps. A pair exactly at the threshold
is missed with a probability on the order of ``miss_chance``, and there are no false positives. A set, bucket or
group may be heavily skewed, so each join on one of these is either a size-checked broadcast or salted.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnull,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
)

from contactloom.llm import hyperminhash
from contactloom.llm.columns import document_join_condition, text_hash
from contactloom.llm.components import find_connected_components
from contactloom.llm.hyperminhash import BANDS, BUCKETS, ShingleSets
from contactloom.llm.spanning import BLOCK_ROWS, build_spanning_edges
from contactloom.llm.texts import Texts, to_binary_array, to_list_array, apply_text_udf
from contactloom.plans.joins import broadcast_if_small, lookup_join
from contactloom.plans.staging import stage

SKETCH_DTYPE = np.dtype([("size", "<i8"), ("registers", "<u2", BUCKETS)])


@dataclass(frozen=True)
class SimilaritySettings:
    """Settings for matching documents whose word shingles have a Jaccard similarity of at least ``min_percent``."""

    shingle_words: int = 5
    min_percent: int = 80
    miss_chance: float = 1e-6
    # Maximum number of documents compared in one block. Affects the execution plan, not the results.
    block_rows: int = BLOCK_ROWS


def find_near_duplicates(
    documents: DataFrame, likeness: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Assign each input row to a near-duplicate group.

    Returns ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``text_hash``. ``component_id`` is the
    smallest id in the connected component, and one row with that id is marked ``kept``. Words are split on
    ASCII whitespace, with A to Z lowercased. Null texts and texts without words never match. Duplicate rows
    are treated like any other copies, null ids sort last, and empty input gives empty output.
    """
    sketched_docs = _sketch_documents(documents, likeness.shingle_words)
    nodes = sketched_docs.filter("row = node AND n_shingles > 0")
    similarity = likeness.min_percent / 100

    buckets = _assign_lsh_buckets(
        nodes, hyperminhash.min_shared_bands(similarity, likeness.miss_chance)
    )
    sketches = buckets.join(nodes.selectExpr("node", "sketch AS payload"), "node")
    sketches = sketches.select(explode("groups").alias("group"), "node", "payload")
    candidate_edges = build_spanning_edges(
        sketches, partial(_compare_sketches, similarity), likeness.block_rows
    )

    candidates = find_connected_components(candidate_edges).join(
        nodes.select("node", "doc_id", "text_hash"), "node"
    )
    candidates = broadcast_if_small(stage(candidates, "neighbourhoods"))
    texts = documents.select("doc_id", "text")
    texts = texts.join(candidates, document_join_condition(texts, candidates))
    texts = texts.selectExpr(
        "component AS group", "node", "CAST(text AS binary) AS payload"
    ).distinct()
    verified_edges = build_spanning_edges(
        texts, partial(_compare_sets, likeness), likeness.block_rows
    )
    return _assign_component_ids(
        sketched_docs, find_connected_components(verified_edges)
    )


def drop_near_duplicates(
    documents: DataFrame, likeness: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns."""
    grouped = find_near_duplicates(documents, likeness).groupBy("doc_id", "text_hash")
    keep_flags = grouped.agg(
        bool_or("kept").alias("one_stays"), bool_and("kept").alias("all_stay")
    )
    duplicates = stage(keep_flags.filter("NOT all_stay"), "duplicates")

    def join_documents(other: DataFrame, how: str) -> DataFrame:
        return documents.join(
            broadcast_if_small(other), document_join_condition(documents, other), how
        )

    deduplicated = join_documents(
        duplicates.filter("one_stays"), "left_semi"
    ).dropDuplicates(["doc_id", "text"])
    return join_documents(duplicates, "left_anti").union(deduplicated)


def _sketch_documents(documents: DataFrame, width: int) -> DataFrame:
    """Sketch each document and set ``node`` to the smallest ``row`` id with the same shingle set."""
    sketch_col = apply_text_udf(
        partial(_sketch_batch, width),
        "n_shingles long, fingerprint binary, sketch binary, bands array<long>",
    )
    sketches = documents.select(
        "doc_id", text_hash(documents).alias("text_hash"), sketch_col.alias("found")
    )
    row_id = monotonically_increasing_id().alias("row")
    sketches = stage(
        sketches.select(row_id, "doc_id", "text_hash", "found.*"), "sketches"
    )
    set_counts = (
        sketches.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(F.min("row").alias("node"), count("*").alias("n"))
    )
    duplicate_sets = stage(set_counts.filter("n > 1").drop("n"), "copied-sets")
    return lookup_join(sketches, duplicate_sets, "fingerprint", "left").withColumn(
        "node", coalesce("node", "row")
    )


def _sketch_batch(width: int, texts: Texts) -> dict:
    sets = ShingleSets.of(texts, width)
    row_offsets = np.arange(len(texts) + 1)
    sketches = np.empty(len(texts), SKETCH_DTYPE)
    sketches["size"], sketches["registers"] = sets.sizes, (
        registers := hyperminhash.sketch(sets)
    )
    return {
        "n_shingles": sets.sizes,
        "fingerprint": to_binary_array(sets.fingerprints().tobytes(), row_offsets * 16),
        "sketch": to_binary_array(
            sketches.tobytes(), row_offsets * SKETCH_DTYPE.itemsize
        ),
        "bands": to_list_array(
            hyperminhash.band_keys(registers).ravel(), row_offsets * BANDS
        ),
    }


def _assign_lsh_buckets(nodes: DataFrame, min_shared_bands: int) -> DataFrame:
    """Return the comparison ``groups`` for each ``node``.

    Buckets with the same smallest node form one group, so a near duplicate joins a few groups, not one per band.

    Each node drops its ``min_shared_bands - 1`` largest buckets. Two similar nodes share ``min_shared_bands``
    buckets and rank them in the same order, so both retain the smallest of these.
    """
    bands = nodes.select("node", explode("bands").alias("band"))
    bucket_sizes = bands.groupBy("band").agg(
        count("*").alias("size"), F.min("node").alias("group")
    )
    shared_buckets = stage(bucket_sizes.filter("size > 1"), "buckets")
    ranked_groups = sort_array(collect_list(struct("size", "group")), asc=False)[
        "group"
    ]
    groups = array_distinct(F.slice(ranked_groups, min_shared_bands, BANDS)).alias(
        "groups"
    )
    return (
        lookup_join(bands, shared_buckets, "band")
        .groupBy("node")
        .agg(groups)
        .filter(size("groups") > 0)
    )


def _compare_sketches(
    similarity: float, payloads: list[bytes]
) -> Callable[[int, np.ndarray], np.ndarray]:
    sketches = np.frombuffer(b"".join(payloads), SKETCH_DTYPE)
    lower_bound = hyperminhash.jaccard_lower_bound(similarity)
    registers = sketches["registers"]
    sizes = sketches["size"]

    def is_candidate(index: int, others: np.ndarray) -> np.ndarray:
        return (
            hyperminhash.estimate_jaccard(
                registers[index], sizes[index], registers[others], sizes[others]
            )
            >= lower_bound
        )

    return is_candidate


def _compare_sets(
    likeness: SimilaritySettings, payloads: list[bytes]
) -> Callable[[int, np.ndarray], np.ndarray]:
    sets = ShingleSets.of(Texts.of(pa.array(payloads)), likeness.shingle_words)
    (shingle_ids, unique_hashes), sizes = pd.factorize(sets.hashes), sets.sizes

    def is_match(index: int, others: np.ndarray) -> np.ndarray:
        membership = np.zeros(len(unique_hashes), np.int32)
        membership[shingle_ids[sets.bounds[index] : sets.bounds[index + 1]]] = 1
        intersection_sizes = np.add.reduceat(
            membership[shingle_ids], sets.bounds[:-1], dtype=np.int64
        )[others]
        return 100 * intersection_sizes >= likeness.min_percent * (
            sizes[index] + sizes[others] - intersection_sizes
        )

    return is_match


def _assign_component_ids(sketched_docs: DataFrame, components: DataFrame) -> DataFrame:
    members = lookup_join(sketched_docs, components, "node", "left")
    members = members.withColumn("component", coalesce("component", "node"))
    first_row = F.min(
        struct(isnull("doc_id").alias("nameless"), "doc_id", "text_hash", "row")
    ).alias("first")
    representatives = (
        members.groupBy("component")
        .agg(first_row, count("*").alias("rows"))
        .filter("rows > 1")
    )
    joined = lookup_join(
        members, stage(representatives, "group-names"), "component", "left"
    )
    return joined.select(
        "doc_id",
        "n_shingles",
        coalesce("first.doc_id", "doc_id").alias("component_id"),
        (coalesce("first.row", "row") == col("row")).alias("kept"),
        "text_hash",
    )
