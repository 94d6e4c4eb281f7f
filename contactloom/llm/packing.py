"""Pack documents into training sequences with hierarchical residual best-fit bin packing.

Only documents longer than a sequence are split. The chunks are hash-partitioned into groups of bounded size,
and each group is packed by best-fit decreasing. Nearly full bins are final. Underfull bins become the items
of the next level, where they are repacked in fewer groups, until the remainder is packed as a single group
or a level makes negligible progress. Only lengths are shuffled between levels; token ids are joined back once.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from contactloom.llm.texts import (
    to_binary_array,
    sizes_to_offsets,
    offsets_to_parent_indices,
    iter_text_slices,
)
from contactloom.llm.tokens import (
    ENCODING_BYTES,
    ID_TYPE,
    Encoder,
    Vocabulary,
    sanitize_utf8,
)
from contactloom.llm.workers import releasing_memory
from contactloom.plans.joins import union_by_name
from contactloom.plans.staging import stage_and_measure

# Stop when a level merges less than this fraction of the underfull bins, unless the remainder fits in one group.
MIN_GAIN = 0.01
PLACEMENT_SCHEMA = (
    "row long, length long, sequence_id long, offset long, free long, joined boolean"
)


def split_into_chunks(
    documents: DataFrame, vocabulary: Vocabulary, capacity: int = 4096
) -> DataFrame:
    """Tokenize each document, append the end token and split it into chunks of ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (the zero-based chunk index), ``start`` within the document, ``length``,
    and the ``ids`` as little-endian unsigned 32-bit integers. Only a document's last chunk may be shorter.
    A null or empty text produces one chunk with only the end token. Duplicate rows and rows with null ids
    are processed like any others, and empty input gives empty output.
    """

    @releasing_memory
    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for texts, rows in iter_text_slices(batches, ENCODING_BYTES):
            encoder = encoder or Encoder(vocabulary)
            ids, bounds = encoder.encode(texts)
            chunk_bounds = sizes_to_offsets(-(-np.diff(bounds) // capacity))
            doc_indices = offsets_to_parent_indices(chunk_bounds)
            chunk_indices = np.arange(len(doc_indices)) - chunk_bounds[doc_indices]
            token_offsets = np.append(
                bounds[doc_indices] + chunk_indices * capacity, len(ids)
            )
            columns = {
                "piece": chunk_indices.astype(np.int32),
                "start": chunk_indices * capacity,
                "length": np.diff(token_offsets),
            }
            chunks = to_binary_array(ids, token_offsets * ID_TYPE.itemsize)
            yield pa.record_batch(
                {"doc_id": rows["doc_id"].take(doc_indices), **columns, "ids": chunks}
            )

    return sanitize_utf8(documents).mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_chunks(
    chunks: DataFrame, capacity: int = 4096, group_rows: int = 50_000, slack: int = 8
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and a contiguous ``offset``, replacing any columns with those names.

    Every ``length`` must be between 1 and ``capacity``. Each task packs about ``group_rows`` chunks, and a bin
    with at most ``slack`` unused positions counts as full. Chunks of equal length are packed in input order,
    duplicate rows are placed separately, and empty input gives empty output.
    """
    unplaced = chunks.drop("sequence_id", "offset")
    indexed = unplaced.select(
        monotonically_increasing_id().alias("row"), struct("*").alias("piece")
    )
    valid_count = count_if(col("piece.length").between(1, capacity))
    indexed, metrics = stage_and_measure(
        indexed, "pieces", open_rows=F.count("*"), fitting=valid_count
    )
    if metrics["fitting"] < metrics["open_rows"]:
        raise ValueError(f"Every piece needs a length from 1 to {capacity}.")

    items = indexed.selectExpr(
        "row",
        "CAST(piece.length AS long) AS length",
        "row AS sequence_id",
        "0L AS offset",
    )
    # The first level starts from chunks rather than underfull bins, so it never counts as stalled.
    is_underfull = col("free") > slack
    finalized = []
    open_bins = 0
    for level in count():
        num_groups = max(math.ceil(metrics["open_rows"] / group_rows), 1)
        bucketed = items.withColumn(
            "group", pmod(xxhash64(lit(level), "sequence_id"), lit(num_groups))
        )
        packed, metrics = stage_and_measure(
            bucketed.groupBy("group").applyInArrow(
                lambda group: _pack_group(group, capacity), PLACEMENT_SCHEMA
            ),
            "packing-level",
            open_rows=count_if(is_underfull),
            open_bins=count_if(is_underfull & (col("offset") == 0)),
            merges=count_if("joined"),
        )
        stalled = (
            metrics["merges"] < MIN_GAIN * open_bins
            and metrics["open_rows"] > group_rows
        )
        if num_groups == 1 or not metrics["open_rows"] or stalled:
            placements = union_by_name(*finalized, packed)
            return indexed.join(placements, "row").select(
                "piece.*", "sequence_id", "offset"
            )
        finalized.append(packed.filter(~is_underfull))
        items = packed.filter(is_underfull)
        open_bins = metrics["open_bins"]


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, plus ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, chunk: concat(acc, chunk))
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            ids.alias("ids"),
            expr("parts.doc_id AS doc_ids"),
            expr("parts.offset AS offsets"),
        )
    )


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin id and offset within the bin. A bin's id is the index of its first item."""
    bin_ids, offsets = np.empty((2, len(sizes)), np.int64)
    open_bins: list[tuple[int, int]] = []
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        best_fit = bisect_left(open_bins, (size, 0))
        free_space, bin_id = (
            open_bins.pop(best_fit) if best_fit < len(open_bins) else (capacity, item)
        )
        bin_ids[item], offsets[item] = bin_id, capacity - free_space
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    return bin_ids, offsets


def _pack_group(group: pa.Table, capacity: int) -> pa.Table:
    """Repack the group's bins as indivisible items. A merged bin keeps the ``sequence_id`` of its first item."""
    lengths = group["length"].to_numpy()
    offsets = group["offset"].to_numpy()
    sequence_ids, items = np.unique(
        group["sequence_id"].to_numpy(), return_inverse=True
    )
    bin_ids, shifts = (
        array[items]
        for array in best_fit_decreasing(np.bincount(items, lengths), capacity)
    )
    return pa.table(
        {
            "row": group["row"],
            "length": lengths,
            "sequence_id": sequence_ids[bin_ids],
            "offset": offsets + shifts,
            "free": capacity - np.bincount(bin_ids, lengths).astype(np.int64)[bin_ids],
            "joined": (offsets == 0) & (shifts > 0),
        }
    )
