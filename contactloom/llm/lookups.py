"""Sharded lookup of many 64-bit keys in a numeric table that is too large to broadcast.

One row per key would shuffle several times the size of the keys, so both sides are packed into arrays by key range.
A *requester* (the ``asker`` column), such as a block of texts, sends each of its keys once, which avoids hot keys.
A second shuffle groups the values with the requester's *context*, the arrays it needs to resume processing.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from contactloom.llm.hashing import HashIndex, mix64
from contactloom.llm.texts import to_binary_array, sizes_to_offsets
from contactloom.llm.workers import BatchMap, freeze_library_gc, reuse_freed_memory
from contactloom.session import shuffle_partitions

# Approximate number of keys per table shard and per packed block.
KEYS_PER_BLOCK = 500_000
# Table rows hold uint64 keys and their double values, in the layout produced by ``pack_arrays``.
ENTRY_SCHEMA = "keys binary, values binary"
# ``load`` is the payload: the values in table rows, and the context in one row per requester.
REQUEST_SCHEMA = "shard long, asker long, keys binary, load binary"
# Sentinel requester id for table rows, which sorts them before all requests.
TABLE = -1

RequestContext = Mapping[str, np.ndarray]


def choose_shard_count(spark: SparkSession, table_rows: float) -> int:
    """Return the number of key-range shards for a table of the given size and its lookup requests."""
    return max(math.ceil(table_rows / KEYS_PER_BLOCK), shuffle_partitions(spark))


def build_lookup_requests(
    requester_id: int, keys: np.ndarray, context: RequestContext, shards: int
) -> pa.RecordBatch:
    """Build the ``REQUEST_SCHEMA`` rows for one requester.

    ``requester_id`` must be unique and non-negative. ``keys`` must be unsigned and sorted in ascending order.
    """
    payload = pickle.dumps(
        {name: _downcast(values) for name, values in context.items()},
        pickle.HIGHEST_PROTOCOL,
    )
    sizes = np.bincount(_assign_shards(keys, shards), minlength=shards)
    has_context = (
        np.arange(shards) == mix64(np.array([requester_id], np.uint64)) % shards
    )
    columns = {
        "shard": np.arange(shards),
        "asker": np.full(shards, requester_id),
        "keys": to_binary_array(keys, sizes_to_offsets(sizes * keys.itemsize)),
        "load": to_binary_array(payload, sizes_to_offsets(has_context * len(payload))),
    }
    return pa.record_batch(columns).filter(has_context | (sizes > 0))


def look_up(
    requests: DataFrame,
    table: DataFrame,
    shards: int,
    callback: Callable[[np.ndarray, RequestContext], Iterator[pa.RecordBatch]],
    schema: str,
    to_entries: BatchMap = iter,
) -> DataFrame:
    """Look up the requested keys and apply ``callback`` to each requester's values and context.

    ``table`` must match ``ENTRY_SCHEMA``, or ``to_entries`` must convert its batches to that schema. Values follow
    the order of the requester's keys, with NaN for keys missing from the table.
    """

    def handle_responses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sorted_batches = (
            pa.Table.from_batches(list(batches)).sort_by("shard").to_batches()
        )
        context = {
            name: _upcast(values)
            for name, values in pickle.loads(
                _concat_binary_column(sorted_batches, "load")
            ).items()
        }
        return callback(
            np.frombuffer(_concat_binary_column(sorted_batches, "values")), context
        )

    entries = table.mapInArrow(
        partial(_pack_entries, to_entries, shards), REQUEST_SCHEMA
    )
    partitioned = (
        entries.unionByName(requests)
        .repartition("shard")
        .sortWithinPartitions("shard", "asker")
    )
    responses = partitioned.mapInArrow(
        _serve_requests, "shard long, asker long, load binary, values binary"
    )
    return responses.groupBy("asker").applyInArrow(handle_responses, schema)


def unpack_entries(
    batches: Sequence[pa.RecordBatch], values: str = "values"
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack ``ENTRY_SCHEMA`` rows into key and value arrays."""
    return np.frombuffer(
        _concat_binary_column(batches, "keys"), np.uint64
    ), np.frombuffer(_concat_binary_column(batches, values))


def group_into_blocks(
    parts: Iterable, count_keys: Callable[..., int]
) -> Iterator[list]:
    """Group consecutive parts into blocks of at least ``KEYS_PER_BLOCK`` keys. The last block may be smaller."""
    block, key_count = [], 0
    for part in parts:
        block.append(part)
        key_count += count_keys(part)
        if key_count >= KEYS_PER_BLOCK:
            yield block
            block, key_count = [], 0
    if block:
        yield block


def _assign_shards(keys: np.ndarray, shards: int) -> np.ndarray:
    return ((keys >> 32) * shards >> 32).astype(np.min_scalar_type(shards))


def _downcast(values: np.ndarray) -> np.ndarray:
    """Downcast int64 counts and indices to the smallest unsigned dtype, if they fit in uint32."""
    fits_uint32 = (
        values.dtype == np.int64
        and 0 <= values.min(initial=0)
        and values.max(initial=0) < 2**32
    )
    return (
        values.astype(np.min_scalar_type(values.max(initial=0)))
        if fits_uint32
        else values
    )


def _upcast(values: np.ndarray) -> np.ndarray:
    return (
        values.astype(np.int64)
        if values.dtype.kind == "u" and values.itemsize < 8
        else values
    )


def _concat_binary_column(batches: Iterable[pa.RecordBatch], column: str) -> bytes:
    """Concatenate a binary column's values, which are already contiguous within each batch."""
    chunks = []
    for array in (batch[column] for batch in batches if len(batch)):
        _, offsets, data = array.buffers()
        offset_dtype = np.int64 if pa.types.is_large_binary(array.type) else np.int32
        bounds = np.frombuffer(offsets, offset_dtype, array.offset + len(array) + 1)
        chunks.append(data[bounds[array.offset] : bounds[-1]])
    return b"".join(chunks)


def _pack_entries(
    to_entries: BatchMap, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    freeze_library_gc()
    reuse_freed_memory()
    for block in group_into_blocks(
        to_entries(batches), lambda batch: batch["keys"].nbytes // 8
    ):
        keys, values = unpack_entries(block)
        shard_ids = _assign_shards(keys, shards)
        order = np.argsort(shard_ids, kind="stable")
        sizes = np.bincount(shard_ids, minlength=shards)
        bounds = sizes_to_offsets(sizes * keys.itemsize)
        packed = {
            "keys": to_binary_array(keys[order], bounds),
            "load": to_binary_array(values[order], bounds),
        }
        yield pa.record_batch(
            {"shard": np.arange(shards), "asker": np.full(shards, TABLE), **packed}
        ).filter(sizes > 0)


def _split_shard_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches so that each slice holds either table entries or requests for a single shard."""
    for batch in batches:
        run_keys = 2 * batch["shard"].to_numpy() + (batch["asker"].to_numpy() != TABLE)
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(run_keys, prepend=-1)), len(batch)]
        ):
            yield batch[start:stop]


def _serve_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash join streamed requests with table entries, holding one shard's entries in memory at a time."""
    for _, shard_runs in groupby(
        _split_shard_runs(batches), lambda run: run["shard"][0].as_py()
    ):
        index = HashIndex(np.empty(0, np.uint64))
        values = np.full(1, np.nan)
        for is_table, runs in groupby(
            shard_runs, lambda run: run["asker"][0].as_py() == TABLE
        ):
            if is_table:
                keys, values = unpack_entries(list(runs), values="load")
                index = HashIndex(keys)
                values = np.append(values, np.nan)
                continue
            for run in runs:
                results = values[
                    index.find(
                        np.frombuffer(_concat_binary_column([run], "keys"), np.uint64)
                    )
                ]
                bounds = sizes_to_offsets(pc.binary_length(run["keys"]).to_numpy())
                yield run.drop_columns("keys").append_column(
                    "values", to_binary_array(results, bounds)
                )
