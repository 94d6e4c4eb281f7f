"""Count the frequent n-gram contexts in a corpus and the words that follow each of them.

A token is either a word (split on ASCII whitespace, with A-Z lowercased) or an end-of-text marker. A context
is the sequence of preceding tokens, padded with end markers at the start of a text. Tokens and contexts are
identified by 64-bit hashes.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from contactloom.llm.hashing import (
    GOLDEN_RATIO_64,
    HashIndex,
    hash_spans,
    mix64,
    factorize_keys,
    sum_by_key,
)
from contactloom.llm.texts import (
    Texts,
    to_binary_array,
    sizes_to_offsets,
    offsets_to_parent_indices,
    iter_text_slices,
)
from contactloom.llm.workers import freeze_library_gc, reuse_freed_memory
from contactloom.plans.staging import stage, stage_and_measure
from contactloom.session import session_settings

END_TOKEN_HASH = GOLDEN_RATIO_64
# Bytes of text per slice. Each slice has its own vocabulary, and its counts are pre-aggregated before the shuffle.
COUNT_SLICE_BYTES = 6 * 1024 * 1024
# Bytes of text per slice in a single-branch pass, which keeps only a subset of the tokens.
BRANCH_BYTES = 1024 * 1024
# Number of hashes mixed per chunk, sized to stay in the CPU cache.
HASH_CACHE_SIZE = 16_384
TOKENS_PER_SHARD = 1_500_000
# Followers or weights packed into each stored row. With one row per entry, row overhead would dominate the cost.
ENTRIES_PER_ROW = 8192
PAIR_TYPES = {"words": np.uint64, "states": np.int32, "counts": np.int32}
# Write each large row to its own Parquet page, so a filtered scan decompresses only the rows it needs.
PAGE_PER_ROW_OPTIONS = {
    "parquet.page.row.count.limit": "1",
    "parquet.page.size.row.check.min": "1",
}


@dataclass(frozen=True)
class Tokens:
    """Tokens for a batch of texts, indexed by position in ``history``, where each text is left-padded with end markers.

    Text *i* starts at ``firsts[i]``. A single-branch pass uses few of the tokens, so no other per-token data is stored.
    """

    history: np.ndarray
    is_token: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, texts: Texts, depth: int) -> "Tokens":
        # Vectorised byte comparisons are several times faster than a per-byte character class lookup.
        data = np.frombuffer(texts.data, np.uint8)
        is_space = np.ones(len(texts.data) + 1, np.bool_)
        np.logical_or(
            data == ord(" "),
            data - ord("\t") <= ord("\r") - ord("\t"),
            out=is_space[1:],
        )
        word_boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
        starts = word_boundaries[::2].copy()
        ends = word_boundaries[1::2]
        offsets = np.searchsorted(starts, texts.bounds)
        history = np.insert(
            hash_spans(texts.lowered().data, starts, ends),
            np.repeat(offsets, depth + 1),
            END_TOKEN_HASH,
        )
        text_starts = offsets + np.arange(1, len(offsets) + 1) * (depth + 1)
        is_token = np.ones(len(history), np.bool_)
        is_token[0] = is_token[text_starts[:, None] - np.arange(1, depth + 1)] = False
        return cls(history, is_token, text_starts)

    def with_word_in(self, branch: "Branch") -> np.ndarray:
        return np.flatnonzero(branch.holds(self.history) & self.is_token)

    def with_context_in(self, branch: "Branch") -> np.ndarray:
        chunks = np.array_split(
            self.history[:-1], len(self.history) // HASH_CACHE_SIZE + 1
        )
        return (
            np.flatnonzero(
                np.concatenate([branch.holds(mix64(chunk)) for chunk in chunks])
                & self.is_token[1:]
            )
            + 1
        )

    def owners(self, tokens: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each token. ``tokens`` must be sorted in ascending order."""
        return offsets_to_parent_indices(np.searchsorted(tokens, self.firsts))

    def extend(
        self, contexts: np.ndarray, tokens: np.ndarray, depth: int
    ) -> np.ndarray:
        """Extend the context hash at each token position by one earlier word, to length ``depth``."""
        return mix64(contexts + self.history[tokens - depth])


@dataclass(frozen=True)
class CodedTokens:
    """Dictionary-encoded storage format for ``Tokens``. ``codes`` holds the history as indices into ``vocabulary``."""

    vocabulary: np.ndarray
    codes: np.ndarray
    is_token: np.ndarray

    @classmethod
    def each_in(cls, batches: Iterator[pa.RecordBatch]) -> Iterator["CodedTokens"]:
        for row in (
            row
            for batch in batches
            for row in zip(batch["vocabulary"], batch["codes"], batch["is_token"])
        ):
            vocabulary_bytes, byte_planes, token_bitmap = (
                np.frombuffer(value.as_buffer(), np.uint8) for value in row
            )
            vocabulary = vocabulary_bytes.view(np.uint64).copy()
            byte_planes = byte_planes.reshape(_bytes_per_code(vocabulary), -1)
            codes = byte_planes[0].astype(np.int32)
            for i in range(1, len(byte_planes)):
                codes |= np.left_shift(byte_planes[i], 8 * i, dtype=np.int32)
            yield cls(
                vocabulary,
                codes,
                np.unpackbits(token_bitmap, count=len(codes)).view(np.bool_),
            )

    def following(self, word_mask: np.ndarray) -> np.ndarray:
        """Return the positions of tokens that directly follow a vocabulary word selected by ``word_mask``."""
        return np.flatnonzero(word_mask.take(self.codes[:-1]) & self.is_token[1:]) + 1

    def extend(
        self, contexts: np.ndarray, tokens: np.ndarray, depth: int
    ) -> np.ndarray:
        return mix64(contexts + self.vocabulary.take(self.codes[tokens - depth]))


@dataclass(frozen=True)
class Branch:
    """One of ``count`` hash partitions of a tree. Branches share only the root and can be processed independently.

    Contexts are partitioned by their one-word suffix. The root's words are partitioned by their own hash.
    """

    number: int
    count: int

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Return a mask of the hashes that belong to this branch.

        Uses the middle bits, so a branch is evenly distributed under both range and modulo sharding.
        """
        branch_ids = hashes.astype(np.uint32)
        branch_ids >>= 16
        branch_ids *= self.count
        branch_ids >>= 16
        return branch_ids == self.number


@dataclass(frozen=True)
class ContextTree:
    """A suffix tree of contexts, where dropping a context's oldest word gives its parent.

    A *state* is the index of a context. State 0 is the empty context, whose hash is 0. ``lineage[d]`` maps each
    state to the state of its *d*-word suffix, or to -1 if it has fewer than *d* words.
    """

    index: HashIndex
    lineage: np.ndarray

    @property
    def hashes(self) -> np.ndarray:
        return self.index.hashes

    @property
    def max_depth(self) -> int:
        return len(self.lineage) - 1

    def descend(self, stream: CodedTokens) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each depth from 1, yield the positions and states of tokens whose context of that length is in the tree."""
        tokens = stream.following(self.index.find(mix64(stream.vocabulary)) > 0)
        contexts = np.zeros(len(tokens), np.uint64)
        for depth in range(1, self.max_depth + 1):
            contexts = stream.extend(contexts, tokens, depth)
            states = self.index.find(contexts)
            matched = np.flatnonzero(states > 0)
            tokens = tokens[matched]
            contexts = contexts[matched]
            yield tokens, states[matched]


@dataclass(frozen=True)
class Followers:
    """Next-word counts for a single depth and branch, where ``words[i]`` follows ``states[i]``.

    ``counts[d]`` is the number of times each word follows the last *d* words of its state.
    """

    depth: int
    branch: int
    states: np.ndarray
    words: np.ndarray
    counts: np.ndarray

    @property
    def times(self) -> np.ndarray:
        return self.counts[-1]

    @classmethod
    def each_in(cls, batches: Iterator[pa.RecordBatch]) -> Iterator["Followers"]:
        """Decode each batch, merging consecutive rows that have the same depth and branch."""
        for batch in batches:
            for (depth, branch), rows in groupby(
                batch.to_pylist(), itemgetter("depth", "branch")
            ):
                states, words, counts = map(
                    b"".join, zip(*map(itemgetter("states", "words", "counts"), rows))
                )
                counts = np.frombuffer(counts, np.int64).reshape(-1, depth + 1).T
                yield cls(
                    depth,
                    branch,
                    np.frombuffer(states, np.int32),
                    np.frombuffer(words, np.uint64),
                    counts,
                )


def pack_arrays(arrays: Mapping[str, np.ndarray], **labels: int) -> pa.RecordBatch:
    """Pack equal-length arrays into binary columns, one chunk per row, with ``labels`` as constant columns."""
    [size] = set(map(len, arrays.values()))
    offsets = np.append(np.arange(0, size, ENTRIES_PER_ROW), size)
    packed = {
        name: to_binary_array(values.tobytes(), offsets * values[:1].nbytes)
        for name, values in arrays.items()
    }
    return pa.record_batch(
        {name: np.full(len(offsets) - 1, label) for name, label in labels.items()}
        | packed
    )


def stage_packed(rows: DataFrame, label: str) -> DataFrame:
    """Stage rows that hold large arrays, writing one Parquet page per row."""
    with session_settings(rows.sparkSession, PAGE_PER_ROW_OPTIONS):
        return stage(rows, label)


def encode_tokens(texts: DataFrame, max_depth: int) -> DataFrame:
    """Encode each text slice as one ``CodedTokens`` row, which is much cheaper to read than to tokenise again."""
    return texts.mapInArrow(
        partial(_encode_token_batches, max_depth),
        "vocabulary binary, codes binary, is_token binary",
    )


def find_frequent_contexts(
    tokens: DataFrame, max_depth: int, min_share: float, min_count: int
) -> tuple[ContextTree, int]:
    """Return a tree containing every frequent context, and the total token count.

    A context is frequent if it precedes at least ``min_share`` of all tokens and occurs at least ``min_count``
    times. Each slice emits only the contexts that reach half that share locally. The totals therefore undercount
    by less than half the share, so all frequent contexts are found, among at most ``2 / min_share`` per depth.
    """
    partial_counts = tokens.mapInArrow(
        partial(_count_contexts, max_depth, min_share / 2),
        "depth long, context long, parent long, times long",
    )
    context_counts = partial_counts.groupBy("depth", "context", "parent").agg(
        F.sum("times").alias("times")
    )
    context_counts, metrics = stage_and_measure(
        context_counts, "contexts", total=F.max("times")
    )
    total_tokens = metrics["total"] or 0
    threshold = max(min_share * total_tokens, min_count) - min_share / 2 * total_tokens
    frequent = (
        context_counts.filter((col("depth") > 0) & (col("times") >= threshold))
        .toArrow()
        .sort_by("context")
    )

    depths, hashes, parents = (
        np.append(0, frequent[name].to_numpy())
        for name in ("depth", "context", "parent")
    )
    index = HashIndex(hashes.view(np.uint64))
    parent_states = index.find(parents.view(np.uint64))
    suffixes = np.arange(len(index))
    lineage = np.empty((max_depth + 1, len(index)), np.int64)
    for depth in reversed(range(max_depth + 1)):
        lineage[depth] = np.where(depths >= depth, suffixes, -1)
        suffixes = np.where(depths >= depth, parent_states[suffixes], suffixes)
    return ContextTree(index, lineage), total_tokens


def count_followers(
    tokens: DataFrame, contexts: ContextTree, total_tokens: int, num_branches: int
) -> DataFrame:
    """Return exact corpus-wide counts for every (state, next word) pair, as ``Followers`` rows.

    Each token is counted once, at its longest matching state. Partial counts are packed and range-partitioned
    by word hash, and the task that merges a shard rolls them up the tree. Even a frequent word shuffles only
    one partial count per state and slice.
    """
    shards = max(math.ceil(total_tokens / TOKENS_PER_SHARD), 1)

    def merge_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _roll_up_counts(contexts, num_branches, *_merge_pair_counts(batches))

    partial_counts = tokens.mapInArrow(
        partial(_count_pairs, contexts, shards),
        "shard long, words binary, states binary, counts binary",
    )
    schema = "depth long, branch long, states binary, words binary, counts binary"
    return partial_counts.groupBy("shard").applyInArrow(merge_shard, schema)


def _bytes_per_code(vocabulary: np.ndarray) -> int:
    return math.ceil(len(vocabulary).bit_length() / 8)


def _encode_token_batches(
    max_depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    freeze_library_gc()
    reuse_freed_memory()
    for texts, _ in iter_text_slices(batches, COUNT_SLICE_BYTES):
        stream = Tokens.of(texts, max_depth)
        codes, vocabulary = pd.factorize(
            stream.history, size_hint=len(stream.history) // 4
        )
        # Frequent words appear early and get small codes, so the high bytes compress well when stored contiguously.
        byte_planes = np.concatenate(
            [
                (codes >> 8 * i).astype(np.uint8)
                for i in range(_bytes_per_code(vocabulary))
            ]
        )
        arrays = {
            "vocabulary": vocabulary,
            "codes": byte_planes,
            "is_token": np.packbits(stream.is_token),
        }
        yield pa.record_batch(
            {
                name: to_binary_array(array, sizes_to_offsets([array.nbytes]))
                for name, array in arrays.items()
            }
        )


def _count_contexts(
    max_depth: int, min_share: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    column_names = ["depth", "context", "parent", "times"]
    for stream in CodedTokens.each_in(batches):
        total_tokens = np.count_nonzero(stream.is_token)
        threshold = min_share * total_tokens
        tokens = stream.following(np.bincount(stream.codes) >= threshold)
        contexts = np.zeros(len(tokens), np.uint64)
        yield pa.record_batch([[0], [0], [0], [total_tokens]], column_names)
        for depth in range(1, max_depth + 1):
            parent_contexts = contexts
            contexts = stream.extend(contexts, tokens, depth)
            distinct, counts = np.unique(contexts, return_counts=True)
            is_frequent = counts >= threshold
            context_ids = HashIndex(distinct[is_frequent]).find(contexts)
            matched = np.flatnonzero(context_ids >= 0)
            parents = np.empty(is_frequent.sum(), np.int64)
            parents[context_ids[matched]] = parent_contexts[matched].view(np.int64)
            depths = np.full(len(parents), depth)
            yield pa.record_batch(
                [
                    depths,
                    distinct[is_frequent].view(np.int64),
                    parents,
                    counts[is_frequent],
                ],
                column_names,
            )
            tokens = tokens[matched]
            contexts = contexts[matched]


def _count_pairs(
    contexts: ContextTree, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shard_lower_bounds = np.arange(shards, dtype=np.uint64) * ((2**64 - 1) // shards)
    for stream in CodedTokens.each_in(batches):
        longest_states = np.zeros(len(stream.codes), np.int64)
        for tokens, states in contexts.descend(stream):
            longest_states[tokens] = states
        vocabulary, word_ids = factorize_keys(stream.vocabulary)
        pairs, counts = np.unique(
            ((word_ids << 32).take(stream.codes) | longest_states)[stream.is_token],
            return_counts=True,
        )
        words = vocabulary[pairs >> 32]
        offsets = np.append(np.searchsorted(words, shard_lower_bounds), len(words))
        packed = {
            name: to_binary_array(values.astype(dtype), offsets * dtype().itemsize)
            for (name, dtype), values in zip(
                PAIR_TYPES.items(), (words, pairs % 2**32, counts)
            )
        }
        yield pa.record_batch({"shard": np.arange(shards), **packed}).filter(
            np.diff(offsets) > 0
        )


def _merge_pair_counts(batches: Iterator[pa.RecordBatch]) -> list[np.ndarray]:
    """Concatenate a shard's words, states and counts, aggregating duplicate pairs incrementally if the shard is large."""
    columns, buffer_limit = [
        np.empty(0, dtype) for dtype in PAIR_TYPES.values()
    ], TOKENS_PER_SHARD
    for batch in batches:
        batch_columns = [
            np.frombuffer(b"".join(batch[name].to_pylist()), dtype)
            for name, dtype in PAIR_TYPES.items()
        ]
        columns = words, states, counts = [
            np.concatenate(chunks) for chunks in zip(columns, batch_columns)
        ]
        if len(words) > buffer_limit:
            codes, vocabulary = pd.factorize(words)
            pairs, pair_counts = sum_by_key(codes << 32 | states, counts)
            columns, buffer_limit = [
                vocabulary[pairs >> 32],
                pairs % 2**32,
                pair_counts,
            ], len(pairs) + TOKENS_PER_SHARD
    return columns


def _roll_up_counts(
    contexts: ContextTree,
    num_branches: int,
    words: np.ndarray,
    states: np.ndarray,
    counts: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    codes, vocabulary = pd.factorize(words)
    totals_by_depth: list[np.ndarray] = []
    for depth, suffixes in enumerate(contexts.lineage):
        active = np.flatnonzero(suffixes[states] >= 0)
        codes, states, counts, *totals_by_depth = (
            values[active] for values in (codes, states, counts, *totals_by_depth)
        )
        pairs, pair_ids = factorize_keys(codes * len(suffixes) + suffixes[states])
        totals_by_depth.append(np.bincount(pair_ids, counts).astype(np.int64)[pair_ids])
        representative_rows = np.empty(len(pairs), np.int64)
        representative_rows[pair_ids] = np.arange(len(pair_ids))
        followers = {
            "states": (pairs % len(suffixes)).astype(np.int32),
            "words": vocabulary[pairs // len(suffixes)],
        }
        followers["counts"] = np.stack(
            [totals[representative_rows] for totals in totals_by_depth], axis=1
        )
        partition_keys = (
            contexts.hashes[contexts.lineage[1][followers["states"]]]
            if depth
            else followers["words"]
        )
        for branch_id in range(num_branches):
            branch_rows = np.flatnonzero(
                Branch(branch_id, num_branches).holds(partition_keys)
            )
            yield pack_arrays(
                {name: values[branch_rows] for name, values in followers.items()},
                depth=depth,
                branch=branch_id,
            )
