"""Count, test and weight the rare (non-resident) contexts, whose number grows with the corpus.

Each token is shuffled with its preceding words to the shard of its shortest rare context. That shard receives every
occurrence of the context and of all longer contexts ending in it, so its counts are exact. Frequent contexts are
never shuffle keys, which avoids skew. A shard only needs to look up each word's probability given a frequent suffix.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, desc, expr, shiftrightunsigned

from contactloom.llm.contexts import (
    Branch,
    CodedTokens,
    ContextTree,
    Followers,
    pack_arrays,
)
from contactloom.llm.hashing import (
    HashIndex,
    mix64,
    factorize_keys,
    is_run_start,
    sort_keys,
    stable_argsort,
    top_bits,
)
from contactloom.llm.lookups import (
    ENTRY_SCHEMA,
    REQUEST_SCHEMA,
    RequestContext,
    group_into_blocks,
    build_lookup_requests,
)
from contactloom.llm.texts import (
    to_binary_array,
    sizes_to_offsets,
    offsets_to_parent_indices,
)

WINDOWS_PER_SHARD = 500_000
# Number of frequent words dictionary-encoded as two bytes in the shuffle. Other words use code 0 plus their hash.
CODED_WORDS = 2**16 - 1
# A Bloom filter has at most 2**FILTER_BITS 64-bit cells.
FILTER_BITS = 20
FILTER_SHIFTS = (0, 6, 12)
# Low bits ignored when sorting weights for storage. The remaining bits are enough to cluster equal values.
IGNORED_BITS = 20
# ``rank`` is the floor of log2 of a key's count in the training data.
WEIGHTS_SCHEMA = f"branch long, rank long, is_backoff boolean, {ENTRY_SCHEMA}"


@dataclass(frozen=True)
class ContextFilter:
    """A bounded-size Bloom filter. False positives add lookups as it fills up, but there are no false negatives."""

    bits: int
    cells: np.ndarray

    @classmethod
    def of(cls, contexts_df: DataFrame, count: int) -> "ContextFilter":
        bits = min(max(count.bit_length(), 1), FILTER_BITS)
        bitmask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(context, {shift}) & 63))"
            for shift in FILTER_SHIFTS
        )
        cells_df = contexts_df.groupBy(shiftrightunsigned("context", 64 - bits)).agg(
            bit_or(expr(bitmask_sql))
        )
        indices, values = cells_df.toArrow().columns
        cells = np.zeros(2**bits, np.int64)
        cells[indices.to_numpy()] = values.to_numpy()
        return cls(bits, cells.view(np.uint64))

    def may_hold(self, contexts: np.ndarray) -> np.ndarray:
        cells = self.cells[top_bits(contexts, self.bits)]
        return (
            reduce(
                np.bitwise_and,
                (cells >> (contexts >> shift & 63) for shift in FILTER_SHIFTS),
            )
            & 1
            != 0
        )


def most_frequent_words(followers_df: DataFrame) -> np.ndarray:
    """Return the words to dictionary-encode. Words that occur only once are not worth ranking and are skipped."""

    def unpack_word_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for unigrams in Followers.each_in(batches):
            yield pa.record_batch(
                {"word": unigrams.words.view(np.int64), "times": unigrams.times}
            ).filter(unigrams.times > 1)

    word_counts_df = followers_df.filter("depth = 0").mapInArrow(
        unpack_word_counts, "word long, times long"
    )
    return (
        word_counts_df.orderBy(desc("times"), "word")
        .limit(CODED_WORDS)
        .toArrow()["word"]
        .to_numpy()
        .view(np.uint64)
    )


def count_rare_contexts(
    tokens: DataFrame,
    frequent: ContextTree,
    branch: Branch,
    coded: np.ndarray,
    total_tokens: int,
    min_count: int,
    min_follower_count: int,
    lookup_shards: int,
) -> DataFrame:
    """Count the followers of a branch's contexts that are not in ``frequent`` and occur at least ``min_count`` times.

    A context also needs a follower that occurs at least ``min_follower_count`` times. Returns requests for ``look_up``,
    whose results feed ``weigh_contexts``. The key ``word ^ context`` requests a word's probability given a frequent
    context in the final tree, and its bitwise complement requests the leave-one-out probability for the divergence test.
    The ``coded`` word dictionary only reduces shuffle size.
    """
    shards = max(math.ceil(total_tokens / branch.count / WINDOWS_PER_SHARD), 1)

    def build_shard_requests(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        windows = _unpack_windows(coded, frequent.max_depth, batches)
        yield build_lookup_requests(
            key[0].as_py(),
            *_count_shard(frequent, min_count, min_follower_count, windows),
            lookup_shards,
        )

    pack_fn = partial(_pack_windows, frequent, branch, coded, shards)
    packed_df = tokens.mapInArrow(pack_fn, "shard long, codes binary, rest binary")
    return packed_df.groupBy("shard").applyInArrow(build_shard_requests, REQUEST_SCHEMA)


def weigh_contexts(
    branch: int,
    max_depth: int,
    min_divergence: float,
    chances: np.ndarray,
    memo: RequestContext,
) -> Iterator[pa.RecordBatch]:
    """Yield ``WEIGHTS_SCHEMA`` rows (back-offs, then pairs) for a shard's contexts that diverge from their suffix."""
    leave_one_out_probs = model_probs = chances
    for depth in range(1, max_depth + 1):
        contexts, n_distinct, words, counts = (
            memo[f"{name}_{depth}"] for name in ("contexts", "kinds", "words", "times")
        )
        context_ids = offsets_to_parent_indices(sizes_to_offsets(n_distinct))
        totals = np.bincount(context_ids, counts, len(n_distinct)).astype(np.int64)
        backoff_mass = n_distinct[context_ids]
        total_mass = (totals + n_distinct)[context_ids]

        # A follower seen only once is unseen under leave-one-out, so its gain is zero regardless of its probability.
        suffix_probs = np.ones(len(counts))
        suffix_probs[counts > 1] = leave_one_out_probs[memo[f"tested_{depth}"]]
        gains = np.bincount(
            context_ids,
            counts * np.log1p((counts - 1) / (backoff_mass * suffix_probs)),
            len(n_distinct),
        )
        retained = (
            gains - totals * np.log((totals - 1 + n_distinct) / n_distinct)
            > min_divergence
        )
        leave_one_out_probs = np.append(
            chances, (counts - 1 + backoff_mass * suffix_probs) / (total_mass - 1)
        )

        suffix_probs = model_probs[memo[f"kept_{depth}"]]
        model_probs = np.append(
            chances,
            np.where(
                retained[context_ids],
                (counts + backoff_mass * suffix_probs) / total_mass,
                suffix_probs,
            ),
        )
        yield from build_weight_batches(
            branch,
            ~contexts,
            n_distinct / (totals + n_distinct),
            totals,
            retained,
            is_backoff=True,
        )
        odds = counts / (backoff_mass * suffix_probs)
        yield from build_weight_batches(
            branch,
            words ^ contexts[context_ids],
            1 + odds,
            counts,
            retained[context_ids],
        )


def build_weight_batches(
    branch: int,
    keys: np.ndarray,
    factors: np.ndarray,
    times: np.ndarray,
    mask: np.ndarray,
    is_backoff: bool = False,
) -> Iterator[pa.RecordBatch]:
    """Yield ``WEIGHTS_SCHEMA`` rows with the log10 of the probability ``factors`` for keys selected by ``mask``."""
    # Many weights are equal and compress better when adjacent. Positive doubles sort in the same order as their bits.
    order = np.flatnonzero(mask)[
        stable_argsort(factors[mask].view(np.int64) >> IGNORED_BITS)
    ]
    ranks = np.log2(times[order]).astype(np.int64)
    for rank in np.flatnonzero(np.bincount(ranks)):
        indices = order[ranks == rank]
        entries = {"keys": keys[indices], "values": np.log10(factors[indices])}
        yield pack_arrays(entries, branch=branch, rank=rank, is_backoff=is_backoff)


def _extract_context_windows(
    frequent: ContextTree, branch: Branch, stream: CodedTokens
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's shortest rare context, its window, and the vocabulary, skipping tokens with no rare context.

    A window holds the vocabulary indices of the token and then of its preceding words.
    """
    positions = stream.following(branch.holds(mix64(stream.vocabulary)))
    contexts = np.zeros(len(positions), np.uint64)
    rare_positions = [positions[:0]]
    rare_contexts = [contexts[:0]]
    for depth in range(1, frequent.max_depth + 1):
        contexts = stream.extend(contexts, positions, depth)
        states = frequent.index.find(contexts)
        rare_rows = np.flatnonzero(states <= 0)
        frequent_rows = np.flatnonzero(states > 0)
        rare_positions.append(positions[rare_rows])
        rare_contexts.append(contexts[rare_rows])
        positions, contexts = positions[frequent_rows], contexts[frequent_rows]
    positions = np.concatenate(rare_positions)
    windows = np.stack(
        [stream.codes[positions - lag] for lag in range(frequent.max_depth + 1)], axis=1
    )
    return np.concatenate(rare_contexts), windows, stream.vocabulary


def _pack_windows(
    frequent: ContextTree,
    branch: Branch,
    coded: np.ndarray,
    shards: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode a branch's token windows and pack them by shard."""
    dictionary = HashIndex(coded)
    extracted = (
        _extract_context_windows(frequent, branch, stream)
        for stream in CodedTokens.each_in(batches)
    )
    for block in group_into_blocks(extracted, lambda part: max(map(len, part))):
        for (_, windows, _), offset in zip(
            block, sizes_to_offsets([len(vocabulary) for *_, vocabulary in block])
        ):
            windows += int(offset)
        contexts, windows, hashes = map(np.concatenate, zip(*block))
        shard_ids = (contexts % shards).astype(np.min_scalar_type(shards))
        sizes = np.bincount(shard_ids, minlength=shards)
        word_ids = windows.take(np.argsort(shard_ids, kind="stable"), axis=0).ravel()
        codes = (dictionary.find(hashes) + 1).astype(np.uint16).take(word_ids)
        unencoded = np.flatnonzero(codes == 0)
        offsets = sizes_to_offsets(sizes * windows.shape[1])
        packed = {
            "codes": to_binary_array(codes, offsets * codes.itemsize),
            "rest": to_binary_array(
                hashes.take(word_ids[unencoded]),
                np.searchsorted(unencoded, offsets) * hashes.itemsize,
            ),
        }
        yield pa.record_batch({"shard": np.arange(shards), **packed}).filter(sizes > 0)


def _unpack_windows(
    coded: np.ndarray, max_depth: int, batches: Iterator[pa.RecordBatch]
) -> np.ndarray:
    table = pa.Table.from_batches(list(batches))
    codes = np.frombuffer(b"".join(table["codes"].to_pylist()), np.uint16)
    hashes = np.insert(coded, 0, 0).take(codes)
    hashes[np.flatnonzero(codes == 0)] = np.frombuffer(
        b"".join(table["rest"].to_pylist()), np.uint64
    )
    return hashes.reshape(-1, max_depth + 1)


def _find_key_runs(sorted_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal keys."""
    run_starts = np.flatnonzero(is_run_start(sorted_keys))
    return run_starts, np.diff(run_starts, append=len(sorted_keys))


def _count_shard(
    frequent: ContextTree, min_count: int, min_follower_count: int, windows: np.ndarray
) -> tuple[np.ndarray, RequestContext]:
    """Return the lookup keys for the probabilities a shard needs, along with the shard's counts.

    Each depth stores ``contexts``, their distinct follower counts (``kinds``), and the followers' ``words`` and ``times``.
    ``kept`` is the index of each follower's probability given the context's suffix, in the lookup results
    concatenated with the previous depth's followers. ``tested`` is the equivalent for followers seen more than once.
    """
    word_ids, vocabulary = pd.factorize(windows[:, 0], size_hint=len(windows) // 4)
    word_bits = len(vocabulary).bit_length()
    window_ids = np.arange(len(word_ids))
    contexts = np.zeros(len(word_ids), np.uint64)
    # Each token's index into the previous depth's followers, or -1 while its context is frequent.
    parents = np.full(len(word_ids), -1)
    memo, parent_indices, key_arrays = {}, {}, []
    for depth in range(1, frequent.max_depth + 1):
        suffixes = contexts
        contexts = mix64(contexts + windows[:, depth][window_ids])
        sorted_contexts, order = sort_keys(contexts)
        run_starts, totals = _find_key_runs(sorted_contexts)
        unique_contexts = sorted_contexts[run_starts]
        is_frequent = frequent.index.find(unique_contexts) > 0
        is_counted = ~is_frequent & (totals >= min_count)
        frequent_rows, counted_rows = (
            order.compress(np.repeat(mask, totals))
            for mask in (is_frequent, is_counted)
        )
        unique_contexts = unique_contexts.compress(is_counted)
        context_ids = offsets_to_parent_indices(
            sizes_to_offsets(totals.compress(is_counted))
        )

        pairs, order = sort_keys(context_ids << word_bits | word_ids[counted_rows])
        counted_rows, (run_starts, counts) = counted_rows[order], _find_key_runs(pairs)
        pair_context_ids = context_ids[run_starts]
        is_candidate = (
            np.bincount(
                pair_context_ids.compress(counts >= min_follower_count),
                minlength=len(unique_contexts),
            )
            > 0
        )
        candidate_pairs = np.flatnonzero(is_candidate[pair_context_ids])
        run_starts = run_starts[candidate_pairs]
        counts = counts[candidate_pairs]
        followers = vocabulary[pairs[run_starts] & 2**word_bits - 1]
        first_rows = counted_rows[run_starts]
        memo |= {
            f"contexts_{depth}": unique_contexts[is_candidate],
            f"kinds_{depth}": np.bincount(
                pair_context_ids, minlength=len(unique_contexts)
            )[is_candidate],
            f"words_{depth}": followers,
            f"times_{depth}": counts,
        }
        pair_parents = parents[first_rows]
        suffix_keys = followers ^ suffixes[first_rows]
        parent_indices |= {
            f"kept_{depth}": pair_parents,
            f"tested_{depth}": pair_parents.compress(counts > 1),
        }
        key_arrays += [
            suffix_keys.compress(pair_parents < 0),
            ~suffix_keys.compress((pair_parents < 0) & (counts > 1)),
        ]

        if depth < frequent.max_depth:
            # No word follows a context more often than it follows its suffix, so the other tokens can be pruned.
            active_rows = np.append(
                frequent_rows, counted_rows[is_candidate[context_ids]]
            )
            parents = np.append(
                np.full(len(frequent_rows), -1),
                offsets_to_parent_indices(sizes_to_offsets(counts)),
            )
            window_ids = window_ids[active_rows]
            contexts = contexts[active_rows]
            word_ids = word_ids[active_rows]

    lookup_keys, key_indices = factorize_keys(np.concatenate(key_arrays))
    for (name, pair_parents), indices in zip(
        parent_indices.items(),
        np.split(key_indices, np.cumsum([*map(len, key_arrays)])),
    ):
        memo[name] = pair_parents + len(lookup_keys)
        memo[name][pair_parents < 0] = indices
    return lookup_keys, memo
