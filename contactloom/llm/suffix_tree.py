"""Language-model scoring with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

The root is a unigram model with add-``pseudo_count`` smoothing. A context is *retained* if its next-word
distribution diverges from that of its suffix. Witten-Bell smoothing interpolates its distribution with that of
the next shorter retained context, and each token is scored using its longest retained suffix.

The log probability is the sum of a back-off weight for each retained suffix and a weight for each (suffix, word)
pair seen in training. Both sets grow with the corpus and are stored in a table. A bounded number of the most
frequent weights (the hot keys) are *resident*, i.e. broadcast to scoring tasks. The rest are looked up with a join.

Shuffled tokens are several times larger than the compressed text. A large tree is therefore fitted and applied
one branch at a time, with one pass over the tokens per branch and only that branch's shuffle files on disk.
Fitting tokenizes once and stages the tokens. Scoring, with all weights already on disk, tokenizes in each pass.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, xxhash64

from contactloom.llm.contexts import (
    BRANCH_BYTES,
    Branch,
    ContextTree,
    Followers,
    Tokens,
    encode_tokens,
    count_followers,
    find_frequent_contexts,
    pack_arrays,
    stage_packed,
)
from contactloom.llm.hashing import HashIndex, is_run_start, sort_keys
from contactloom.llm.lookups import (
    REQUEST_SCHEMA,
    RequestContext,
    unpack_entries,
    group_into_blocks,
    choose_shard_count,
    look_up,
    build_lookup_requests,
)
from contactloom.llm.rare_contexts import (
    WEIGHTS_SCHEMA,
    ContextFilter,
    most_frequent_words,
    count_rare_contexts,
    weigh_contexts,
    build_weight_batches,
)
from contactloom.llm.texts import (
    Texts,
    sizes_to_offsets,
    iter_text_slices,
    limit_arrow_batch_size,
)
from contactloom.llm.workers import broadcast_with_code
from contactloom.plans.joins import union_by_name
from contactloom.plans.staging import stage, temporary_staging
from contactloom.session import scratch_folder, session_settings

STEP_SETTINGS = {
    # Each step materializes its result, so Spark does not need to keep its shuffle files.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Batches are copied several times during transfer to Python, which is cheapest when they fit in the CPU cache.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(BRANCH_BYTES * 7 // 8),
    # Stored rows can be a few megabytes each, and their counts are mostly zero bytes.
    "spark.sql.parquet.columnarReaderBatchSize": "1",
    "spark.sql.parquet.compression.codec": "zstd",
    # Packed values are unique, so dictionary encoding would only add hashing overhead.
    "parquet.enable.dictionary": "false",
}
# Scoring reads only texts and weights, whose rows are smaller.
SCORE_SETTINGS = STEP_SETTINGS | {"spark.sql.parquet.columnarReaderBatchSize": "16"}
# One branch per TOKENS_PER_BRANCH training tokens, capped at MAX_BRANCHES. Neither affects scores.
TOKENS_PER_BRANCH = 8_000_000
MAX_BRANCHES = 6
SCORE_SUM_TYPES = {
    "n_tokens": "long",
    "n_known": "long",
    "base_score": "double",
    "score": "double",
}


@dataclass(frozen=True)
class TreeSettings:
    max_depth: int = 3
    # Contexts that precede this fraction of all tokens are sent to every task. Affects the plan, not the scores.
    min_share: float = 5e-5
    # Minimum number of occurrences for a context to be tested for divergence.
    min_count: int = 5
    # A context is retained if its divergence from its suffix, summed over its occurrences, exceeds this many nats.
    min_divergence: float = 5.0
    pseudo_count: float = 0.1
    # Maximum number of weights to broadcast. Affects the plan, not the scores.
    resident_weights: int = 1_000_000


@dataclass(frozen=True)
class ResidentPart:
    """The bounded-size part of a tree that is broadcast to scoring tasks."""

    contexts: ContextTree
    # Back-off weight per state: log10 of the probability mass given to its suffix, or 0 if it is not retained.
    backoffs: np.ndarray
    # Bloom filter of the retained contexts that are not in ``contexts``.
    rare_contexts: ContextFilter
    unseen_word: float
    keys: HashIndex
    # The weight of each key, with a trailing 0 for missing keys.
    weights: np.ndarray


@dataclass(frozen=True)
class SuffixTree:
    train_tokens: int
    resident: ResidentPart
    # Non-resident weights as ``WEIGHTS_SCHEMA`` rows, partitioned by branch. Pairs are keyed by ``word ^ context``
    # and rare-context back-offs by ``~context``.
    rare_weights: DataFrame
    rare_count: int
    branches: int


def fit_suffix_tree(
    documents: DataFrame, settings: TreeSettings = TreeSettings()
) -> SuffixTree:
    """Fit a suffix tree on the full ``text`` of every row, including duplicates.

    A null text is treated as empty and contributes a single end-of-text token.
    """
    spark = documents.sparkSession
    texts_df = documents.select(col("text").cast("string"))
    weights_path = scratch_folder(spark, "suffix-tree")
    with temporary_staging(spark), session_settings(spark, STEP_SETTINGS):
        # Counting is more efficient with batches of a few megabytes, where more words repeat within a batch.
        with limit_arrow_batch_size(spark):
            tokens_df = stage_packed(
                encode_tokens(texts_df, settings.max_depth), "tokens"
            )
            contexts, total_tokens = find_frequent_contexts(
                tokens_df, settings.max_depth, settings.min_share, settings.min_count
            )
            n_branches = min(
                max(math.ceil(total_tokens / TOKENS_PER_BRANCH), 1), MAX_BRANCHES
            )
            followers_df = stage_packed(
                count_followers(tokens_df, contexts, total_tokens, n_branches),
                "followers",
            )
        counts = _Counts.of(followers_df, contexts, settings)
        retained = counts.divergent_states(followers_df)
        for rare_weights_df in _compute_rare_weights(
            tokens_df, followers_df, counts, retained, n_branches
        ):
            rare_weights_df.write.parquet(
                weights_path, mode="append", partitionBy="branch"
            )
        frequent_weights_df = followers_df.mapInArrow(
            partial(counts.pair_weights, retained), WEIGHTS_SCHEMA
        )
        frequent_weights_df.write.parquet(
            weights_path, mode="append", partitionBy="branch"
        )

        weights_df = spark.read.schema(WEIGHTS_SCHEMA).parquet(weights_path)
        sizes_pdf = (
            weights_df.groupBy("rank", "is_backoff")
            .agg(expr("sum(length(keys) div 8) AS size"))
            .toPandas()
        )
        rare_retained_df = weights_df.filter("is_backoff").mapInArrow(
            _backoff_contexts, "context long"
        )
        rare_contexts = ContextFilter.of(
            rare_retained_df, int(sizes_pdf["size"][sizes_pdf["is_backoff"]].sum())
        )
        sizes_by_rank = sizes_pdf.groupby("rank")["size"].sum().to_dict()
        is_resident = col("rank") > _highest_rare_rank(
            sizes_by_rank, settings.resident_weights
        )
        # Put the hottest keys first so their index lookups are fastest.
        resident_table = (
            weights_df.filter(is_resident).toArrow().sort_by([("rank", "descending")])
        )
        keys, values = unpack_entries(resident_table.to_batches())

    backoffs = np.log10(
        np.where(retained, counts.kinds / (counts.totals + counts.kinds).clip(1), 1.0)
    )
    unseen_log_prob = math.log10(settings.pseudo_count / counts.root_mass)
    resident = ResidentPart(
        contexts,
        backoffs,
        rare_contexts,
        unseen_log_prob,
        HashIndex(keys),
        np.append(values, 0),
    )
    return SuffixTree(
        total_tokens,
        resident,
        weights_df.filter(~is_resident),
        sum(sizes_by_rank.values()) - len(keys),
        n_branches,
    )


def score_texts(documents: DataFrame, tree: SuffixTree) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for each input row.

    The scores are log10 probabilities of the whole text under the unigram model and the full tree, respectively.
    A null or empty text has a single end-of-text token. A tree fitted on empty input scores every text 0.
    Null ids and duplicate rows are preserved, and empty input produces empty output.
    """
    spark = documents.sparkSession
    text = coalesce(col("text").cast("string"), lit(""))
    keyed_df = documents.select(
        "doc_id", xxhash64("doc_id", text).alias("document"), text.alias("text")
    )
    # Sort deterministically so a retried task builds the same blocks and emits the same lookup requests.
    texts_df = keyed_df.drop("doc_id").sortWithinPartitions("document")
    # Broadcast once and reuse for all branches.
    resident = broadcast_with_code(spark, tree.resident)
    shards = choose_shard_count(spark, tree.rare_count / tree.branches)
    schema = ", ".join(
        f"{name} {dtype}"
        for name, dtype in {"document": "long", **SCORE_SUM_TYPES}.items()
    )

    def score_branch(branch_id: int) -> DataFrame:
        requests_df = texts_df.mapInArrow(
            partial(
                _emit_weight_lookups, resident, Branch(branch_id, tree.branches), shards
            ),
            REQUEST_SCHEMA,
        )
        weights_df = tree.rare_weights.filter(col("branch") == branch_id).select(
            "keys", "values"
        )
        return stage(
            look_up(requests_df, weights_df, shards, _finalize_scores, schema),
            "partial-scores",
        )

    with session_settings(spark, SCORE_SETTINGS):
        partial_scores_df = union_by_name(*map(score_branch, range(tree.branches)))
    resident.unpersist()

    # Each copy of a duplicate row contributes its own partial score in every branch.
    n_copies = count("*") / tree.branches
    sums_df = partial_scores_df.groupBy("document").agg(
        *(
            (F.sum(name) / n_copies).cast(dtype).alias(name)
            for name, dtype in SCORE_SUM_TYPES.items()
        )
    )
    scored_df = keyed_df.drop("text").join(sums_df, "document", "left").drop("document")
    return scored_df.withColumn(
        "perplexity", F.pow(10, -col("score") / col("n_tokens"))
    )


@dataclass(frozen=True)
class _Counts:
    """Per-state token counts (``totals``) and distinct word counts (``kinds``) that tasks use for smoothing.

    There are at most ``2 * max_depth / min_share`` states, excluding the root.
    """

    contexts: ContextTree
    settings: TreeSettings
    totals: np.ndarray
    kinds: np.ndarray

    @classmethod
    def of(
        cls, followers_df: DataFrame, contexts: ContextTree, settings: TreeSettings
    ) -> "_Counts":
        terms = {
            "totals": lambda followers: followers.times,
            "kinds": lambda followers: followers.times > 0,
        }
        return cls(
            contexts,
            settings,
            *_sum_by_state(followers_df, len(contexts.hashes), **terms),
        )

    @property
    def root_mass(self) -> float:
        return float(self.totals[0] + self.settings.pseudo_count * (self.kinds[0] + 1))

    @property
    def tested(self) -> np.ndarray:
        return np.append(False, self.totals[1:] >= self.settings.min_count)

    def divergent_states(self, followers_df: DataFrame) -> np.ndarray:
        """Return a mask of the tested states whose Kullback-Leibler divergence from their suffix exceeds the threshold.

        Uses leave-one-out estimates: each occurrence is excluded from the counts that predict it. The plug-in
        estimate would pass every context, since a sample of a long-tailed distribution always diverges from it.
        """

        def log_likelihood_gain(followers: Followers) -> np.ndarray:
            probs, suffix_probs = self._smoothed(followers, self.tested, left_out=1)
            return followers.times * np.log(probs / suffix_probs)

        [divergences] = _sum_by_state(
            followers_df, len(self.totals), gain=log_likelihood_gain
        )
        return self.tested & (divergences > self.settings.min_divergence)

    def pair_weights(
        self, retained: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each observed pair's weight: the increase in its log10 probability relative to being unseen."""
        for followers in Followers.each_in(batches):
            _, suffix_probs = self._smoothed(followers, retained, left_out=0)
            odds = followers.times / (
                self.kinds[followers.states] * suffix_probs
                if followers.depth
                else self.settings.pseudo_count
            )
            mask = retained[followers.states] | (followers.depth == 0)
            yield from build_weight_batches(
                followers.branch, self._keys(followers), 1 + odds, followers.times, mask
            )

    def chances(
        self, retained: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield ``ENTRY_SCHEMA`` rows of the model and leave-one-out probabilities ``count_rare_contexts`` may request."""
        for followers in Followers.each_in(batches):
            keys = self._keys(followers)
            is_repeated = followers.times > 1
            model_probs, _ = self._smoothed(followers, retained, left_out=0)
            leave_one_out_probs, _ = self._smoothed(followers, self.tested, left_out=1)
            yield pack_arrays(
                {
                    "keys": np.append(keys, ~keys[is_repeated]),
                    "values": np.append(model_probs, leave_one_out_probs[is_repeated]),
                }
            )

    def _keys(self, followers: Followers) -> np.ndarray:
        return followers.words ^ self.contexts.hashes[followers.states]

    def _smoothed(
        self, followers: Followers, is_active: np.ndarray, left_out: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's smoothed probability given its state and that state's suffix, using only active states."""
        probs = suffix_probs = (
            followers.counts[0] - left_out + self.settings.pseudo_count
        ) / (self.root_mass - left_out)
        for depth in range(1, followers.depth + 1):
            states = self.contexts.lineage[depth][followers.states]
            suffix_probs = probs
            n_distinct = self.kinds[states]
            smoothed = (
                followers.counts[depth] - left_out + n_distinct * suffix_probs
            ) / (self.totals[states] - left_out + n_distinct)
            probs = np.where(is_active[states], smoothed, suffix_probs)
        return probs, suffix_probs


def _sum_by_state(
    followers_df: DataFrame, size: int, **terms: Callable[[Followers], np.ndarray]
) -> np.ndarray:
    """Sum each term over each state's followers, returning an array of shape ``(len(terms), size)``."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(terms), size))
        for followers in Followers.each_in(batches):
            sums += [
                np.bincount(followers.states, term(followers), size)
                for term in terms.values()
            ]
        yield pa.record_batch([np.arange(size), *sums], ["state", *terms]).filter(
            sums.any(axis=0)
        )

    partial_sums_df = followers_df.mapInArrow(
        aggregate_partition,
        ", ".join(["state long", *(f"{name} double" for name in terms)]),
    )
    states, *columns = partial_sums_df.groupBy("state").sum(*terms).toArrow().columns
    dense_sums = np.zeros((len(terms), size))
    dense_sums[:, states.to_numpy()] = [column.to_numpy() for column in columns]
    return dense_sums


def _compute_rare_weights(
    tokens: DataFrame,
    followers_df: DataFrame,
    counts: _Counts,
    retained: np.ndarray,
    n_branches: int,
) -> Iterator[DataFrame]:
    """Run the divergence test on the non-resident contexts and yield their weights, one DataFrame per branch."""
    settings = counts.settings
    total_tokens = int(counts.totals[0])
    dictionary = most_frequent_words(followers_df)
    # A follower seen only once is unseen under leave-one-out, so such followers alone cannot give a positive gain.
    min_follower_count = 2 if settings.min_divergence >= 0 else 1
    shards = choose_shard_count(
        tokens.sparkSession, 2 * (counts.kinds[0] + counts.kinds[1:].sum() / n_branches)
    )
    for branch_id in range(n_branches):
        branch = Branch(branch_id, n_branches)
        requests_df = count_rare_contexts(
            tokens,
            counts.contexts,
            branch,
            dictionary,
            total_tokens,
            settings.min_count,
            min_follower_count,
            shards,
        )
        suffixes_df = followers_df.filter(
            (col("depth") == 0) | (col("branch") == branch_id)
        )
        weight_fn = partial(
            weigh_contexts, branch_id, settings.max_depth, settings.min_divergence
        )
        yield look_up(
            requests_df,
            suffixes_df,
            shards,
            weight_fn,
            WEIGHTS_SCHEMA,
            partial(counts.chances, retained),
        )


def _backoff_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, _ = unpack_entries([batch])
        yield pa.record_batch({"context": ~keys.view(np.int64)})


def _highest_rare_rank(sizes_by_rank: dict[int, int], capacity: int) -> int:
    """Return the first rank, in descending order, whose weights no longer fit in ``capacity``, or -1 if all fit."""
    for rank, n_weights in sorted(sizes_by_rank.items(), reverse=True):
        capacity -= n_weights
        if capacity < 0:
            return rank
    return -1


def _score_resident(
    tree: ResidentPart, branch: Branch, texts: Texts
) -> dict[str, np.ndarray]:
    """Return a branch's partial sums per text from the resident weights, plus the ``keys`` still to look up.

    A key's entry in ``slots`` is twice its text's index, plus one if its context is non-empty.
    """
    stream = Tokens.of(texts, tree.contexts.max_depth)
    n_texts = len(texts)
    slots, missing_keys = [], []

    def sum_resident_weights(
        text_ids: np.ndarray, keys: np.ndarray, in_context: bool = True
    ) -> np.ndarray:
        indices = tree.keys.find(keys)
        misses = np.flatnonzero(indices < 0)
        slots.append(2 * text_ids[misses] + in_context)
        missing_keys.append(keys[misses])
        return np.bincount(text_ids, tree.weights[indices], n_texts)

    positions = stream.with_word_in(branch)
    text_ids = stream.owners(positions)
    n_tokens = np.bincount(text_ids, minlength=n_texts)
    score = base_score = n_tokens * tree.unseen_word + sum_resident_weights(
        text_ids, stream.history[positions], in_context=False
    )
    n_known = n_tokens - np.bincount(slots[0] // 2, minlength=n_texts)
    positions = stream.with_context_in(branch)
    text_ids, words, contexts = (
        stream.owners(positions),
        stream.history[positions],
        np.zeros(len(positions), np.uint64),
    )
    frequent_rows = np.arange(len(positions))
    rare_rows = positions[:0]
    for depth in range(1, tree.contexts.max_depth + 1):
        contexts = stream.extend(contexts, positions, depth)
        # A context with a rare suffix is also rare, so only look up those with a frequent suffix.
        states = tree.contexts.index.find(contexts[frequent_rows])
        frequent_rows, rare_rows = frequent_rows.compress(states > 0), np.append(
            rare_rows, frequent_rows.compress(states <= 0)
        )
        backoffs = tree.backoffs[states.compress(states > 0)]
        lookup_rows = rare_rows.compress(
            tree.rare_contexts.may_hold(contexts[rare_rows])
        )
        rare_backoff_sums = sum_resident_weights(
            text_ids[lookup_rows], ~contexts[lookup_rows]
        )
        lookup_rows = np.append(lookup_rows, frequent_rows.compress(backoffs < 0))
        pair_sums = sum_resident_weights(
            text_ids[lookup_rows], words[lookup_rows] ^ contexts[lookup_rows]
        )
        score = (
            score
            + pair_sums
            + rare_backoff_sums
            + np.bincount(text_ids[frequent_rows], backoffs, n_texts)
        )

    sums = {
        "n_tokens": n_tokens,
        "n_known": n_known,
        "base_score": base_score,
        "score": score,
    }
    return sums | {"keys": np.concatenate(missing_keys), "slots": np.concatenate(slots)}


def _emit_weight_lookups(
    resident: Broadcast, branch: Branch, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield lookup requests for the non-resident weights needed by each block of texts."""
    score_fn = partial(_score_resident, resident.value, branch)
    partial_scores = (
        score_fn(texts) | {"document": np.array(rows["document"])}
        for texts, rows in iter_text_slices(batches, BRANCH_BYTES)
    )
    for block_id, block in enumerate(
        group_into_blocks(
            partial_scores, lambda part: len(part["keys"]) + len(part["document"])
        )
    ):
        for part, offset in zip(
            block, sizes_to_offsets([len(part["document"]) for part in block])
        ):
            part["slots"] += 2 * offset
        memo = {
            name: np.concatenate([part[name] for part in block]) for name in block[0]
        }
        keys, order = sort_keys(memo.pop("keys"))
        is_new_key = is_run_start(keys)
        memo |= {"slots": memo["slots"][order], "is_new": is_new_key}
        yield build_lookup_requests(
            TaskContext.get().partitionId() << 32 | block_id,
            keys.compress(is_new_key),
            memo,
            shards,
        )


def _finalize_scores(
    weights: np.ndarray, memo: RequestContext
) -> Iterator[pa.RecordBatch]:
    weights = weights[np.cumsum(memo["is_new"]) - 1]
    n_slots = 2 * len(memo["document"])
    is_known = ~np.isnan(weights)
    slots = memo["slots"][is_known]
    unigram_sums, context_sums = (
        np.bincount(slots, weights[is_known], n_slots).reshape(-1, 2).T
    )
    deltas = {
        "n_known": np.bincount(slots, minlength=n_slots)[::2],
        "base_score": unigram_sums,
        "score": unigram_sums + context_sums,
    }
    yield pa.record_batch(
        {
            name: memo[name] + deltas.get(name, 0)
            for name in ("document", *SCORE_SUM_TYPES)
        }
    )
