import math
import random
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name

from contactloom.llm import contexts, queries, rare_contexts, suffix_tree
from contactloom.llm.suffix_tree import TreeSettings, fit_suffix_tree, score_texts
from contactloom.llm.texts import Texts
from contactloom.sources import files
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus,
    lower_ascii,
    assign_fold,
    split_words,
)
from tests.support import assert_same_rows, records, source_rows, values

END_TOKEN = " "


def events(text: str | None, depth: int) -> Iterator[tuple[list[tuple], str]]:
    """Yield (contexts, token) for each token, with contexts ordered from empty to longest."""
    tokens = [*[END_TOKEN] * depth, *split_words(lower_ascii(text)), END_TOKEN]
    for position in range(depth, len(tokens)):
        yield [
            tuple(tokens[position - length : position]) for length in range(depth + 1)
        ], tokens[position]


class ReferenceSuffixTree:
    """Dictionary-based reference implementation of the suffix tree language model."""

    def __init__(self, texts: list[str | None], settings: TreeSettings) -> None:
        self.depth = settings.max_depth
        self.after = defaultdict(Counter)
        train_events = [event for text in texts for event in events(text, self.depth)]
        for suffixes, word in train_events:
            for context in suffixes:
                self.after[context][word] += 1
        self.totals = {
            context: word_counts.total() for context, word_counts in self.after.items()
        }
        min_count = settings.min_count
        candidates = {
            context
            for context, total in self.totals.items()
            if context and total >= min_count
        }
        gains = Counter()
        for suffixes, word in train_events:
            for length, context in enumerate(suffixes):
                if context in candidates:
                    context_prob, backoff_prob = (
                        self.chance(suffixes[:n], word, candidates, 1)
                        for n in (length + 1, length)
                    )
                    gains[context] += math.log(context_prob / backoff_prob)
        self.retained = {
            context
            for context in candidates
            if gains[context] > settings.min_divergence
        }

    def chance(
        self,
        suffixes: list[tuple],
        word: str,
        active_contexts: set,
        held_out_count: int = 0,
    ) -> float:
        unigram_counts = self.after[()]
        prob = (unigram_counts[word] - held_out_count + 0.1) / (
            self.totals[()] - held_out_count + 0.1 * (len(unigram_counts) + 1)
        )
        for context in filter(active_contexts.__contains__, suffixes):
            word_counts = self.after[context]
            prob = (word_counts[word] - held_out_count + len(word_counts) * prob) / (
                self.totals[context] - held_out_count + len(word_counts)
            )
        return prob

    def score(self, doc_id: int | None, text: str | None) -> dict:
        token_events = list(events(text, self.depth))
        return {
            "doc_id": doc_id,
            "n_tokens": len(token_events),
            "n_known": sum(word in self.after[()] for _, word in token_events),
            "base_score": sum(
                math.log10(self.chance(*event, set())) for event in token_events
            ),
            "score": sum(
                math.log10(self.chance(*event, self.retained)) for event in token_events
            ),
        }


def context_dependent_text(seed: int) -> str:
    """Generate text in which the word after "the" depends on the word before it."""
    rng = random.Random(seed)
    return " ".join(
        rng.choice(["Open the door", "close the book", f"w{rng.randrange(300)}"])
        for _ in range(20)
    )


@pytest.mark.parametrize("resident_weights", [1_000_000, 10, 0])
def test_scores_match_reference_regardless_of_resident_weight_limit(
    spark, monkeypatch, resident_weights
):
    monkeypatch.setattr(contexts, "TOKENS_PER_SHARD", 1000)
    settings = TreeSettings(resident_weights=resident_weights, min_share=0.002)
    train_rows = [(n, context_dependent_text(n)) for n in range(100)] + [
        row for row in EDGE_CASE_ROWS if row[0] != 6
    ]
    reference = ReferenceSuffixTree([text for _, text in train_rows], settings)
    assert {("the",), ("open", "the")} <= reference.retained and (
        "the",
        "door",
    ) not in reference.retained

    tree = fit_suffix_tree(make_corpus(spark, train_rows).repartition(3), settings)
    assert len(tree.resident.keys) <= resident_weights
    rows = [(n, context_dependent_text(n)) for n in range(95, 110)] + EDGE_CASE_ROWS
    assert_same_rows(
        score_texts(make_corpus(spark, rows), tree).drop("perplexity"),
        [reference.score(*row) for row in rows],
    )


def variable_context_text(seed: int) -> str:
    """Generate common and rare phrases whose last word depends on the word one to three positions earlier."""
    rng = random.Random(seed)
    phrase_ids = rng.choices(range(60), [1 / (n + 3) for n in range(60)], k=20)
    return " ".join(
        f"w{rng.randrange(40)} a{n} {['', 'of', f'in b{n % 4}'][n % 3]} z{n}"
        for n in phrase_ids
    )


@pytest.mark.parametrize(
    ("settings", "filter_bits"),
    [
        (TreeSettings(min_share=0.01), 20),
        (TreeSettings(min_share=0.05, resident_weights=0), 1),
        (
            TreeSettings(
                min_share=1.0, resident_weights=10, min_count=3, min_divergence=-2.0
            ),
            20,
        ),
    ],
)
def test_evaluates_rare_contexts_regardless_of_resident_contexts(
    spark, monkeypatch, settings, filter_bits
):
    monkeypatch.setattr(rare_contexts, "WINDOWS_PER_SHARD", 1000)
    monkeypatch.setattr(rare_contexts, "CODED_WORDS", 30)
    monkeypatch.setattr(rare_contexts, "FILTER_BITS", filter_bits)
    train_rows = [(n, variable_context_text(n)) for n in range(100)] + [
        row for row in EDGE_CASE_ROWS if row[0] != 6
    ]
    reference = ReferenceSuffixTree([text for _, text in train_rows], settings)
    retained_rare_contexts = {
        context
        for context in reference.retained
        if reference.totals[context] < settings.min_share / 2 * reference.totals[()]
    }
    assert set(map(len, retained_rare_contexts)) == {1, 2, 3}

    tree = fit_suffix_tree(make_corpus(spark, train_rows).repartition(3), settings)
    assert (
        len(tree.resident.contexts.hashes)
        <= 1 + 2 * settings.max_depth / settings.min_share
    )
    rows = [(n, variable_context_text(n)) for n in range(95, 110)] + EDGE_CASE_ROWS
    assert_same_rows(
        score_texts(make_corpus(spark, rows), tree).drop("perplexity"),
        [reference.score(*row) for row in rows],
    )


def test_multi_branch_scoring_matches_reference_without_persisting_lookups(
    spark, monkeypatch
):
    monkeypatch.setattr(suffix_tree, "TOKENS_PER_BRANCH", 3000, raising=False)
    monkeypatch.setattr(rare_contexts, "WINDOWS_PER_SHARD", 1000)
    settings = TreeSettings(min_share=0.02, resident_weights=10)
    train_rows = [(n, variable_context_text(n)) for n in range(100)]
    reference = ReferenceSuffixTree([text for _, text in train_rows], settings)

    tree = fit_suffix_tree(make_corpus(spark, train_rows).repartition(3), settings)
    rows = [(n % 105, variable_context_text(n % 103)) for n in range(95, 110)] + [
        (None, variable_context_text(0)),
        *EDGE_CASE_ROWS,
    ]
    scored_df = score_texts(make_corpus(spark, rows).repartition(2), tree)
    expected = [reference.score(*row) for row in rows]
    assert_same_rows(scored_df.drop("perplexity"), expected)
    assert sum(files.size(spark, path) for path in scored_df.inputFiles()) < sum(
        row["n_tokens"] for row in expected
    )
    branch_sizes = values(
        tree.rare_weights.groupBy("branch").agg(F.sum(F.length("keys")).alias("size")),
        "size",
    )
    assert (
        len(branch_sizes) == tree.branches == 3
        and max(branch_sizes) < sum(branch_sizes) / 2
    )


def test_weight_files_are_partitioned_by_branch(spark, monkeypatch):
    monkeypatch.setattr(suffix_tree, "TOKENS_PER_BRANCH", 4000)
    settings = TreeSettings(min_share=0.02, resident_weights=10)
    tree = fit_suffix_tree(
        make_corpus(spark, [(n, variable_context_text(n)) for n in range(100)]),
        settings,
    )
    branches_per_file_df = (
        tree.rare_weights.select(input_file_name().alias("file"), "branch")
        .distinct()
        .groupBy("file")
        .count()
    )
    assert tree.branches > 1 and set(values(branches_per_file_df, "count")) == {1}


def test_multi_branch_fit_scans_input_once(spark, monkeypatch):
    monkeypatch.setattr(suffix_tree, "TOKENS_PER_BRANCH", 3000)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    train_df = make_corpus(spark, [(n, variable_context_text(n)) for n in range(100)])
    tree = fit_suffix_tree(train_df.mapInArrow(count_rows, train_df.schema))
    assert (tree.branches, rows_read.value) == (3, 100)


@pytest.mark.parametrize("distinct_words", [0, 254, 255, 256, 70_000])
def test_dictionary_encoding_is_lossless_across_vocabulary_sizes(spark, distinct_words):
    texts = [None, " ".join(f"w{n} W{n // 2}" for n in range(distinct_words)), ""]
    encoded_df = contexts.encode_tokens(
        make_corpus(spark, enumerate(texts)).coalesce(1), 3
    )
    [encoded] = contexts.CodedTokens.each_in(encoded_df.toArrow().to_batches())
    expected = contexts.Tokens.of(Texts.of(pa.array(texts)), 3)
    assert len(encoded.vocabulary) == distinct_words + 1
    assert encoded.vocabulary[encoded.codes].tolist() == expected.history.tolist()
    assert encoded.is_token.tolist() == expected.is_token.tolist()


def test_scores_are_zero_without_training_data(spark):
    tree = fit_suffix_tree(make_corpus(spark, []))
    assert values(score_texts(make_corpus(spark, [(0, "a b"), (1, None)]), tree)) == [
        (0, 3, 0, 0, 0, 1),
        (1, 1, 0, 0, 0, 1),
    ]
    assert score_texts(make_corpus(spark, []), tree).collect() == []


def test_query_reports_exact_unigram_baseline_and_outperforms_it_on_held_out_text(
    spark, tiny_dir
):
    rows = [(row["doc_id"], row["text"]) for row in source_rows(tiny_dir, "documents")]
    reference = ReferenceSuffixTree(
        [text for doc_id, text in rows if assign_fold(doc_id, 10)],
        TreeSettings(max_depth=0),
    )
    actual = records(queries.language_model_scores(spark, tiny_dir))
    expected = [
        reference.score(*row) | {"train_tokens": reference.totals[()], "score": None}
        for row in rows
    ]
    assert_same_rows(
        [{name: row[name] for name in expected[0]} | {"score": None} for row in actual],
        expected,
    )
    assert (
        sum(row["score"] - row["base_score"] for row in actual if row["held_out"]) > 0
    )
