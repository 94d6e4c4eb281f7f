from itertools import product

import numpy as np
import pytest

from contactloom.llm import queries
from contactloom.llm.crf import fit_chain, forward_backward
from contactloom.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.support import EDGE_CASE_ROWS, make_corpus, random_text, assign_fold
from tests.support import make_dataframe, records, source_rows, values

LABELS_SCHEMA = "doc_id long, toxic int"


def toxic_text(seed: int) -> str:
    """Generate random text containing a placeholder toxic word."""
    return " zzyzx ".join(random_text(seed * 10 + part, 15) for part in range(3))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, toxic_text(n) if n % 5 == 0 else random_text(n, 50))
        for n in range(100, 400)
    ]
    labels = [(n, int(n % 5 == 0)) for n, _ in rows] + [
        (1, 0),
        (2, None),
        (8, 0),
        (8, 0),
        (None, 1),
    ]
    return fit_toxicity(
        make_corpus(spark, rows + EDGE_CASE_ROWS),
        make_dataframe(spark, labels, LABELS_SCHEMA),
    )


@pytest.mark.parametrize("length", [1, 2, 3, 6, 9])
def test_marginals_match_brute_force_enumeration(length):
    rng = np.random.default_rng(length)
    emissions = rng.normal(0, 3, length)
    transitions = rng.normal(0, 3, length) * (np.arange(length) % 4 > 0)
    tag_sequences = np.array(list(product([0, 1], repeat=length)))
    pairs = tag_sequences[:, :-1] * tag_sequences[:, 1:]
    weights = np.exp(tag_sequences @ emissions + pairs @ transitions[1:])
    marginals = forward_backward(emissions, transitions)
    assert marginals.log_partition == pytest.approx(np.log(weights.sum()))
    assert marginals.tokens == pytest.approx(weights @ tag_sequences / weights.sum())
    assert marginals.pairs == pytest.approx(weights @ pairs / weights.sum())


def test_crf_learns_positive_transition_weight_from_consecutive_tags():
    tags = np.tile([False] * 8 + [True] * 8, 50)
    assert (
        fit_chain(
            np.zeros((1, len(tags)), int),
            np.arange(len(tags)) > 0,
            tags,
            size=1,
            l2=0.1,
        ).link
        > 2
    )


def test_spans_match_character_offsets_of_toxic_words(spark, model):
    text = f"Ünï 😀 {random_text(1, 8)} ZZYZX, {random_text(2, 9)} zzyzx"
    [prediction] = records(
        score_toxicity(make_corpus(spark, [(0, "é"), (1, text)]), model).filter(
            "doc_id = 1"
        )
    )
    assert prediction["score"] > 0.9
    assert [text[span["start"] : span["end"]] for span in prediction["spans"]] == [
        "ZZYZX",
        "zzyzx",
    ]


def test_long_text_is_not_truncated(spark, model):
    [prediction] = records(
        score_toxicity(
            make_corpus(spark, [(0, f"{random_text(3, 150_000)} {toxic_text(7)}")]),
            model,
        )
    )
    assert len(prediction["spans"]) == 2


def test_drop_toxic_preserves_edge_case_rows_and_columns(spark, model):
    documents_df = make_corpus(spark, [*EDGE_CASE_ROWS, (50, toxic_text(50))])
    non_toxic_df = drop_toxic(documents_df, model)
    assert non_toxic_df.columns == documents_df.columns
    assert values(non_toxic_df, "doc_id") == values(
        make_corpus(spark, EDGE_CASE_ROWS), "doc_id"
    )
    assert score_toxicity(make_corpus(spark, []), model).collect() == []


def test_predicts_non_toxic_without_labels(spark):
    documents_df = make_corpus(spark, EDGE_CASE_ROWS)
    assert (
        max(
            values(
                score_toxicity(
                    documents_df,
                    fit_toxicity(
                        documents_df, make_dataframe(spark, [], LABELS_SCHEMA)
                    ),
                ),
                "score",
            )
        )
        < 0.5
    )


def test_held_out_accuracy(spark, small_dir):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in source_rows(small_dir, "labels")
    }
    predictions = records(queries.toxicity_scores(spark, small_dir))
    assert all(
        row["held_out"] == (assign_fold(row["doc_id"], 5) == 0) for row in predictions
    )
    held_out_pairs = [
        (true_labels[row["doc_id"]], row["predicted"])
        for row in predictions
        if row["held_out"] and row["doc_id"] in true_labels
    ]
    assert np.mean([predicted for toxic, predicted in held_out_pairs if toxic]) > 0.75
    assert (
        np.mean([predicted for toxic, predicted in held_out_pairs if not toxic]) < 0.03
    )
