import numpy as np
import pyarrow as pa
import pytest

from contactloom.llm import queries
from contactloom.llm.quality_classifier import (
    FtrlSettings,
    fit_quality,
    hash_ngram_features,
    score_quality,
)
from contactloom.llm.texts import Texts
from contactloom.llm.training import sample_labelled_documents
from tests.llm.support import EDGE_CASE_ROWS, make_corpus, random_text
from tests.support import make_dataframe, records, source_rows, values

LABELS_SCHEMA = "doc_id long, quality int"


def low_quality_text(seed: int) -> str:
    """Generate low-quality text by repeating each word eight times."""
    return " ".join(word for word in random_text(seed, 6).split() for _ in range(8))


def test_features_are_square_roots_of_relative_frequencies():
    rows = hash_ngram_features(Texts.of(pa.array(["Go go GO!", None])), FtrlSettings())
    assert list(rows.bounds) == [0, 7, 8]
    assert list(rows.features[:3]) == [0, 1, 2]
    assert rows.values[:3] ** 2 == pytest.approx([1, 2 / 4, 1 / 4])
    assert sorted(rows.values[3:7] ** 2) == pytest.approx([1 / 4, 1 / 4, 2 / 4, 3 / 4])


def test_detects_repetition_of_unseen_words_regardless_of_partitioning(spark):
    rows = [
        (n, low_quality_text(n) if n % 4 == 0 else random_text(n, 50))
        for n in range(100, 300)
    ]
    labels_df = make_dataframe(
        spark,
        [(n, int(n % 4 > 0)) for n, _ in rows] + [(1, 1), (2, None), (8, 1), (None, 0)],
        LABELS_SCHEMA,
    )
    model = fit_quality(make_corpus(spark, rows + EDGE_CASE_ROWS), labels_df)
    assert model.weights == pytest.approx(
        fit_quality(
            make_corpus(spark, rows + EDGE_CASE_ROWS).repartition(5), labels_df
        ).weights
    )
    assert 0 < np.count_nonzero(model.weights) < 2000

    scored_rows = values(
        score_quality(
            make_corpus(
                spark,
                [
                    *EDGE_CASE_ROWS,
                    (20, low_quality_text(20)),
                    (21, random_text(21, 50)),
                ],
            ),
            model,
        )
    )
    assert len(scored_rows) == len(EDGE_CASE_ROWS) + 2 and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    scores = dict(scored_rows)
    assert scores[20] < 0.1 and scores[21] > 0.9 and scores[1] == scores[2] == scores[3]


def test_scores_default_to_one_half_without_labels(spark):
    model = fit_quality(
        make_corpus(spark, []), make_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert set(
        values(score_quality(make_corpus(spark, EDGE_CASE_ROWS), model), "score")
    ) == {0.5}
    assert score_quality(make_corpus(spark, []), model).collect() == []


def test_sample_respects_row_limit(spark):
    labels_df = make_dataframe(
        spark, [(n, n % 2) for n in range(50)] * 2, LABELS_SCHEMA
    )
    assert (
        sample_labelled_documents(
            make_corpus(spark, [(n, "a") for n in range(50)] * 2),
            labels_df,
            "quality",
            7,
        ).count()
        == 7
    )


def test_held_out_accuracy(spark, small_dir):
    true_labels = {
        row["doc_id"]: row["quality"] for row in source_rows(small_dir, "labels")
    }
    predictions = [
        row
        for row in records(queries.quality_scores(spark, small_dir))
        if row["held_out"]
    ]
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in predictions)
    assert (
        np.mean(
            [
                row["predicted"] == true_labels[row["doc_id"]]
                for row in predictions
                if row["doc_id"] in true_labels
            ]
        )
        > 0.95
    )
