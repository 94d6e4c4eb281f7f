import numpy as np
import pytest

from contactloom.llm import queries
from contactloom.llm.language_id import (
    FilterSettings,
    fit_language_filters,
    identify_language,
)
from tests.llm.support import EDGE_CASE_ROWS, make_corpus, random_text, assign_fold
from tests.support import make_dataframe, records, source_rows, values

# One small alphabet per synthetic language. Ten languages require a two-byte bitmask.
ALPHABETS = [
    "abcd",
    "cdef",
    "efgh",
    "ghij",
    "ijkl",
    "klmn",
    "mnop",
    "opqr",
    "αβγδ",
    "東京大学",
]
LABELLED_SCHEMA = "text string, lang string"


def test_supports_more_than_eight_languages(spark):
    rows = [
        (random_text(n, 300, letters), letters)
        for letters in ALPHABETS
        for n in range(5)
    ]
    filters = fit_language_filters(
        make_dataframe(
            spark, [*rows, (None, "xx"), ("123", "yy"), ("abcd", None)], LABELLED_SCHEMA
        )
    )
    assert sorted(filters.languages) == sorted(ALPHABETS)

    unseen_rows = [
        (100 + n, random_text(99, 20, letters).upper())
        for n, letters in enumerate(ALPHABETS)
    ]
    predictions = values(
        identify_language(
            make_corpus(spark, [*EDGE_CASE_ROWS, (9, "12 + 😀"), *unseen_rows]), filters
        )
    )
    assert len(predictions) == len(EDGE_CASE_ROWS) + 11 and all(
        0 <= score <= 1 for *_, score in predictions
    )
    assert [language for _, language, _ in predictions[-10:]] == ALPHABETS
    assert [row for row in predictions if row[1] == "und"] == [
        (n, "und", 0.0) for n in (1, 2, 3, 9)
    ]


def test_false_positives_do_not_favour_saturated_filter(spark):
    rows = [
        (random_text(0, 900, "abcdefghijkl"), "crowded"),
        (random_text(1, 500, "xy"), "sparse"),
    ]
    filters = fit_language_filters(
        make_dataframe(spark, rows, LABELLED_SCHEMA), FilterSettings(cell_bits=12)
    )
    assert max(filters.false_positive_rates) > 0.5
    mostly_unknown_text = (
        f"{random_text(2, 700, 'mnopqrstu')} {random_text(3, 300, 'xy')}"
    )
    [(_, language, score)] = values(
        identify_language(make_corpus(spark, [(0, mostly_unknown_text)]), filters)
    )
    assert (language, score) == ("sparse", pytest.approx(0.3, abs=0.03))


def test_breaks_ties_by_training_size_then_language_name(spark):
    filters = fit_language_filters(
        make_dataframe(spark, [("same", lang) for lang in "abbcc"], LABELLED_SCHEMA)
    )
    assert values(
        identify_language(make_corpus(spark, [(0, "same"), (1, "zzz")]), filters),
        "lang_pred",
    ) == ["b", "b"]


def test_predicts_undetermined_without_training_data(spark):
    filters = fit_language_filters(make_dataframe(spark, [], LABELLED_SCHEMA))
    assert set(
        values(
            identify_language(make_corpus(spark, EDGE_CASE_ROWS), filters), "lang_pred"
        )
    ) == {"und"}
    assert identify_language(make_corpus(spark, []), filters).collect() == []


def test_held_out_accuracy(spark, tiny_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in source_rows(tiny_dir, "documents")
    }
    predictions = records(queries.language_predictions(spark, tiny_dir))
    assert all(
        row["held_out"] == (assign_fold(row["doc_id"], 3) == 1) for row in predictions
    )
    assert (
        np.mean(
            [
                row["lang_pred"] == true_labels[row["doc_id"]]
                for row in predictions
                if row["held_out"]
            ]
        )
        > 0.97
    )
