import random
from collections import Counter

import pytest

from contactloom.llm import queries
from contactloom.llm.repetition import drop_repetitive, measure_repetition
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_columns_match_sql,
    make_corpus,
    random_text,
    split_words,
)
from tests.support import assert_same_rows, physical_plan, records, values


def repeated_ngram_positions(words: list[str], length: int) -> set[int]:
    ngrams = [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]
    counts = Counter(ngrams)
    return {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(length)
    }


def reference_repetition_metrics(doc_id: int | None, text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    word_chars = len("".join(words))
    duplicate_lines = [line for i, line in enumerate(lines) if line in lines[:i]]
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(duplicate_lines),
        "n_repeat_words": len(repeated_ngram_positions(words, 5)),
        "line_coverage": len("".join(split_words(" ".join(duplicate_lines))))
        / max(word_chars, 1),
        "ngram_coverage": [
            (
                length,
                sum(
                    len(words[position])
                    for position in repeated_ngram_positions(words, length)
                )
                / max(word_chars, 1),
            )
            for length in (2, 3, 5, 10)
        ],
    }


def test_metrics_match_reference(spark):
    rng, fragments = random.Random(0), [
        "a",
        "A",
        "é#",
        "long" * 12,
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
    ]
    rows = EDGE_CASE_ROWS + [
        (100 + n, "".join(rng.choices(fragments, k=n))) for n in range(300)
    ]
    expected = [reference_repetition_metrics(*row) for row in rows]
    assert_same_rows(
        measure_repetition(make_corpus(spark, rows)).select(*expected[0]), expected
    )


def test_each_rule_rejects_violating_text(spark):
    phrase, line = random_text(0, 5), "y" * 200
    texts = {
        "clean": random_text(1, 200),
        "at the limit": f"{phrase} {random_text(2, 40)} {phrase}",
        "too_few_words": random_text(3, 9),
        "repeated_words": f"{phrase} {random_text(2, 39)} {phrase}",
        "repeated_lines": f"{line}\n{random_text(4, 50)}\n{line}",
        "repeated_2_grams": " ".join(
            f"purchase today {number}" for number in range(40)
        ),
    }
    documents_df = make_corpus(spark, enumerate(texts.values()))
    metrics = sorted(
        records(measure_repetition(documents_df)), key=lambda row: row["doc_id"]
    )
    assert [row["failed_rule"] for row in metrics] == [None, None, *list(texts)[2:]]
    assert [row["base_failed"] for row in metrics] == [
        False,
        False,
        True,
        True,
        False,
        False,
    ]
    assert_same_rows(drop_repetitive(documents_df), documents_df.filter("doc_id < 2"))


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS[:4]])
def test_keeps_no_rows_for_blank_texts_or_empty_input(spark, rows):
    assert values(measure_repetition(make_corpus(spark, rows)), "kept") == [
        False
    ] * len(rows)


def test_query_matches_sql_in_one_pass_without_shuffle(spark, tiny_dir):
    result_df = queries.repetition_quality(spark, tiny_dir)
    assert (
        "Exchange" not in physical_plan(result_df)
        and physical_plan(result_df).count("ArrowEvalPython") == 1
    )
    assert_columns_match_sql(result_df, queries.SQL["repetition_counts"], tiny_dir)
