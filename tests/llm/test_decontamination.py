import random
import re
from itertools import groupby

import pytest

from contactloom.llm import decontamination, queries
from contactloom.llm.decontamination import (
    BLOCK_WORDS,
    drop_contaminated,
    find_contamination,
)
from contactloom.session import session_settings
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_columns_match_sql,
    make_corpus,
    lower_ascii,
    random_text,
)
from tests.support import assert_same_rows, make_dataframe, physical_plan, values

ITEMS_SCHEMA = "item_id long, text string"


def extract_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def reference_contamination(
    doc_id: int | None, text: str | None, items: list[tuple]
) -> dict:
    words = extract_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in items:
        item_words = extract_words(item)
        size = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
        }
        for start in range(
            len(words) - size + 1 if size and item_id is not None else 0
        ):
            if tuple(words[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                item_ids.add(item_id)
    runs = [
        [position for _, position in run]
        for _, run in groupby(
            enumerate(sorted(hit_positions)), lambda pair: pair[1] - pair[0]
        )
    ]
    spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "n_hit": len(hit_positions),
        "item_ids": sorted(item_ids),
        "spans": spans,
    }


@pytest.mark.parametrize(
    "broadcast_bytes",
    [decontamination.BROADCAST_BYTES, -1],
    ids=["broadcast", "sifted"],
)
@pytest.mark.parametrize("item_sizes", [(10, 11, 30), (1, 3, 4, 25), (6, 9, 14)])
def test_contamination_matches_brute_force_search(
    spark, monkeypatch, item_sizes, broadcast_bytes
):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(item_sizes[0])

    def generate_text(num_words: int) -> str:
        return "".join(
            rng.choice(["a", "A", "é", "a"]) + rng.choice(" ,_\n")
            for _ in range(num_words)
        )

    items = [(n, generate_text(size)) for n, size in enumerate(item_sizes * 3)]
    items += [
        (20, None),
        (21, "?!"),
        (22, "a " * 12),
        (23, random_text(8, 30)),
        (23, random_text(8, 30)),
        (None, "word"),
    ]
    rows = EDGE_CASE_ROWS + [
        (100 + n, generate_text(size))
        for n, size in enumerate([*range(14), 255, 256, 257, 900])
    ]
    rows += rows[-3:] + rows[:2]
    result = find_contamination(
        make_corpus(spark, rows), make_dataframe(spark, items, ITEMS_SCHEMA)
    )
    assert_same_rows(result, [reference_contamination(*row, items) for row in rows])


@pytest.mark.parametrize("broadcast_bytes", [decontamination.BROADCAST_BYTES, -1])
def test_drops_ten_word_overlap_but_not_nine_at_any_offset(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", broadcast_bytes)
    item_words = random_text(0, 60, "fghjpq").split()
    rows = [
        (
            100 * overlap + offset,
            f"{random_text(offset, BLOCK_WORDS - 15 + offset)} {' '.join(item_words[offset : offset + overlap]).upper()}",
        )
        for offset in range(20)
        for overlap in (9, 10)
    ]
    documents = make_corpus(spark, rows)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = drop_contaminated(
            documents, make_dataframe(spark, [(0, " ".join(item_words))], ITEMS_SCHEMA)
        )
        assert_same_rows(result, documents.filter("doc_id < 1000"))


def test_keeps_clean_document_sharing_id_with_contaminated_document(spark):
    item = random_text(0, 12)
    clean_rows = [
        (doc_id, text)
        for doc_id in (None, 1)
        for text in (random_text(1, 20), random_text(1, 20), None)
    ]
    documents = make_corpus(spark, [*clean_rows, (None, item), (1, item), (1, item)])
    assert_same_rows(
        drop_contaminated(documents, make_dataframe(spark, [(0, item)], ITEMS_SCHEMA)),
        make_corpus(spark, clean_rows),
    )


def test_empty_tables(spark):
    assert set(
        values(
            find_contamination(
                make_corpus(spark, EDGE_CASE_ROWS),
                make_dataframe(spark, [], ITEMS_SCHEMA),
            ),
            "n_hit",
        )
    ) == {0}
    assert (
        find_contamination(
            make_corpus(spark, []), make_dataframe(spark, [(0, "a b")], ITEMS_SCHEMA)
        ).collect()
        == []
    )


def test_query_matches_reference_sql_without_python_udfs(spark, tiny_dir):
    result = queries.benchmark_contamination(spark, tiny_dir)
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", physical_plan(result)
    )
    assert_columns_match_sql(result, queries.SQL["benchmark_contamination"], tiny_dir)
