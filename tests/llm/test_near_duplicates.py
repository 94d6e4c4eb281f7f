import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import collect_list, sort_array

from contactloom.llm import components, hyperminhash, queries
from contactloom.llm.hyperminhash import ShingleSets
from contactloom.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    find_near_duplicates,
)
from contactloom.llm.texts import Texts
from contactloom.plans import joins
from contactloom.session import session_settings
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus,
    lower_ascii,
    random_text,
    split_words,
)
from tests.support import (
    assert_same_rows,
    make_dataframe,
    physical_plan,
    source_rows,
    values,
)


def reference_duplicate_groups(rows: list[tuple], width: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = split_words(lower_ascii(text))
        shingles[doc_id] = {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }
    component_ids = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 80 * len(
            shingles[a] | shingles[b]
        ):
            min_id, max_id = sorted([component_ids[a], component_ids[b]])
            component_ids = {
                doc_id: min_id if component_id == max_id else component_id
                for doc_id, component_id in component_ids.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), component_id, component_id == doc_id)
        for doc_id, component_id in component_ids.items()
    )


def edited(text: str, num_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def compute_sketches(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    shingles = ShingleSets.of(Texts.of(pa.array(texts)), 1)
    return hyperminhash.sketch(shingles), shingles.sizes


def numbers(start: int, count: int) -> str:
    return " ".join(map(str, range(start, start + count)))


@pytest.mark.parametrize("union", [5, 20, 100, 1000])
def test_pairs_at_threshold_pass_lsh_and_jaccard_filters(union):
    num_pairs = 300
    registers, sizes = compute_sketches(
        [
            numbers(n * union, size)
            for n in range(num_pairs)
            for size in (union, union * 4 // 5)
        ]
    )
    keys = hyperminhash.band_keys(registers)
    shared_bands = (keys[::2] == keys[1::2]).sum(axis=1)
    assert shared_bands.min() >= hyperminhash.min_shared_bands(0.8, 1e-6)
    assert shared_bands.mean() == pytest.approx(hyperminhash.BANDS * 0.8**4, rel=0.04)
    estimates = [
        hyperminhash.estimate_jaccard(
            registers[n], sizes[n], registers[[n + 1]], sizes[[n + 1]]
        )
        for n in range(0, 2 * num_pairs, 2)
    ]
    assert np.min(estimates) > hyperminhash.jaccard_lower_bound(0.8)
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.005)


def test_jaccard_estimate_corrects_for_hash_collision_bias():
    registers, sizes = compute_sketches([numbers(n * 2000, 2000) for n in range(200)])
    raw = np.concatenate(
        [(registers[:n] == registers[n]).mean(axis=1) for n in range(1, 200)]
    )
    corrected = [
        hyperminhash.estimate_jaccard(registers[n], sizes[n], registers[:n], sizes[:n])
        for n in range(1, 200)
    ]
    assert abs(np.concatenate(corrected).mean()) < raw.mean() / 8


@pytest.mark.parametrize("block_rows", [128, 6])
def test_groups_match_brute_force_reference(spark, block_rows):
    base_text = random_text(0, 150)
    chain_words = random_text(1, 300).split()
    shared_prefix = random_text(2, 60)
    texts = [edited(base_text, seed % 5, seed) for seed in range(60)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 9)]
    texts += [f"{shared_prefix} {random_text(100 + n, 5 + n)}" for n in range(30)]
    texts += [
        numbers(0, 8),
        numbers(0, 9),
        numbers(100, 7),
        numbers(100, 8),
        "A b",
        "a\tB ",
        "É",
        "é",
        "",
        "",
        None,
    ]
    rows = list(zip(random.Random(0).sample(range(-50, 500), len(texts)), texts))
    groups_df = find_near_duplicates(
        make_corpus(spark, rows).repartition(3),
        SimilaritySettings(block_rows=block_rows),
    )
    assert values(groups_df.drop("text_hash")) == reference_duplicate_groups(
        rows, width=5
    )


def test_salts_skewed_groups_when_broadcast_is_disabled(spark, monkeypatch):
    for name, value in {
        "BROADCAST_BYTES": 0,
        "SKEW_FREE_BYTES": 0,
        "HOT_KEY_SAMPLE": 1.0,
        "HOT_KEY_ROWS": 2,
    }.items():
        monkeypatch.setattr(joins, name, value)
    near_duplicates = [
        edited(random_text(1, 150), 1 + seed % 4, seed) for seed in range(30)
    ]
    rows = list(
        enumerate(
            [random_text(0, 40)] * 30
            + near_duplicates
            + [None] * 15
            + [random_text(n, 40) for n in range(2, 17)]
        )
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        groups_df = find_near_duplicates(
            make_corpus(spark, rows).repartition(4), SimilaritySettings(block_rows=6)
        )
        assert joins.SALT_COLUMN in physical_plan(
            groups_df
        ) and "Broadcast" not in physical_plan(groups_df)
        assert values(groups_df.drop("text_hash")) == reference_duplicate_groups(
            rows, width=5
        )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    extra_rows = [
        (10, edited(EDGE_CASE_ROWS[5][1], 100, 0)),
        (4, "another text under a used id"),
        (None, "WORD"),
    ]
    deduplicated_df = drop_near_duplicates(
        make_corpus(spark, EDGE_CASE_ROWS + extra_rows)
    )
    assert_same_rows(
        deduplicated_df, make_corpus(spark, [*set(EDGE_CASE_ROWS), extra_rows[1]])
    )


@pytest.mark.parametrize("links_per_task", [1000, 100])
def test_connected_components_merge_chains_and_stars_across_tasks(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", links_per_task)
    edges = (
        [(n, n + 1) for n in range(200)]
        + [(-1, n) for n in range(300, 400)]
        + [(1, 0), (500, 500)]
    )
    components_df = components.find_connected_components(
        make_dataframe(spark, edges, "source long, target long")
    )
    members = values(
        components_df.groupBy("component").agg(
            sort_array(collect_list("node")).alias("nodes")
        ),
        "nodes",
    )
    assert members == [[-1, *range(300, 400)], list(range(201))]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_corpus(spark, [])).collect() == []


def test_query_matches_brute_force_reference(spark, tiny_dir):
    rows = [(row["doc_id"], row["text"]) for row in source_rows(tiny_dir, "documents")]
    assert values(
        queries.near_duplicate_groups(spark, tiny_dir)
    ) == reference_duplicate_groups(rows, width=4)
