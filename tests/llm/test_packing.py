import math
import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest

from contactloom.llm import queries
from contactloom.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    split_into_chunks,
    pack_chunks,
)
from contactloom.llm.tokens import Vocabulary
from tests.llm.support import EDGE_CASE_ROWS, checksum, make_corpus, reference_token_ids
from tests.support import assert_same_rows, make_dataframe, records, source_rows

TOKENIZER = "word_bpe_49k.json"


def sequence_count(packed_chunks: list[dict], capacity: int) -> int:
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sequences = defaultdict(list)
    for chunk in sorted(packed_chunks, key=lambda chunk: chunk["offset"]):
        sequences[chunk["sequence_id"]].append(chunk)
    for chunks in sequences.values():
        *starts, end = accumulate((chunk["length"] for chunk in chunks), initial=0)
        assert starts == [chunk["offset"] for chunk in chunks] and end <= capacity
    return len(sequences)


def reference_chunks(rows: list[tuple], capacity: int) -> list[dict]:
    return [
        {
            "doc_id": doc_id,
            "piece": start // capacity,
            "start": start,
            "length": len(chunk),
            "ids_crc32": checksum(chunk),
        }
        for (doc_id, _), ids in zip(
            rows, reference_token_ids(TOKENIZER, [text for _, text in rows], 1)
        )
        for start in range(0, len(ids), capacity)
        for chunk in [ids[start : start + capacity]]
    ]


def test_best_fit_assigns_item_to_tightest_bin():
    bin_ids, offsets = best_fit_decreasing(np.array([1, 8, 6, 3]), capacity=10)
    assert (list(bin_ids), list(offsets)) == ([2, 1, 2, 2], [9, 0, 0, 6])


def test_later_levels_merge_underfull_bins_from_small_groups(spark):
    rng = random.Random(0)
    lengths = [rng.randint(1, 60) for _ in range(2000)]
    chunks_df = make_dataframe(
        spark,
        [(length, "extra", "extra") for length in lengths],
        "length int, row string, offset string",
    )
    packed_chunks = records(
        pack_chunks(chunks_df, capacity=1000, group_rows=300, slack=0)
    )
    assert (
        sorted(chunk["length"] for chunk in packed_chunks) == sorted(lengths)
        and packed_chunks[0]["row"] == "extra"
    )
    assert sequence_count(packed_chunks, 1000) <= math.ceil(sum(lengths) / 1000) + 1


def test_full_chunks_do_not_prevent_merging_underfull_bins_across_groups(spark):
    chunks_df = make_dataframe(spark, [(100,)] * 3000 + [(10,)] * 10, "length long")
    packed_chunks = records(pack_chunks(chunks_df, capacity=100, group_rows=100))
    assert len(packed_chunks) == 3010 and sequence_count(packed_chunks, 100) == 3001


def test_packing_terminates_when_no_chunks_fit_together(spark):
    packed_chunks = records(
        pack_chunks(
            make_dataframe(spark, [(51,)] * 200, "length long"),
            capacity=100,
            group_rows=10,
        )
    )
    assert sequence_count(packed_chunks, 100) == 200


@pytest.mark.parametrize("length", [None, 0, 101])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 100"):
        pack_chunks(make_dataframe(spark, [(length,)], "length long"), capacity=100)


def test_edge_case_documents_round_trip_through_sequences(spark):
    rows = [*EDGE_CASE_ROWS, (20, "a " * 511), (21, "a " * 512)]
    packed_df = pack_chunks(
        split_into_chunks(
            make_corpus(spark, rows), Vocabulary.from_file(TOKENIZER, 1), 512
        ),
        512,
    )
    sequences = {
        row["sequence_id"]: np.frombuffer(row["ids"], "<u4")
        for row in records(assemble_sequences(packed_df))
    }
    chunks = records(packed_df.drop("ids"))
    assert sequence_count(chunks, 512) == len(sequences)
    for chunk in chunks:
        chunk["ids_crc32"] = checksum(
            sequences[chunk.pop("sequence_id")][chunk.pop("offset") :][
                : chunk["length"]
            ]
        )
    assert_same_rows(chunks, reference_chunks(rows, 512))


def test_empty_input_returns_no_chunks(spark):
    assert queries.packing_plan(make_corpus(spark, [])).collect() == []


def test_query_uses_near_minimal_number_of_sequences(spark, tiny_dir):
    expected = reference_chunks(
        [(row["doc_id"], row["text"]) for row in source_rows(tiny_dir, "documents")],
        4096,
    )
    packed_df = queries.packed_sequences(spark, tiny_dir)
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    assert (
        sequence_count(records(packed_df), 4096)
        <= math.ceil(sum(chunk["length"] for chunk in expected) / 4096) + 1
    )
