"""Helpers for building small test corpora. All text is synthetic."""

import os
import random
import re
import zlib
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

import duckdb
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.support import assert_same_rows, make_dataframe

# Column names that the operators use internally and that could collide with input columns.
CONFLICTING_COLUMNS = "score found words spans kept row node group start length ids text_hash label measures n_words host".split()


def random_text(seed: int, num_words: int, alphabet: str = "abdeiklmnorstu") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 6))) for _ in range(num_words)
    )


# Edge cases: nulls, blank and very long texts, Unicode and control characters, and duplicates.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "word"),
    (5, "ÉCOLE İstanbul STRASSE ẞ 東京 😀😀 a b \x00 \x1c <|endoftext|> it's odd"),
    (6, random_text(6, 40_000)),
    (7, "x" * 5_000),
    (8, random_text(8, 30)),
    (8, random_text(8, 30)),
    (None, random_text(9, 30)),
]


def make_corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a corpus from ``(doc_id, text)`` tuples, with extra columns to catch name collisions in operators."""
    return make_dataframe(spark, list(rows), "doc_id long, text string").withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))
    )


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def reference_token_ids(
    tokenizer_file: str, texts: Iterable[str | None], eos_id: int
) -> list[list[int]]:
    """Return the expected token IDs by encoding each full text directly with the tokenizer and appending ``eos_id``."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_file)
    )
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for text in texts
    ]


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def assert_columns_match_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect(
        config={"memory_limit": "4GB", "temp_directory": ""}
    ) as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(sql).to_arrow_table()
    assert_same_rows(actual.select(expected.column_names), expected.to_pylist())
