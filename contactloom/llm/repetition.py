"""Quality filters based on repetition coverage: the fraction of a text in repeated n-grams and duplicate lines.

Words are split on ASCII whitespace and compared exactly. Each document is measured independently
and in full, so the operator needs a single scan and no shuffle.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from contactloom.llm.hashing import mix64, rolling_hashes
from contactloom.llm.texts import Spans, Texts, byte_class, apply_text_udf

SYMBOLS = byte_class(lambda byte: byte in b"#*$%&|<>")
LINE_FEED = byte_class(lambda byte: byte == b"\n")

METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, failed_rule string, line_coverage double, ngram_coverage map<long, double>
"""


@dataclass(frozen=True)
class RepetitionLimits:
    """Thresholds a document must satisfy. Coverage is a fraction of the characters in the text's words."""

    # Base rule: a minimum word count, and a maximum percentage of words in repeated windows.
    min_words: int = 10
    window_words: int = 5
    max_repeat_percent: int = 20
    # Keyed by n-gram length. All occurrences count, including the first. Short n-grams recur in any long text.
    max_ngram_coverage: Mapping[int, float] = field(
        default_factory=lambda: {2: 0.6, 3: 0.4, 5: 0.25, 10: 0.2}
    )
    # The first occurrence of a line does not count.
    max_line_coverage: float = 0.2


def measure_repetition(
    documents: DataFrame, limits: RepetitionLimits = RepetitionLimits()
) -> DataFrame:
    """Return ``doc_id``, count and coverage metrics, ``kept``, and the first ``failed_rule`` for each input row.

    A null or empty text has no words and fails the base rule. A value equal to its limit passes.
    Null ids and duplicate rows are preserved, and empty input produces empty output.
    """
    return documents.select("doc_id", _metrics_column(limits).alias("measures")).select(
        "doc_id", "measures.*"
    )


def drop_repetitive(
    documents: DataFrame, limits: RepetitionLimits = RepetitionLimits()
) -> DataFrame:
    """Return the rows that ``measure_repetition`` marks as ``kept``, preserving all input columns."""
    return documents.filter(_metrics_column(limits)["kept"])


def _metrics_column(limits: RepetitionLimits) -> Column:
    return apply_text_udf(partial(_compute_metrics, limits), METRICS_SCHEMA)


def _compute_metrics(limits: RepetitionLimits, texts: Texts) -> dict:
    words = texts.words()
    word_lengths = texts.characters(words.starts, words.ends)
    word_chars = words.totals(word_lengths)

    def compute_coverage(word_mask: np.ndarray) -> np.ndarray:
        return np.bincount(
            words.owners[word_mask], word_lengths[word_mask], len(texts)
        ) / np.maximum(word_chars, 1)

    ngram_sizes = sorted(limits.max_ngram_coverage)
    ngram_masks = dict(
        _words_in_repeated_ngrams(words, sorted({*ngram_sizes, limits.window_words}))
    )
    ngram_coverage = np.array([compute_coverage(ngram_masks[n]) for n in ngram_sizes])
    n_dup_lines, dup_line_mask = _find_duplicate_lines(texts, words)
    line_coverage = compute_coverage(dup_line_mask)
    n_repeat_words = words.totals(ngram_masks[limits.window_words])

    failures = {
        "too_few_words": words.counts < limits.min_words,
        "repeated_words": 100 * n_repeat_words
        > limits.max_repeat_percent * words.counts,
        "repeated_lines": line_coverage > limits.max_line_coverage,
        **{
            f"repeated_{n}_grams": coverage > limits.max_ngram_coverage[n]
            for n, coverage in zip(ngram_sizes, ngram_coverage)
        },
    }
    failure_matrix = np.array(list(failures.values()))
    passes_all = ~failure_matrix.any(axis=0)
    return {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": np.diff(
            np.searchsorted(np.flatnonzero(texts.flags(SYMBOLS)), texts.bounds)
        ),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": n_repeat_words,
        "base_failed": failures["too_few_words"] | failures["repeated_words"],
        "kept": passes_all,
        "failed_rule": pa.array(list(failures)).take(
            pa.array(failure_matrix.argmax(axis=0), mask=passes_all)
        ),
        "line_coverage": line_coverage,
        "ngram_coverage": pa.MapArray.from_arrays(
            np.arange(len(texts) + 1) * len(ngram_sizes),
            np.tile(np.int64(ngram_sizes), len(texts)),
            ngram_coverage.T.ravel(),
        ),
    }


def _words_in_repeated_ngrams(
    words: Spans, ngram_sizes: list[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each of the ascending ``ngram_sizes`` with a mask of the words in n-grams repeated within their text.

    An n-gram can only repeat if its prefix does, so each size only sorts the matches from the previous size.
    """
    text_salts = mix64(words.owners.view(np.uint64))
    remaining = words.remaining()
    starts = np.arange(len(words.hashes))
    for n in ngram_sizes:
        starts = starts[remaining[starts] >= n]
        ngram_hashes = rolling_hashes(words.hashes, n)[starts] + text_salts[starts]
        _, inverse, counts = np.unique(
            ngram_hashes, return_inverse=True, return_counts=True
        )
        starts = starts[counts[inverse] > 1]
        word_mask = np.zeros(len(words.hashes), np.bool_)
        for offset in range(n):
            word_mask[starts + offset] = True
        yield n, word_mask


def _find_duplicate_lines(texts: Texts, words: Spans) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's count of non-blank lines that duplicate an earlier line, and a mask of their words."""
    line_ends = np.flatnonzero(texts.flags(LINE_FEED))
    lines = texts.spans(np.concatenate([[0], line_ends[:-1] + 1]), line_ends)
    words_per_line = np.diff(np.searchsorted(words.starts, line_ends), prepend=0)
    _, first_indices = np.unique(
        lines.hashes + mix64(lines.owners.view(np.uint64)), return_index=True
    )
    is_duplicate = words_per_line > 0
    is_duplicate[first_indices] = False
    return lines.totals(is_duplicate), np.repeat(is_duplicate, words_per_line)
