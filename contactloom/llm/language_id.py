"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its typical n-grams. The filters share their hash functions and are
stored transposed, with one language bitmask per cell, so a few lookups return all languages that contain
an n-gram. The prediction is the language that matches the largest fraction of a text's n-grams, after
correcting for each filter's false positive rate.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from contactloom.llm.hashing import (
    GOLDEN_RATIO_64,
    mix64,
    rolling_hashes,
    sum_by_key,
    top_bits,
)
from contactloom.llm.texts import Texts, apply_text_udf, iter_text_slices
from contactloom.plans.joins import broadcast_if_small
from contactloom.plans.staging import stage, temporary_staging

UNDETERMINED = "und"
# Unicode has no letters at or above this code point.
LETTER_CODE_POINT_LIMIT = 0x40000
# A task flushes its partial n-gram counts once it has buffered more than this many.
MAX_PENDING_COUNTS = 1_000_000
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


@dataclass(frozen=True)
class FilterSettings:
    order: int = 4
    cell_bits: int = 20
    probes: int = 2
    # Minimum relative frequency of an n-gram in its language. Limits a filter to ``1 / min_share`` n-grams.
    min_share: float = 2e-6
    # Exclude n-grams that are over this many times as frequent in another language, such as quoted words.
    max_rarity: float = 4.0

    def cells(self, ngrams: np.ndarray) -> Iterator[np.ndarray]:
        for multiplier in (
            mix64(np.arange(1, self.probes + 1, dtype=np.uint64) * GOLDEN_RATIO_64) | 1
        ):
            yield top_bits(ngrams * multiplier, self.cell_bits)


@dataclass(frozen=True)
class LanguageFilters:
    """Per-language Bloom filters, in descending order of training data size.

    Language *i* is bit ``i % 8`` of the cells in ``masks[i // 8]``.
    """

    settings: FilterSettings
    languages: tuple[str, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray


def fit_language_filters(
    documents: DataFrame, settings: FilterSettings = FilterSettings()
) -> LanguageFilters:
    """Build Bloom filters from the n-gram counts of rows with a non-null ``text`` and ``lang``.

    Counts are pre-aggregated before the shuffle. The driver collects only one finished filter per language.
    """
    labelled = documents.select(
        col("text").cast("string"), col("lang").cast("string")
    ).dropna()
    partial_counts = labelled.mapInArrow(
        partial(_count_ngrams, settings, _build_letter_table()),
        "lang string, ngram long, times long",
    )
    with temporary_staging(documents.sparkSession):
        counts = stage(
            partial_counts.groupBy("lang", "ngram").agg(F.sum("times").alias("times")),
            "language-ngrams",
        )
        totals = stage(
            counts.groupBy("lang").agg(F.sum("times").alias("total")), "language-totals"
        )
        frequency = col("times") / col("total")
        frequent_ngrams = counts.join(broadcast_if_small(totals), "lang").filter(
            frequency >= settings.min_share
        )
        rarity = F.max(frequency).over(Window.partitionBy("ngram")) / frequency
        typical_ngrams = frequent_ngrams.withColumn("rarity", rarity).filter(
            col("rarity") <= settings.max_rarity
        )
        filters_df = typical_ngrams.groupBy("lang").applyInArrow(
            lambda ngrams: _build_filter(settings, ngrams),
            "lang string, total long, bits binary",
        )
        filters = sorted(
            filters_df.collect(), key=lambda row: (-row["total"], row["lang"])
        )

    masks = np.zeros((-(-len(filters) // 8), 2**settings.cell_bits), np.uint8)
    false_positive_rates = []
    for lang_index, row in enumerate(filters):
        bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8))
        masks[lang_index // 8] |= bits << (lang_index % 8)
        false_positive_rates.append(bits.mean() ** settings.probes)
    return LanguageFilters(
        settings,
        tuple(row["lang"] for row in filters),
        masks,
        np.array(false_positive_rates),
    )


def identify_language(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Predict the language of each input row, returning ``doc_id``, ``lang_pred`` and ``score``.

    ``score`` is the fraction of n-grams that match the predicted language. Null texts and texts without
    letters get ``und`` with score 0, as do all texts if no languages were fitted. Ties go to the language
    with more training text, then to the first by name. Null ids and duplicate rows are preserved, and
    empty input gives empty output.
    """
    prediction = apply_text_udf(
        partial(_identify_batch, filters, _build_letter_table()),
        "lang_pred string, score double",
    )
    return documents.select("doc_id", prediction.alias("found")).select(
        "doc_id", "found.*"
    )


def _build_letter_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and everything else to 0."""
    characters = map(chr, range(LETTER_CODE_POINT_LIMIT + 1))
    return np.array(
        [
            ord(character.lower()[0]) if character.isalpha() else 0
            for character in characters
        ],
        np.uint32,
    )


def _hash_ngrams(
    texts: Texts, letters: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hash at each position (0 if it has no letters) and the number of positions per text."""
    padding = " " * (order - 1)
    padded = [
        padding + texts.data[start:end].decode(errors="replace")
        for start, end in zip(texts.bounds, texts.bounds[1:])
    ]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    normalized = letters.take(code_points, mode="clip").astype(np.uint64)
    return rolling_hashes(normalized, order), np.array([len(text) for text in padded])


def _count_ngrams(
    settings: FilterSettings, letters: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pending: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        while pending:
            language, parts = pending.popitem()
            ngrams, totals = sum_by_key(*map(np.concatenate, zip(*parts)))
            columns = {
                "lang": pa.repeat(language, len(totals)),
                "ngram": ngrams.view(np.int64),
                "times": totals,
            }
            yield pa.record_batch(columns).filter(ngrams != 0)

    for batch in batches:
        for language in batch["lang"].unique():
            for texts, _ in iter_text_slices(
                [batch.filter(pc.equal(batch["lang"], language))]
            ):
                counts = np.unique(
                    _hash_ngrams(texts, letters, settings.order)[0], return_counts=True
                )
                pending.setdefault(language.as_py(), []).append(counts)
                if (
                    sum(
                        len(ngrams) for parts in pending.values() for ngrams, _ in parts
                    )
                    > MAX_PENDING_COUNTS
                ):
                    yield from flush()
    yield from flush()


def _build_filter(settings: FilterSettings, ngrams: pa.Table) -> pa.Table:
    bits = np.zeros(2**settings.cell_bits, np.bool_)
    for cells in settings.cells(ngrams["ngram"].to_numpy().view(np.uint64)):
        bits[cells] = True
    return ngrams.select(["lang", "total"])[:1].append_column(
        "bits", pa.array([np.packbits(bits).tobytes()])
    )


def _identify_batch(
    filters: LanguageFilters, letters: np.ndarray, texts: Texts
) -> dict:
    if not filters.languages:
        return {
            "lang_pred": pa.repeat(UNDETERMINED, len(texts)),
            "score": np.zeros(len(texts)),
        }
    ngrams, sizes = _hash_ngrams(texts, letters, filters.settings.order)
    has_letters = ngrams != 0
    probe_cells = list(filters.settings.cells(ngrams))
    ngram_counts = np.add.reduceat(
        has_letters, np.cumsum(sizes) - sizes, dtype=np.int64
    )
    histogram_starts = np.repeat(np.arange(len(texts)) * 256, sizes)
    popcounts = []
    for masks in filters.masks:
        match_masks = (
            np.bitwise_and.reduce([masks[cells] for cells in probe_cells]) * has_letters
        )
        histograms = np.bincount(
            histogram_starts + match_masks, minlength=len(texts) * 256
        ).reshape(-1, 256)
        popcounts.append(histograms @ _BITS_OF_BYTE)
    hit_rates = (
        np.hstack(popcounts)[:, : len(filters.languages)]
        / np.maximum(ngram_counts, 1)[:, None]
    )
    scores = (hit_rates - filters.false_positive_rates) / np.maximum(
        1 - filters.false_positive_rates, 1e-9
    )
    labels = pa.array([*filters.languages, UNDETERMINED])
    best_indices = np.where(
        ngram_counts > 0, scores.clip(0, 1).argmax(axis=1), len(filters.languages)
    )
    return {
        "lang_pred": labels.take(best_indices),
        "score": scores.max(axis=1).clip(0, 1),
    }
