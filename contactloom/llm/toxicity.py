"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The CRF is trained on passages with token-level tags, which ``tag_passages`` can derive from document-level
labels. Scoring takes a single scan: forward-backward computes each token's marginal probability of being
toxic, consecutive toxic tokens are merged into spans, and a logistic link combines the marginals into a score.
Tokens are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    greatest,
    lit,
    log,
    octet_length,
    size,
    xxhash64,
)

from contactloom.llm.crf import ChainModel, fit_chain
from contactloom.llm.hashing import GOLDEN_RATIO_64, hash_spans, top_bits
from contactloom.llm.texts import (
    ALPHANUMERIC,
    Spans,
    Texts,
    sizes_to_offsets,
    to_list_array,
    offsets_to_parent_indices,
    apply_text_udf,
    iter_text_slices,
)
from contactloom.llm.training import fit_logistic, sample_labelled_documents, sigmoid
from contactloom.plans.staging import stage, temporary_staging

FEATURE_BITS = 21
# Features include both the full token and its byte prefixes, so that inflected forms share weights.
STEM_BYTES = (4, 6)
PASSAGE_TOKENS = 16
# Passages without cues are common and similar, so they are downsampled by this factor.
PLAIN_PASSAGE_STEP = 16
# Minimum toxic-to-clean frequency ratio and log-likelihood ratio for a term to count as a cue.
CUE_RATIO = 8.0
CUE_EVIDENCE = 12.0
COUNT_SLICE_BYTES = 4 * 1024 * 1024

PREDICTION_SCHEMA = (
    "score double, spans array<struct<start: long, end: long, probability: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    tagger: ChainModel
    link_weights: np.ndarray


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    passages: DataFrame | None = None,
    max_documents: int = 12_000,
    max_passages: int = 12_000,
) -> ToxicityModel:
    """Train on at most ``max_documents`` documents with a ``toxic`` label and ``max_passages`` passages.

    ``passages`` optionally supplies manual annotations in the ``fit_tagger`` format. Null labels are ignored.
    If there are no toxic examples, every document scores below 0.5.
    """
    with temporary_staging(documents.sparkSession):
        examples = stage(
            sample_labelled_documents(documents, labels, "toxic", max_documents),
            "toxicity-examples",
        )
        tagger = fit_tagger(
            tag_passages(examples) if passages is None else passages, max_passages
        )
        features_col = apply_text_udf(
            lambda texts: {"values": list(_tag_tokens(tagger, texts)[2])},
            "values array<double>",
        )
        training_columns = (
            examples.select("label", features_col["values"])
            .toArrow()
            .to_pydict()
            .values()
        )
    # Add an empty text as a negative example, so that a model with no training signal rejects nothing.
    targets, features = zip(
        *sorted([(False, [1.0, 0.0, 0.0, 0.0]), *zip(*training_columns)])
    )
    return ToxicityModel(
        tagger, fit_logistic(np.array(features), np.array(targets), l2=0.03)
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the ``doc_id``, a ``score`` from 0 to 1, and the toxic ``spans`` for each input row.

    Span ``start`` and ``end`` are zero-based code point offsets, end-exclusive. Null or empty text gets the
    baseline score and no spans. Null ids and duplicate rows are preserved, and empty input gives empty output.
    """
    return documents.select("doc_id", _prediction_column(model).alias("found")).select(
        "doc_id", "found.*"
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return documents.filter(_prediction_column(model)["score"] < threshold)


def fit_tagger(
    passages: DataFrame, max_passages: int = 12_000, l2: float = 0.1
) -> ChainModel:
    """Fit the CRF on at most ``max_passages`` distinct rows of equal-length ``tokens`` and boolean ``tags``."""
    valid_passages = (
        passages.select("tokens", "tags")
        .filter(size("tokens") == size("tags"))
        .distinct()
    )
    sample = (
        valid_passages.orderBy(xxhash64("tokens", "tags")).limit(max_passages).toArrow()
    )
    texts = Texts.of(pc.list_flatten(sample["tokens"])).lowered()
    tokens = texts.spans(texts.bounds[:-1], texts.bounds[1:] - 1)
    is_continuation = _continuation_mask(
        offsets_to_parent_indices(
            sizes_to_offsets(pc.list_value_length(sample["tags"]).to_numpy())
        )
    )
    tags = pc.list_flatten(sample["tags"]).fill_null(False).to_numpy()
    return fit_chain(
        _extract_features(texts, tokens, is_continuation),
        is_continuation,
        tags,
        2**FEATURE_BITS,
        l2,
    )


def tag_passages(examples: DataFrame) -> DataFrame:
    """Split sampled texts, each with a boolean ``label``, into weakly labelled passages of ``tokens`` and ``tags``.

    A token is tagged toxic if its document is toxic and the token or one of its stems is a cue. Cues in clean
    documents serve as negative examples, so the CRF also learns their benign uses.
    """
    cues = _find_cues(examples)

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cue_index = pd.Index(cues)
        for texts, batch in iter_text_slices(batches):
            texts = texts.lowered()
            words = texts.words(ALPHANUMERIC)
            is_cue = np.any(
                [
                    cue_index.get_indexer(hashes) >= 0
                    for hashes in _word_and_stem_hashes(texts, words)
                ],
                axis=0,
            )
            is_passage_start = (
                np.arange(len(is_cue)) - words.bounds[words.owners]
            ) % PASSAGE_TOKENS == 0
            passage_ids = np.cumsum(is_passage_start) - 1
            passage_mask = (
                np.add.reduceat(words.hashes, np.flatnonzero(is_passage_start))
                % PLAIN_PASSAGE_STEP
                == 0
            )
            passage_mask[passage_ids[is_cue]] = True
            token_mask = passage_mask[passage_ids]
            offsets = sizes_to_offsets(np.bincount(passage_ids)[passage_mask])
            spans = zip(
                words.starts[token_mask].tolist(), words.ends[token_mask].tolist()
            )
            tokens = pa.array(
                [
                    texts.data[start:end].decode(errors="replace")
                    for start, end in spans
                ],
                pa.string(),
            )
            tags = (is_cue & _labels(batch)[words.owners])[token_mask]
            yield pa.record_batch(
                {
                    "tokens": to_list_array(tokens, offsets),
                    "tags": to_list_array(tags, offsets),
                }
            )

    return examples.mapInArrow(
        extract_passages, "tokens array<string>, tags array<boolean>"
    )


def _find_cues(examples: DataFrame) -> np.ndarray:
    """Return the hashes of words and stems that are strongly and significantly overrepresented in toxic documents.

    Toxic occurrences are deduplicated by their neighbouring words, so duplicate texts do not inflate the counts.
    """
    bytes_by_label = dict(
        examples.groupBy("label").agg(F.sum(octet_length("text"))).collect()
    )
    if not (bytes_by_label.get(True) and bytes_by_label.get(False)):
        return np.empty(0, np.uint64)
    toxic_share = bytes_by_label[True] / (bytes_by_label[True] + bytes_by_label[False])
    occurrences = examples.mapInArrow(
        _count_occurrences, "form long, neighbours long, clean long"
    )
    counts = occurrences.groupBy("form").agg(
        count_distinct("neighbours").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic, clean = col("toxic"), col("clean")
    log_likelihood_ratio = sum(
        observed * log(greatest(observed, lit(1)) / ((toxic + clean) * expected_share))
        for observed, expected_share in ((toxic, toxic_share), (clean, 1 - toxic_share))
    )
    cues = counts.filter(
        (toxic / toxic_share >= CUE_RATIO * clean / (1 - toxic_share))
        & (log_likelihood_ratio >= CUE_EVIDENCE)
    )
    return cues.select("form").toArrow()["form"].to_numpy().view(np.uint64)


def _count_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    column_names = ["form", "neighbours", "clean"]
    for texts, batch in iter_text_slices(batches, COUNT_SLICE_BYTES):
        texts = texts.lowered()
        words = texts.words(ALPHANUMERIC)
        is_toxic = _labels(batch)[words.owners]
        prev_hashes, next_hashes = _adjacent_word_hashes(
            words, _continuation_mask(words.owners)
        )
        context_hashes = (prev_hashes * GOLDEN_RATIO_64 + next_hashes)[is_toxic].view(
            np.int64
        )
        for term_hashes in np.array(_word_and_stem_hashes(texts, words)).view(np.int64):
            clean_hashes, counts = np.unique(term_hashes[~is_toxic], return_counts=True)
            yield pa.record_batch(
                [clean_hashes, pa.nulls(len(clean_hashes), pa.int64()), counts],
                column_names,
            )
            yield pa.record_batch(
                [term_hashes[is_toxic], context_hashes, np.zeros_like(context_hashes)],
                column_names,
            )


def _labels(batch: pa.RecordBatch) -> np.ndarray:
    return batch["label"].to_numpy(zero_copy_only=False)


def _continuation_mask(parent_indices: np.ndarray) -> np.ndarray:
    return np.diff(parent_indices, prepend=-1) == 0


def _word_and_stem_hashes(texts: Texts, words: Spans) -> list[np.ndarray]:
    stems = [
        hash_spans(texts.data, words.starts, np.minimum(words.ends, words.starts + n))
        + n
        for n in STEM_BYTES
    ]
    return [words.hashes, *stems]


def _adjacent_word_hashes(
    words: Spans, is_continuation: np.ndarray
) -> list[np.ndarray]:
    """Return the previous and next word hashes for each word, with 0 at sequence boundaries."""
    return [
        np.roll(words.hashes, 1) * is_continuation,
        np.roll(words.hashes * is_continuation, -1),
    ]


def _extract_features(
    texts: Texts, words: Spans, is_continuation: np.ndarray
) -> np.ndarray:
    features = [
        *_word_and_stem_hashes(texts, words),
        *_adjacent_word_hashes(words, is_continuation),
    ]
    return np.array(
        [
            top_bits((hashes + salt) * GOLDEN_RATIO_64, FEATURE_BITS)
            for salt, hashes in enumerate(features)
        ]
    )


def _tag_tokens(
    tagger: ChainModel, texts: Texts
) -> tuple[Spans, np.ndarray, np.ndarray]:
    """Return tokens, marginals and per-text features: intercept, max marginal, and log-scaled mass and density."""
    texts = texts.lowered()
    words = texts.words(ALPHANUMERIC)
    is_continuation = _continuation_mask(words.owners)
    marginals = tagger.posterior(
        _extract_features(texts, words, is_continuation), is_continuation
    ).tokens
    max_marginal = np.zeros(len(texts))
    np.maximum.at(max_marginal, words.owners, marginals)
    # Square the marginals so that low probabilities do not accumulate over a long, clean text.
    mass = words.totals(marginals**2)
    density = 100 * mass / np.maximum(words.counts, 1)
    return (
        words,
        marginals,
        np.column_stack(
            [np.ones(len(texts)), max_marginal, np.log1p(mass), np.log1p(density)]
        ),
    )


def _predict_batch(model: ToxicityModel, texts: Texts) -> dict:
    words, marginals, features = _tag_tokens(model.tagger, texts)
    toxic_indices = np.flatnonzero(marginals >= 0.5)
    is_span_start = (np.diff(toxic_indices, prepend=-2) > 1) | ~_continuation_mask(
        words.owners[toxic_indices]
    )
    first_tokens = toxic_indices[is_span_start]
    last_tokens = toxic_indices[np.roll(is_span_start, -1)]
    text_starts = texts.bounds[words.owners[first_tokens]]
    spans = {
        "start": texts.characters(text_starts, words.starts[first_tokens]),
        "end": texts.characters(text_starts, words.ends[last_tokens]),
        "probability": np.maximum.reduceat(
            marginals[toxic_indices], np.flatnonzero(is_span_start)
        ),
    }
    return {
        "score": sigmoid(features @ model.link_weights),
        "spans": to_list_array(
            pa.record_batch(spans).to_struct_array(),
            np.searchsorted(first_tokens, words.bounds),
        ),
    }


def _prediction_column(model: ToxicityModel) -> Column:
    return apply_text_udf(partial(_predict_batch, model), PREDICTION_SCHEMA)
