"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al., "Ad click prediction: a view from the trenches" (2013). Training runs
on shards of the examples in parallel, and their optimizer states are averaged after every epoch. Scoring
takes one scan, with a sparse dot product per document.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from contactloom.llm.hashing import GOLDEN_RATIO_64, rolling_hashes, top_bits
from contactloom.llm.texts import (
    ALPHANUMERIC,
    NOT_SPACE,
    Spans,
    Texts,
    sizes_to_offsets,
    offsets_to_parent_indices,
    apply_text_udf,
    iter_text_slices,
)
from contactloom.llm.training import sample_labelled_documents, sigmoid
from contactloom.plans.staging import stage_and_measure, temporary_staging

SHARD_BYTES = 4 * 1024 * 1024
# Hash width used to detect repeated n-grams. The model's feature indices use fewer bits.
DEDUP_HASH_BITS = 40
# Character class of each byte: 0 for whitespace, 1 for word characters, 2 for punctuation.
_BYTE_CLASSES = bytes(
    non_space * (2 - is_alnum) for non_space, is_alnum in zip(NOT_SPACE, ALPHANUMERIC)
)


@dataclass(frozen=True)
class FtrlSettings:
    feature_bits: int = 18
    orders: tuple[int, ...] = (1, 2)
    # The per-feature learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.
    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.05
    l2: float = 0.01
    epochs: int = 2
    passes_per_epoch: int = 3
    # Maximum number of labelled documents used for training.
    max_documents: int = 12_000

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the closed-form FTRL weights. A weight is exactly 0 where ``abs(z) <= l1``.

        As in the paper, ``z`` is the linear accumulator and ``n`` is the sum of squared gradients.
        """
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class QualityModel:
    settings: FtrlSettings
    weights: np.ndarray


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix. Row *i* has its distinct ``features`` and their ``values`` at ``bounds[i]:bounds[i + 1]``."""

    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray


def fit_quality(
    documents: DataFrame, labels: DataFrame, settings: FtrlSettings = FtrlSettings()
) -> QualityModel:
    """Train on the ``quality`` label (0 or 1). Null labels are ignored, and without labels every score is 0.5."""
    z, n = np.zeros((2, 2**settings.feature_bits))
    with temporary_staging(documents.sparkSession):
        sample = sample_labelled_documents(
            documents, labels, "quality", settings.max_documents
        )
        examples, metrics = stage_and_measure(
            sample, "quality-examples", size=F.sum(octet_length("text"))
        )
        num_shards = math.ceil((metrics["size"] or 1) / SHARD_BYTES)
        example_hash = xxhash64("doc_id", "label")
        sharded = examples.withColumns(
            {"turn": example_hash, "shard": pmod(example_hash, lit(num_shards))}
        ).groupBy("shard")
        for _ in range(settings.epochs):
            deltas = sharded.applyInArrow(
                lambda shard: _train_shard(settings, z, n, shard),
                "feature long, pull double, square double",
            )
            # The driver collects at most one row per hashed feature.
            features, z_delta, n_delta = (
                deltas.groupBy("feature").sum("pull", "square").toArrow().columns
            )
            z[features.to_numpy()] += z_delta.to_numpy() / num_shards
            n[features.to_numpy()] += n_delta.to_numpy() / num_shards
    return QualityModel(settings, settings.weights(z, n).astype(np.float32))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability that the quality label is 1, for each input row.

    Null and empty texts are scored by the intercept alone. Null ids and duplicate rows are preserved,
    and empty input gives empty output.
    """
    return documents.select(
        "doc_id",
        apply_text_udf(partial(_score_batch, model), "score double")["score"].alias(
            "score"
        ),
    )


def _score_batch(model: QualityModel, texts: Texts) -> dict:
    matrix = hash_ngram_features(texts, model.settings)
    return {
        "score": sigmoid(
            np.add.reduceat(
                model.weights[matrix.features] * matrix.values, matrix.bounds[:-1]
            )
        )
    }


def _train_shard(
    settings: FtrlSettings, z: np.ndarray, n: np.ndarray, shard: pa.Table
) -> pa.Table:
    """Run online FTRL updates on one shard and return the deltas to the shared state.

    Examples are sorted so that task retries process them in the same order.
    """
    examples = []
    for texts, rows in iter_text_slices(shard.sort_by("turn").to_batches()):
        matrix = hash_ngram_features(texts, settings)
        splits = matrix.bounds[1:-1]
        examples += zip(
            np.split(matrix.features, splits),
            np.split(matrix.values, splits),
            rows["label"].to_pylist(),
        )

    local_z, local_n = z.copy(), n.copy()
    for features, values, label in examples * settings.passes_per_epoch:
        prev_z = local_z[features]
        prev_n = local_n[features]
        weights = settings.weights(prev_z, prev_n)
        gradient = (sigmoid(weights @ values) - label) * values
        local_n[features] = new_n = prev_n + gradient**2
        local_z[features] = (
            prev_z
            + gradient
            - (np.sqrt(new_n) - np.sqrt(prev_n)) / settings.alpha * weights
        )
    updated = np.flatnonzero(local_z != z)
    return pa.table(
        {
            "feature": updated,
            "pull": (local_z - z)[updated],
            "square": (local_n - n)[updated],
        }
    )


def _tokenize(texts: Texts) -> Spans:
    """Split texts into tokens, each a word or a run of punctuation."""
    byte_classes = np.frombuffer(texts.data.translate(_BYTE_CLASSES), np.uint8)
    boundaries = np.flatnonzero(byte_classes != np.roll(byte_classes, 1))
    is_token = byte_classes[boundaries[:-1]] > 0
    return texts.spans(boundaries[:-1][is_token], boundaries[1:][is_token])


def hash_ngram_features(texts: Texts, settings: FtrlSettings) -> SparseRows:
    """Compute hashed n-gram features, normalized for text length as ``sqrt(count / number of tokens)``.

    Feature 0 is the intercept. Each repeat of an n-gram within a text also counts towards feature *n*,
    so repetition is detected even for words not seen in training.
    """
    bits = settings.feature_bits
    tokens = _tokenize(texts.lowered())
    remaining = tokens.remaining()
    token_counts = np.maximum(tokens.counts, 1)
    flat_indices = [np.arange(len(texts)) << bits]
    for order in settings.orders:
        ngrams = top_bits(
            (rolling_hashes(tokens.hashes, order) + order) * GOLDEN_RATIO_64,
            DEDUP_HASH_BITS,
        )
        keys = np.sort((tokens.owners << DEDUP_HASH_BITS | ngrams)[remaining >= order])
        repeats = keys[1:][keys[1:] == keys[:-1]]
        flat_indices += [
            keys >> (DEDUP_HASH_BITS - bits),
            repeats >> DEDUP_HASH_BITS << bits | order,
        ]
    unique_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    bounds = sizes_to_offsets(np.bincount(unique_indices >> bits))
    features = unique_indices & (2**bits - 1)
    return SparseRows(
        bounds,
        features,
        np.where(
            features == 0,
            1.0,
            np.sqrt(counts / token_counts[offsets_to_parent_indices(bounds)]),
        ),
    )
