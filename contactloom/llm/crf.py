"""A binary linear-chain conditional random field (CRF) over concatenated sequences.

Any two-tag CRF can be parameterised so that only tag 1 contributes to the score: each token with that tag
adds its *emission* score, and each adjacent pair of such tokens also adds a *transition* score. The
transition into the first token of a sequence is 0, which makes the sequences independent.
"""

from dataclasses import dataclass

import numpy as np

from contactloom.llm.training import minimize

# Scores are clipped to this magnitude. Beyond it, probabilities saturate and products of odds would overflow.
MAX_SCORE = 60.0


@dataclass(frozen=True)
class Posterior:
    """Marginal probabilities of tag 1 for each token and each adjacent pair, plus the log partition function."""

    tokens: np.ndarray
    pairs: np.ndarray
    log_partition: float


def forward_backward(emissions: np.ndarray, transitions: np.ndarray) -> Posterior:
    """Compute exact marginals. ``transitions[i]`` scores the transition from the previous token to token *i*."""
    emission_odds, transition_odds = (
        np.exp(np.clip(scores, -MAX_SCORE, MAX_SCORE))
        for scores in (emissions, transitions)
    )
    forward = _scan_odds(
        emission_odds * transition_odds, emission_odds, np.ones_like(emission_odds)
    )
    backward = _scan_odds(
        (emission_odds * np.roll(transition_odds, -1))[::-1],
        emission_odds[::-1],
        np.ones_like(emission_odds),
    )[::-1]
    odds = forward * backward / emission_odds
    pair_odds = forward[:-1] * transition_odds[1:] * backward[1:]
    return Posterior(
        odds / (1 + odds),
        pair_odds / (1 + forward[:-1] + backward[1:] + pair_odds),
        np.log1p(forward).sum(),
    )


def _scan_odds(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Compute every term of ``r[i] = (a[i] * r[i-1] + b[i]) / (c[i] * r[i-1] + 1)``, with an initial value of 0.

    Two steps compose into one of the same form, so the recurrence can be solved with a parallel prefix scan.
    This takes a logarithmic number of array operations, regardless of the length of any single text.
    """
    if len(a) < 2:
        return b
    first = slice(0, len(a) - 1, 2)
    second = slice(1, None, 2)
    scale = 1 / (c[second] * b[first] + 1)
    odds = b.copy()
    odds[second] = _scan_odds(
        (a[second] * a[first] + b[second] * c[first]) * scale,
        (a[second] * b[first] + b[second]) * scale,
        (c[second] * a[first] + c[first]) * scale,
    )
    prev_odds = odds[1:-1:2]
    odds[2::2] = (a[2::2] * prev_odds + b[2::2]) / (c[2::2] * prev_odds + 1)
    return odds


@dataclass(frozen=True)
class ChainModel:
    """CRF parameters. A token's emission score is ``bias`` plus its feature ``weights``; ``link`` is the transition score."""

    weights: np.ndarray
    bias: float
    link: float

    def posterior(self, features: np.ndarray, is_continuation: np.ndarray) -> Posterior:
        """Compute the posterior marginals.

        ``features`` has one column of weight indices per token. ``is_continuation`` is false where a sequence starts.
        """
        return forward_backward(
            self.weights[features].sum(axis=0, dtype=float) + self.bias,
            self.link * is_continuation,
        )


def fit_chain(
    features: np.ndarray,
    is_continuation: np.ndarray,
    tags: np.ndarray,
    size: int,
    l2: float,
) -> ChainModel:
    """Fit a model with ``size`` weights by maximising the L2-regularised log-likelihood of ``tags``."""
    active_features, feature_indices = np.unique(features, return_inverse=True)
    tagged_pairs = tags[:-1] & tags[1:]

    def compute_sufficient_stats(tokens: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        feature_counts = sum(
            np.bincount(row, tokens, len(active_features)) for row in feature_indices
        )
        return np.append(
            feature_counts, [tokens.sum(), pairs[is_continuation[1:]].sum()]
        )

    observed = compute_sufficient_stats(tags, tagged_pairs)

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        posterior = ChainModel(params[:-2], *params[-2:]).posterior(
            feature_indices, is_continuation
        )
        loss = posterior.log_partition - params @ observed + l2 / 2 * (params @ params)
        return (
            loss,
            compute_sufficient_stats(posterior.tokens, posterior.pairs)
            - observed
            + l2 * params,
        )

    fitted_params = minimize(
        compute_loss_and_gradient, len(active_features) + 2, steps=40
    )
    weights = np.zeros(size, np.float32)
    weights[active_features] = fitted_params[:-2]
    return ChainModel(weights, *fitted_params[-2:])
