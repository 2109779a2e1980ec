"""Estimate language proportions for a batch of documents.

A document's words are modelled as independent draws from a mixture of languages. ``likelihoods`` has one row per
language and one column per word, and ``offsets`` marks the document boundaries. Documents must be non-empty.
"""

from __future__ import annotations

import numpy as np

from tillroll.llm.kernels.ragged import lengths_to_offsets, ranges

MAX_STEPS = 100

# A document has converged once an iteration changes none of its mixture weights by more than this.
_TOLERANCE = 1e-3


def select_mixtures(
    likelihoods: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return mixture weights, one column per document, for the language subset with the best penalised likelihood.

    The candidates are the best single language, then the top k languages by weight in the full mixture for
    k = 2, 3, and so on. Each language incurs ``penalty`` plus half the log of the word count. The full mixture's
    likelihood is an upper bound for any subset, which allows early stopping for most documents.
    """
    n_languages = len(likelihoods)
    word_counts = np.diff(offsets)
    cost = penalty + np.log(word_counts) / 2
    monolingual_loglik = np.add.reduceat(
        np.log(likelihoods), offsets[:-1], axis=1, dtype=np.float64
    )
    best_weights = np.eye(n_languages)[:, monolingual_loglik.argmax(axis=0)]
    best_score = monolingual_loglik.max(axis=0) - cost
    full_weights, upper_bound = fit_mixtures(
        likelihoods, offsets, np.ones((n_languages, len(word_counts)))
    )
    ranks = np.argsort(np.argsort(-full_weights, axis=0, kind="stable"), axis=0)
    for k in range(2, n_languages + 1):
        doc_idx = np.flatnonzero(upper_bound - k * cost > best_score)
        if not len(doc_idx):
            break
        weights, loglik = fit_mixtures(
            *_select_documents(likelihoods, offsets, doc_idx),
            (full_weights * (ranks < k))[:, doc_idx],
        )
        is_better = loglik - k * cost[doc_idx] > best_score[doc_idx]
        best_weights[:, doc_idx[is_better]] = weights[:, is_better]
        best_score[doc_idx] = np.maximum(
            best_score[doc_idx], loglik - k * cost[doc_idx]
        )
    return best_weights


def fit_mixtures(
    likelihoods: np.ndarray, offsets: np.ndarray, init_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run expectation-maximisation and return mixture weights and log-likelihoods. Zero initial weights stay zero."""
    weights = (init_weights / init_weights.sum(axis=0)).astype(likelihoods.dtype)
    doc_idx = np.arange(weights.shape[1])
    active_likelihoods = likelihoods
    active_offsets = offsets
    for _ in range(MAX_STEPS):
        posteriors = (
            np.repeat(weights[:, doc_idx], np.diff(active_offsets), axis=1)
            * active_likelihoods
        )
        posteriors /= posteriors.sum(axis=0)
        new_weights = np.add.reduceat(
            posteriors, active_offsets[:-1], axis=1
        ) / np.diff(active_offsets)
        unconverged = np.flatnonzero(
            np.abs(new_weights - weights[:, doc_idx]).max(axis=0) > _TOLERANCE
        )
        weights[:, doc_idx] = new_weights
        if not len(unconverged):
            break
        if len(unconverged) < len(doc_idx):
            doc_idx, (active_likelihoods, active_offsets) = doc_idx[
                unconverged
            ], _select_documents(active_likelihoods, active_offsets, unconverged)
    marginals = (np.repeat(weights, np.diff(offsets), axis=1) * likelihoods).sum(axis=0)
    loglik = np.add.reduceat(np.log(marginals), offsets[:-1], dtype=np.float64)
    return weights / weights.sum(axis=0, dtype=np.float64), loglik


def _select_documents(
    likelihoods: np.ndarray, offsets: np.ndarray, doc_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    word_counts = np.diff(offsets)[doc_idx]
    return likelihoods.take(
        ranges(offsets[doc_idx], word_counts), axis=1
    ), lengths_to_offsets(word_counts)
