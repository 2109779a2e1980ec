"""Toxicity scoring with a GRU applied to sliding windows over each document.

The network (:mod:`tillroll.llm.kernels.gru`) takes each word's embedding concatenated with the sum of its character
n-gram embeddings, so unseen variants of a known insult are still detected. Windows overlap, and the document score
is the maximum window score. Labels are document-level, so training uses multiple-instance learning: it samples a
few windows per document and backpropagates only through the highest-scoring one.
"""

from __future__ import annotations

from collections.abc import Container
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tillroll.llm.kernels import gru
from tillroll.llm.kernels.calibration import fit_logistic, logistic
from tillroll.llm.kernels.ragged import (
    lengths_to_offsets,
    element_row_indices,
    ranges,
    row_sums,
)
from tillroll.llm.kernels.texts import iter_batch_slices
from tillroll.llm.kernels.windows import WordWindows
from tillroll.llm.rows import sanitized_text, map_text_batches
from tillroll.llm.samples import LabelledSample, sample_by_label

_BATCH_BYTES = 2**22
_WINDOW_BATCH_SIZE = 384
_WINDOWS_PER_DOCUMENT = 4
_SCAN_INTERVAL_STEPS = 60
_ADAM_BETAS = (0.9, 0.99)
_EMBEDDING_LR_MULTIPLIER = 15.0

# Some rare features correlate with the label by chance, so log odds are reduced by this many standard errors.
_STANDARD_ERRORS = 2.5


@dataclass(frozen=True)
class ToxicityNetwork:
    """Hyperparameters. Fitting samples at most ``sample_rows`` documents and ``sample_bytes`` of text per label.

    ``window`` and ``stride`` are measured in words. Training runs for ``steps`` class-balanced batches of
    ``batch_size`` documents. Words and n-grams get an embedding if they occur in at least ``min_documents``
    sampled documents.
    """

    window: int = 96
    stride: int = 80
    vector_size: int = 4
    hidden: int = 8
    steps: int = 160
    batch_size: int = 32
    learning_rate: float = 0.03
    min_documents: int = 2
    sample_rows: int = 1500
    sample_bytes: int = 2**22
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.stride <= self.window:
            raise ValueError(
                "The stride must be from 1 to the window, or words would be skipped."
            )

    def fit(self, docs: DataFrame, labels: DataFrame) -> ToxicityModel:
        """Train on ``labels`` (``doc_id``, ``label``), where 1 is toxic; see :func:`sample_by_label` for edge cases."""
        return self.fit_sample(
            sample_by_label(
                docs, labels, self.sample_rows, self.sample_bytes, self.seed
            )
        )

    def fit_sample(self, sample: LabelledSample) -> ToxicityModel:
        """Train on an in-memory sample. If either class has no words, return a model that always scores 0."""
        windowed = WordWindows.cut(sample.texts, self.window, self.stride)
        window_counts = np.diff(windowed.offsets)
        docs_by_label = [
            np.flatnonzero((sample.labels == label) & (window_counts > 0))
            for label in (0, 1)
        ]
        if not all(map(len, docs_by_label)):
            return ToxicityModel(self, {}, {})
        rng = np.random.default_rng(self.seed)
        model = self._initial_model(windowed, sample.labels, rng)
        features = model.features(windowed)
        optimizer = _Adam(model.weights, model.vocabularies)
        for step in range(self.steps):
            if step % _SCAN_INTERVAL_STEPS == 0:
                top_windows = np.lexsort(
                    [model.window_logits(windowed), element_row_indices(window_counts)]
                )[windowed.offsets[1:] - 1]
            batch = np.concatenate(
                [rng.choice(group, self.batch_size // 2) for group in docs_by_label]
            )
            bags = windowed.offsets[batch, None] + rng.integers(
                window_counts[batch, None], size=(len(batch), _WINDOWS_PER_DOCUMENT)
            )
            bags[:, 0] = top_windows[batch]
            grads = model.gradients(
                features, windowed.windows[bags], sample.labels[batch]
            )
            optimizer.step(
                grads, self.learning_rate * min(1, 2 - 2 * step / self.steps)
            )
        # Calibrate the output: unlike inference, training used balanced classes and only a few windows per document.
        nonempty_docs = np.flatnonzero(window_counts)
        logits = np.maximum.reduceat(
            model.window_logits(windowed), windowed.offsets[nonempty_docs]
        )
        slope, intercept = fit_logistic(
            logits, sample.labels[nonempty_docs], sample.weights[nonempty_docs]
        )
        model.weights["output"] *= slope
        model.weights["output_bias"] = slope * model.weights["output_bias"] + intercept
        return model

    def _initial_model(
        self, windowed: WordWindows, labels: np.ndarray, rng: np.random.Generator
    ) -> ToxicityModel:
        """Initialize the GRU weights randomly and each embedding from its feature's toxic-to-clean log odds ratio."""
        weights = gru.init_weights(
            len(windowed.features) * self.vector_size, self.hidden, rng
        )
        vocabularies = {}
        doc_freqs_by_label = [
            windowed.document_counts(labels == label) for label in (0, 1)
        ]
        for name, (keys, offsets) in windowed.features.items():
            codes, unique_keys = pd.factorize(keys)
            clean, toxic = (
                np.bincount(codes, np.repeat(freqs, np.diff(offsets)))
                for freqs in doc_freqs_by_label
            )
            in_vocab = clean + toxic >= self.min_documents
            log_odds = np.log(
                (toxic + 0.5) / (clean + 0.5) * (clean.sum() + 1) / (toxic.sum() + 1)
            )
            shrunk_log_odds = np.maximum(
                log_odds
                - _STANDARD_ERRORS * np.sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5)),
                0,
            )
            vocabularies[name] = pd.Index(unique_keys[in_vocab])
            weights[name] = np.zeros((self.vector_size, in_vocab.sum()), np.float32)
            weights[name][0] = shrunk_log_odds[in_vocab] / np.sqrt(
                max(np.diff(offsets).mean(), 1)
            )
        return ToxicityModel(self, vocabularies, weights)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. ``weights`` holds the GRU parameters and an embedding matrix for each key of ``vocabularies``."""

    settings: ToxicityNetwork
    vocabularies: dict[str, pd.Index]
    weights: gru.Weights

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the maximum toxicity probability over the windows of each text."""
        scores = np.zeros(len(texts))
        if self.weights:
            windowed = WordWindows.cut(
                texts, self.settings.window, self.settings.stride
            )
            nonempty_docs = np.flatnonzero(np.diff(windowed.offsets))
            scores[nonempty_docs] = logistic(
                np.maximum.reduceat(
                    self.window_logits(windowed), windowed.offsets[nonempty_docs]
                )
            )
        return scores

    def features(
        self, windowed: WordWindows
    ) -> dict[str, tuple[np.ndarray, np.ndarray]]:
        """Return, per vocabulary, the in-vocabulary feature indices of the distinct words and per-word offsets."""
        encoded = {}
        for name, (keys, offsets) in windowed.features.items():
            indices = self.vocabularies[name].get_indexer(keys)
            encoded[name] = (
                indices[indices >= 0],
                lengths_to_offsets(indices >= 0)[offsets],
            )
        return encoded

    def window_logits(self, windowed: WordWindows) -> np.ndarray:
        """Return each window's logit. Batches are padded to a fixed shape, so logits don't depend on other windows."""
        embeddings = self._vectors(self.features(windowed))
        windows = np.pad(
            windowed.windows, [(0, -len(windowed.windows) % _WINDOW_BATCH_SIZE), (0, 0)]
        )
        logits = np.empty(len(windows))
        for start in range(0, len(windows), _WINDOW_BATCH_SIZE):
            logits[start : start + _WINDOW_BATCH_SIZE] = self._run(
                embeddings, windows[start:][:_WINDOW_BATCH_SIZE]
            ).logits
        return logits[: len(windowed.windows)]

    def gradients(
        self, features: dict, bags: np.ndarray, labels: np.ndarray
    ) -> gru.Weights:
        """Compute the gradients of the mean cross-entropy loss, max-pooling the logits over each bag of windows."""
        word_ids, bags = np.unique(
            np.append(bags, WordWindows.NO_WORD), return_inverse=True
        )
        bags = bags[:-1].reshape(len(labels), -1, self.settings.window)
        batch_features = {}
        for name, (indices, offsets) in features.items():
            lengths = offsets[word_ids + 1] - offsets[word_ids]
            batch_features[name] = indices[
                ranges(offsets[word_ids], lengths)
            ], lengths_to_offsets(lengths)
        embeddings = self._vectors(batch_features)
        logits = self._run(embeddings, bags.reshape(-1, self.settings.window)).logits
        top_windows = bags[
            np.arange(len(bags)), logits.reshape(len(bags), -1).argmax(axis=1)
        ]
        cache = self._run(embeddings, top_windows, for_training=True)
        logit_grads = ((logistic(cache.logits) - labels) / len(labels)).astype(
            embeddings.dtype
        )
        grads, input_grads = gru.backward(self.weights, cache, logit_grads)
        word_grads = np.array(
            [
                np.bincount(top_windows.ravel(), grad.ravel(), len(word_ids))
                for grad in input_grads.T
            ]
        )
        for (name, (indices, offsets)), grad_slice in zip(
            batch_features.items(), np.split(word_grads, len(batch_features))
        ):
            feature_grads = np.repeat(grad_slice, np.diff(offsets), axis=1)
            grads[name] = np.array(
                [
                    np.bincount(indices, grad, len(self.vocabularies[name]))
                    for grad in feature_grads
                ]
            )
        return grads

    def _vectors(self, features: dict) -> np.ndarray:
        parts = [
            row_sums(self.weights[name].take(indices, axis=1), offsets)
            for name, (indices, offsets) in features.items()
        ]
        return np.concatenate(parts).T.copy()

    def _run(
        self, embeddings: np.ndarray, windows: np.ndarray, for_training: bool = False
    ) -> gru.ForwardCache:
        inputs = embeddings.take(windows.T, axis=0)
        return gru.forward(
            self.weights, inputs, windows.T != WordWindows.NO_WORD, for_training
        )


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity_score`` column between 0 and 1, computed from the full ``text`` without truncation.

    Null texts and texts with no alphanumeric characters score 0. The score depends only on the text, so duplicate
    rows and null ids need no special handling.
    """
    return map_text_batches(
        docs, lambda texts: [model.scores(texts)], "toxicity_score double", _BATCH_BYTES
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose toxicity score is below ``threshold``, unmodified."""

    @arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    model.scores(texts)
                    for _, texts in iter_batch_slices(column, _BATCH_BYTES)
                ]
            )
        )

    return docs.where(score(sanitized_text()) < threshold)


class _Adam:
    """Optimizer that uses Adam for the GRU parameters and plain SGD for the embeddings.

    Adam would update a feature seen once as much as a predictive one, causing the network to memorize documents.
    """

    def __init__(self, weights: gru.Weights, embedding_names: Container[str]) -> None:
        self._weights, self._steps = weights, 0
        self._moments = {
            name: np.zeros((2, *param.shape))
            for name, param in weights.items()
            if name not in embedding_names
        }

    def step(self, grads: gru.Weights, learning_rate: float) -> None:
        self._steps += 1
        for name, grad in grads.items():
            if name in self._moments:
                for moment, beta, power in zip(
                    self._moments[name], _ADAM_BETAS, (1, 2)
                ):
                    moment += (
                        (grad**power - moment) * (1 - beta) / (1 - beta**self._steps)
                    )
                first_moment, second_moment = self._moments[name]
                self._weights[name] -= (
                    learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
                )
            else:
                self._weights[name] -= learning_rate * _EMBEDDING_LR_MULTIPLIER * grad
