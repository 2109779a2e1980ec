"""Language identification for multilingual documents (based on Lui, Lau and Baldwin, TACL 2014).

Training counts the byte n-grams of labelled documents per language in Spark. The counts give per-language word
likelihoods, from which :mod:`tillroll.llm.kernels.mixtures` estimates each document's languages and their shares.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillroll.llm.kernels.hashing import ngram_hash_slots
from tillroll.llm.kernels.mixtures import select_mixtures
from tillroll.llm.kernels.ragged import lengths_to_offsets, to_arrow_lists
from tillroll.llm.kernels.texts import (
    LETTER,
    TextBuffer,
    iter_batch_slices,
    split_words,
)
from tillroll.llm.rows import sanitized_text, map_text_batches
from tillroll.operators.bounded import collect_with_limit

UNDETERMINED = "und"
NGRAM_ORDERS = (1, 2, 3, 4)

# N-grams are hashed into 2**SLOT_BITS counters, so a model takes half a megabyte per language at any corpus size.
SLOT_BITS = 17
MAX_LANGUAGES = 256

# Fraction of each language's probability mass that is distributed uniformly over all slots.
_SMOOTHING = 0.01
# Proper nouns and loanwords occur in any language, so this floor limits how much one word can penalize a language.
_MIN_LIKELIHOOD = 1e-4
_BATCH_BYTES = 2**22
_RESULT_SCHEMA = (
    "lang_pred string, score double, languages array<struct<lang:string,share:double>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of each n-gram hash slot for each of the sorted ``languages``. The last slot is padding."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> LanguageModel:
        """Train on all rows, including duplicates, with a non-null ``lang`` and at least one letter in ``text``."""
        labelled = docs.filter(col("lang").isNotNull()).select(
            col("lang").cast("string"), sanitized_text()
        )
        labels = sorted(
            row.lang
            for row in collect_with_limit(
                labelled.select("lang").distinct(), MAX_LANGUAGES, "langs"
            )
        )
        label_array = pa.array(labels, pa.string())
        partial_counts = labelled.mapInArrow(
            lambda batches: _count_ngrams(label_array, batches),
            "cell int, count bigint",
        )
        cell_counts = (
            partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
        )
        counts = np.zeros((len(labels), 2**SLOT_BITS))
        counts.put(cell_counts["cell"].to_numpy(), cell_counts["count"].to_numpy())
        observed_ids = np.flatnonzero(counts.any(axis=1))
        frequencies = counts[observed_ids] / counts[observed_ids].sum(
            axis=1, keepdims=True
        )
        log_probabilities = np.log(
            (1 - _SMOOTHING) * frequencies + _SMOOTHING / 2**SLOT_BITS
        ).astype(np.float32)
        return cls(
            tuple(labels[language_id] for language_id in observed_ids),
            np.pad(log_probabilities, [(0, 0), (0, 1)]),
        )

    def identify(self, column: pa.Array, penalty: float) -> list[pa.Array]:
        """Return the primary language, its share and the list of all detected languages for each text."""
        words, offsets = split_words(column, LETTER)
        shares = np.zeros((len(column), len(self.languages) + 1))
        nonempty_rows = np.flatnonzero(np.diff(offsets))
        if len(nonempty_rows) and self.languages:
            vocabulary, word_ids = words.distinct()
            likelihoods = self._likelihoods(vocabulary).take(word_ids, axis=1)
            shares[nonempty_rows, 1:] = select_mixtures(
                likelihoods, np.append(offsets[nonempty_rows], len(words)), penalty
            ).T
        labels = pa.array([UNDETERMINED, *self.languages])
        order = np.argsort(-shares, axis=1, kind="stable")
        shares = np.take_along_axis(shares, order, axis=1)
        selected = pa.StructArray.from_arrays(
            [labels.take(order[shares > 0]), shares[shares > 0]], ["lang", "share"]
        )
        return [
            labels.take(order[:, 0]),
            shares[:, 0],
            to_arrow_lists(selected, lengths_to_offsets((shares > 0).sum(axis=1))),
        ]

    def _likelihoods(self, words: TextBuffer) -> np.ndarray:
        """Return each word's per-language likelihood relative to its maximum, weighting n-gram orders equally."""
        slots_by_order = list(ngram_hash_slots(words, NGRAM_ORDERS, SLOT_BITS))
        byte_scores = (
            sum(table.take(slots) for slots in slots_by_order)
            for table in self.log_probabilities
        )
        log_likelihoods = np.stack(
            [np.add.reduceat(scores, words.offsets[:-1]) for scores in byte_scores]
        ) / len(NGRAM_ORDERS)
        return np.maximum(
            np.exp(log_likelihoods - log_likelihoods.max(axis=0)),
            np.float32(_MIN_LIKELIHOOD),
        )


def with_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 8.0
) -> DataFrame:
    """Add ``languages``, sorted by descending share of words, and its top entry as ``lang_pred`` and ``score``.

    An additional language is selected if it increases the log-likelihood by ``penalty`` plus half the logarithm of
    the word count. Ties are broken alphabetically. Texts that are null or have no letters get ``und`` with a score
    of 0 and no languages, as do all texts if the model is empty. Each prediction depends only on the row's full
    text, so duplicate rows and null IDs need no special handling.
    """
    batch_bytes = _BATCH_BYTES * 8 // max(len(model.languages), 8)
    return map_text_batches(
        docs, lambda texts: model.identify(texts, penalty), _RESULT_SCHEMA, batch_bytes
    )


def _count_ngrams(
    languages: pa.Array, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's n-gram counts by ``cell``, a packed (language, slot) index."""
    counts: dict[int, np.ndarray] = {}
    for batch in batches:
        language_ids = pc.index_in(batch["lang"], languages).to_numpy()
        for language_id in np.unique(language_ids).tolist():
            totals = counts.setdefault(language_id, np.zeros(2**SLOT_BITS + 1))
            for _, texts in iter_batch_slices(
                batch["text"].filter(language_ids == language_id), _BATCH_BYTES
            ):
                vocabulary, word_ids = split_words(texts, LETTER)[0].distinct()
                weights = np.repeat(
                    np.bincount(word_ids).astype(float), vocabulary.lengths
                )
                for slots in ngram_hash_slots(vocabulary, NGRAM_ORDERS, SLOT_BITS):
                    totals += np.bincount(slots, weights, len(totals))
    for language_id, totals in counts.items():
        slots = np.flatnonzero(totals[:-1])
        cells = (language_id << SLOT_BITS | slots).astype(np.int32)
        yield pa.record_batch(
            [cells, totals[slots].astype(np.int64)], ["cell", "count"]
        )
