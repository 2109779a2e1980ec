"""Compression-based text quality scoring.

One Zstandard dictionary is trained on good text and one on bad text. A text is closer to the class whose dictionary
compresses it better. The difference in compressed size, normalised for text length, is calibrated to a probability
by a logistic curve fitted on out-of-fold documents. A highly repetitive text compresses well without either
dictionary, so it scores far below good prose.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from tillroll.llm.kernels.calibration import fit_logistic, logistic
from tillroll.llm.kernels.ragged import lengths_to_offsets, ranges, row_sums
from tillroll.llm.kernels.texts import TextBuffer
from tillroll.llm.rows import map_text_batches
from tillroll.llm.samples import LabelledSample, sample_by_label

_CALIBRATION_FOLDS = 3
_BATCH_BYTES = 2**22


@dataclass(frozen=True)
class CompressionClassifier:
    """Classifier settings. Fitting reads at most ``sample_rows`` documents and ``sample_bytes`` of text per label.

    Texts are compressed in equal-sized blocks of up to ``block_bytes``. Compressed whole, a long text would soon
    act as its own dictionary, and the size difference would shrink with its length.

    Short texts give noisy margins, so each text is scored as if ``prior_bytes`` of average text were added to it.
    """

    dictionary_bytes: int = 2**16
    block_bytes: int = 2048
    prior_bytes: int = 128
    level: int = 3
    sample_rows: int = 2000
    sample_bytes: int = 2**24
    seed: int = 0

    def fit(self, docs: DataFrame, labels: DataFrame) -> QualityModel:
        """Fit on ``labels`` (``doc_id``, ``label``), where 1 is good; see :func:`sample_by_label` for edge cases."""
        return self.fit_sample(
            sample_by_label(
                docs, labels, self.sample_rows, self.sample_bytes, self.seed
            )
        )

    def fit_sample(self, sample: LabelledSample) -> QualityModel:
        """Fit on ``sample``. If a class has no text, every score is the smoothed positive rate (0.5 with no labels)."""
        folds = np.arange(len(sample.labels)) % _CALIBRATION_FOLDS
        margins = np.zeros(len(folds))
        for fold in range(_CALIBRATION_FOLDS):
            dictionaries = self._dictionaries(
                sample.texts.filter(folds != fold), sample.labels[folds != fold]
            )
            margins[folds == fold] = self.margins(
                dictionaries, sample.texts.filter(folds == fold)
            )
        mean_margin = float(sample.weights @ margins / max(sample.weights.sum(), 1))
        coefficients = fit_logistic(
            self.smoothed(margins, sample.texts, mean_margin),
            sample.labels,
            sample.weights,
        )
        return QualityModel(
            self,
            self._dictionaries(sample.texts, sample.labels),
            mean_margin,
            *coefficients,
        )

    def margins(self, dictionaries: Sequence[bytes], column: pa.Array) -> np.ndarray:
        """Return each text's compressed size with the bad dictionary minus that with the good one, normalised.

        A dictionary helps only with the first occurrence of a word in a block, and vocabulary grows roughly as the
        square root of length (Heaps' law). The divisor is therefore the sum of the square roots of the block lengths.
        """
        blocks, offsets = self._blocks(column)
        bad_sizes, good_sizes = (
            row_sums(self._sizes(blocks, dictionary), offsets)
            for dictionary in dictionaries
        )
        return (bad_sizes - good_sizes) / np.sqrt(
            np.maximum(np.diff(offsets) * TextBuffer.of(column).lengths, 1)
        )

    def smoothed(
        self, margins: np.ndarray, column: pa.Array, mean_margin: float
    ) -> np.ndarray:
        """Shrink ``margins`` toward ``mean_margin``, more strongly for shorter texts. Empty texts get zero."""
        lengths = TextBuffer.of(column).lengths
        prior_weights = np.where(lengths > 0, self.prior_bytes, 0)
        return (lengths * margins + prior_weights * mean_margin) / np.maximum(
            lengths + prior_weights, 1
        )

    def _blocks(self, column: pa.Array) -> tuple[list[bytes], np.ndarray]:
        texts = TextBuffer.of(column)
        block_counts = -(-texts.lengths // self.block_bytes)
        relative_starts = (
            ranges(0, block_counts)
            * np.repeat(texts.lengths, block_counts)
            // np.repeat(block_counts, block_counts)
        )
        boundaries = np.append(
            np.repeat(texts.offsets[:-1], block_counts) + relative_starts,
            len(texts.data),
        )
        return TextBuffer(
            texts.data, boundaries
        ).to_arrow().to_pylist(), lengths_to_offsets(block_counts)

    def _sizes(self, blocks: list[bytes], dictionary: bytes) -> np.ndarray:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(
            self.level, zstd_dict, write_content_size=False, write_dict_id=False
        )
        return np.array([len(compressor.compress(block)) for block in blocks], np.int64)

    def _dictionaries(self, texts: pa.Array, labels: np.ndarray) -> tuple[bytes, bytes]:
        bad_blocks, good_blocks = (
            self._blocks(texts.filter(labels == label).unique())[0] for label in (0, 1)
        )
        return (
            (self._dictionary(bad_blocks), self._dictionary(good_blocks))
            if bad_blocks and good_blocks
            else (b"", b"")
        )

    def _dictionary(self, blocks: list[bytes]) -> bytes:
        try:
            zstd_dict = zstandard.train_dictionary(
                self.dictionary_bytes, blocks, k=64, d=6, level=self.level
            )
        except zstandard.ZstdError:
            # Too little text to train on, so fall back to the raw text as the dictionary.
            return b"".join(blocks)[: self.dictionary_bytes]
        return zstd_dict.as_bytes()


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: the bad and good dictionaries, the mean training margin and the calibration coefficients."""

    settings: CompressionClassifier
    dictionaries: tuple[bytes, bytes]
    typical_margin: float
    slope: float
    intercept: float

    def scores(self, column: pa.Array) -> np.ndarray:
        """Return the probability that each text is good."""
        margins = self.settings.margins(self.dictionaries, column)
        return logistic(
            self.slope * self.settings.smoothed(margins, column, self.typical_margin)
            + self.intercept
        )


def with_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``quality_score``, the probability that the full ``text`` is good.

    A null or empty text is scored with a margin of zero, which favours neither class. Scores depend only on
    the text, so duplicate rows and null ids need no special handling.
    """
    return map_text_batches(
        docs, lambda texts: [model.scores(texts)], "quality_score double", _BATCH_BYTES
    )
