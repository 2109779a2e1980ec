"""Tests for the quality and toxicity classifiers, evaluated on held-out labels."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    prose,
    with_conflicting_columns,
    replace_words,
)
from tillroll.llm import jobs, tables
from tillroll.llm.kernels import gru
from tillroll.llm.kernels.windows import WordWindows
from tillroll.llm.quality import CompressionClassifier, with_quality
from tillroll.llm.samples import LabelledSample, sample_by_label
from tillroll.llm.toxicity import ToxicityNetwork, with_toxicity
from tillroll.operators.bounded import create_small_dataframe

LABEL_SCHEMA = "doc_id bigint, label int"

# Synthetic placeholders for insults.
TOXIC_WORDS = ("xqorth", "xqorthish", "xqorthen")


def junk(seed: object, words: int) -> str:
    """Generate deliberately low-quality text."""
    return prose(seed, words).upper().replace(" ", "$$$ ")


def make_labelled_sample(negatives: list[str], positives: list[str]) -> LabelledSample:
    labels = np.array([0] * len(negatives) + [1] * len(positives), int)
    return LabelledSample(
        pa.array(negatives + positives, pa.string()), labels, np.ones(len(labels))
    )


def held_out_scores_and_labels(
    result_df, data_dir: str, label_col: str, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    true_labels = {
        row["doc_id"]: row[label_col]
        for row in pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    }
    rows = result_df.collect()
    assert len(rows) == pq.read_metadata(f"{data_dir}/documents.parquet").num_rows
    for row in rows:
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
        assert row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0)
    return np.array(
        [
            (row.score, true_labels[row.doc_id])
            for row in rows
            if row.held_out and row.doc_id in true_labels
        ]
    ).T


@pytest.fixture(scope="module")
def toxicity_model():
    toxic_texts = [
        replace_words(prose(-n, 80), TOXIC_WORDS[n % 3], n % 40, 40 + n % 40)
        for n in range(1, 80)
    ]
    return ToxicityNetwork().fit_sample(
        make_labelled_sample([prose(n, 5 + 2 * n) for n in range(200)], toxic_texts)
    )


def test_training_labels_exclude_held_out_documents(spark, small_dir):
    labelled_ids = pq.read_table(f"{small_dir}/labels.parquet")["doc_id"].to_pylist()
    training_ids = [
        row.doc_id
        for row in tables.read_training_labels(spark, small_dir, "toxic").collect()
    ]
    assert sorted(training_ids) == sorted(
        doc_id for doc_id in labelled_ids if zlib.crc32(b"%d" % doc_id) % 5
    )


def test_sample_is_bounded_weighted_and_excludes_invalid_labels(spark):
    rows = [
        *((n, "x" * (10 if n < 30 else 100)) for n in range(40)),
        (40, None),
        (41, "a"),
        (None, "b"),
        (0, None),
    ]
    labels = [
        *((n, int(n >= 30)) for n in range(40)),
        (0, 0),
        (40, None),
        (41, 7),
        (None, 1),
        (99, 1),
    ]
    single_partition_sample, multi_partition_sample = (
        sample_by_label(
            documents(spark, rows, partitions),
            create_small_dataframe(spark, labels, LABEL_SCHEMA),
            5,
            250,
            seed=0,
        )
        for partitions in (1, 4)
    )
    assert (
        sorted(zip(single_partition_sample.labels, single_partition_sample.weights))
        == [(0, 6.0)] * 5 + [(1, 5.0)] * 2
    )
    assert single_partition_sample.texts.equals(multi_partition_sample.texts)


def test_quality_on_held_out_documents(spark, large_dir):
    scores, is_good = held_out_scores_and_labels(
        jobs.document_quality(spark, large_dir), large_dir, "quality", 0.3
    )
    assert (scores[is_good == 1] >= 0.3).mean() > 0.98
    assert (scores[is_good == 0] < 0.3).mean() > 0.85
    assert scores.mean() == pytest.approx(is_good.mean(), abs=0.03)


def test_quality_handles_edge_cases(spark):
    model = CompressionClassifier().fit_sample(
        make_labelled_sample(
            *([make_text(n, 100) for n in range(30)] for make_text in (junk, prose))
        )
    )
    rows = [
        (1, None),
        (2, ""),
        (None, prose("a", 50)),
        (3, junk("a", 50)),
        (3, junk("a", 50)),
        (4, prose("b", 60_000)),
    ]
    rows += [(5, f"{prose('c', 5000)} {junk('c', 50_000)}")]
    result = with_quality(
        with_conflicting_columns(documents(spark, rows)), model
    ).collect()
    assert_columns_preserved(result, "quality_score")
    scores = {row.doc_id: row.quality_score for row in result}
    assert len(result) == len(rows) and 0 < scores[1] == scores[2] < 1
    assert min(scores[None], scores[4]) > 0.8 and max(scores[3], scores[5]) < 0.2
    assert with_quality(documents(spark, []), model).collect() == []


def test_repetitive_text_scores_lower_than_single_word():
    good_texts = [prose(n, 100) for n in range(60)]
    # Deliberately low-quality examples, including texts that repeat a single word.
    bad_texts = [f"{prose(n, 1)} " * 200 for n in range(10)] + [
        junk(n, 100) for n in range(10)
    ]
    texts = pa.array([f"{prose('a', 1)} " * 300, prose("a", 1), prose("a", 300)])
    repetitive_score, single_word_score, varied_score = (
        CompressionClassifier()
        .fit_sample(make_labelled_sample(bad_texts, good_texts))
        .scores(texts)
    )
    assert repetitive_score < 0.3 < single_word_score < varied_score


def test_classifiers_handle_empty_or_minimal_training_data(spark):
    empty_inputs = (
        documents(spark, []),
        create_small_dataframe(spark, [], LABEL_SCHEMA),
    )
    texts = pa.array(["some text", ""])
    assert CompressionClassifier().fit(*empty_inputs).scores(texts).tolist() == [
        0.5,
        0.5,
    ]
    assert CompressionClassifier().fit_sample(
        make_labelled_sample([], ["a", "b"])
    ).scores(texts) == pytest.approx([0.75, 0.75])
    assert ToxicityNetwork().fit(*empty_inputs).scores(texts).tolist() == [0, 0]
    assert ToxicityNetwork().fit_sample(make_labelled_sample(["words"], ["?!"])).scores(
        texts
    ).tolist() == [0, 0]
    for classifier in (CompressionClassifier(), ToxicityNetwork(steps=3)):
        scores = classifier.fit_sample(make_labelled_sample(["a", ""], ["b"])).scores(
            texts
        )
        assert ((scores >= 0) & (scores <= 1)).all()


def test_gru_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.5, weight.shape)
        for name, weight in gru.init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 4, 3))
    word_mask = np.arange(5)[:, None] < np.array([5, 1, 3, 5])
    logit_grads = rng.normal(size=4)
    weight_grads, input_grads = gru.backward(
        weights, gru.forward(weights, inputs, word_mask), logit_grads
    )
    for values, grad in [
        (inputs, input_grads),
        *((weights[name], weight_grads[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            base_loss = gru.forward(weights, inputs, word_mask).logits @ logit_grads
            values[index] += 1e-7
            perturbed_loss = (
                gru.forward(weights, inputs, word_mask).logits @ logit_grads
            )
            values[index] -= 1e-7
            assert grad[index] == pytest.approx(
                (perturbed_loss - base_loss) / 1e-7, abs=1e-5
            )


def test_windows_overlap_and_include_last_word():
    word_windows = WordWindows.cut(
        pa.array(["a b c d e f g h", "", "B, a"]), window=4, stride=3
    )
    assert word_windows.windows.tolist() == [
        [1, 2, 3, 4],
        [4, 5, 6, 7],
        [5, 6, 7, 8],
        [2, 1, 0, 0],
    ]
    assert word_windows.offsets.tolist() == [0, 3, 3, 4]


def test_toxicity_on_held_out_documents(spark, large_dir):
    scores, is_toxic = held_out_scores_and_labels(
        jobs.document_toxicity(spark, large_dir), large_dir, "toxic", 0.5
    )
    assert (scores[is_toxic == 1] >= 0.5).mean() > 0.9
    assert (scores[is_toxic == 0] < 0.5).mean() > 0.98


def test_toxicity_handles_edge_cases_and_unseen_word_forms(spark, toxicity_model):
    long_text = prose("long", 60_000)
    toxic_text = replace_words(prose("short", 30), "XQORTHLY", 3, 20)
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, long_text),
        (5, replace_words(long_text, TOXIC_WORDS[0], 59_990, 59_999)),
    ]
    rows += [(None, toxic_text), (6, toxic_text), (6, toxic_text)]
    result = with_toxicity(
        with_conflicting_columns(documents(spark, rows)), toxicity_model
    ).collect()
    assert_columns_preserved(result, "toxicity_score")
    assert sorted(row.doc_id or 0 for row in result if row.toxicity_score >= 0.5) == [
        0,
        5,
        6,
        6,
    ]
    assert sorted(row.doc_id for row in result if row.toxicity_score == 0) == [1, 2, 3]
    assert len({row.toxicity_score for row in result if row.text == toxic_text}) == 1
    assert with_toxicity(documents(spark, []), toxicity_model).collect() == []
