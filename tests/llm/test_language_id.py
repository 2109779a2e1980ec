"""Tests for language identification: held-out accuracy and mixture shares of synthetic languages."""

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
)
from tillroll.llm import jobs
from tillroll.llm.kernels.mixtures import fit_mixtures
from tillroll.llm.language_id import LanguageModel, with_languages
from tillroll.operators.bounded import create_small_dataframe

SYLLABLES_BY_LANGUAGE = {
    "aa": ("ta", "ka", "pa", "na"),
    "bb": ("str", "ent", "ung", "ta"),
    "cc": ("жи", "ло", "ма", "ту"),
}
SCHEMA = "lang string, text string"


def make_multilingual_text(seed: int, **words: int) -> str:
    return " ".join(
        prose(seed, count, SYLLABLES_BY_LANGUAGE[lang]) for lang, count in words.items()
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, make_multilingual_text(seed, **{lang: 200}))
        for lang in SYLLABLES_BY_LANGUAGE
        for seed in range(3)
    ]
    edge_case_rows = [
        (None, "unlabelled"),
        ("aa", None),
        ("no letters", "123"),
        rows[0],
    ]
    return LanguageModel.fit(
        create_small_dataframe(spark, rows + edge_case_rows, SCHEMA).repartition(3)
    )


def test_estimated_shares_maximize_likelihood():
    likelihoods = np.random.default_rng(0).random((2, 300)) ** np.array([[6], [12]])
    grid = np.linspace(0.001, 0.999, 999)
    grid_log_likelihoods = np.log(np.column_stack([grid, 1 - grid]) @ likelihoods).sum(
        axis=1
    )
    shares, log_likelihood = fit_mixtures(
        likelihoods, np.array([0, 300]), np.ones((2, 1))
    )
    assert (shares[0, 0], log_likelihood[0]) == pytest.approx(
        (grid[grid_log_likelihoods.argmax()], grid_log_likelihoods.max()), abs=0.005
    )


def test_detects_mixed_languages_and_ignores_isolated_foreign_words(spark, model):
    mixtures = [
        {"aa": 100},
        {"bb": 70, "aa": 30},
        {"cc": 50, "aa": 30, "bb": 20},
        {"bb": 99, "cc": 1},
    ]
    docs = documents(
        spark,
        [
            (doc_id, make_multilingual_text(10 + doc_id, **mixture))
            for doc_id, mixture in enumerate(mixtures)
        ],
    )
    for row, mixture in zip(
        sorted(with_languages(docs, model).collect()),
        [*mixtures[:3], {"bb": 100}],
        strict=True,
    ):
        assert [language.lang for language in row.languages] == list(mixture)
        assert [100 * language.share for language in row.languages] == pytest.approx(
            list(mixture.values()), abs=3
        )
        assert (row.lang_pred, row.score) == row.languages[0]


def test_identifies_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    rows = pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
    held_out_labels = {
        row["doc_id"]: row["lang"]
        for row in rows
        if zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1
    }
    masked_rows = [
        row | {"lang": "hidden"} if row["doc_id"] in held_out_labels else row
        for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(masked_rows), tmp_path / "documents.parquet")
    result = jobs.document_languages(spark, str(tmp_path)).collect()
    assert len(result) == len(rows) and all(
        0 <= row.score <= 1 and row.lang_pred != "hidden" for row in result
    )
    assert {row.doc_id for row in result if row.held_out} == set(held_out_labels)
    assert (
        np.mean(
            [
                row.lang_pred == held_out_labels[row.doc_id]
                for row in result
                if row.held_out
            ]
        )
        > 0.97
    )


def test_handles_edge_cases(spark, model):
    long_text = make_multilingual_text(0, aa=20_000, cc=40_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! 🙂"),
        (None, "жило"),
        (4, "kapa"),
        (4, "kapa"),
        (5, long_text),
    ]
    result = with_languages(
        with_conflicting_columns(documents(spark, rows)), model
    ).collect()
    assert_columns_preserved(result, "score")
    actual = sorted(
        (row.doc_id or 0, row.lang_pred, round(row.score, 2)) for row in result
    )
    assert actual == [
        (0, "cc", 1),
        *[(n, "und", 0) for n in (1, 2, 3)],
        (4, "aa", 1),
        (4, "aa", 1),
        (5, "cc", 0.67),
    ]
    assert with_languages(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("training", "expected"), [([], "und"), ([("zz", "same"), ("yy", "same")], "yy")]
)
def test_handles_empty_training_data_and_ties(spark, training, expected):
    model = LanguageModel.fit(create_small_dataframe(spark, training, SCHEMA))
    assert (
        with_languages(documents(spark, [(1, "same")]), model).first().lang_pred
        == expected
    )
