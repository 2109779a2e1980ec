"""Test speculative byte pair encoding against the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    prose,
    with_conflicting_columns,
)
from tillroll.llm import jobs
from tillroll.llm.kernels.pretokens import split_pretokens
from tillroll.llm.kernels.texts import TextBuffer
from tillroll.llm.tokenization import load_codec, with_decoded_text, with_token_ids
from tillroll.operators.bounded import create_small_dataframe

FRAGMENTS = [
    *" \n\t\x1c\x85\xa0　'stmdS7²é中!_",
    "re",
    "ve",
    "ll",
    "  ",
    "é",
    "🙂",
    "<|endoftext|>",
    "<|end",
]
edge_case_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=12).map(
    "".join
) | st.text(max_size=20)


@given(st.lists(edge_case_texts, min_size=1, max_size=20))
@settings(deadline=None, max_examples=200)
def test_encoding_matches_library_on_edge_case_texts(codec, library_tokenizer, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [
        library_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert codec.decode(ids).to_pylist() == texts


def test_pretokenization_matches_library_across_unicode_scripts(library_tokenizer):
    code_points = [
        code_point
        for code_point in range(0x80, 0x20000, 3)
        if not 0xD800 <= code_point < 0xE000
    ]
    text = "".join(
        f"a{chr(code_point)}1{chr(code_point)}!" for code_point in code_points
    )
    expected = [
        len(word) for word, _ in library_tokenizer.pre_tokenizer.pre_tokenize_str(text)
    ]
    assert (
        split_pretokens(TextBuffer.of(pa.array([text])), []).lengths.tolist()
        == expected
    )


def test_token_pair_is_compatible_iff_it_reencodes_to_itself(codec):
    left, right = np.random.default_rng(0).integers(2000, size=(2, 20_000))
    token_bytes = codec.spellings.to_pylist()
    merged = codec.merge(
        TextBuffer.of(
            pa.array([token_bytes[a] + token_bytes[b] for a, b in zip(left, right)])
        )
    ).to_pylist()
    compatible = codec.are_compatible(left, right)
    assert 0.5 < compatible.mean() < 0.99
    assert compatible.tolist() == [
        tokens == [a, b] for tokens, a, b in zip(merged, left, right)
    ]


def test_only_mispredicted_words_fall_back_to_bpe_merge(codec, monkeypatch):
    words = sorted(
        {f" {word}" for word in f"{prose(0, 200)} the house of tokens".split()}
    )
    texts = TextBuffer.of(pa.array(words))
    results = zip(
        words, codec.propose(texts).to_pylist(), codec.merge(texts).to_pylist()
    )
    mispredicted = [
        word.encode() for word, proposed, exact in results if proposed != exact
    ]
    assert 0 < len(mispredicted) < len(words)
    merged_batches, merge = [], type(codec).merge
    monkeypatch.setattr(
        type(codec),
        "merge",
        lambda self, batch: merged_batches.append(batch) or merge(self, batch),
    )
    codec.encode(pa.array(words))
    assert [
        word for batch in merged_batches for word in batch.to_arrow().to_pylist()
    ] == mispredicted


def test_report_matches_library(spark, small_dir, small_texts, library_tokenizer):
    expected = []
    for doc_id, text in sorted(small_texts.items()):
        ids = library_tokenizer.encode(text, add_special_tokens=False).ids
        hash_inputs = ",".join(map(str, ids)), library_tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
            )
        )
    assert (
        sorted(map(tuple, jobs.token_round_trip(spark, small_dir).collect()))
        == expected
    )


def test_edge_case_rows(spark, codec, library_tokenizer):
    long_word = "".join(random.Random(0).choices("abcdeé", k=50_000))
    rows = [
        (1, None),
        (2, ""),
        (None, "same"),
        (3, "same"),
        (3, "same"),
        (4, prose(0, 60_000)),
        (5, long_word),
    ]
    rows += [(6, "a" * 20_001), (7, " " * 5000 + "=" * 5000)]
    docs = with_conflicting_columns(documents(spark, rows))
    result = with_decoded_text(
        with_token_ids(docs, codec, verify=True), codec
    ).collect()
    assert_columns_preserved(result, "token_ids", "decoded")
    assert len(result) == len(rows)
    for row in result:
        assert (
            row.token_ids
            == library_tokenizer.encode(row.text or "", add_special_tokens=False).ids
        )
        assert row.decoded == (row.text or "")
    assert (
        with_decoded_text(with_token_ids(documents(spark, []), codec), codec).collect()
        == []
    )


def test_decoding_matches_library_on_arbitrary_ids(spark, codec, library_tokenizer):
    id_lists = [
        *np.random.default_rng(0).integers(400, size=(200, 6)).tolist(),
        [50256, 70_000, 5],
        [],
        None,
        [5, None, -3],
    ]
    df = create_small_dataframe(
        spark, [[ids] for ids in id_lists], "token_ids array<int>"
    )
    for ids, decoded in with_decoded_text(df, codec).collect():
        non_negative_ids = [
            token_id for token_id in ids or [] if token_id is not None and token_id >= 0
        ]
        assert decoded == library_tokenizer.decode(
            non_negative_ids, skip_special_tokens=False
        )


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        load_codec(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
