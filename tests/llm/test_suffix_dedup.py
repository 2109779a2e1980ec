"""Test exact substring deduplication against a brute-force sliding window reference."""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    prose,
    with_conflicting_columns,
)
from tillroll.llm import jobs, postings, suffix_dedup
from tillroll.llm.kernels.run_index import RunLengthIndex, suffix_array
from tillroll.llm.kernels.texts import TextBuffer
from tillroll.llm.spans import bytes_outside_spans, text_outside_spans
from tillroll.llm.suffix_dedup import with_repeated_spans

repetitive_texts = st.lists(
    st.lists(st.sampled_from(b"\x00ab\xff"), max_size=40).map(bytes),
    min_size=1,
    max_size=6,
)


def brute_force_spans(
    texts: dict[int, str], window_size: int
) -> dict[int, list[tuple[int, int]]]:
    seen, spans = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = text.encode()
        mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                mask[start : start + window_size] = b"x" * window_size
            seen.add(data[start : start + window_size])
        spans[doc_id] = [match.span() for match in re.finditer(b"x+", mask)]
    return spans


def collect_repeated_spans(docs, window_size):
    return {
        row.doc_id: list(map(tuple, row.spans))
        for row in with_repeated_spans(docs, window_size).collect()
    }


@given(st.lists(st.integers(1, 3), max_size=200))
@settings(deadline=None)
def test_suffix_array_is_sorted(symbols):
    symbols = [*symbols, 0]
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols, np.uint64)).tolist() == expected


@given(repetitive_texts)
@settings(deadline=None)
def test_matching_statistics_find_longest_match_among_smaller_suffixes(texts):
    suffixes = [
        (text[start:], i)
        for i, text in enumerate(texts)
        for start in range(len(text) + 1)
    ]
    pointers, lengths = RunLengthIndex.build(
        TextBuffer.of(pa.array(texts))
    ).matching_statistics()
    for suffix, pointer, length in zip(suffixes, pointers, lengths, strict=True):
        lcp_lengths = [
            len(os.path.commonprefix([suffix[0], other[0]]))
            for other in suffixes
            if other < suffix
        ]
        assert length == max(lcp_lengths, default=0)
        assert suffixes[pointer][0][:length] == suffix[0][:length]


@given(repetitive_texts, st.integers(1, 6))
@settings(deadline=None)
def test_repeated_windows_flags_all_but_first_occurrence(texts, window_size):
    windows = [
        text[start : start + window_size]
        for text in texts
        for start in range(len(text) - window_size + 1)
    ]
    is_repeated = RunLengthIndex.build(TextBuffer.of(pa.array(texts))).repeated_windows(
        window_size
    )
    assert is_repeated.tolist() == [
        windows.index(window) < i for i, window in enumerate(windows)
    ]


def test_duplicate_texts_add_few_runs_to_index():
    single_index, duplicated_index = (
        RunLengthIndex.build(TextBuffer.of(pa.array([prose(0, 200)] * copies)))
        for copies in (1, 50)
    )
    assert len(duplicated_index.first_rows) < len(single_index.first_rows) + 50


def test_report_matches_brute_force(spark, small_dir, small_texts):
    expected = []
    for doc_id, spans in brute_force_spans(small_texts, 100).items():
        remaining = bytearray(data := small_texts[doc_id].encode())
        for start, end in reversed(spans):
            del remaining[start:end]
        expected.append(
            (
                doc_id,
                len(data),
                len(data) - len(remaining),
                len(spans),
                hashlib.sha256(remaining).hexdigest(),
            )
        )
    assert sum(row[2] for row in expected) > 10_000
    assert (
        sorted(map(tuple, jobs.repeated_substrings(spark, small_dir).collect()))
        == expected
    )


def test_splitting_skewed_anchors_does_not_change_result(
    spark, monkeypatch, like_a_cluster
):
    monkeypatch.setattr(suffix_dedup, "MAX_GROUP_BYTES", 300)
    monkeypatch.setattr(suffix_dedup, "INDEX_BYTES", 2000)
    monkeypatch.setattr(postings, "SAMPLE_ONE_IN", 2)
    texts = {
        n: f"{prose(n, 3)} {prose('boilerplate', 4)} {prose(n % 7, 6)} {prose(-n, 2)}"
        for n in range(-20, 60)
    }
    assert collect_repeated_spans(
        documents(spark, texts.items()), 25
    ) == brute_force_spans(texts, 25)


def test_edge_case_rows(spark):
    passage = prose(1, 40)
    other_passage = prose(2, 40)
    texts = {
        1: passage,
        2: "",
        3: passage.encode()[:99].decode(errors="ignore"),
        4: "a" * 300_000,
        5: prose(3, 60_000) + passage,
        6: other_passage[:70],
        7: other_passage[70:140],
        8: other_passage[:140],
        9: "é" + "z" * 99 + "!",
        10: "ĩ" + "z" * 99 + "?",
    }
    rows = [
        *texts.items(),
        (11, None),
        (None, passage),
        (12, passage),
        (12, passage),
        (12, "a lesser text"),
    ]
    spans_df = with_repeated_spans(with_conflicting_columns(documents(spark, rows)))
    result = spans_df.select(
        "*", bytes_outside_spans().alias("raw"), text_outside_spans().alias("left")
    ).collect()
    assert_columns_preserved(result, "spans")
    assert {
        row.doc_id: list(map(tuple, row.spans)) for row in result if row.doc_id in texts
    } == (brute_force_spans(texts, 100))
    remaining = sorted(
        (str(row.doc_id), row.left) for row in result if row.doc_id in (None, 11, 12)
    )
    assert remaining == [
        ("11", None),
        ("12", ""),
        ("12", ""),
        ("12", "a lesser text"),
        ("None", passage),
    ]
    assert [(row.raw, row.left) for row in result if row.doc_id == 10] == [
        (b"\xc4?", "?")
    ]


def test_empty_input(spark):
    assert collect_repeated_spans(documents(spark, []), 100) == {}
