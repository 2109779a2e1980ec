"""Tests for content-defined chunking and chunk deduplication, using a byte-by-byte reference implementation."""

from __future__ import annotations

import re
from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    prose,
    with_conflicting_columns,
)
from tillroll.llm import jobs
from tillroll.llm.chunk_dedup import (
    GEAR_TABLE,
    GEAR_WINDOW_BYTES,
    Chunker,
    with_repeated_chunks,
)
from tillroll.llm.kernels.texts import TextBuffer
from tillroll.llm.spans import text_outside_spans


def reference_chunks(data: bytes, chunker: Chunker = Chunker()) -> list[bytes]:
    boundaries = [0]
    last_candidate = 0
    rolling_hash = 0
    gear_table = GEAR_TABLE.tolist()
    for end, byte in enumerate(data, 1):
        rolling_hash = (2 * rolling_hash + gear_table[byte]) % 2**GEAR_WINDOW_BYTES
        if end >= GEAR_WINDOW_BYTES and rolling_hash < 2 ** (
            GEAR_WINDOW_BYTES - chunker.mask_bits
        ):
            boundaries += [end] * (end - last_candidate >= chunker.min_size)
            last_candidate = end
    offsets = {len(data)}
    for start, end in pairwise([*boundaries, len(data)]):
        for boundary in range(start, end, chunker.max_size):
            offsets.add(
                next(pos for pos in range(boundary, -1, -1) if data[pos] & 0xC0 != 0x80)
            )
    return [data[start:end] for start, end in pairwise(sorted(offsets))]


def split_into_chunks(texts: list[str], chunker: Chunker = Chunker()) -> list[bytes]:
    return (
        chunker.cut(TextBuffer.of(pa.array(texts, pa.string()))).to_arrow().to_pylist()
    )


@given(
    st.lists(
        st.text(max_size=300) | st.builds(prose, st.integers(), st.integers(0, 60)),
        max_size=5,
    )
)
@settings(deadline=None)
def test_batch_chunking_matches_per_text_reference(texts):
    chunker = Chunker(mask_bits=3, min_size=5, max_size=21)
    assert split_into_chunks(texts, chunker) == [
        chunk for text in texts for chunk in reference_chunks(text.encode(), chunker)
    ]


def test_insertion_changes_only_nearby_chunks():
    text = prose(0, 2000)
    before = split_into_chunks([text])
    after = split_into_chunks([text[:5000] + "something new" + text[5000:]])
    assert len(before) > 200
    assert len(set(after) - set(before)) <= 3


def test_repeated_chunks_report_matches_brute_force(
    spark, small_dir, small_texts, like_a_cluster
):
    seen, expected = set(), []
    for doc_id, text in sorted(small_texts.items()):
        duplicate_mask = ""
        for chunk in reference_chunks(text.encode()):
            duplicate_mask += "-x"[chunk in seen] * len(chunk)
            seen.add(chunk)
        spans = re.findall("x{100,}", duplicate_mask)
        expected.append((doc_id, len(duplicate_mask), sum(map(len, spans)), len(spans)))
    assert sum(row[2] for row in expected) > 10_000
    assert (
        sorted(row[:4] for row in jobs.repeated_chunks(spark, small_dir).collect())
        == expected
    )


def test_removes_shifted_duplicate_passages_and_handles_edge_cases(spark):
    passage = prose("passage", 55)
    shifted_rows = [
        (10 + n, f"{prose(n, 20 + n)} {passage} {prose(-n - 1, 30)}") for n in range(20)
    ]
    edge_case_rows = [
        (1, passage),
        (2, None),
        (3, ""),
        (4, "a" * 300_000),
        (5, prose("long", 60_000)),
        (None, passage),
    ]
    docs = documents(
        spark,
        [
            *shifted_rows,
            *edge_case_rows,
            (6, passage),
            (6, passage),
            (6, "a lesser text"),
        ],
    )
    result = (
        with_repeated_chunks(with_conflicting_columns(docs))
        .withColumn("left", text_outside_spans())
        .collect()
    )
    assert_columns_preserved(result, "spans")
    assert len(result) == 29
    for row in result:
        if row.doc_id in (None, 1, 2, 3, 5) or row.text == "a lesser text":
            assert (row.spans, row.left) == ([], row.text)
        elif row.doc_id in (4, 6):
            assert len(row.left) <= (512 if row.doc_id == 4 else 0)
        else:
            prefix, suffix = row.text.split(passage)
            assert row.left.startswith(prefix) and row.left.endswith(suffix)
            assert len(row.left) < len(row.text) - len(passage) / 2


def test_handles_empty_input(spark):
    assert with_repeated_chunks(documents(spark, [])).collect() == []
