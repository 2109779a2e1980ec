"""Tests for benchmark decontamination: exact edit distances, recall on edited copies, and no false positives."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    prose,
    with_conflicting_columns,
    replace_words,
)
from tillroll.llm import jobs
from tillroll.llm.decontamination import LeakSearchConfig, drop_contaminated, find_leaks
from tillroll.llm.kernels.cgk import substring_edit_distance, embed_random_walk


def reference_substring_distance(item: bytes, text: bytes) -> int:
    row = [0] * (len(text) + 1)
    for item_byte in item:
        prev_row, row = row, [row[0] + 1]
        for pos, text_byte in enumerate(text):
            row.append(
                min(
                    prev_row[pos] + (item_byte != text_byte),
                    prev_row[pos + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def normal(text: str) -> bytes:
    return " ".join(re.findall(r"[^\W_]+", text.lower())).encode()


def make_benchmark_df(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


@given(st.text("abc", min_size=1, max_size=80), st.text("abc", max_size=100))
def test_bit_parallel_edit_distance_matches_reference(item, text):
    assert substring_edit_distance(
        item.encode(), text.encode()
    ) == reference_substring_distance(item.encode(), text.encode())


def test_cgk_embedding_maps_shift_to_small_hamming_distance():
    text = prose(0, 60).encode()
    data = np.frombuffer(text + text[:20] + text[21:] + prose(1, 80).encode(), np.uint8)
    distances = []
    for seed in range(30):
        random_bits = [
            row.tobytes()
            for row in np.random.default_rng(seed).integers(
                2, size=(600, 256), dtype=np.uint8
            )
        ]
        embeddings = embed_random_walk(
            data, np.array([0, len(text), 2 * len(text)]), random_bits
        )
        distances.append((embeddings[:, :1] != embeddings[:, 1:]).mean(axis=0))
    shifted_distance, unrelated_distance = np.median(distances, axis=0)
    assert shifted_distance < 0.05 and unrelated_distance > 0.8


def test_finds_edited_copies_with_target_recall_and_exact_distances(spark):
    rng = random.Random(0)
    items = {n: prose(f"item {n}", rng.randint(15, 70)) for n in range(100)}
    texts = {}
    for n, item in items.items():
        typo_chars = list(item)
        for pos in rng.sample(range(len(item)), len(item) // 25):
            typo_chars[pos] = rng.choice(["", "x", item[pos] + "x"])
        for variant_id, variant in enumerate(
            [
                item,
                "".join(typo_chars),
                replace_words(item, "other", rng.randrange(15)),
                item[:40],
            ]
        ):
            texts[1000 * variant_id + n] = (
                f"{prose((variant_id, n), rng.randrange(60))} {variant} {prose((n, variant_id, 0), variant_id * 9)}"
            )
    leaks = find_leaks(
        documents(spark, texts.items()), make_benchmark_df(spark, items.items())
    ).collect()
    for leak in leaks:
        assert leak.item_id == leak.doc_id % 1000
        assert leak.edit_distance == substring_edit_distance(
            normal(items[leak.item_id]), normal(texts[leak.doc_id])
        )
    n_verbatim, n_mistyped, n_reworded, n_truncated = map(
        Counter(leak.doc_id // 1000 for leak in leaks).__getitem__, range(4)
    )
    assert n_verbatim == 100 and min(n_mistyped, n_reworded) >= 90 and n_truncated == 0


def test_leaks_in_generated_data_match_substring_search(
    spark, medium_dir, medium_texts
):
    items = [
        normal(text)
        for text in pq.read_table(f"{medium_dir}/benchmark.parquet")["text"].to_pylist()
    ]
    expected = {
        doc_id: any(map(normal(text).__contains__, items))
        for doc_id, text in medium_texts.items()
    }
    assert sum(expected.values()) > 10
    assert {
        row.doc_id: row.contaminated
        for row in jobs.benchmark_leaks(spark, medium_dir).collect()
    } == expected


def test_handles_edge_cases_and_multi_block_benchmark(spark):
    short_item = "twenty bytes exactly"
    medium_item = prose("usual", 30)
    long_item = prose("long", 400)
    items = [
        (1, short_item),
        (2, medium_item),
        (2, medium_item),
        (None, long_item),
        (3, None),
        (4, ""),
        (5, "too short"),
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, "too short"),
        (4, short_item),
        (5, medium_item.upper().replace(" ", ",\n")),
        (None, medium_item),
    ]
    rows += [
        (6, long_item),
        (6, long_item),
        (6, "clean"),
        (7, f"{prose('filler', 60_000)} {medium_item} {medium_item}"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    benchmark = make_benchmark_df(spark, items)
    leaks = find_leaks(docs, benchmark, LeakSearchConfig(block_bytes=1000)).collect()
    expected = [
        (4, 1, 0),
        (5, 2, 0),
        (None, 2, 0),
        (6, None, 0),
        (6, None, 0),
        (7, 2, 0),
    ]
    assert Counter(leak[:3] for leak in leaks) == Counter(expected)
    clean_rows = drop_contaminated(docs, benchmark).collect()
    assert_columns_preserved(clean_rows)
    assert Counter(row.text for row in clean_rows) == Counter(
        [None, "", "too short", "clean"]
    )


def test_handles_empty_inputs(spark):
    rows = [(1, prose(0, 30))]
    assert (
        find_leaks(documents(spark, []), make_benchmark_df(spark, rows)).collect() == []
    )
    assert (
        drop_contaminated(documents(spark, rows), make_benchmark_df(spark, [])).count()
        == 1
    )
