"""Test the shuffle permutation and the lossless write/read round trip of token shards."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import documents, prose, with_conflicting_columns
from tillroll.llm import jobs
from tillroll.llm.kernels.feistel import permute
from tillroll.llm.training_order import (
    read_layout,
    read_sequences,
    write_training_shards,
)

SEPARATOR = "<|endoftext|>"


def read_token_stream(shard_dir) -> list[int]:
    """Reconstruct the token stream in document order using only the files in ``shard_dir``."""
    layout = read_layout(str(shard_dir))
    slots = permute(np.arange(layout.sequences), layout.sequences, layout.key)
    tokens = np.stack(list(read_sequences(str(shard_dir))))[slots].ravel()
    assert (tokens[layout.tokens :] == layout.separator).all()
    return tokens[: layout.tokens].tolist()


@given(st.integers(0, 3000), st.integers(-(2**70), 2**70))
@settings(deadline=None)
def test_permute_is_bijective(size, key):
    assert sorted(permute(np.arange(size), size, key)) == list(range(size))


def test_different_keys_give_uncorrelated_permutations():
    indices = np.arange(20_000)
    first = permute(indices, 20_000, 1)
    second = permute(indices, 20_000, 2)
    assert (
        np.abs(
            np.corrcoef([indices, first, np.roll(first, 1), second]) - np.eye(4)
        ).max()
        < 0.03
    )
    assert permute(indices[500:505], 20_000, 1).tolist() == first[500:505].tolist()
    assert len(set(permute(indices, 10**13, 1))) == 20_000


def test_shards_contain_all_tokens_at_indexed_offsets(
    spark, small_dir, small_texts, library_tokenizer, tmp_path
):
    index = sorted(jobs.training_order(spark, small_dir, str(tmp_path)).collect())
    expected = library_tokenizer.encode(
        "".join(text + SEPARATOR for _, text in sorted(small_texts.items()))
    ).ids
    assert read_token_stream(tmp_path) == expected
    assert (
        [row.slot for row in index]
        == sorted(row.sequence for row in index)
        == list(range(len(index)))
    )
    assert sum(row.n_tokens for row in index) == len(expected)
    assert {doc_id for row in index for doc_id in row.doc_ids} == set(small_texts)
    for row in index:
        sequence_bytes = (tmp_path / f"shard-{row.shard:08d}.bin").read_bytes()[
            row.byte_offset :
        ][: 2 * 2048]
        assert hashlib.sha256(sequence_bytes).hexdigest() == row.sha256


def test_edge_case_rows_produce_identical_shards_regardless_of_partitioning(
    spark, codec, library_tokenizer, tmp_path, like_a_cluster, configure
):
    long_text = prose(0, 5000)
    rows = [
        (5, long_text),
        (None, "no id"),
        (1, None),
        (2, ""),
        (-3, "first"),
        (4, "twice"),
        (4, "twice"),
        (9, "last"),
    ]
    shards_by_run = []
    for num_partitions in (1, 4):
        configure({"spark.sql.shuffle.partitions": str(num_partitions)})
        shard_dir = tmp_path / f"in {num_partitions} parts"
        docs = with_conflicting_columns(documents(spark, rows, num_partitions))
        write_training_shards(
            docs,
            codec,
            str(shard_dir),
            sequence_length=64,
            shard_sequences=50,
            key=7,
            passes=num_partitions,
        )
        shards_by_run.append(
            [path.read_bytes() for path in sorted(shard_dir.glob("*.bin"))]
        )
    assert shards_by_run[0] == shards_by_run[1]
    assert len(shards_by_run[0]) > 4 and {
        len(shard) for shard in shards_by_run[0][:-1]
    } == {50 * 64 * 2}
    decoded = library_tokenizer.decode(
        read_token_stream(shard_dir), skip_special_tokens=False
    )
    assert decoded.split(SEPARATOR) == [
        "no id",
        "first",
        "twice",
        "twice",
        long_text,
        "last",
        "",
    ]

    all_sequences = np.stack(list(read_sequences(str(shard_dir)))).tolist()
    for slot in (1, 50, 123, len(all_sequences), len(all_sequences) + 99):
        assert [
            sequence.tolist() for sequence in read_sequences(str(shard_dir), slot)
        ] == all_sequences[slot:]


def test_empty_input_writes_no_shards_and_completed_output_is_not_overwritten(
    spark, codec, tmp_path
):
    assert (
        write_training_shards(documents(spark, []), codec, str(tmp_path)).collect()
        == []
    )
    assert list(read_sequences(str(tmp_path))) == []
    with pytest.raises(FileExistsError):
        write_training_shards(documents(spark, [(1, "text")]), codec, str(tmp_path))
