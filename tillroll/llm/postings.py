"""Find the fingerprints (of shingles, chunks, anchors or vectors) that occur more than once in a corpus.

A posting consists of a document id, a 64-bit key and a value. There are hundreds per document and most keys occur
once, so postings are shuffled as packed arrays instead of rows: first by key, to drop those with a unique key,
and then by document.

A hot key, one that occurs in a large share of all documents, would skew its shard. Hot keys are detected in a
sample, and their postings are partitioned by document instead. Sampling affects only partitioning, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrays_zip,
    col,
    desc,
    inline,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from tillroll.llm.kernels.hashing import mix64
from tillroll.llm.kernels.ragged import run_offsets, to_arrow_lists
from tillroll.llm.kernels.texts import iter_batch_slices
from tillroll.llm.rows import get_shuffle_partitions

# Returns the row index, key and value of every posting in a batch of texts or vectors.
PostingExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]

SHARD_POSTINGS = 2**20
MAX_HOT_KEYS = 500_000
SAMPLE_ONE_IN = 256

# Sentinel in ``counts`` for a hot key, since no single task sees all of its postings.
UNCOUNTED = 0

_HOT_KEYS_PER_SHARD = 16
_PORTION_BYTES = 2**18
_PARCEL_SCHEMA = "shard int, postings binary"
_DOCUMENT_SCHEMA = (
    "doc_id bigint, keys array<bigint>, values array<bigint>, counts array<bigint>"
)
_DOC, _KEY, _VALUE, _COPIES = range(4)


def find_shared_postings(
    docs: DataFrame,
    extract: PostingExtractor,
    bytes_per_posting: float,
    weighted: bool = False,
) -> DataFrame:
    """Return the postings whose key occurs at least twice in ``docs``, with one row per document that has any.

    ``docs`` has a unique ``doc_id`` and ``text``; ``bytes_per_posting`` is an estimate used to size the shards. The
    result has ``doc_id`` and the unordered parallel arrays ``keys`` (hashed), ``values`` and ``counts``.

    If ``weighted``, each row represents ``copies`` documents. The result keeps that column and ``counts`` includes
    the copies, but copies alone don't make a key shared.
    """
    estimated_postings = (
        docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) / bytes_per_posting
    content_df = docs.select(
        "doc_id", col("text").alias("content"), *(["copies"] if weighted else [])
    )
    return shuffle_postings(content_df, extract, estimated_postings, weighted)


def shuffle_postings(
    docs: DataFrame,
    extract: PostingExtractor,
    estimated_postings: float,
    weighted: bool = False,
) -> DataFrame:
    """Like :func:`find_shared_postings`, for a ``content`` column of texts or arrays and an estimated posting count."""
    shards = max(
        get_shuffle_partitions(docs.sparkSession),
        math.ceil(estimated_postings / SHARD_POSTINGS),
    )
    hot_keys = _detect_hot_keys(
        docs, extract, estimated_postings / shards / _HOT_KEYS_PER_SHARD
    )
    routing_args = hot_keys, shards, weighted
    by_key = docs.mapInArrow(
        partial(_route_by_key, extract, *routing_args), _PARCEL_SCHEMA
    )
    by_doc = _repartition_by_shard(by_key, shards).mapInArrow(
        partial(_route_by_document, *routing_args), _PARCEL_SCHEMA
    )
    schema = f"{_DOCUMENT_SCHEMA}, copies bigint" if weighted else _DOCUMENT_SCHEMA
    return _repartition_by_shard(by_doc, shards).mapInArrow(
        partial(_group_by_document, weighted), schema
    )


def count_hot_keys(postings: DataFrame) -> pd.Series:
    """Return exact counts for the keys (at most ``MAX_HOT_KEYS``) that :func:`find_shared_postings` left ``UNCOUNTED``."""
    copies = col("copies") if "copies" in postings.columns else lit(1).alias("copies")
    hot_key_docs = postings.where(array_contains("counts", UNCOUNTED))
    exploded = hot_key_docs.select(copies, inline(arrays_zip("keys", "counts")))
    totals = (
        exploded.where(col("counts") == UNCOUNTED)
        .groupBy("keys")
        .agg(F.sum("copies").alias("count"))
        .toArrow()
    )
    return pd.Series(totals["count"].to_numpy(), totals["keys"].to_numpy())


def _detect_hot_keys(
    docs: DataFrame, extract: PostingExtractor, threshold: float
) -> pd.Index:
    """Return keys estimated from a sample to exceed ``threshold`` postings. Each is guaranteed to have at least two."""

    def count_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for postings in _extract_postings(extract, batches):
            yield pa.record_batch(
                list(np.unique(postings[:, _KEY], return_counts=True)),
                ["key", "postings"],
            )

    sample = docs.where(pmod(xxhash64("doc_id"), SAMPLE_ONE_IN) == 0)
    partial_counts = sample.mapInArrow(count_keys, "key bigint, postings bigint")
    totals = partial_counts.groupBy("key").agg(F.sum("postings").alias("postings"))
    hot_keys_df = totals.where(col("postings") >= max(2.0, threshold / SAMPLE_ONE_IN))
    return pd.Index(
        hot_keys_df.orderBy(desc("postings"))
        .limit(MAX_HOT_KEYS)
        .toArrow()["key"]
        .to_numpy()
    )


def _repartition_by_shard(df: DataFrame, shards: int) -> DataFrame:
    return df.repartitionById(shards, "shard")


def _extract_postings(
    extract: PostingExtractor, batches: Iterable[pa.RecordBatch], weighted: bool = False
) -> Iterator[np.ndarray]:
    """Yield a task's postings as matrices whose row count is on the order of one shard."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy()
        for row_offset, contents in iter_batch_slices(batch["content"], _PORTION_BYTES):
            rows, keys, values = extract(contents)
            copies = [batch["copies"].to_numpy()[row_offset + rows]] if weighted else []
            buffer.append(
                np.column_stack(
                    [
                        doc_ids[row_offset + rows],
                        mix64(keys).view(np.int64),
                        values,
                        *copies,
                    ]
                )
            )
            buffered_rows += len(rows)
            if buffered_rows >= SHARD_POSTINGS // 2:
                postings = np.concatenate(buffer)
                buffer = []
                buffered_rows = 0
                yield postings
    if buffered_rows:
        yield np.concatenate(buffer)


def _route_by_key(
    extract: PostingExtractor,
    hot_keys: pd.Index,
    shards: int,
    weighted: bool,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for postings in _extract_postings(extract, batches, weighted):
        shard_hashes = postings[:, _KEY].astype(np.uint64)
        is_hot = hot_keys.get_indexer(postings[:, _KEY]) >= 0
        shard_hashes[is_hot] = mix64(postings[is_hot, _DOC])
        yield _serialize_postings(postings, shard_hashes, shards)


def _route_by_document(
    hot_keys: pd.Index, shards: int, weighted: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    postings = _deserialize_postings(batches, _posting_width(weighted))
    keys, key_counts = np.unique(postings[:, _KEY], return_counts=True)
    totals = key_counts[key_counts > 1]
    key_indices = pd.Index(keys[key_counts > 1]).get_indexer(postings[:, _KEY])
    if weighted:
        weighted_rows = np.flatnonzero((key_indices >= 0) & (postings[:, _COPIES] > 1))
        np.add.at(
            totals, key_indices[weighted_rows], postings[weighted_rows, _COPIES] - 1
        )
    counts = np.append(totals, 1)[key_indices]
    counts[hot_keys.get_indexer(postings[:, _KEY]) >= 0] = UNCOUNTED
    shared_postings = np.column_stack([postings[counts != 1], counts[counts != 1]])
    yield _serialize_postings(shared_postings, mix64(shared_postings[:, _DOC]), shards)


def _group_by_document(
    weighted: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    postings = _deserialize_postings(batches, _posting_width(weighted) + 1)
    columns = postings.take(np.argsort(postings[:, _DOC]), axis=0).T
    offsets = run_offsets(columns[_DOC])
    list_columns = [
        to_arrow_lists(columns[index], offsets) for index in (_KEY, _VALUE, -1)
    ]
    documents = pa.record_batch(
        [columns[_DOC, offsets[:-1]], *list_columns],
        ["doc_id", "keys", "values", "counts"],
    )
    yield (
        documents.append_column("copies", pa.array(columns[_COPIES, offsets[:-1]]))
        if weighted
        else documents
    )


def _posting_width(weighted: bool) -> int:
    """Return the number of columns per posting in the shuffle by key. The shuffle by document appends a count."""
    return _COPIES + 1 if weighted else _VALUE + 1


def _serialize_postings(
    postings: np.ndarray, shard_hashes: np.ndarray, shards: int
) -> pa.RecordBatch:
    """Serialize postings into one row per shard, range-partitioned on the uniformly distributed ``shard_hashes``.

    Each payload is byte-transposed: the first byte of every posting, then the second and so on. In this layout, ids,
    values and the leading bits of the keys compress very well.
    """
    shard_ids = ((shard_hashes >> 32) * shards >> 32).astype(np.min_scalar_type(shards))
    order = np.argsort(shard_ids, kind="stable")
    offsets = run_offsets(shard_ids[order])
    compressor = zstandard.ZstdCompressor(level=1)
    parts = (
        postings.take(order[start:stop], axis=0) for start, stop in pairwise(offsets)
    )
    payloads = pa.array(
        [compressor.compress(part.view(np.uint8).T.tobytes()) for part in parts],
        pa.binary(),
    )
    return pa.record_batch(
        [shard_ids[order[offsets[:-1]]].astype(np.int32), payloads],
        ["shard", "postings"],
    )


def _deserialize_postings(batches: Iterable[pa.RecordBatch], width: int) -> np.ndarray:
    decompressor = zstandard.ZstdDecompressor()
    byte_matrices = [
        np.frombuffer(decompressor.decompress(payload), np.uint8)
        .reshape(8 * width, -1)
        .T
        for batch in batches
        for payload in batch["postings"].to_pylist()
    ]
    postings = np.empty((sum(map(len, byte_matrices)), width), np.int64)
    if byte_matrices:
        np.concatenate(byte_matrices, out=postings.view(np.uint8))
    return postings
