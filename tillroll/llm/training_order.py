"""Write a corpus as binary shards of token sequences, pre-shuffled into training order.

Documents are tokenized and concatenated in ``doc_id`` order, and the token stream is split into fixed-length
sequences. A keyed permutation assigns each sequence a *slot* (its position in training order) without a sort or a
table of random numbers. Each shard stores a contiguous range of slots at a fixed stride, so a reader can stream
the files and resume from any slot with a single seek.
"""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    get,
    octet_length,
    spark_partition_id,
    xxhash64,
)

from tillroll import files, task_files
from tillroll.functions.arrays import literal_array
from tillroll.llm.kernels.bpe import BytePairCodec
from tillroll.llm.kernels.feistel import permute
from tillroll.llm.kernels.ragged import from_arrow_lists, element_row_indices, ranges
from tillroll.llm.kernels.texts import TextBuffer, iter_batch_slices
from tillroll.llm.rows import sanitized_text
from tillroll.llm.tokenization import BATCH_BYTES
from tillroll.workspace import PersistFn, materialize_table, temporary_tables

END_OF_TEXT = b"<|endoftext|>"
MANIFEST_FILENAME = "manifest.json"

_STREAM_SCHEMA = "part int, doc_id bigint, start bigint, n_tokens bigint, tokens binary"
_SEGMENT_SCHEMA = "slot bigint, start bigint, doc_id bigint, tokens binary"
_INDEX_SCHEMA = (
    "slot bigint, shard bigint, byte_offset bigint, sequence bigint, n_tokens bigint, doc_ids array<bigint>, "
    "sha256 string"
)


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to read the shards. ``dtype`` is the NumPy dtype string of the token ids."""

    tokens: int
    sequence_length: int
    shard_sequences: int
    dtype: str
    separator: int
    key: int

    @property
    def sequences(self) -> int:
        """The number of sequences, which equals the number of slots."""
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        """The number of shard files. Only the last shard may be partial."""
        return -(-self.sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize


def write_training_shards(
    docs: DataFrame,
    codec: BytePairCodec,
    folder: str,
    sequence_length: int = 2048,
    shard_sequences: int = 4096,
    key: int = 0,
    passes: int = 3,
) -> DataFrame:
    """Write the shards, an ``index`` table and finally the manifest to ``folder``, and return the index.

    The index has one row per ``slot``, with its ``shard`` and ``byte_offset``, its ``sequence`` number in the token
    stream, that sequence's ``n_tokens`` and ``doc_ids``, and the ``sha256`` of its bytes. Shards are written in
    ``passes`` groups, so only a fraction of the tokens is shuffled at a time. The output depends on the rows and
    ``key``, never on partitioning. Raises ``FileExistsError`` if the folder already has a manifest, since a reader
    may be using it.

    The end-of-text token is appended to every document and pads the last sequence; no tokens are dropped. Null and
    empty texts are skipped, and an empty table produces no shards. Rows are not deduplicated: null ids sort first,
    and rows with the same id are ordered by text hash.
    """
    if min(sequence_length, shard_sequences, passes) < 1:
        raise ValueError(
            "The sequence length, the shard size and the number of passes must be positive."
        )
    spark = docs.sparkSession
    folder = files.qualify_path(spark, folder)
    if files.exists(spark, files.join(folder, MANIFEST_FILENAME)):
        raise FileExistsError(f"{folder} already holds finished shards.")
    dtype = "<u2" if len(codec.spellings) <= 2**16 else "<u4"
    separator = codec.specials[END_OF_TEXT]
    with temporary_tables(spark) as persist:
        stream, total_tokens = _build_token_stream(
            docs, partial(_tokenize, codec, separator, dtype), persist
        )
        layout = ShardLayout(
            total_tokens, sequence_length, shard_sequences, dtype, separator, key
        )
        shards_per_pass = max(math.ceil(layout.shards / passes), 1)
        index_parts = []
        for first_shard in range(0, max(layout.shards, 1), shards_per_pass):
            segments = stream.mapInArrow(
                partial(
                    _split_into_segments,
                    layout,
                    first_shard,
                    first_shard + shards_per_pass,
                ),
                _SEGMENT_SCHEMA,
            )
            partitioned = segments.repartitionById(
                shards_per_pass,
                (floor(col("slot") / shard_sequences) - first_shard).cast("int"),
            )
            index = partitioned.mapInArrow(
                partial(_write_shard, layout, folder), _INDEX_SCHEMA
            )
            index_parts.append(
                materialize_table(
                    index, files.join(folder, "index", f"first_shard={first_shard}")
                )
            )
    task_files.write_atomically(
        files.join(folder, MANIFEST_FILENAME),
        json.dumps(asdict(layout), indent=2).encode(),
    )
    return reduce(DataFrame.unionByName, index_parts)


def read_layout(folder: str) -> ShardLayout:
    """Read the shard layout from the manifest of a completed write."""
    with task_files.open_file(f"{folder}/{MANIFEST_FILENAME}") as manifest:
        return ShardLayout(**json.load(manifest))


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order, starting at ``first_slot``. Runs in the trainer without a Spark session."""
    layout = read_layout(folder)
    first_shard, slot_offset = divmod(
        min(first_slot, layout.sequences), layout.shard_sequences
    )
    for shard in range(first_shard, layout.shards):
        with task_files.open_file(shard_path(folder, shard)) as file:
            file.seek(slot_offset * layout.stride if shard == first_shard else 0)
            while sequence := file.read(layout.stride):
                yield np.frombuffer(sequence, layout.dtype)


def shard_path(folder: str, shard: int) -> str:
    """Return the path of a shard file."""
    return f"{folder}/shard-{shard:08d}.bin"


def _build_token_stream(
    docs: DataFrame, tokenize: Callable, persist: PersistFn
) -> tuple[DataFrame, int]:
    """Return each document's ``tokens`` with their global ``start`` offset, and the total token count.

    Tasks compute offsets within their own range partition; only one total per partition is collected to the driver.
    """
    sort_keys = ["doc_id", xxhash64("text")]
    texts = docs.select(col("doc_id").cast("bigint"), "text").filter(
        octet_length("text") > 0
    )
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    with_partition_id = sorted_texts.select(
        spark_partition_id().alias("part"), "doc_id", sanitized_text()
    )
    stream = persist(with_partition_id.mapInArrow(tokenize, _STREAM_SCHEMA))
    token_counts = dict(stream.groupBy("part").agg(F.sum("n_tokens")).collect())
    partition_offsets = list(
        accumulate(
            (
                token_counts.get(part, 0)
                for part in range(max(token_counts, default=0) + 1)
            ),
            initial=0,
        )
    )
    global_start = get(literal_array(partition_offsets, "bigint"), col("part")) + col(
        "start"
    )
    return (
        stream.select("doc_id", global_start.alias("start"), "tokens"),
        partition_offsets[-1],
    )


def _tokenize(
    codec: BytePairCodec, separator: int, dtype: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    token_offset = 0
    for batch in batches:
        for first_row, texts in iter_batch_slices(batch["text"], BATCH_BYTES):
            token_ids, offsets = from_arrow_lists(codec.encode(texts))
            token_ids = np.insert(token_ids.astype(dtype), offsets[1:], separator)
            offsets += np.arange(len(offsets))
            tokens = TextBuffer(
                token_ids.view(np.uint8), offsets * token_ids.itemsize
            ).to_arrow()
            rows = batch.slice(first_row, len(texts))
            columns = [
                rows["part"],
                rows["doc_id"],
                token_offset + offsets[:-1],
                np.diff(offsets),
                tokens,
            ]
            yield pa.record_batch(
                columns, ["part", "doc_id", "start", "n_tokens", "tokens"]
            )
            token_offset += len(token_ids)


def _split_into_segments(
    layout: ShardLayout,
    first_shard: int,
    end_shard: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split documents at sequence boundaries and yield the segments in shards ``[first_shard, end_shard)``."""
    seq_len = layout.sequence_length
    itemsize = np.dtype(layout.dtype).itemsize
    for batch in batches:
        tokens = TextBuffer.of(batch["tokens"])
        doc_starts = batch["start"].to_numpy()
        segment_counts = (
            (doc_starts + tokens.lengths // itemsize - 1) // seq_len
            - doc_starts // seq_len
            + 1
        )
        rows = element_row_indices(segment_counts)
        sequence_ids = ranges(doc_starts // seq_len, segment_counts)
        segment_starts = np.maximum(sequence_ids * seq_len, doc_starts[rows])
        offsets = np.append(
            tokens.offsets[rows] + (segment_starts - doc_starts[rows]) * itemsize,
            len(tokens.data),
        )
        slots = permute(sequence_ids, layout.sequences, layout.key)
        columns = [
            slots,
            segment_starts,
            batch["doc_id"].take(rows),
            TextBuffer(tokens.data, offsets).to_arrow(),
        ]
        shard_ids = slots // layout.shard_sequences
        segments = pa.record_batch(columns, ["slot", "start", "doc_id", "tokens"])
        yield segments.filter((first_shard <= shard_ids) & (shard_ids < end_shard))


def _write_shard(
    layout: ShardLayout, folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assemble one shard from its segments, write the shard file and yield its index rows."""
    segments = [
        segment for batch in batches for segment in zip(*batch.to_pydict().values())
    ]
    if not segments:
        return
    shard = segments[0][0] // layout.shard_sequences
    slots = np.arange(
        shard * layout.shard_sequences,
        min((shard + 1) * layout.shard_sequences, layout.sequences),
    )
    matrix = np.full(
        (len(slots), layout.sequence_length), layout.separator, layout.dtype
    )
    sequence_ids = np.zeros_like(slots)
    token_counts = np.zeros_like(slots)
    doc_ids = [[] for _ in slots]
    for slot, start, doc_id, data in sorted(segments):
        row = slot - slots[0]
        tokens = np.frombuffer(data, layout.dtype)
        sequence_ids[row], column = divmod(start, layout.sequence_length)
        matrix[row, column : column + len(tokens)] = tokens
        token_counts[row] += len(tokens)
        doc_ids[row].append(doc_id)
    task_files.write_atomically(shard_path(folder, shard), matrix.data)
    yield pa.record_batch(
        {
            "slot": slots,
            "shard": np.full_like(slots, shard),
            "byte_offset": (slots - slots[0]) * layout.stride,
            "sequence": sequence_ids,
            "n_tokens": token_counts,
            "doc_ids": pa.array(doc_ids, pa.list_(pa.int64())),
            "sha256": [hashlib.sha256(sequence).hexdigest() for sequence in matrix],
        }
    )
