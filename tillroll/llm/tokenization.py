"""Encode texts to token ids and decode them with a published byte-level BPE vocabulary, without a shuffle."""

from __future__ import annotations

import json
import os
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tillroll.llm.kernels.bpe import BytePairCodec
from tillroll.llm.rows import map_text_batches

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Each distinct word in a batch is encoded once, so larger batches are faster but need more memory.
BATCH_BYTES = 2**23

# Vocabulary files map these bytes to the same code points, and all others to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def load_codec(path: str | None = None) -> BytePairCodec:
    """Load a vocabulary in the JSON format of the ``tokenizers`` library, by default from ``$TOKENIZER_DIR``.

    Only the driver needs the file. Settings that would change the encoding raise ``ValueError``; truncation and
    padding are never applied.
    """
    vocab_path = Path(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    config = json.loads(vocab_path.read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    unsupported = [
        model.get("type") != "BPE" or config.get("normalizer"),
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            [
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ],
        ),
        *(
            token.get(option)
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if any(unsupported):
        raise ValueError(f"{vocab_path} is not a plain byte-level BPE vocabulary.")
    codepoint_to_byte = dict(
        enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 0x100)
    )
    token_bytes = {
        token: token.translate(codepoint_to_byte).encode("latin-1")
        for token in model["vocab"]
    }
    merges = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return BytePairCodec.build(
        {token_bytes[token]: token_id for token, token_id in model["vocab"].items()},
        [(token_bytes[left], token_bytes[right]) for left, right in merges],
        {token["content"].encode(): token["id"] for token in added_tokens},
    )


def with_token_ids(
    docs: DataFrame, codec: BytePairCodec, verify: bool = False
) -> DataFrame:
    """Add ``token_ids``, the encoding of the full ``text``. With ``verify``, fail if the encoding does not round-trip.

    Special tokens are not inserted, but any that appear in the text are encoded as their ids. A null or empty text
    has no tokens. Rows are encoded independently, so duplicate rows and null ids need no special handling.
    """

    def encode(texts: pa.Array) -> list[pa.Array]:
        token_ids = codec.encode(texts)
        if verify and not codec.decode(token_ids).equals(texts.cast(pa.string())):
            raise ValueError("The token ids of a text decode to something else.")
        return [token_ids]

    return map_text_batches(docs, encode, "token_ids array<int>", BATCH_BYTES)


def with_decoded_text(df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add ``decoded``, the text decoded from ``token_ids``, including special tokens.

    A null list is treated as empty, null and unknown ids are skipped, and invalid UTF-8 is replaced by U+FFFD.
    """

    @arrow_udf("string")
    def decode(token_ids: pa.Array) -> pa.Array:
        return codec.decode(token_ids)

    return df.withColumn("decoded", decode("token_ids"))
