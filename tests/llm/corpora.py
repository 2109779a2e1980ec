"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = (
    "ba",
    "cé",
    "di",
    "fo",
    "gu",
    "ha",
    "ji",
    "kö",
    "lu",
    "me",
    "ña",
    "po",
    "ra",
    "si",
    "tu",
    "ve",
    "wo",
    "zy",
)

# Output and intermediate column names used by the operators, plus some names that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "id",
    "root",
    "bucket",
    "tile",
    "load",
    "keys",
    "spans",
    "start",
    "anchor",
    "label",
    "score",
    "kept",
    "class_id",
    "n_links",
    "token_ids",
    "decoded",
    "quality_score",
    "toxicity_score",
    "part",
    "slot",
    "item_id",
    "a.b",
    "_" * 15,
)


def prose(seed: object, words: int, syllables: Sequence[str] = SYLLABLES) -> str:
    """Generate a text of random synthetic words, deterministic for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(words)
    )


def replace_words(text: str, replacement: str, *positions: int) -> str:
    """Return ``text`` with the words at ``positions`` replaced by ``replacement``."""
    return " ".join(
        replacement if position in positions else word
        for position, word in enumerate(text.split(" "))
    )


def documents(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    partitions: int = 3,
) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns."""
    rows = list(rows)
    columns = [
        pa.array([row[0] for row in rows], pa.int64()),
        pa.array([row[1] for row in rows], pa.string()),
    ]
    return spark.createDataFrame(pa.table(columns, ["doc_id", "text"])).repartition(
        partitions
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column with the literal value "own" for each name in ``CONFLICTING_COLUMN_NAMES``."""
    return df.select(
        "*", *[lit("own").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def assert_columns_preserved(rows: Sequence, *output_columns: str) -> None:
    """Assert that the conflicting columns are unchanged, except for the operator's ``output_columns``."""
    assert all(
        row[name] == "own"
        for row in rows
        for name in CONFLICTING_COLUMN_NAMES
        if name not in output_columns
    )


def reference_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component, computed by merging sets."""
    components = {node: {node} for node in ids}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
