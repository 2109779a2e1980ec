"""Size-bounded stratified sampling of labelled documents for classifier training."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, xxhash64

from tillroll.llm.rows import sanitized_text
from tillroll.operators.bounded import create_small_dataframe
from tillroll.workspace import temporary_tables


class LabelledSample(NamedTuple):
    """Full texts in random order, with their labels and weights (the number of labelled documents each represents)."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray


def sample_by_label(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int, seed: int
) -> LabelledSample:
    """Randomly sample up to ``max_rows`` documents and ``max_bytes`` per label, but at least one document if any exist.

    ``labels`` has ``doc_id`` and ``label``. Labels other than 0 and 1, and those with no matching document, are
    ignored. For duplicate ids, the maximum label and the maximum text are used. The sample depends on the ids and
    the seed, not on partitioning, and only the sampled texts are shuffled or collected.
    """
    valid_labels = labels.select(
        col("doc_id").cast("bigint"), col("label").cast("int")
    ).filter("label IN (0, 1)")
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    texts = docs.select(col("doc_id").cast("bigint"), sanitized_text())
    sort_keys = [xxhash64("doc_id", lit(seed)).alias("draw"), "doc_id"]
    with temporary_tables(docs.sparkSession) as persist:
        valid_labels = persist(
            valid_labels.join(texts.select("doc_id"), "doc_id", "left_semi").select(
                *sort_keys, "label"
            )
        )
        label_counts = dict(valid_labels.groupBy("label").count().collect())
        negatives, positives = (
            valid_labels.filter(col("label") == label)
            .sort("draw", "doc_id")
            .limit(max_rows)
            for label in (0, 1)
        )
        candidates = texts.join(broadcast(negatives.union(positives)), "doc_id")
        candidates = persist(
            candidates.groupBy("draw", "doc_id", "label").agg(
                F.max("text").alias("text")
            )
        )
        bytes_by_label, selected_ids = {}, []
        for _, doc_id, label, size in sorted(
            candidates.withColumn("text", octet_length("text")).collect()
        ):
            if label not in bytes_by_label or bytes_by_label[label] + size <= max_bytes:
                bytes_by_label[label] = bytes_by_label.get(label, 0) + size
                selected_ids.append([doc_id])
        sample = candidates.join(
            broadcast(
                create_small_dataframe(docs.sparkSession, selected_ids, "doc_id bigint")
            ),
            "doc_id",
        ).toArrow()
    sample = sample.sort_by([("draw", "ascending"), ("doc_id", "ascending")])
    sample_labels = sample["label"].to_numpy()
    weights = np.array([label_counts.get(0, 0), label_counts.get(1, 0)]) / np.maximum(
        np.bincount(sample_labels, minlength=2), 1
    )
    return LabelledSample(
        sample["text"].combine_chunks(), sample_labels, weights[sample_labels]
    )
