"""Job entry points that run each corpus operator on a data directory and return a summary DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
)

from tillroll.llm import tables
from tillroll.llm.chunk_dedup import with_repeated_chunks
from tillroll.llm.decontamination import LeakSearchConfig, find_leaks
from tillroll.llm.embedding_dedup import with_embedding_duplicates
from tillroll.llm.language_id import LanguageModel, with_languages
from tillroll.llm.near_dedup import WeightedMinHash, with_duplicate_clusters
from tillroll.llm.quality import CompressionClassifier, with_quality
from tillroll.llm.rows import text_bytes
from tillroll.llm.spans import bytes_outside_spans
from tillroll.llm.suffix_dedup import with_repeated_spans
from tillroll.llm.tokenization import load_codec, with_decoded_text, with_token_ids
from tillroll.llm.toxicity import ToxicityNetwork, with_toxicity
from tillroll.llm.training_order import write_training_shards
from tillroll.workspace import resolve_output_folder

GOOD_FROM = 0.3
TOXIC_FROM = 0.5


def training_order(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    vocabulary: str | None = None,
    sequence_length: int = 2048,
    key: int = 0,
) -> DataFrame:
    """Write the documents as shuffled binary shards of token sequences and return a manifest of the slots."""
    docs_df = tables.read_documents(spark, data_dir)
    output_path = resolve_output_folder(spark, "training_order", output_dir)
    return write_training_shards(
        docs_df, load_codec(vocabulary), output_path, sequence_length, key=key
    )


def benchmark_leaks(
    spark: SparkSession, data_dir: str, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Report the benchmark items found in each document, with their edit distances."""
    docs_df = tables.read_documents(spark, data_dir)
    leaks_df = find_leaks(docs_df, tables.read_benchmark(spark, data_dir), search)
    leak_struct = struct("item_id", "edit_distance")
    leaks_by_doc_df = leaks_df.groupBy("doc_id").agg(
        sort_array(collect_set(leak_struct)).alias("leaks")
    )
    leaks_col = coalesce("leaks", array()).alias("leaks")
    joined_df = docs_df.select("doc_id").join(leaks_by_doc_df, "doc_id", "left")
    return joined_df.select(
        "doc_id", (size(leaks_col) > 0).alias("contaminated"), leaks_col
    )


def embedding_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.95
) -> DataFrame:
    """Cluster embeddings by cosine similarity and mark the first in each cluster as kept."""
    clustered_df = with_embedding_duplicates(
        tables.read_embeddings(spark, data_dir), threshold
    )
    return clustered_df.select("vec_id", "n_links", "component_id", "kept")


def repeated_substrings(
    spark: SparkSession, data_dir: str, length: int = 100
) -> DataFrame:
    """Deduplicate long substrings across the corpus and return removal statistics for each document."""
    return _removal_report(
        with_repeated_spans(tables.read_documents(spark, data_dir), length)
    )


def repeated_chunks(
    spark: SparkSession, data_dir: str, min_span: int = 100
) -> DataFrame:
    """Deduplicate runs of content-defined chunks and return removal statistics for each document."""
    return _removal_report(
        with_repeated_chunks(tables.read_documents(spark, data_dir), min_span=min_span)
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, settings: WeightedMinHash = WeightedMinHash()
) -> DataFrame:
    """Cluster near-duplicate documents and mark the first in each cluster as kept."""
    return with_duplicate_clusters(
        tables.read_documents(spark, data_dir), settings
    ).select("doc_id", "class_id", "kept")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on two thirds of the documents and estimate every document's language mixture."""
    docs_df = tables.read_documents(spark, data_dir)
    is_holdout = tables.is_language_holdout()
    predictions_df = with_languages(
        docs_df, LanguageModel.fit(docs_df.filter(~is_holdout))
    )
    return predictions_df.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score", "languages"
    )


def document_quality(
    spark: SparkSession,
    data_dir: str,
    classifier: CompressionClassifier = CompressionClassifier(),
) -> DataFrame:
    """Train a quality classifier on four fifths of the labels and score every document."""
    docs_df = tables.read_documents(spark, data_dir)
    model = classifier.fit(
        docs_df, tables.read_training_labels(spark, data_dir, "quality")
    )
    return _score_report(with_quality(docs_df, model), col("quality_score"), GOOD_FROM)


def document_toxicity(
    spark: SparkSession, data_dir: str, network: ToxicityNetwork = ToxicityNetwork()
) -> DataFrame:
    """Train a toxicity classifier on four fifths of the labels and score every document."""
    docs_df = tables.read_documents(spark, data_dir)
    model = network.fit(docs_df, tables.read_training_labels(spark, data_dir, "toxic"))
    return _score_report(
        with_toxicity(docs_df, model), col("toxicity_score"), TOXIC_FROM
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning its token count and SHA-256 digests of both results."""
    codec = load_codec(vocabulary)
    return with_decoded_text(
        with_token_ids(tables.read_documents(spark, data_dir), codec), codec
    ).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _removal_report(docs_df: DataFrame) -> DataFrame:
    removed_bytes = aggregate(
        "spans",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return docs_df.select(
        "doc_id",
        octet_length(text_bytes()).cast("bigint").alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2(bytes_outside_spans(), 256).alias("kept_sha256"),
    )


def _score_report(docs_df: DataFrame, score: Column, threshold: float) -> DataFrame:
    predicted = (score >= threshold).cast("int").alias("predicted")
    return docs_df.select(
        "doc_id",
        tables.is_label_holdout().alias("held_out"),
        score.alias("score"),
        predicted,
    )
