"""Blending of stored predictions from multiple models into a weighted ensemble."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_set,
    get,
    greatest,
    lit,
    log,
    map_from_entries,
    posexplode,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from tillroll import files
from tillroll.functions.arrays import literal_array
from tillroll.functions.probability import (
    MIN_PROBABILITY,
    predicted_label,
    probability_vector_error,
)
from tillroll.models.blend import fit_blend_weights
from tillroll.operators.bounded import create_small_dataframe
from tillroll.operators.encoding import Vocabulary
from tillroll.operators.metrics import log_loss
from tillroll.plans.publishing import publish_report
from tillroll.sources import tables
from tillroll.sources.prediction_files import write_predictions
from tillroll.workspace import materialize, resolve_output_folder, materialize_table


def blend_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Blend the stored model probabilities for each visit, using the weights that minimize log loss.

    The ``weights`` column is ordered by ascending model name. A missing or invalid probability vector is
    replaced with a uniform distribution. Writes ``predictions`` and a ``weights`` report under ``output_dir``;
    the report lists each model's weight and log loss alongside the blend's log loss.
    """
    output_path = resolve_output_folder(spark, "blend_predictions", output_dir)
    class_codes = tables.read_template_codes(spark, data_dir)
    predictions = tables.read_past_predictions(spark, data_dir)
    models = Vocabulary.fit(predictions, "model_name")
    visits = materialize(
        _pivot_model_probabilities(predictions, models, len(class_codes))
    )
    labelled = visits.filter(col("true_label").isNotNull()).select("hits")
    weights = fit_blend_weights(labelled, len(models))

    weighted_vectors = zip_with(
        "vectors",
        "weights",
        lambda vector, weight: transform(vector, lambda x: x * weight),
    )
    zeros = literal_array([0.0] * len(class_codes), "double")
    weighted_sum = aggregate(
        weighted_vectors,
        zeros,
        lambda acc, vector: zip_with(acc, vector, lambda a, b: a + b),
    )
    blended = visits.withColumn("weights", literal_array(weights, "double")).withColumn(
        "probability", weighted_sum
    )
    scores = materialize_table(
        blended.drop("vectors", "hits"), files.join(output_path, "scores")
    )
    write_predictions(scores, class_codes, files.join(output_path, "predictions"))

    model_losses = dict(
        labelled.select(posexplode("hits"))
        .groupBy("pos")
        .agg(avg(-log("col")))
        .take(len(models))
    )
    blend_loss = (
        scores.filter(col("true_label").isNotNull())
        .agg(log_loss(label="true_label"))
        .first()[0]
    )
    report = [
        (name, weights[i], model_losses.get(i), blend_loss)
        for i, name in enumerate(models.values)
    ]
    schema = "model_name string, weight double, log_loss double, blend_log_loss double"
    publish_report(
        create_small_dataframe(spark, report, schema), output_path, "weights"
    )
    return scores.withColumn("predicted_label", predicted_label(col("probability")))


def _pivot_model_probabilities(
    predictions: DataFrame, models: Vocabulary, num_classes: int
) -> DataFrame:
    """Pivot to one row per visit with each model's probability vector and true-class probability (``hits``)."""
    label = col("true_label")
    probability = col("probability")
    valid_entry = when(
        probability_vector_error(probability, num_classes).isNull(),
        struct(models.position(), probability),
    )
    visits = predictions.groupBy("visit_id").agg(
        map_from_entries(collect_set(valid_entry)).alias("usable"),
        F.min(when(label.between(0, num_classes - 1), label)).alias("true_label"),
    )
    uniform = literal_array([1 / num_classes] * num_classes, "double")
    positions = literal_array(range(len(models)), "int")
    vectors = transform(
        positions, lambda position: coalesce(col("usable")[position], uniform)
    )
    true_class_probs = transform(
        "vectors", lambda vector: greatest(get(vector, label), lit(MIN_PROBABILITY))
    )
    pivoted = visits.select(
        "visit_id",
        size("usable").alias("usable_models"),
        label,
        vectors.alias("vectors"),
    )
    return pivoted.withColumn("hits", true_class_probs)
