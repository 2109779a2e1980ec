"""Validate, score and export the stored predictions of earlier models.

Duplicate rows are counted once. A prediction is valid if its probabilities form a valid probability
vector and its true label is an index into that vector.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    get,
    inline,
    isnull,
    lit,
    posexplode,
    sequence,
    struct,
    transform,
    try_divide,
    when,
)

from tillroll import files
from tillroll.functions.arrays import literal_array
from tillroll.functions.probability import (
    VECTOR_ERROR_CODES,
    label_log_loss,
    predicted_label,
    probability_vector_error,
)
from tillroll.operators.aggregates import array_sum
from tillroll.operators.encoding import Vocabulary
from tillroll.operators.joins import Lookup
from tillroll.operators.ordering import with_row_index
from tillroll.operators.overlap import compare_models_pairwise
from tillroll.sources import tables
from tillroll.sources.prediction_files import (
    read_predictions_by_model,
    write_predictions_by_model,
)
from tillroll.workspace import resolve_output_folder

# The number of trip types that the stored predictions cover.
CLASS_COUNT = 38

VALIDATED_PREDICTIONS_CTE = """judged AS (
    SELECT *, count(*) AS copies,
           CASE WHEN probability IS NULL THEN 'null_vector' WHEN len(probability) <> 38 THEN 'length'
                WHEN len([p FOR p IN probability IF p IS NULL OR isnan(p)]) > 0 THEN 'not_a_number'
                WHEN len([p FOR p IN probability IF p < 0 OR p > 1]) > 0 THEN 'range'
                WHEN abs(list_sum(probability) - 1) > 0.001 THEN 'sum' END AS flaw
    FROM past_predictions GROUP BY visit_id, model_name, true_label, probability),
usable AS (
    SELECT *, list_position(probability, list_max(probability)) - 1 AS predicted_label,
           -ln(greatest(probability[true_label + 1], 1e-15)) AS loss
    FROM judged WHERE flaw IS NULL AND true_label BETWEEN 0 AND 37)"""


def is_valid_prediction() -> Column:
    """Return a predicate for whether a stored prediction can be scored."""
    return col("true_label").between(0, CLASS_COUNT - 1) & _validation_error().isNull()


def _validation_error(class_count: int = CLASS_COUNT) -> Column:
    return probability_vector_error(col("probability"), class_count)


def _evaluate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce each prediction to scalar metrics before any shuffle. The metrics are null for invalid rows."""
    probability = col("probability")
    label = col("true_label")
    metrics = struct(
        predicted_label(probability).alias("predicted_label"),
        label_log_loss(probability, label).alias("loss"),
    )
    predictions = tables.read_past_predictions(spark, data_dir)
    evaluated = predictions.select(
        "model_name",
        "visit_id",
        label,
        inline(array(when(is_valid_prediction(), metrics))),
    )
    return evaluated.withColumn("is_right", col("predicted_label") == label)


def prediction_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy and multiclass log loss over its valid predictions."""
    evaluated = _evaluate_predictions(spark, data_dir).distinct()
    return evaluated.groupBy("model_name").agg(
        count("loss").alias("visit_count"),
        count_if(isnull("loss")).alias("skipped_count"),
        avg(col("is_right").cast("double")).alias("accuracy"),
        avg("loss").alias("log_loss"),
    )


PREDICTION_METRICS_SQL = f"""
WITH {VALIDATED_PREDICTIONS_CTE}
SELECT model_name, count(loss) AS visit_count, count(*) - count(loss) AS skipped_count,
       avg((predicted_label = usable.true_label)::INT) AS accuracy, avg(loss) AS log_loss
FROM judged LEFT JOIN usable USING (model_name, visit_id) GROUP BY model_name
"""


def prediction_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every model and visit whose prediction is missing, duplicated or not a valid probability vector."""
    predictions = tables.read_past_predictions(spark, data_dir)
    models = with_row_index(
        predictions.select("model_name").distinct(), ["model_name"], "model"
    )
    # Encode errors as integers, because Spark falls back to sort-based aggregation for strings.
    error_codes = literal_array(VECTOR_ERROR_CODES, "string")
    validated = predictions.select(
        "model_name",
        "visit_id",
        (array_position(error_codes, _validation_error()).cast("int") - 1).alias(
            "flaw"
        ),
    )
    visits = (
        Lookup.of(models, "model_name")
        .attach(validated)
        .groupBy("visit_id", "model")
        .agg(count("*").alias("copies"), F.max("flaw").alias("flaw"))
        .groupBy("visit_id")
        .agg(collect_list(struct("model", "copies", "flaw")).alias("given"))
    )

    def build_missing_entry(model_index: Column) -> Column:
        return struct(
            model_index.alias("model"), lit(0).alias("copies"), lit(None).alias("flaw")
        )

    # Find missing predictions from the gaps in each visit's model indices to avoid a cross join.
    missing_models = array_except(
        sequence(lit(0), lit(models.count() - 1)), "given.model"
    )
    row_count = col("copies")
    error_code = get(error_codes, col("flaw"))
    problem = coalesce(
        when(row_count == 0, "missing"), error_code, when(row_count > 1, "repeated")
    )
    visit_model_pairs = visits.select(
        "visit_id",
        inline(concat("given", transform(missing_models, build_missing_entry))),
    )
    problems = visit_model_pairs.withColumn("problem", problem).filter(
        col("problem").isNotNull()
    )
    return (
        Lookup.of(models, "model")
        .attach(problems)
        .select("model_name", "visit_id", "copies", "problem")
    )


PREDICTION_VALIDATION_SQL = f"""
WITH {VALIDATED_PREDICTIONS_CTE}
SELECT model_name, visit_id, coalesce(judged.copies, 0) AS copies,
       CASE WHEN judged.copies IS NULL THEN 'missing' ELSE coalesce(flaw, 'repeated') END AS problem
FROM (SELECT DISTINCT model_name FROM judged) CROSS JOIN (SELECT DISTINCT visit_id FROM judged)
LEFT JOIN judged USING (model_name, visit_id)
WHERE judged.copies IS DISTINCT FROM 1 OR flaw IS NOT NULL
"""


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, as counts and as shares of the true class."""
    true_label_total = F.sum("visit_count").over(
        Window.partitionBy("model_name", "true_label")
    )
    return (
        _evaluate_predictions(spark, data_dir)
        .filter(col("predicted_label").isNotNull())
        .groupBy("model_name", "true_label", "predicted_label")
        .agg(count_distinct("visit_id").alias("visit_count"))
        .withColumn("true_label_share", col("visit_count") / true_label_total)
    )


CONFUSION_COUNTS_SQL = f"""
WITH {VALIDATED_PREDICTIONS_CTE}
SELECT model_name, true_label, predicted_label, count(*) AS visit_count,
       count(*) / sum(count(*)) OVER (PARTITION BY model_name, true_label) AS true_label_share
FROM usable GROUP BY model_name, true_label, predicted_label
"""


def class_bias_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class precision, recall and mean probability to reveal each model's bias toward majority classes."""
    valid_predictions = (
        tables.read_past_predictions(spark, data_dir)
        .filter(is_valid_prediction())
        .distinct()
    )
    # Aggregate per confusion matrix cell first, so that only the aggregated rows are exploded by label.
    confusion_cells = (
        valid_predictions.groupBy(
            "model_name",
            "true_label",
            predicted_label(col("probability")).alias("predicted_label"),
        )
        .agg(
            count("*").alias("visits"),
            array_sum("probability", CLASS_COUNT).alias("sums"),
        )
        .select("*", posexplode("sums").alias("label", "probability_sum"))
    )

    def count_visits_if(condition: Column) -> Column:
        return F.sum(when(condition, col("visits")).otherwise(0))

    is_true_label = col("true_label") == col("label")
    is_predicted_label = col("predicted_label") == col("label")
    true_count = count_visits_if(is_true_label)
    predicted_count = count_visits_if(is_predicted_label)
    correct_count = count_visits_if(is_true_label & is_predicted_label)
    return confusion_cells.groupBy("model_name", "label").agg(
        true_count.alias("true_visits"),
        predicted_count.alias("predicted_visits"),
        correct_count.alias("correct_visits"),
        try_divide(correct_count, predicted_count).alias("class_precision"),
        try_divide(correct_count, true_count).alias("class_recall"),
        (true_count / F.sum("visits")).alias("true_share"),
        (F.sum("probability_sum") / F.sum("visits")).alias("mean_probability"),
    )


CLASS_BIAS_REPORT_SQL = f"""
WITH {VALIDATED_PREDICTIONS_CTE}
SELECT model_name, slot::INT AS label, count(*) FILTER (true_label = slot) AS true_visits,
       count(*) FILTER (predicted_label = slot) AS predicted_visits,
       count(*) FILTER (true_label = slot AND predicted_label = slot) AS correct_visits,
       correct_visits / nullif(predicted_visits, 0) AS class_precision,
       correct_visits / nullif(true_visits, 0) AS class_recall,
       true_visits / count(*) AS true_share, avg(probability[slot + 1]) AS mean_probability
FROM usable, range(38) AS labels(slot) GROUP BY model_name, slot
"""


def model_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of models on only the visits for which both have a valid prediction."""
    models = Vocabulary.fit(tables.read_past_predictions(spark, data_dir), "model_name")
    return compare_models_pairwise(_evaluate_predictions(spark, data_dir), models)


MODEL_HEAD_TO_HEAD_SQL = f"""
WITH {VALIDATED_PREDICTIONS_CTE}
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS visit_count,
       count(*) FILTER (a.predicted_label = b.predicted_label) AS agree_visits,
       count(*) FILTER (a.predicted_label = a.true_label AND b.predicted_label <> b.true_label) AS only_a_right,
       count(*) FILTER (a.predicted_label <> a.true_label AND b.predicted_label = b.true_label) AS only_b_right,
       avg(a.loss) AS log_loss_a, avg(b.loss) AS log_loss_b
FROM usable AS a JOIN usable AS b ON a.visit_id = b.visit_id AND a.model_name < b.model_name GROUP BY 1, 2
"""


def export_probability_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each model's valid probability vectors as CSV in the submission template's format, and read them back.

    Each model gets a folder in ``predictions`` under ``output_dir``. Any previous export is overwritten.
    """
    path = files.join(
        resolve_output_folder(spark, "export_probability_csv", output_dir),
        "predictions",
    )
    codes = tables.read_template_codes(spark, data_dir)
    predictions = tables.read_past_predictions(spark, data_dir).select(
        "model_name", "visit_id", "probability"
    )
    write_predictions_by_model(
        predictions.filter(_validation_error(len(codes)).isNull()).distinct(),
        predictions,
        codes,
        path,
    )
    return read_predictions_by_model(spark, codes, path)
