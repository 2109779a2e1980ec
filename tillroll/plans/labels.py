"""Label encoding for trip types, and holdout and cross-validation splits.

A labelled visit has at least one complete train line, and takes its trip type from the first such line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillroll import files
from tillroll.operators.encoding import Vocabulary, with_one_hot_target
from tillroll.operators.splits import (
    expand_folds,
    with_contiguous_folds,
    with_holdout,
    with_stratified_folds,
)
from tillroll.operators.visits import aggregate_labelled_visits
from tillroll.plans import shared_sql
from tillroll.sources import tables
from tillroll.workspace import materialize, resolve_output_folder, materialize_table


def _load_labelled_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregate_labelled_visits(tables.read_train_lines(spark, data_dir))


def label_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign class indices to the trip types in numeric order, and report each class's visit count and share."""
    classes = Vocabulary.fit(_load_labelled_visits(spark, data_dir), "trip_type")
    label_mapping = classes.table(spark, "label").withColumnRenamed("n", "visit_count")
    return label_mapping.withColumn(
        "visit_share", col("visit_count") / sum(classes.counts)
    )


LABEL_DICTIONARY_SQL = f"""
WITH {shared_sql.LABELLED_VISITS_CTE}
SELECT trip_type, label, class_size AS visit_count, class_size / sum(class_size) OVER () AS visit_share FROM classes
"""


def one_hot_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each labelled visit's trip type as a class index and a one-hot target."""
    visits = materialize(_load_labelled_visits(spark, data_dir))
    return with_one_hot_target(visits, Vocabulary.fit(visits, "trip_type"))


ONE_HOT_LABELS_SQL = f"""
WITH {shared_sql.LABELLED_VISITS_CTE}
SELECT visit_id, trip_type, label, [(slot = label)::INT::DOUBLE FOR slot IN range(width)] AS target
FROM labelled JOIN classes USING (trip_type), (SELECT count(*) AS width FROM classes)
"""


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out a reproducible random 20% of the labelled visits, rounded up, for validation."""
    return with_holdout(materialize(_load_labelled_visits(spark, data_dir)))


def contiguous_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the labelled visits in ID order and split them into three equal, contiguous validation folds."""
    return with_contiguous_folds(
        _load_labelled_visits(spark, data_dir).select("visit_id")
    )


NUMBERED_VISITS_CTE = f"""{shared_sql.LABELLED_VISITS_CTE},
numbered AS (
    SELECT visit_id, trip_type, row_number() OVER (ORDER BY visit_id) - 1 AS pos, count(*) OVER () // 3 AS block_size
    FROM labelled),
blocks AS (SELECT *, if(pos < 3 * block_size, pos // block_size, NULL)::INT AS block FROM numbered)"""

CONTIGUOUS_FOLDS_SQL = (
    f"WITH {NUMBERED_VISITS_CTE} SELECT visit_id, pos, block AS fold FROM blocks"
)


def fold_datasets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the training and validation visits of each contiguous fold, and report their class distribution.

    The ``folds/fold=<n>/subset=<fit or validation>`` partitions under ``output_dir`` are overwritten on each run.
    """
    path = files.join(
        resolve_output_folder(spark, "fold_datasets", output_dir), "folds"
    )
    fold_assignments = expand_folds(
        with_contiguous_folds(_load_labelled_visits(spark, data_dir)).drop("pos")
    )
    stored_folds = materialize_table(
        fold_assignments, path, folder_per=["fold", "subset"]
    )
    return stored_folds.groupBy("fold", "subset", "trip_type").agg(
        count("*").alias("visit_count"),
        F.min("visit_id").alias("min_visit_id"),
        F.max("visit_id").alias("max_visit_id"),
    )


FOLD_DATASETS_SQL = f"""
WITH {NUMBERED_VISITS_CTE}
SELECT fold::INT AS fold, if(block = fold, 'validation', 'fit') AS subset, trip_type, count(*) AS visit_count,
       min(visit_id) AS min_visit_id, max(visit_id) AS max_visit_id
FROM blocks, range(3) AS folds(fold) GROUP BY ALL
"""


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled visits into three folds stratified by trip type."""
    return with_stratified_folds(_load_labelled_visits(spark, data_dir))


STRATIFIED_FOLDS_SQL = f"""
WITH {shared_sql.LABELLED_VISITS_CTE}
SELECT visit_id, trip_type, row_number() OVER (PARTITION BY trip_type ORDER BY visit_id) - 1 AS class_pos,
       (class_pos * 3 // class_size)::INT AS fold
FROM labelled JOIN classes USING (trip_type)
"""
