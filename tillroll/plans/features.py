"""Feature tables with one row per visit and the same schema for train and test."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillroll import files
from tillroll.concurrency import run_in_parallel
from tillroll.models.features import (
    BasketEncoder,
    FirstLineFeatures,
    LineStatistics,
    unlabelled_visits,
    impute_with_zeros,
)
from tillroll.operators.cleaning import filter_complete_lines
from tillroll.operators.encoding import (
    Vocabulary,
    encode_labels,
    index_values,
    sparse_counts,
)
from tillroll.operators.scaling import z_scores
from tillroll.operators.visits import BASE_FEATURES, build_base_features
from tillroll.plans import shared_sql
from tillroll.sources import tables
from tillroll.workspace import resolve_output_folder, materialize_table, write_table


def visit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lines to one row per visit: first quantity, weekend flag, line count and mean fineline frequency.

    Incomplete train lines are dropped. Every test visit has to be classified, so test nulls are imputed
    with zero instead. Fineline frequencies are computed within each split.
    """
    train = filter_complete_lines(tables.read_train_lines(spark, data_dir))
    test = impute_with_zeros(tables.read_test_lines(spark, data_dir))
    return tables.union_splits(
        *run_in_parallel(
            spark,
            [lambda: build_base_features(train), lambda: build_base_features(test)],
        )
    )


VISIT_FEATURES_SQL = f"WITH {shared_sql.ZERO_FILLED_CTE}, {shared_sql.VISITS_CTE} SELECT * EXCLUDE (department) FROM visits"


def prepare_baseline_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[FirstLineFeatures, DataFrame]:
    """Return the fitted train features, and the test visits with nulls imputed with zero."""
    train = tables.read_train_lines(spark, data_dir)
    test = tables.read_test_lines(spark, data_dir)
    tasks = [
        lambda: FirstLineFeatures.fit_base(train),
        lambda: build_base_features(impute_with_zeros(test)),
    ]
    return tuple(run_in_parallel(spark, tasks))


def prepare_department_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[FirstLineFeatures, DataFrame]:
    """Return the fitted train features, and the test visits with nulls imputed with the train modes."""
    train = tables.read_train_lines(spark, data_dir)
    test = tables.read_test_lines(spark, data_dir)
    train_stats = LineStatistics.fit(train)
    tasks = [
        lambda: FirstLineFeatures.fit(train, train_stats),
        lambda: unlabelled_visits(test, train_stats),
    ]
    return tuple(run_in_parallel(spark, tasks))


def visit_department_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add ``departments`` to the base features: a one-hot encoding of the department of the visit's first line.

    The vocabulary is the train visits' first departments in ascending order. It is written to
    ``vocabulary`` under ``output_dir`` and stored in the column's metadata.
    """
    output_folder = resolve_output_folder(
        spark, "visit_department_features", output_dir
    )
    features, test = prepare_department_inputs(spark, data_dir)
    departments = _write_vocabulary_and_build_column(
        spark, features.indicators(), features.departments, output_folder
    )
    visits = tables.union_splits(features.visits, test)
    return visits.select("split", "visit_id", "trip_type", *BASE_FEATURES, departments)


def _write_vocabulary_and_build_column(
    spark: SparkSession, vector: Column, vocabulary: Vocabulary, output_folder: str
) -> Column:
    """Write the vocabulary, and return ``vector`` aliased as ``departments`` with the vocabulary in its metadata."""
    write_table(vocabulary.table(spark), files.join(output_folder, "vocabulary"))
    return vector.alias("departments", metadata={"vocabulary": list(vocabulary.values)})


WIDE_VISITS_CTE = f"""{shared_sql.MODE_FILLED_CTE}, {shared_sql.VISITS_CTE},
first_departments AS (SELECT coalesce(list(DISTINCT department ORDER BY department), []) AS known FROM labelled),
wide AS (
    SELECT visits.* EXCLUDE (department), [if(d = department, 1, 0) FOR d IN known] AS departments
    FROM visits, first_departments)"""

VISIT_DEPARTMENT_FEATURES_SQL = f"WITH {WIDE_VISITS_CTE} SELECT * FROM wide"


def whole_basket_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build features from each visit's whole basket, including total quantity and line count per department.

    Modes, fineline frequencies and the department vocabulary are all fitted on train. The vocabulary is
    written to ``vocabulary`` under ``output_dir`` and stored in the column's metadata.
    """
    output_folder = resolve_output_folder(spark, "whole_basket_features", output_dir)
    train = tables.read_train_lines(spark, data_dir)
    test = tables.read_test_lines(spark, data_dir)
    encoder = BasketEncoder.fit(train)
    visits = tables.union_splits(
        encoder.roll_up(filter_complete_lines(train)), encoder.roll_up(test)
    )
    departments = _write_vocabulary_and_build_column(
        spark, col("departments"), encoder.departments, output_folder
    )
    return visits.select(*visits.drop("departments").columns, departments)


WHOLE_BASKET_FEATURES_SQL = f"""
WITH {shared_sql.MODE_FILLED_CTE},
vocabulary AS (SELECT coalesce(list(DISTINCT department ORDER BY department), []) AS known FROM complete),
baskets AS (
    SELECT split, visit_id, first(trip_type ORDER BY line_no) AS trip_type, sum(scan_count)::BIGINT AS scan_sum,
           first({shared_sql.WEEKEND_FLAG_EXPR} ORDER BY line_no) AS is_weekend, count(*) AS line_count,
           avg(coalesce(n, 0)) AS mean_fineline_freq, histogram(department) AS bought
    FROM kept LEFT JOIN (SELECT fineline, count(*) AS n FROM complete GROUP BY 1) USING (fineline)
    GROUP BY split, visit_id)
SELECT baskets.* EXCLUDE (bought), [coalesce(bought[d], 0)::INT FOR d IN known] AS departments
FROM baskets, vocabulary
"""


def visit_fineline_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each visit's lines per fineline, as sparse vectors over the finelines of the complete train lines.

    ``unknown_lines`` counts lines whose fineline is null or out of vocabulary. The index-to-fineline
    mapping is written to ``vocabulary`` under ``output_dir``.
    """
    output_folder = resolve_output_folder(spark, "visit_fineline_vectors", output_dir)
    train = filter_complete_lines(tables.read_train_lines(spark, data_dir))
    vocabulary = index_values(train, "fineline", "position")
    vocabulary_size = materialize_table(
        vocabulary.table, files.join(output_folder, "vocabulary")
    ).count()

    def vectorize(lines: DataFrame) -> DataFrame:
        counts = sparse_counts(vocabulary.attach(lines), "visit_id", "position")
        return counts.select(
            "visit_id",
            lit(vocabulary_size).alias("width"),
            "indices",
            "counts",
            "unknown_lines",
        )

    return tables.union_splits(
        vectorize(train), vectorize(tables.read_test_lines(spark, data_dir))
    )


VISIT_FINELINE_VECTORS_SQL = f"""
WITH {shared_sql.ALL_LINES_CTE}, {shared_sql.COMPLETE_LINES_CTE},
vocabulary AS (SELECT fineline, (row_number() OVER (ORDER BY fineline) - 1)::INT AS slot FROM complete GROUP BY 1),
entries AS (
    SELECT split, visit_id, slot, count(*) AS n FROM all_lines LEFT JOIN vocabulary USING (fineline)
    WHERE split = 'test' OR {shared_sql.IS_COMPLETE_EXPR} GROUP BY ALL)
SELECT split, visit_id, (SELECT count(*)::INT FROM vocabulary) AS width,
       coalesce(list(slot ORDER BY slot) FILTER (slot IS NOT NULL), []) AS indices,
       coalesce(list(n::INT ORDER BY slot) FILTER (slot IS NOT NULL), []) AS counts,
       sum(if(slot IS NULL, n, 0))::BIGINT AS unknown_lines
FROM entries GROUP BY split, visit_id
"""


def feature_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the train mean and sample standard deviation of every base and department feature, for scaling."""
    return (
        FirstLineFeatures.fit(tables.read_train_lines(spark, data_dir))
        .moments_table()
        .drop("position")
    )


# The ``cells`` CTE has one row per visit and feature, with the feature's z-score.
_FEATURE_VALUES_CTE = """entries AS (
    SELECT split, visit_id, trip_type, unnest(features) AS x, generate_subscripts(features, 1) AS slot
    FROM (SELECT *, [scan_count, is_weekend, line_count, mean_fineline_freq] || departments AS features FROM wide)),
moments AS (SELECT slot, avg(x) AS mean, stddev_samp(x) AS std FROM entries WHERE split = 'train' GROUP BY slot),
cells AS (SELECT *, coalesce((x - mean) / nullif(std, 0), 0) AS z FROM entries LEFT JOIN moments USING (slot))"""

FEATURE_MOMENTS_SQL = f"""
WITH {WIDE_VISITS_CTE}, {_FEATURE_VALUES_CTE}
SELECT if(slot <= 4, 'base', 'department') AS kind, ({list(BASE_FEATURES)} || known)[slot] AS feature, mean, std
FROM (SELECT known, unnest(range(1, len(known) + 5)) AS slot FROM first_departments) LEFT JOIN moments USING (slot)
"""


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the four base features of train and test to z-scores using the train statistics."""
    features, test = prepare_baseline_inputs(spark, data_dir)
    scaled_columns = [
        z_score.alias(f"z_{name}")
        for name, z_score in z_scores(features.moments).items()
    ]
    return tables.union_splits(features.visits, test).select(
        "split", "visit_id", *scaled_columns
    )


STANDARDIZED_FEATURES_SQL = f"""
WITH {shared_sql.ZERO_FILLED_CTE}, {shared_sql.VISITS_CTE}, wide AS (SELECT *, []::INT[] AS departments FROM visits), {_FEATURE_VALUES_CTE}
SELECT split, visit_id, max(z) FILTER (slot = 1) AS z_scan_count, max(z) FILTER (slot = 2) AS z_is_weekend,
       max(z) FILTER (slot = 3) AS z_line_count, max(z) FILTER (slot = 4) AS z_mean_fineline_freq
FROM cells GROUP BY split, visit_id
"""


def department_model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the department network's input: the scaled ``features`` vector, and the class index as ``label``."""
    features, test = prepare_department_inputs(spark, data_dir)
    classes, feature_vector = run_in_parallel(
        spark, [lambda: features.classes, features.scaled_wide]
    )
    visits = tables.union_splits(encode_labels(features.visits, classes), test)
    return visits.select("split", "visit_id", "label", feature_vector.alias("features"))


DEPARTMENT_MODEL_MATRIX_SQL = f"""
WITH {WIDE_VISITS_CTE}, {_FEATURE_VALUES_CTE}
SELECT split, visit_id, label, list(z ORDER BY slot) AS features
FROM cells LEFT JOIN classes USING (trip_type) GROUP BY split, visit_id, label
"""
