"""Jobs that align predicted probabilities with the exact rows and columns of a submission template."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, get, isnotnull, lit

from tillroll import files
from tillroll.concurrency import run_in_parallel
from tillroll.functions.arrays import literal_array
from tillroll.operators.bounded import create_small_dataframe
from tillroll.plans.comparison import score_by_class_priors
from tillroll.plans.ingest import import_csv_files
from tillroll.plans.publishing import publish_report
from tillroll.sources import schemas, tables
from tillroll.sources.csv_files import write_csv
from tillroll.workspace import materialize, materialize_table


def write_submission(
    scores: DataFrame,
    class_codes: Sequence[int],
    template: DataFrame,
    fallback_probs: Sequence[float],
    output_dir: str,
) -> DataFrame:
    """Write the ``submission`` CSV under ``output_dir``; its part files, sorted by name, keep the template's row order.

    ``scores`` has one ``probability`` array per ``visit_id``, ordered like ``class_codes``. ``template`` has
    ``line_no``, ``visit_id`` and the ``trip_type_<code>`` columns. Columns for classes unknown to the model are 0.
    Unscored visits get ``fallback_probs`` and have ``in_test`` set to false in the returned DataFrame. Visits and
    classes missing from the template are reported in ``unlisted_visits`` and ``unlisted_trip_types``.
    Probabilities are not renormalized.
    """
    spark = scores.sparkSession
    class_cols = [
        name
        for name in template.columns
        if name.startswith(schemas.CLASS_COLUMN_PREFIX)
    ]
    class_index = {
        name: index for index, name in enumerate(schemas.class_columns(class_codes))
    }
    scores = materialize(scores.select("visit_id", "probability"))
    joined_df = template.select("line_no", "visit_id").join(scores, "visit_id", "left")
    filled_df = joined_df.withColumns(
        {
            "in_test": isnotnull("probability"),
            "probability": coalesce(
                "probability", literal_array(fallback_probs, "double")
            ),
        }
    )
    prob_exprs = [
        (get("probability", class_index[name]) if name in class_index else lit(0.0))
        for name in class_cols
    ]
    submission_df = filled_df.select(
        "line_no",
        "visit_id",
        "in_test",
        *[expr.alias(name) for expr, name in zip(prob_exprs, class_cols)],
    )
    submission_df = materialize_table(submission_df, files.join(output_dir, "rows"))
    unlisted_codes = [
        [code] for code, name in zip(class_codes, class_index) if name not in class_cols
    ]
    run_in_parallel(
        spark,
        [
            lambda: write_csv(
                submission_df.orderBy("line_no").select("visit_id", *class_cols),
                files.join(output_dir, "submission"),
            ),
            lambda: write_csv(
                scores.select("visit_id").join(
                    template.select("visit_id").distinct(), "visit_id", "left_anti"
                ),
                files.join(output_dir, "unlisted_visits"),
            ),
            lambda: publish_report(
                create_small_dataframe(spark, unlisted_codes, "trip_type int"),
                output_dir,
                "unlisted_trip_types",
            ),
        ],
    )
    return submission_df


def build_benchmark_submission(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str,
    template_codes: tuple[int, ...] = (),
) -> DataFrame:
    """Import a directory of CSV files and fill its submission template with the class-prior benchmark's probabilities.

    Visits without test lines fall back to the class priors over all train visits. The imported tables are kept
    in ``tables`` under ``output_dir``.
    """
    data_dir = files.join(output_dir, "tables")
    import_csv_files(spark, csv_dir, data_dir, template_codes)
    scores, classes = score_by_class_priors(spark, data_dir)
    template = spark.read.parquet(tables.table_path(data_dir, "submission_template"))
    class_priors = [count / sum(classes.counts) for count in classes.counts]
    return write_submission(scores, classes.values, template, class_priors, output_dir)
