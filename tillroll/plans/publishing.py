"""Writers for the predictions, reports and metrics produced by the model jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from tillroll import files
from tillroll.operators.bounded import create_small_dataframe
from tillroll.operators.encoding import Vocabulary
from tillroll.operators.metrics import summarize_scores
from tillroll.sources.csv_files import write_csv
from tillroll.sources.prediction_files import write_predictions
from tillroll.workspace import materialize_table

log = logging.getLogger(__name__)


def publish_predictions(
    scored_visits: DataFrame, classes: Vocabulary, output_dir: str, *extra_columns: str
) -> DataFrame:
    """Write the scored visits to the ``scores`` table and the ``predictions`` CSV, and return the table."""
    columns = ["visit_id", *extra_columns, "probability", "predicted_trip_type"]
    scores = materialize_table(
        scored_visits.select(columns), files.join(output_dir, "scores")
    )
    write_predictions(scores, classes.values, files.join(output_dir, "predictions"))
    return scores


def publish_report(report: DataFrame, output_dir: str, name: str) -> None:
    """Write a small report (one row per epoch, trial or model) as a single CSV file."""
    write_csv(
        report.coalesce(1).sortWithinPartitions(report.columns[:2]),
        files.join(output_dir, name),
    )


def publish_holdout_metrics(scored_holdout: DataFrame, output_dir: str) -> None:
    """Log the accuracy and log loss of ``scored_holdout`` and write them to ``holdout_metrics``."""
    summary = summarize_scores(scored_holdout)
    metrics = summary.first()
    log.info("Holdout of %d visits: accuracy %s, log loss %s", *metrics)
    publish_report(
        create_small_dataframe(
            scored_holdout.sparkSession, [metrics], summary.schema.toDDL()
        ),
        output_dir,
        "holdout_metrics",
    )
