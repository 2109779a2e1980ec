"""Restartable random forest pipeline from raw CSV to predictions, with checkpointed stages."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillroll import files
from tillroll.concurrency import run_in_parallel
from tillroll.models.examples import classify
from tillroll.models.features import (
    FirstLineFeatures,
    LineStatistics,
    train_visits,
    unlabelled_visits,
)
from tillroll.models.forest import ForestConfig, ForestModel
from tillroll.plans.forests import BASE_FOREST, fit_outside_holdout
from tillroll.plans.publishing import publish_predictions
from tillroll.sources import receipts, tables
from tillroll.stores.stages import listing_digest, run_key, run_stage
from tillroll.workspace import resolve_output_folder, write_table


class StagedForestJob:
    """Random forest job whose methods each run one stage and its upstream stages, skipping completed ones.

    Checkpoints are stored in ``stages`` under the output directory, keyed by a digest of the input file listing,
    so that stale features are never reused for new input.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str,
        forest: ForestConfig = BASE_FOREST,
    ) -> None:
        self._spark = spark
        self._data_dir = data_dir
        self._folder = output_dir
        self._forest = forest
        input_digest = listing_digest(spark, tables.table_path(data_dir, "receipt_csv"))
        self.stages_dir = files.join(output_dir, "stages", run_key(input_digest))

    def lines(self) -> DataFrame:
        """Return the validated lines: train, test and quarantine."""

        def write_lines(path: str) -> None:
            raw_df = tables.read_receipt_csv(self._spark, self._data_dir)
            receipts.write_validated_lines(
                receipts.validate_lines(raw_df.distinct()), path
            )

        return receipts.read_validated_lines(
            self._spark, self._stage("lines", write_lines)
        )

    def features(self) -> tuple[FirstLineFeatures, DataFrame]:
        """Return the fitted train features and the test visits."""

        def write_features(path: str) -> None:
            train_df, test_df = receipts.build_line_tables(self.lines())
            line_stats = LineStatistics.fit(train_df)
            write_tasks = [
                lambda: write_table(
                    train_visits(train_df, line_stats), files.join(path, "train")
                ),
                lambda: write_table(
                    unlabelled_visits(test_df, line_stats), files.join(path, "test")
                ),
            ]
            run_in_parallel(self._spark, write_tasks)

        path = self._stage("features", write_features)
        train_df, test_df = (
            self._spark.read.parquet(files.join(path, split))
            for split in ("train", "test")
        )
        return FirstLineFeatures(train_df), test_df

    def model(self, features: FirstLineFeatures) -> ForestModel:
        """Return the random forest fitted on the train visits, excluding the holdout set."""

        def write_model(path: str) -> None:
            _, model = fit_outside_holdout(
                self._forest, features.visits, features.wide(), features.classes
            )
            model.save(path)

        path = self._stage(files.join("model", run_key(self._forest)), write_model)
        return ForestModel.load(self._spark, path, len(features.classes))

    def predictions(self) -> DataFrame:
        """Classify the test visits and write ``predictions``, overwriting any existing output."""
        features, test_visits = self.features()
        scored_visits = classify(
            self.model(features), test_visits, features.wide(), features.classes
        )
        return publish_predictions(
            scored_visits, features.classes, self._folder, "line_count"
        )

    def _stage(self, name: str, write_fn: Callable[[str], None]) -> str:
        return run_stage(self._spark, files.join(self.stages_dir, name), write_fn)


def csv_to_predictions_restartable(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    forest: ForestConfig = BASE_FOREST,
) -> DataFrame:
    """Run the random forest pipeline from raw CSV to predictions, reusing the checkpoints in ``output_dir``.

    The first job instance stops once the features are checkpointed. A second instance then trains and
    predicts from the checkpoints alone, exactly as it would after a crash.
    """
    run_dir = resolve_output_folder(spark, "csv_to_predictions_restartable", output_dir)
    StagedForestJob(spark, data_dir, run_dir, forest).features()
    return StagedForestJob(spark, data_dir, run_dir, forest).predictions()
