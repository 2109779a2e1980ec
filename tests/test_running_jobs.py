"""Tests for the CLI and for job output and temporary storage locations."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from tests.comparing import assert_matches_sql
from tillroll import cli, files, workspace
from tillroll.models.forest import ForestConfig
from tillroll.plans.maintenance import MERGE_LINE_DELIVERIES_SQL


def test_cli_passes_paths_and_batch_count_to_job(spark, awkward_dir, tmp_path):
    path_args = [
        "--data-dir",
        awkward_dir,
        "--output-dir",
        str(tmp_path / "output"),
        "--result",
        str(tmp_path / "result"),
    ]
    cli.main(["merge_line_deliveries", *path_args, "--batches", "2"])
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")),
        MERGE_LINE_DELIVERIES_SQL,
        awkward_dir,
    )
    assert len(list(tmp_path.glob("output/lines/changes/version=*"))) == 2


def test_cli_passes_hyperparameters_to_model(spark, awkward_dir, forest_fits):
    forest_args = [
        "--forest-trees",
        "3",
        "--forest-max-depth",
        "2",
        "--forest-seed",
        "7",
        "--forest-balanced",
    ]
    cli.main(["base_forest_trees", "--data-dir", awkward_dir, *forest_args])
    assert [fit.forest for fit in forest_fits] == [
        ForestConfig(trees=3, max_depth=2, seed=7, balanced=True)
    ]


def test_temporary_tables_are_deleted_and_session_config_is_unchanged(spark):
    codec = spark.conf.get("spark.sql.parquet.compression.codec")
    with workspace.temporary_tables(spark) as materialize:
        paths = materialize(spark.range(3)).inputFiles()
        assert all(files.exists(spark, path) for path in paths)
    assert not any(files.exists(spark, path) for path in paths)
    assert spark.conf.get("spark.sql.parquet.compression.codec") == codec


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.find_jobs()) <= set(capsys.readouterr().out.split())


def test_scoring_requires_model_dir(capsys):
    with pytest.raises(SystemExit):
        cli.main(["score_with_basket_model", "--data-dir", "anywhere"])
    assert "required: --model-dir" in capsys.readouterr().err


def test_materialized_tables_are_written_to_shared_folder(spark):
    shared_folder = workspace.get_shared_folder(spark).removeprefix("file:")
    assert all(
        shared_folder in path
        for path in workspace.materialize(spark.range(3)).inputFiles()
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
