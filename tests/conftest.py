"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from typing import NamedTuple

import pytest

from tests import handmade
from tillroll.models.forest import ForestConfig
from tillroll.session import build_session

pytest.register_assert_rewrite("tests.comparing", "tests.scoring")


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Data directory with about 500 training visits."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Data directory with about 5,000 training visits, enough to train the models."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Data directory ten times the size of ``medium_dir``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return handmade.write_tables(
        tmp_path_factory.mktemp("awkward"), **handmade.EDGE_CASE_TABLES
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return handmade.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


class RecordedForestFit(NamedTuple):
    forest: ForestConfig
    visits: set[int]


@pytest.fixture
def forest_fits(monkeypatch) -> list[RecordedForestFit]:
    """Record every ``ForestConfig.fit`` call made during the test."""
    recorded_fits, original_fit = [], ForestConfig.fit

    def recording_fit(forest, examples, class_count):
        recorded_fits.append(
            RecordedForestFit(
                forest, {row.visit_id for row in examples.select("visit_id").collect()}
            )
        )
        return original_fit(forest, examples, class_count)

    monkeypatch.setattr(ForestConfig, "fit", recording_fit)
    return recorded_fits


@pytest.fixture
def like_a_cluster(configure):
    """Disable partition coalescing and automatic broadcast joins so small tables are planned like large ones."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
