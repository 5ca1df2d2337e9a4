"""Shared pytest fixtures."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from foliowatch.session import build_session, settings
from foliowatch.workspace import Workspace
from tests.support.awkward import generate_edge_case_tables, write_tables
from tests.support.sessions import LARGE_DATA_SETTINGS, TEST_SETTINGS

pytest.register_assert_rewrite("tests.support.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """The SparkSession shared by all tests."""
    session = build_session("local[*]", TEST_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Configure Spark to plan a test's queries as it would for large datasets."""
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(scope="session")
def data_dirs(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> dict[str, str]:
    """Input table directories: two realistic samples, an edge-case dataset and an empty dataset."""
    samples_dir = Path(os.environ["TEST_DATA_DIR"])
    return {
        "sample": str(samples_dir / "sf0.01"),
        "large": str(samples_dir / "sf0.1"),
        "awkward": str(
            write_tables(
                tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
            )
        ),
        "empty": str(write_tables(tmp_path_factory.mktemp("empty"), {})),
    }


@pytest.fixture
def workspace(spark: SparkSession, tmp_path: Path) -> Workspace:
    """An empty workspace."""
    return Workspace(spark, str(tmp_path / "workspace"))
