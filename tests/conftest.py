"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from lapsewatch.session import build_session
from tests import made_up

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            # Planning and compilation dominate on tiny tables; these two settings speed them up.
            "spark.sql.codegen.cache.maxEntries": "4000",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # DST transitions in this zone skip midnight, which exposes time zone dependencies.
            "spark.sql.session.timeZone": "America/Asuncion",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def settings(spark):
    """A context manager that temporarily overrides Spark settings."""

    @contextmanager
    def override_conf(overrides: dict[str, str]):
        original_conf = {name: spark.conf.get(name) for name in overrides}
        for name, value in overrides.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_conf.items():
                spark.conf.set(name, value)

    return override_conf


@pytest.fixture(scope="session")
def small_dir() -> str:
    """A generated marketplace dataset with a few hundred orders."""
    return _generated_data_dir("sf0.001")


@pytest.fixture(scope="session")
def market_dir() -> str:
    """A generated marketplace dataset with a few thousand orders."""
    return _generated_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Edge-case tables with nulls, ties, orphaned rows and skewed keys."""
    return made_up.make_edge_case_shop().write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def tiny_dir(tmp_path_factory) -> str:
    """A nine-order dataset whose results can be verified by hand."""
    return made_up.make_tiny_shop().write(tmp_path_factory.mktemp("tiny"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """A dataset in which every table is empty."""
    return made_up.Tables().write(tmp_path_factory.mktemp("empty"))


def _generated_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)
