"""Shared fixtures: one local Spark session and the table folders of the test data.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from aerolith.session import RESULTS_CONF, build_session


def _worker_path() -> None:
    """Let Python workers import the repository and test modules (fakes passed to tasks)."""
    here = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(here) if os.path.basename(here) == "tests" else os.path.dirname(os.path.dirname(here))
    parts = [root, os.path.join(root, "tests"), os.environ.get("PYTHONPATH", "")]
    os.environ["PYTHONPATH"] = os.pathsep.join(p for p in parts if p)


@pytest.fixture(scope="session")
def spark():
    _worker_path()
    scratch = tempfile.mkdtemp(prefix="run-")
    session = build_session(
        "local[4]",
        "aerolith-tests",
        shuffle_partitions=4,
        conf={"spark.checkpoint.dir": scratch + "/checkpoints", RESULTS_CONF: scratch + "/results"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tables(data_root) -> str:
    return os.path.join(data_root, "sf0.01")
