"""Shared fixtures: one local Spark session and the sample table folders."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Folder holding the sample table sets (sf0.001, sf0.01, sf0.1, odd)."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    from takedown_lens.session import build_session

    scratch = tempfile.mkdtemp(prefix="takedown-lens-tests-")
    session = build_session(
        "takedown-lens-tests",
        master="local[4]",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": f"{scratch}/checkpoints",
            "spark.sql.warehouse.dir": f"{scratch}/warehouse",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir() -> Path:
    """A fresh folder for one test's output."""
    return Path(tempfile.mkdtemp(prefix="takedown-lens-test-"))
