"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and
``sf0.1``; it has no default.
"""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tickframe.session import SESSION_SETTINGS


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return data_root()


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("tickframe-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
    )
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    active = SparkSession.getActiveSession()
    if active is None:
        # The shared checkpoint folder is the cluster's; only set one when the
        # environment names none.
        probe = builder.getOrCreate()
        if not probe.conf.get("spark.checkpoint.dir", None) and not probe.sparkContext.getCheckpointDir():
            probe.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tickframe-tests-"))
        session = probe
    else:
        session = active
    session.sparkContext.setLogLevel("ERROR")
    yield session
