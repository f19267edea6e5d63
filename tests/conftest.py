"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding the sf0.001 / sf0.01 / sf0.1 data sets comes from the
environment variable TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

from keyline.session import build_local_session

sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def spark():
    s = build_local_session(app_name="keyline-tests")
    s.sparkContext.setLogLevel("ERROR")
    yield s


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd data set next to the scale-factor folders")
    return path


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="keyline-run-")
