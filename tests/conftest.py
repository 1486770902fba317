from __future__ import annotations

import os
from pathlib import Path

import pytest

from tallyworks.session import build_session
from tests.odd_rows import write_edge_case_warehouse


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def warehouse() -> str:
    """Path to the sample tables with a few thousand rows each."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def tiny_warehouse() -> str:
    """Path to the sample tables with a few hundred rows each."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def odd_warehouse(warehouse, tmp_path_factory) -> str:
    """Path to the sample tables with added nulls, edge cases, hot keys and many duplicates."""
    output_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_warehouse(warehouse, str(output_dir))
    return str(output_dir)


@pytest.fixture(scope="session", params=["warehouse", "odd_warehouse"])
def any_warehouse(request) -> str:
    return request.getfixturevalue(request.param)
