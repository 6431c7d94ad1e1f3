"""Shared fixtures: one local Spark session, the landed-table folders, DuckDB views."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from gridwx.session import build_session
from gridwx.sources.tables import SCHEMAS

LANDED = tuple(SCHEMAS)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="gridwx-tests-")
    session = build_session(
        "local[8]",
        app_name="gridwx-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": os.path.join(work, "checkpoints"),
            "spark.sql.warehouse.dir": os.path.join(work, "warehouse"),
            "spark.driver.memory": "6g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return scale_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = os.path.join(os.path.dirname(os.path.normpath(data_root())), "odd")
    alt = scale_dir("odd")
    for p in (alt, path):
        if os.path.isdir(p):
            return p
    pytest.skip("no odd tables next to the scale folders")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB with one view per landed table of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
