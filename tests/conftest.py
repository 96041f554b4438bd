"""Shared fixtures: one local Spark session per test run, the test-data
folders (from ``TEST_DATA_DIR``), and a DuckDB connection over the same
Parquet tables for the SQL statements that state what each job returns."""

from __future__ import annotations

import os
import tempfile

import pytest

from roadrisk.session import build_session
from roadrisk.sources.tables import TABLES


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="roadrisk-tests-")
    session = build_session("local[4]", shuffle_partitions=8,
                            checkpoint_dir=os.path.join(work, "checkpoints"))
    yield session
    session.stop()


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
        path = os.path.join(os.path.dirname(data_root().rstrip("/")), "odd")
    return path


def duck(data_dir: str, patterns: dict[str, str] | None = None):
    """``patterns`` names the files of tables that are stored as folders."""
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            files = os.path.join(data_dir, (patterns or {}).get(name, f"{name}.parquet"))
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')")
    return con
