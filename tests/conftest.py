"""Shared fixtures: one local Spark session and the folders of the test tables.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01, sf0.1 and odd.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from citeweave.session import local_session

UPLOAD_TABLES = ("pub_records", "author_lists", "venue_id_lists", "reference_lists", "publisher_entries",
                 "graph_triples", "upload_log")


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="citeweave-tests-")
    session = local_session(cores=8, shuffle_partitions=8, extra={"spark.checkpoint.dir": work + "/shared"})
    yield session
    session.stop()


def data_dir(name: str) -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    path = os.path.join(root, name)
    if not os.path.isdir(path):
        pytest.skip(f"{path} does not exist")
    return path


@pytest.fixture(scope="session")
def small_tables() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_tables() -> str:
    return data_dir("odd")


def duck(tables_dir: str):
    """A DuckDB connection with the upload tables of a folder registered as views."""
    import duckdb

    con = duckdb.connect()
    for t in UPLOAD_TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{tables_dir}/{t}.parquet')")
    return con


def canonical(rows) -> list[tuple]:
    """Rows as sortable tuples with doubles rounded, for order-insensitive comparison."""
    def cell(v):
        return round(v, 6) if isinstance(v, float) else v

    out = [tuple(cell(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


@pytest.fixture(scope="session")
def fixture_tables(spark, tmp_path_factory) -> str:
    from tests.fixture import write_fixture

    return write_fixture(spark, str(tmp_path_factory.mktemp("uploads")))
